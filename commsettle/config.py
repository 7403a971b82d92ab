"""Run configuration: the parameters one settlement run is stamped with."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Fee component codes that feed each landed-cost bucket, in bucket order.
# Duty reads the NC code only; every other bucket reads its MC and NC code.
FEE_BUCKETS: dict[str, tuple[str, ...]] = {
    "dty": ("NCDTY",),
    "exc": ("MCEXC", "NCEXC"),
    "exp": ("MCEXP", "NCEXP"),
    "own": ("MCOWT", "NCOWT"),
    "ots": ("MCOTS", "NCOTS"),
    "trans_c": ("MCTRANS_C", "NCTRANS_C"),
    "pkg": ("MCPKG", "NCPKG"),
    "gst": ("MCGST", "NCGST"),
    "otr": ("MCOTR", "NCOTR"),
    "ambalaza_c": ("MCAMBALAZA_C", "NCAMBALAZA_C"),
    "import_t": ("MCIMPORT_T", "NCIMPORT_T"),
    "fee1": ("MCFEE1", "NCFEE1"),
    "fee2": ("MCFEE2", "NCFEE2"),
}

RECOGNISED_FEE_CODES: tuple[str, ...] = tuple(c for codes in FEE_BUCKETS.values() for c in codes)


@dataclass(frozen=True)
class RunConfig:
    """Immutable parameters of one settlement run.

    business_date    the date every new document and posting carries
    last_eom_date    last closed month end; postings on or before it roll forward
    wh_in / wh_out   virtual warehouses of the first ("in") and second ("out") leg
    primary_currency currency that costs are converted into
    costing_location location whose cost and price rows value an item
    vat_region       selling region whose VAT row must exist
    first_transfer_no  first number given to the run's transfers
    user             id stamped on created and approved documents
    run_id           identity of the run; new posting ids derive from it
    """

    business_date: dt.date = dt.date(2026, 6, 15)
    last_eom_date: dt.date = dt.date(2026, 5, 31)
    wh_in: int = 6000
    wh_out: int = 9000
    primary_currency: str = "EUR"
    costing_location: int = 29999
    vat_region: int = 1000
    first_transfer_no: int = 900_000_000_000
    user: str = "SETTLE"
    run_id: str = "R20260615"
    exchange_type: str = "C"
    anchor_price_types: tuple[int, ...] = (0, 2)
    reason_code: int = 22
    commission_code: int = 95
    commission_gl_ref: str = "1"
    transfer_in_code: int = 30
    transfer_out_code: int = 32
    fee_attribute: int = 10
    fee_flag_values: tuple[int, ...] = (2, 3)
    exploded_pack_type: str = "B"
    receipt_disposition: str = "ATS"
    program_name: str = "COMMSETTLE"
    comment: str = "Commission settlement transfer"
    run_timestamp: dt.datetime | None = field(default=None)

    def __post_init__(self) -> None:
        missing = [n for n in ("business_date", "last_eom_date", "wh_in", "wh_out") if getattr(self, n) is None]
        if missing:
            raise ValueError(f"a run needs {', '.join(missing)}")

    @property
    def first_open_date(self) -> dt.date:
        return self.last_eom_date + dt.timedelta(days=1)

    @property
    def posted_at(self) -> dt.datetime:
        """Recording time of new postings; fixed per run so reruns match."""
        if self.run_timestamp is not None:
            return self.run_timestamp
        return dt.datetime.combine(self.business_date, dt.time())

    def for_day(self, day: dt.date, last_eom: dt.date | None = None, first_transfer_no: int | None = None) -> RunConfig:
        """The same settings for another business day."""
        return replace(
            self,
            business_date=day,
            last_eom_date=last_eom or self.last_eom_date,
            first_transfer_no=first_transfer_no or self.first_transfer_no,
            run_id=f"R{day:%Y%m%d}",
            run_timestamp=None,
        )
