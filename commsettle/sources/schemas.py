"""Declared schemas of the raw input tables.

Money and quantities are decimal(18,4), exchange rates decimal(18,10),
dates are `date` and recording times are timestamps without time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
RATE = T.DecimalType(18, 10)


def _fields(spec: str) -> T.StructType:
    """Build a StructType from 'name type, name type, ...' text."""
    types = {
        "string": T.StringType(),
        "int": T.IntegerType(),
        "bigint": T.LongType(),
        "date": T.DateType(),
        "ts": T.TimestampNTZType(),
        "money": MONEY,
        "rate": RATE,
    }
    out = []
    for part in spec.split(","):
        name, kind = part.split()
        out.append(T.StructField(name, types[kind], True))
    return T.StructType(out)


_MOVEMENT_COLUMNS = (
    "txn_id string, item string, dept int, class int, subclass int, pack_ind string, "
    "loc_type string, location bigint, tran_date date, tran_code int, adj_code string, "
    "units money, total_cost money, total_retail money, ref_no_1 bigint, ref_no_2 bigint, "
    "gl_ref_no string, old_unit_retail money, new_unit_retail money, pgm_name string, "
    "sales_type string, vat_rate money, av_cost money, ref_pack_no string"
)

MOVEMENTS = _fields(_MOVEMENT_COLUMNS + ", tran_data_timestamp ts")
LEDGER_POSTINGS = _fields(_MOVEMENT_COLUMNS + ", timestamp ts")
ITEM_MASTER = _fields(
    "item string, item_desc string, dept int, class int, subclass int, standard_uom string, "
    "pack_type string, comm_item string, status string, create_ts ts"
)
TRAN_RULES = _fields(
    "code int, reason string, commission_ind string, commission_sign string, code_desc string"
)
ITEM_SOURCES = _fields(
    "item string, supplier bigint, origin_country_id string, primary_supp_ind string, "
    "primary_country_ind string, supp_pack_size money"
)
FUTURE_COSTS = _fields(
    "item string, supplier bigint, origin_country_id string, location bigint, active_date date, "
    "net_cost money, currency_code string, primary_supp_country_ind string"
)
EXCHANGE_RATES = _fields(
    "from_currency string, to_currency string, exchange_type string, effective_date date, "
    "exchange_rate rate"
)
PRICE_EVENTS = _fields(
    "item string, loc bigint, tran_type int, action_date date, unit_retail money, reason int"
)
PACK_COMPONENTS = _fields("pack_no string, item string, pack_qty money")
ITEM_FEES = _fields(
    "item string, supplier bigint, z_comp_id string, est_exp_value money, comp_currency string"
)
ITEM_ATTRS = _fields("item string, uda_id int, uda_value int")
ITEM_VAT = _fields("item string, vat_region int, active_date date, vat_rate money")

ITEM_STOCK = _fields(
    "item string, location bigint, loc_type string, on_hand money, reserved money, expected money, in_transit money"
)
ITEM_LOCATIONS = _fields("item string, location bigint, loc_type string, status string, ranged_date date")
CLOSE_QUEUE = _fields("doc bigint, doc_type string, queued_at ts")

# Tables that a whole run updates besides the feed and the ledger.
OPENING_SCHEMAS: dict[str, T.StructType] = {
    "item_stock": ITEM_STOCK,
    "item_locations": ITEM_LOCATIONS,
    "close_queue": CLOSE_QUEUE,
}

# Table name -> declared schema, in load order.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "movements": MOVEMENTS,
    "ledger_postings": LEDGER_POSTINGS,
    "item_master": ITEM_MASTER,
    "tran_rules": TRAN_RULES,
    "item_sources": ITEM_SOURCES,
    "future_costs": FUTURE_COSTS,
    "exchange_rates": EXCHANGE_RATES,
    "price_events": PRICE_EVENTS,
    "pack_components": PACK_COMPONENTS,
    "item_fees": ITEM_FEES,
    "item_attrs": ITEM_ATTRS,
    "item_vat": ITEM_VAT,
}
