"""Input tables: declared schemas, reading and run-scoped snapshots."""

from commsettle.sources.schemas import INPUT_SCHEMAS
from commsettle.sources.tables import Inputs, Opening, read_inputs, read_opening, read_table

__all__ = ["INPUT_SCHEMAS", "Inputs", "Opening", "read_inputs", "read_opening", "read_table"]
