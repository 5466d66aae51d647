"""Table schemas, readers, header normalisation/binding and sinks."""

from kpiwatch.sources.schemas import SCHEMAS
from kpiwatch.sources.tables import read_table

__all__ = ["SCHEMAS", "read_table"]
