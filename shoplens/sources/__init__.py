"""Table schemas, readers and the batch table loader."""

from shoplens.sources.schemas import SCHEMAS, TABLE_KEYS
from shoplens.sources.tables import ShopTables, read_table

__all__ = ["SCHEMAS", "TABLE_KEYS", "ShopTables", "read_table"]
