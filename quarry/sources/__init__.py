"""Reading warehouse tables."""

from quarry.sources.warehouse import (
    TABLES, as_date, as_key, date_key_between, read_table, stream_table, table_path,
)

__all__ = ["TABLES", "as_date", "as_key", "date_key_between", "read_table", "stream_table",
           "table_path"]
