"""Reading input tables and publishing stored tables."""

from courtside.sources.tables import (
    input_fingerprint, publish, read_csv_by_header, read_table, stored_path, table_path,
)

__all__ = ["input_fingerprint", "publish", "read_csv_by_header", "read_table", "stored_path",
           "table_path"]
