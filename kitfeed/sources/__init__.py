"""Input tables: declared schemas, readers and CSV export parsing."""

from kitfeed.sources.tables import (
    SCHEMAS,
    Sources,
    read_table,
)

__all__ = ["SCHEMAS", "Sources", "read_table"]
