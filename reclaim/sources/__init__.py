"""Reading raw sources and writing review tables."""

from reclaim.sources.tables import SOURCE_TABLES, Sources, read_source, trim_strings

__all__ = ["SOURCE_TABLES", "Sources", "read_source", "trim_strings"]
