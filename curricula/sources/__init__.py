"""Table sources and sinks: declared-schema readers, page scans, catalogue storage."""

from curricula.sources.tables import (latest_fetch_ids, latest_pages, read_table, scan_pages,
                                      successful_fetches, table_path)

__all__ = ["latest_fetch_ids", "latest_pages", "read_table", "scan_pages",
           "successful_fetches", "table_path"]
