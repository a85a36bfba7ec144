"""curricula: a Spark-native course catalogue.

Stored university web pages are turned into a catalogue of programs, courses and
descriptions, merged into partitioned Parquet tables, queried by position, and
summarized with a pluggable model. Every job is a DataFrame -> DataFrame function;
site rules are data.

Subpackages:
    sources    -- declared-schema table readers, page scans, catalogue storage
    functions  -- column expressions (name rules, periods, strip, masks)
    operators  -- HTML extraction, deduplication, joins, merges, summaries, reports
    plans      -- per-site catalogue builders and the refresh job
    streaming  -- incremental answering of summary requests
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
