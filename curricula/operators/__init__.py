"""DataFrame operators: HTML extraction, browsing, deduplication, joins, merges,
summaries and reports."""
