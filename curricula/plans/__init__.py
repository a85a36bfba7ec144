"""Jobs: catalogue browsing and summaries, page extraction per site, refresh."""
