"""DataFrame -> DataFrame operators: cleaning, quality checks, overlays, summaries, rankings."""
