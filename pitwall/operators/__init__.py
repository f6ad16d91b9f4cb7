"""DataFrame-to-DataFrame operators: versions, history windows, summaries, ranking and metrics."""
