"""End-to-end jobs: the feature table, training and selection, scoring and leaderboards."""
