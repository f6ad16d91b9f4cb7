"""Reading the raw catalog, writing typed tables, CSV export and model bundles."""
