"""Structured Streaming jobs: keyed upserts of corrected results and running lap and pit summaries."""
