"""pitwall: point-in-time features, podium models and ranking metrics for racing results on Spark.

Every public function takes and returns Spark DataFrames (or writes through Spark), so the
same code runs on a laptop session and on a cluster. The raw catalog is the twelve tables of a
results database (races, results, qualifying, lap times, ...); see ``pitwall.sources.catalog``.
"""

__version__ = "0.1.0"
