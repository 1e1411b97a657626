"""Match results and league statistics on Spark.

Loads volleyball match records (stored tables, raw CSV export lines or a live
feed of result files), cleans percentages and team names, and computes match
counts, home and away splits, ranked team tables, ratings and data-quality
reports as lazy Spark DataFrames.
"""

__version__ = "0.1.0"
