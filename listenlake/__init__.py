"""listenlake: a Spark-native lake for music-listening logs.

Raw tab-separated profile and listen files land as Parquet, are turned into a
star schema (users, tracks, listens) with deterministic keys, are checked and
merged idempotently, and feed analytic marts.  Every step is a DataFrame plan;
nothing passes whole through the Spark driver.
"""

__version__ = "0.1.0"
