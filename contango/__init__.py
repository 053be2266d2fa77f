"""Continuous futures on Spark.

DataFrame operators that turn daily bars of individual futures contracts into
continuous series for every instrument at once, plus the catalog, storage,
resampling and report jobs around them.
"""

__all__ = ["schemas", "session"]
