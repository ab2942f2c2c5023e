"""Lookups of declared symbols, joined without hints so that the planner picks the strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

def declared_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct declared symbols, upper-cased, as column ``declared_symbol``."""
    return watchlist.select(F.upper("symbol").alias("declared_symbol")).where(
        F.col("declared_symbol").isNotNull()).distinct()


def declared_topics(watchlist: DataFrame) -> DataFrame:
    """Topics of the declared symbols, ``<symbol>_topic`` exactly as declared."""
    return watchlist.select(F.concat("symbol", F.lit("_topic")).alias("topic")).where(
        F.col("topic").isNotNull()).distinct()
