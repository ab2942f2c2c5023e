"""Deterministic bar ids."""

from pyspark.sql import Column, functions as F


def bar_id(symbol: Column | str, timestamp: Column | str) -> Column:
    """Lower-case hex MD5 of ``<symbol>_<timestamp>`` (UTF-8), both texts exactly as given.

    ``concat`` (not ``concat_ws``) keeps a null input null instead of hiding it.
    Case matters: ``ibm`` and ``IBM`` at one instant get different ids.
    """
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    t = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.md5(F.concat(s, F.lit("_"), t))
