"""Money texts for the headline metrics."""

from pyspark.sql import Column, functions as F


def format_money(value: Column | str) -> Column:
    """``$`` and the value with exactly two decimals: ``$1234.50``, ``$-1.50``, ``$-0.00``.

    ``format_number`` rounds the exact binary value half-to-even and keeps the
    sign of a negative that rounds to zero; only its thousands separators are
    removed.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit("$"), F.regexp_replace(F.format_number(v, 2), ",", ""))
