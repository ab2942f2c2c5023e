"""Column expressions shared by all jobs; each returns a ``Column`` and stays JVM-side."""

from barsmith.functions.ids import bar_id
from barsmith.functions.money import format_money
from barsmith.functions.numbers import coerce_number, is_finite, parse_number_text
from barsmith.functions.timeparse import bar_month, midnight, parse_bar_time

__all__ = [
    "bar_id", "format_money",
    "coerce_number", "is_finite", "parse_number_text", "bar_month", "midnight", "parse_bar_time",
]
