"""Number texts."""

import sys

from barsmith.functions.numbers import WHITESPACE, coerce_number


def test_all_white_space_around_numbers_is_removed(spark):
    spaces = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()]
    assert set(WHITESPACE) == set(spaces)
    rows = spark.createDataFrame([(f"{c}1.5{c}",) for c in spaces] + [(" ",), ("",)], "t string")
    assert [r[0] for r in rows.select(coerce_number("t")).collect()] == [1.5] * len(spaces) + [None, 0.0]
