"""Strict JSON objects from text, number literals kept as written."""

from pyspark.sql import Column, functions as F

# What stands before a number, whole strings included, and the number. A match goes on where the last one ended.
_NUMBER = (r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?![0-9])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)')
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column, kind: str) -> Column:
    """``text`` parsed as ``kind`` (a map or struct type) if it is exactly one JSON object, else null.

    Trailing text, single quotes, NaN and several values in a row are refused. Numbers are
    quoted first, because parsing them would rewrite their literals. The text is parsed as the
    first of two elements, so that whatever closes the list early leaves fewer, and anything more adds one.
    """
    listed = F.concat(F.lit("["), F.regexp_replace(text, _NUMBER, r'$1"$2"'), F.lit(",{}]"))
    parsed = F.array(F.from_json(listed, f"array<{kind}>", _STRICT))
    # As a lambda's argument the parsed list is computed once, however often it is used.
    return F.element_at(F.transform(parsed, lambda values: F.when(F.size(values) == 2, values[0])), 1)
