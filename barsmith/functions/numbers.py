"""Number texts of wire records and stored values."""

from pyspark.sql import Column, functions as F

# A finite decimal or exponent number, after surrounding white space is removed.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(value: Column | str) -> Column:
    """True for a double that is neither null, NaN nor infinite."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


# White space removed around number texts: that of ASCII with its four separators, and of Unicode.
WHITESPACE = (" \t\n\u000b\f\r\u001c\u001d\u001e\u001f\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
              "\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def trimmed(text: Column | str) -> Column:
    """Text with surrounding white space removed."""
    return F.trim(_col(text), F.lit(WHITESPACE))


def parse_number_text(text: Column | str) -> Column:
    """Double from a number text, or null when the trimmed text is no finite number."""
    t = trimmed(text)
    parsed = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    # Texts matching the pattern are never NaN; only overflow can be infinite.
    return F.when(F.abs(parsed) < F.lit(float("inf")), parsed)


def coerce_number(text: Column | str) -> Column:
    """Wire number text to double: null or empty text is 0.0, a bad text is null.

    Empty means exactly ``''``; a text of spaces is not empty and is bad.
    """
    t = _col(text)
    return F.when(t.isNull() | (t == ""), F.lit(0.0)).otherwise(parse_number_text(t))


def with_coerced_numbers(df, names) -> "DataFrame":
    """Replace each named text column by its ``coerce_number`` value, keeping ``<name>_text``.

    Each step is its own column so that trimming, matching and casting run
    once per value.
    """
    out = df
    for name in names:
        out = out.withColumn(f"{name}_text", F.col(name)).withColumn(f"_t_{name}", trimmed(name))
    for name in names:
        t = F.col(f"_t_{name}")
        out = out.withColumn(f"_d_{name}", F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")))
    for name in names:
        raw, parsed = F.col(f"{name}_text"), F.col(f"_d_{name}")
        value = F.when(raw.isNull() | (raw == ""), F.lit(0.0)).when(F.abs(parsed) < F.lit(float("inf")), parsed)
        out = out.withColumn(name, value)
    return out.drop(*[f"_t_{n}" for n in names], *[f"_d_{n}" for n in names])
