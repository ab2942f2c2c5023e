"""Bar-time parsing and date bounds."""

from pyspark.sql import Column, functions as F

# The one accepted layout of a bar-time text: yyyy-MM-dd HH:mm:ss.
BAR_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_bar_time(text: Column | str) -> Column:
    """Zone-less timestamp from text written exactly ``yyyy-MM-dd HH:mm:ss``.

    Texts in any other layout, or naming no real calendar time (``2025-02-29``,
    hour 24, ``None``), give null. No zone is applied, so a local time skipped
    by a clock change is kept as written, and well-formed texts keep their order.
    """
    t = _col(text)
    return F.when(t.rlike(BAR_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def midnight(day: Column | str) -> Column:
    """Zone-less midnight at the start of a date (or of a timestamp's date)."""
    return F.to_date(_col(day)).cast("timestamp_ntz")


def bar_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of a zone-less bar time: the store's month partition."""
    return F.date_format(_col(ts), "yyyy-MM")


def bound_text(day: Column | str) -> Column:
    """A date written as the midnight bound text ``yyyy-MM-dd 00:00:00``."""
    return F.concat(F.to_date(_col(day)).cast("string"), F.lit(" 00:00:00"))
