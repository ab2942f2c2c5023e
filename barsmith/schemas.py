"""Schemas of the bar data model, from wire record to stored bar."""

from pyspark.sql import types as T

# The nine fields of a wire record; every field travels as JSON text.
WIRE_FIELDS = ["id", "timestamp", "open", "high", "low", "close", "volume", "symbol", "time_zone"]
NUMBER_FIELDS = ["open", "high", "low", "close", "volume"]

WIRE_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in WIRE_FIELDS])

# Columns of a topic log row (the layout of a message broker source).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# A clean bar as the analytics see it.
BAR_COLUMNS = ["symbol", "id", "ts", "time_zone", "open", "high", "low", "close", "volume"]

# A stored bar: the bar plus its month partition.
STORED_BAR_COLUMNS = BAR_COLUMNS + ["month"]

# Version columns kept in the store so that the newest version of a bar wins
# regardless of the order in which batches arrive.
VERSION_COLUMNS = ["v_time", "v_partition", "v_offset"]

STORED_BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType(), True),
    T.StructField("id", T.StringType(), True),
    T.StructField("ts", T.TimestampNTZType(), True),
    T.StructField("time_zone", T.StringType(), True),
    T.StructField("open", T.DoubleType(), True),
    T.StructField("high", T.DoubleType(), True),
    T.StructField("low", T.DoubleType(), True),
    T.StructField("close", T.DoubleType(), True),
    T.StructField("volume", T.DoubleType(), True),
    T.StructField("month", T.StringType(), True),
])

SUMMARY_COLUMNS = ["symbol", "bars", "current_price", "last_bar_change", "period_high", "period_low"]
