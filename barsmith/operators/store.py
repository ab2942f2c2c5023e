"""The bar store: versions of bars in Parquet, partitioned by (symbol, month), read as one row per (symbol, id).

A store that is only read whole can be partitioned by month alone, which keeps the number of its folders and files
from growing with the symbols. Such a store is not compacted.

An upsert only adds files to the partitions it touches, and readers keep the greatest
version of each bar. Nothing is overwritten, so a run that dies at any moment loses no bar,
a batch that is written again changes nothing, and a bar whose time moves to another
month still counts once. ``compact`` merges the many small files that this leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from barsmith.operators.messages import latest_versions
from barsmith.schemas import STORED_BAR_COLUMNS, STORED_BAR_SCHEMA
from barsmith.session import path_exists

STORE_SCHEMA = T.StructType(
    list(STORED_BAR_SCHEMA.fields)
    + [T.StructField("v_time", T.TimestampType(), True),
       T.StructField("v_partition", T.IntegerType(), True),
       T.StructField("v_offset", T.LongType(), True)]
)
PARTITION_COLUMNS = ["symbol", "month"]
# With version 1 the finished write moves whole folders, with version 2 each task moves its own files.
COMMIT_VERSION = "mapreduce.fileoutputcommitter.algorithm.version"
# On local storage a checksum file beside each small file doubles the cost of creating it; Parquet pages carry their own.
# Other storage is not concerned.
NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def with_versions(bars: DataFrame) -> DataFrame:
    """Bars in store layout; missing version columns are null (older than any message)."""
    cols = []
    for field in STORE_SCHEMA.fields:
        if field.name in bars.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return bars.select(*cols)


# A data file's path below the store. Files of different partitions may have the same name.
FILE = f"substring_index(_metadata.file_path, '/', {-len(PARTITION_COLUMNS) - 1})"


def _file() -> Column:
    return F.expr(FILE)


def read_versions(spark: SparkSession, path: str, extra: Sequence[Column] = ()) -> DataFrame:
    """All stored versions, and ``extra`` columns of the scan; empty when nothing was written yet.

    Files that a compaction replaced are left out when the scan is planned.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORE_SCHEMA).withColumn("_metadata", F.struct(
            F.lit("").alias("file_path"), F.lit(0).cast("bigint").alias("file_size"))).select(*STORE_SCHEMA.names, *extra)
    rows = spark.read.schema(STORE_SCHEMA).parquet(path)
    if path_exists(spark, retired_list(path)):
        retired = spark.read.schema("file string").parquet(retired_list(path)).distinct()
        # One text, as a column for each of many thousand names takes minutes. Spark writes no quotes into paths of partitions.
        names = ",".join(f"'{row['file']}'" for row in retired.toLocalIterator())
        rows = rows.where(f"{FILE} not in ({names})")
    return rows.select(*STORE_SCHEMA.names, *extra)


def stored_bars(spark: SparkSession, path: str) -> DataFrame:
    """The store as bars: the greatest version of each (symbol, id). Filters on symbol prune partitions."""
    return latest_versions(read_versions(spark, path)).select(*STORED_BAR_COLUMNS)


def upsert(path: str, bars: DataFrame, by_month: bool = False) -> None:
    """Add ``bars`` to the store at ``path``.

    A repeated (symbol, id) counts as the version with the greatest (v_time, v_partition,
    v_offset); rows without a version, loaded from an older store, lose to any other.
    Rows are ordered by partition first, so each batch adds one file per (symbol, month), and a task creates
    few symbols' folders. The first write moves them whole once all are complete. Later ones meet existing folders, so tasks put
    their own files in place, many at a time: a run that dies has stored some bars, and its repetition changes nothing about them.
    With ``by_month``, which holds for all writes of a store or for none, each task writes its rows as they are, a file per month.
    """
    version = "2" if path_exists(bars.sparkSession, path) else "1"
    rows, columns = with_versions(bars), ["month"] if by_month else PARTITION_COLUMNS
    if not by_month:
        rows = rows.repartitionByRange(*columns)
    rows.write.mode("append").options(**NO_CHECKSUM_FILES).option(COMMIT_VERSION, version).partitionBy(*columns).parquet(path)


def keep_newer(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per (symbol, id), the row of ``new`` when it has one, else the row of ``old``."""
    both = (with_versions(old).withColumn("_src", F.lit(0))
            .unionByName(with_versions(new).withColumn("_src", F.lit(1))))
    return latest_versions(both, priority="_src").drop("_src")


def routed_tables(bars: DataFrame) -> DataFrame:
    """What each symbol table holds per month: bars and first and last bar time."""
    return (bars.groupBy(F.concat(F.lit("stock_"), F.lower("symbol")).alias("table_name"), "month")
            .agg(F.count(F.lit(1)).alias("bars"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


# Partitions with fewer bytes are kept as one file.
COMPACT_BELOW = 128 * 2 ** 20


def retired_list(path: str) -> str:
    """Where a store names the files whose rows later, merged files hold too."""
    return f"{path.rstrip('/')}-retired"


def live_files(spark: SparkSession, path: str) -> DataFrame:
    """``symbol``, ``month``, ``file`` and ``bytes`` of every data file that readers of the store open."""
    return read_versions(spark, path, [_file().alias("file"), F.col("_metadata.file_size").alias("bytes")]).groupBy("symbol", "month", "file").agg(F.first("bytes").alias("bytes"))


def compact(spark: SparkSession, path: str, work: str, below: int = COMPACT_BELOW) -> None:
    """Merge the files of every partition that has several with less than ``below`` bytes in all into one.

    The merged files are added first, then the old ones are listed as retired in one commit, from which on
    readers pass them over. A run that dies in between leaves bars in two files, which readers
    count once; bars that arrive meanwhile are in neither list and stay. Nothing is deleted, so running
    readers finish; files on the list can be removed once no older reader is left. ``work`` is a new folder.
    """
    if not path_exists(spark, path):
        return
    files = live_files(spark, path)
    small = files.groupBy("symbol", "month").agg(F.count("*").alias("files"), F.sum("bytes").alias("total"))
    small = small.where((F.col("files") > 1) & (F.col("total") < below)).select("symbol", "month")
    files.join(small, PARTITION_COLUMNS, "left_semi").write.parquet(f"{work}/merged-files")
    merged = spark.read.schema(files.schema).parquet(f"{work}/merged-files")
    if merged.isEmpty():
        return
    rows = read_versions(spark, path, [_file().alias("file")])
    rows = rows.join(merged.select(*PARTITION_COLUMNS, "file"), [*PARTITION_COLUMNS, "file"], "left_semi").drop("file")
    upsert(path, latest_versions(rows, within=["symbol", "month", "id"]))
    merged.select("file").coalesce(1).write.mode("append").parquet(retired_list(path))


def version_history(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every version of each (symbol, id) that changed it, with the time from which and until which it was valid.

    ``stored`` are bars from before any message, with no ``valid_from``; ``accepted`` are messages as bars. Of
    messages of one instant the last counts, and a version equal to the one before adds nothing. Versions are
    ordered within one bar only, and messages that repeat are reduced before that.
    """
    values = [c for c in STORED_BAR_COLUMNS if c not in ("symbol", "id", "month")]
    sent = accepted.groupBy("symbol", "id", "v_time").agg(F.max_by(F.struct(*values), F.struct("v_partition", "v_offset")).alias("bar"))
    versions = stored.select("symbol", "id", F.lit(None).cast("timestamp").alias("v_time"), F.struct(*values).alias("bar")).unionByName(sent)
    order = Window.partitionBy("symbol", "id").orderBy(F.asc_nulls_first("v_time"))
    number = F.row_number().over(order)
    changed = versions.withColumn("same", (number > 1) & F.col("bar").eqNullSafe(F.lag("bar").over(order))).where("not same")
    return changed.select("symbol", "id", number.cast("bigint").alias("version"), F.col("v_time").alias("valid_from"),
                          F.lead("v_time").over(order).alias("valid_to"), "bar.*")


def bars_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The store as it stood after all messages up to ``moment``."""
    since, until = F.col("valid_from"), F.col("valid_to")
    return history.where((since.isNull() | (since <= moment)) & (until.isNull() | (until > moment))).drop("version", "valid_from", "valid_to")
