"""Secret scanning over a ledger of content-addressed text versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.spans import match_spans

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

# Patterns of each kind, in the order that breaks ties between spans that start together.
# The last four are public formats of private keys, code-host and chat tokens and signed web tokens.
RULES = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"[0-9a-f]{32,}+",
    "private_key": r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----",
    "code_host": r"gh[pousr]_[A-Za-z0-9]{36,}+",
    "chat": r"xox[abprs]-[A-Za-z0-9-]{10,}+",
    "web_token": r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+",
}
KINDS = tuple(RULES)
BASE_KINDS = KINDS[:3]
RULE_VERSION = "1"
SHORTEST_VALUE = 8

LEDGER_SCHEMA = ("blob string, rule_version string, findings "
                 "array<struct<start:int,kind_order:int,end:int,kind:string>>")


def _findings(text: Column, kind: str) -> Column:
    spans = match_spans(text, RULES[kind])
    if kind == "assign":
        spans = F.filter(spans, lambda s: F.char_length(F.regexp_extract(s["text"], ASSIGN, 1)) >= SHORTEST_VALUE)
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"), s["end"].alias("end"),
        F.lit(kind).alias("kind")))


def scan_versions(spark: SparkSession, versions: DataFrame, ledger: str, path_col: str = "path",
                  content_col: str = "content", rule_version: str = RULE_VERSION) -> DataFrame:
    """Per version its path and ``findings`` (start, end, kind), scanning only what the ledger lacks.

    A version's content is addressed by its SHA-256. The ledger, a folder in storage that
    every executor reaches, keeps one row per scanned (content, rule version); only
    contents without such a row are scanned, once each however many paths hold them, and
    the findings join back to every path. A run that dies before its append commits leaves
    the ledger as it was, so the next run scans the same contents again. A new
    ``rule_version`` scans everything anew.

    Null contents count as empty and have no findings; every input row is returned, null
    and repeated paths too; other columns are ignored.
    """
    content = F.coalesce(F.col(content_col), F.lit(""))
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(ledger)

    def scanned() -> DataFrame:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rule_version") == rule_version)

    blobs = versions.select(F.sha2(content, 256).alias("blob"), content.alias("content")).dropDuplicates(["blob"])
    unseen = blobs.join(scanned().select("blob"), "blob", "left_anti")
    found = F.array_sort(F.concat(*[_findings(F.col("content"), kind) for kind in KINDS]))
    (unseen.select("blob", F.lit(rule_version).alias("rule_version"), found.alias("findings"))
     .write.mode("append").parquet(ledger))

    paths = versions.select(F.col(path_col), F.sha2(content, 256).alias("blob"))
    # Runs at the same time may each have scanned a content.
    known = scanned().select("blob", "findings").where(F.size("findings") > 0).dropDuplicates(["blob"])
    nothing = F.expr("cast(array() as array<struct<start:int,kind_order:int,end:int,kind:string>>)")
    return (paths.join(known, "blob", "left")
            .select(F.col(path_col), F.coalesce(F.col("findings"), nothing).alias("findings")))
