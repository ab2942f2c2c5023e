"""The scheduled fetch-and-publish job over a landing folder of feed documents.

Documents land as Parquet files (``request_symbol, month, bar_interval,
fetched_at, body``). A Structured Streaming query with a processing-time
trigger of one day picks up what landed since its last run, validates and
flattens it, and publishes every bar to its topic. A run that is missed (the
job was down) is not replayed interval by interval: the next trigger simply
processes everything that landed meanwhile, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barsmith.operators import payloads as PL
from barsmith.sources.topics import publish_to_folders

DOCUMENT_SCHEMA = "request_symbol string, month string, bar_interval string, fetched_at timestamp, body string"
DAILY = "1 day"


def _publish_batch(topic_folder: str, audit_folder: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = batch.persist()
        try:
            publish_to_folders(PL.published_records(docs), topic_folder)
            (PL.record_counts(docs).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(audit_folder))
        finally:
            docs.unpersist()

    return handle


def start_daily_publish(spark: SparkSession, landing_folder: str, topic_folder: str, work_folder: str,
                        trigger: str = DAILY, available_now: bool = False, landing_format: str = "parquet"):
    """Start the scheduled publish of landed documents; returns the streaming query.

    ``landing_format`` is ``parquet`` (rows of documents) or ``files`` (one
    document per file, see ``sources.documents``). Bad documents are flagged
    by validation and skipped while the others are published; per-document
    record counts are written to ``<work>/audit``.
    """
    from barsmith.session import apply_runtime_conf
    from barsmith.sources.documents import stream_document_files

    apply_runtime_conf(spark)
    if landing_format == "files":
        docs = stream_document_files(spark, landing_folder)
    else:
        docs = spark.readStream.schema(DOCUMENT_SCHEMA).parquet(landing_folder)
    writer = (docs.writeStream.foreachBatch(_publish_batch(topic_folder, f"{work_folder}/audit"))
              .option("checkpointLocation", f"{work_folder}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
