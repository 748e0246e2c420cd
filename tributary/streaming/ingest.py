"""Continuous ingestion of sales extract lines with Structured Streaming.

Extract lines land as Parquet files in a folder (one or more files per
delivery).  The ingest stream validates each micro-batch with the same rules
as the batch parser and writes two sinks through ``foreachBatch``: accepted
rows and quarantined rejects.  Redelivered lines are dropped by key
(extract_file, line_no) against what the sinks already hold, so replaying a
micro-batch after a failure (same batch id, same input) adds nothing: the
sinks are exactly-once even though the writes are plain Parquet appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.plans.increments import EXTRACT_SALES_SCHEMA
from tributary.schemas import EXTRACT_LINE_SCHEMA
from tributary.sources.extract_lines import typed_fields, validate_lines
from tributary.sources.store import TableStore

REJECT_SCHEMA = T.StructType([
    T.StructField("extract_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

KEYS = ["extract_file", "line_no"]


def _append_new(rows: DataFrame, store: TableStore, layer: str, table: str, schema: T.StructType,
                names: tuple[str, str]) -> None:
    """Append the rows whose key is not stored yet.

    ``names`` are the first and last extract file of the batch: stored files
    that only hold others are skipped by their statistics.  New rows are dealt
    anew before they are written, so that the number of stored files follows
    their size instead of the number of shuffle partitions.
    """
    known = store.read(layer, table, schema).where(F.col("extract_file").between(*map(F.lit, names)))
    new = rows.join(known.select(*KEYS), KEYS, "left_anti").select(*schema.fieldNames())
    store.append(new.repartition("line_no"), layer, table)


def ingest_batch(batch: DataFrame, store: TableStore, accepted_table: str,
                 rejects_table: str) -> None:
    """Validate one micro-batch and append its new accepted and rejected lines.

    A delivery may be a single large file that one task reads, so its lines
    are first spread by key: validation and the search for copies run on all
    cores, with one shuffle for both sinks.  Of equal keys one whole line is
    kept, as a single value: aggregating its columns one by one costs more
    than the validation.
    """
    checked = validate_lines(batch.repartition(*KEYS)).withColumn("accepted", F.col("reason").isNull())
    kept = F.struct(*typed_fields(), F.when(~F.col("accepted"), F.col("line")).alias("line"), "reason", "arrived_at")
    checked = (checked.groupBy(*KEYS, "accepted").agg(F.first(kept).alias("kept"))
                      .select(*KEYS, "accepted", "kept.*").persist())
    names = tuple(checked.agg(F.min("extract_file"), F.max("extract_file")).first())
    _append_new(checked.where("accepted"), store, "bronze", accepted_table, EXTRACT_SALES_SCHEMA, names)
    _append_new(checked.where("NOT accepted"), store, "audit", rejects_table, REJECT_SCHEMA, names)
    checked.unpersist()


def run_extract_ingest(spark: SparkSession, landing_dir: str, store: TableStore,
                       checkpoint_dir: str, accepted_table: str = "sales_extract_stream",
                       rejects_table: str = "sales_extract_quarantine",
                       files_per_batch: int = 1) -> None:
    """Stream every file currently in ``landing_dir`` through the ingest and stop.

    Uses the available-now trigger, so it can be scheduled like a batch job;
    progress lives in ``checkpoint_dir`` and a restart resumes where the last
    committed micro-batch ended.
    """
    lines = (spark.readStream.schema(EXTRACT_LINE_SCHEMA)
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing_dir))
    query = (lines.writeStream
             .foreachBatch(lambda df, _batch_id: ingest_batch(df, store, accepted_table,
                                                              rejects_table))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
