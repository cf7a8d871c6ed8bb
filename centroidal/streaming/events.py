"""Streaming jobs over export lines landing as files.

Each job reads a landing folder with Spark's file source, which takes
files in the order they land and records in its checkpoint which files
each micro-batch consumed. Results go to Parquet through the file sink,
which commits each batch atomically in its metadata log: after a stop or a
lost executor the job restarts from the checkpoint and no line is lost or
written twice. Readers must read the sink folder itself (not its part
files), so that only committed batches are seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centroidal.operators.assign import nearest_centre
from centroidal.sources.event_lines import QUARANTINED, classify_lines, event_date, keep_classes

# Schema of landed export lines: one row per physical line of an export file.
EVENT_LINES_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"


def read_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of export lines from Parquet files landing under ``landing``."""
    reader = spark.readStream.schema(EVENT_LINES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _start(df: DataFrame, out_dir: str, checkpoint: str, partition_by=(), once: bool = True, name: str | None = None):
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start(out_dir)


def prepare_stream(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, *, once: bool = True, max_files_per_trigger=None
) -> StreamingQuery:
    """Classify landing export lines and append points and quarantined lines.

    Writes ``out_dir`` partitioned by ``class`` exactly like the batch
    preparation job: ``class=ok`` holds ``file_name, line_no, event_id, x``
    and the quarantine classes hold the line. With ``once`` the query
    processes what has landed and stops; otherwise it keeps running.
    """
    classified = classify_lines(read_landing(spark, landing, max_files_per_trigger))
    shaped = classified.withColumn("line", F.when(F.col("class") != "ok", F.col("line")))
    stored = keep_classes(shaped, ["ok", *QUARANTINED], ["file_name", "line_no", "event_id", "x", "line", "class"])
    return _start(stored, out_dir, checkpoint, ["class"], once)


def assign_stream(
    spark: SparkSession,
    landing: str,
    centres: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    once: bool = True,
    max_files_per_trigger=None,
) -> StreamingQuery:
    """Label every ok export line with its nearest centre as files land.

    Appends ``file_name, line_no, cluster_id, distance`` to ``out_dir``.
    """
    classified = classify_lines(read_landing(spark, landing, max_files_per_trigger))
    points = keep_classes(classified, ["ok"], ["file_name", "line_no", "x"])
    labelled = nearest_centre(points, centres).select("file_name", "line_no", "cluster_id", "distance")
    return _start(labelled, out_dir, checkpoint, (), once)


def cluster_counts_stream(
    spark: SparkSession,
    landing: str,
    centres: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    once: bool = True,
    max_files_per_trigger=None,
) -> StreamingQuery:
    """Keep running counts of ok lines per (event_date, cluster_id) as files land.

    Events count under their own date however late their file lands, so
    the aggregate has no watermark; its state is one row per day and
    cluster. Every micro-batch writes the whole count table as a new
    version ``out_dir/version=<batch id>``; rewriting a version is
    idempotent, so a batch replayed after a restart leaves the same table.
    Read the latest table with :func:`read_latest_counts`.
    """
    classified = classify_lines(read_landing(spark, landing, max_files_per_trigger))
    points = keep_classes(classified, ["ok"], ["line", "x"])
    labelled = nearest_centre(points, centres).select(event_date(F.col("line")).alias("event_date"), "cluster_id")
    counts = labelled.groupBy("event_date", "cluster_id").agg(F.count(F.lit(1)).alias("points"))

    def write_version(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/version={batch_id:012d}")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_version)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete count table written by :func:`cluster_counts_stream`."""
    versions = spark.read.parquet(out_dir)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == latest).select("event_date", "cluster_id", "points")
