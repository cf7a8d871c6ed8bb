"""Preparing raw event export lines and the queries over them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.functions.numbers import parse_long, strip
from centroidal.functions.vectors import is_finite
from centroidal.operators.assign import nearest_centre
from centroidal.plans.common import EVENT_DIMS, KMEANS_FULL, model_table, table
from centroidal.session import fresh_dir, spread
from centroidal.sources.event_lines import (
    ACTOR1_LOCATION_FIELD,
    CLASSES,
    DATE_ADDED_FIELD,
    QUARANTINED,
    FEATURE_NAMES,
    classify_lines,
    EVENT_DATE_FIELD,
    date_of_field,
    keep_classes,
    line_quality,
    read_event_records as split_records,
    select_event_features as select_features,
)
from centroidal.sources.models import model_centres
from centroidal.sources.raw_files import PLACE, number_lines, read_raw_lines, split_starts
from centroidal.sources.tables import read_point_tables


def export_lines(spark: SparkSession, base: str) -> DataFrame:
    """The export lines, spread over the cores: each line costs a split and ten pattern tests."""
    return spread(table(spark, base, "event_lines"))


def prepare_events(lines: DataFrame, out_dir: str, mode: str = "errorifexists") -> dict[str, int]:
    """Classify export lines and store ok points and quarantined lines in one pass.

    Writes ``out_dir`` partitioned by ``class``: ``class=ok`` holds the
    points (``file_name, line_no, event_id, x``) and the short, non-numeric
    and non-finite classes hold the quarantined lines. Blank and incomplete
    lines are dropped. Returns the line count of every class, gathered
    while writing, without a second scan, and stores it as JSON under
    ``out_dir/_line_counts``, which readers of the points skip.
    """
    shaped = classify_lines(lines).withColumn("line", F.when(F.col("class") != "ok", F.col("line")))
    return _store_classes(shaped, out_dir, mode)


def _store_classes(classified: DataFrame, out_dir: str, mode: str = "errorifexists") -> dict[str, int]:
    """Store the points and quarantined lines among classified lines, and the count of each class."""
    counts = Observation("line_classes")
    observed = classified.observe(counts, *[F.count_if(F.col("class") == c).alias(c) for c in CLASSES])
    stored = keep_classes(observed, ["ok", *QUARANTINED], ["file_name", "line_no", "event_id", "x", "line", "class"])
    stored.write.mode(mode).partitionBy("class").parquet(out_dir)
    found = {k: int(v) for k, v in counts.get.items()}
    report = classified.sparkSession.createDataFrame(list(found.items()), "class string, lines bigint")
    report.coalesce(1).write.mode(mode).json(f"{out_dir}/_line_counts")
    return found


def prepare_files(spark: SparkSession, folder: str, out_dir: str) -> dict[str, int]:
    """Classify the lines of raw export files and store them like :func:`prepare_events`.

    The files are read once, in as many splits as Spark likes. Every line is
    stored under the checkpoint folder, those that are dropped later without
    their text, so that lines can be numbered over the splits of a file.
    """
    staged = fresh_dir(spark, "raw-lines")
    classified = classify_lines(read_raw_lines(spark, folder))
    text = F.when(F.col("class").isin(QUARANTINED), F.col("line"))
    keep_classes(classified.withColumn("line", text), CLASSES, [*PLACE, "event_id", "x", "line", "class"]).write.parquet(f"{staged}/lines")
    stored = spark.read.parquet(f"{staged}/lines")
    # Stored, the table of splits has a known size: Spark sends it to all tasks only if it is small.
    split_starts(stored).write.parquet(f"{staged}/splits")
    return _store_classes(number_lines(stored, spark.read.parquet(f"{staged}/splits")), out_dir)


def read_prepared_points(spark: SparkSession, out_dir: str) -> DataFrame:
    """Points stored by :func:`prepare_events`."""
    return spark.read.parquet(out_dir).where(F.col("class") == "ok").select("file_name", "line_no", "event_id", "x")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined lines stored by :func:`prepare_events`."""
    return spark.read.parquet(out_dir).where(F.col("class") != "ok").select("file_name", "line_no", "class", "line")


def prepare_event_points(spark: SparkSession, base: str) -> DataFrame:
    """Prepare all export lines into a fresh point table and return its points."""
    out = fresh_dir(spark, "prepared-events")
    prepare_events(export_lines(spark, base), out)
    return read_prepared_points(spark, out)


def latest_points(classified: DataFrame) -> DataFrame:
    """One point per event id, from its latest report: ``event_id, file_name, line_no, x, reports``.

    ``classified`` holds classified lines with ``field_56``, the date on which
    the report was added; text that is no whole number counts as oldest. Equal
    dates are settled by file name, then line number. Each task keeps one row
    per event, so an event with very many reports moves no more than others.
    """
    ok = keep_classes(classified, ["ok"], ["event_id", "file_name", "line_no", "x", f"field_{DATE_ADDED_FIELD}"])
    added = parse_long(strip(F.col(f"field_{DATE_ADDED_FIELD}")))
    # A null sorts below all numbers.
    latest = F.max(F.struct(added.alias("added"), "file_name", "line_no", "x"))
    events = ok.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(latest.alias("last"), F.count(F.lit(1)).alias("reports"))
    return events.select("event_id", "last.file_name", "last.line_no", "last.x", "reports")


def latest_event_points(spark: SparkSession, base: str) -> DataFrame:
    """Store one point per event, from its latest report, and return the table."""
    out = fresh_dir(spark, "latest-points")
    latest_points(classify_lines(export_lines(spark, base), keep=[DATE_ADDED_FIELD])).write.parquet(out)
    return spark.read.parquet(out)


def load_batches(spark: SparkSession, batches: dict[str, str]) -> DataFrame:
    """Stored points of several folders as one table: ``batch, event_id, x``.

    ``batches`` names the folder of each batch. Point files are found in nested
    folders too; quarantined lines and files of other kinds are skipped.
    Nothing is deduplicated.
    """
    parts = [
        read_point_tables(spark, folder).select(F.lit(batch).alias("batch"), F.col("event_id").cast("bigint").alias("event_id"), "x")
        for batch, folder in batches.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def load_point_folders(spark: SparkSession, base: str) -> DataFrame:
    """The stored points and those newly prepared from the export lines, each batch in a folder of its own."""
    folders = {name: fresh_dir(spark, f"points-{name}") for name in ("earlier", "exports")}
    table(spark, base, "event_points").write.parquet(f"{folders['earlier']}/stored")
    prepare_events(export_lines(spark, base), f"{folders['exports']}/prepared")
    return load_batches(spark, folders)


def read_event_records(spark: SparkSession, base: str) -> DataFrame:
    """Every export line split into its tab-separated fields."""
    return split_records(table(spark, base, "event_lines"))


def select_event_features(spark: SparkSession, base: str) -> DataFrame:
    """The ten named features of every export record, bad values as nulls."""
    return select_features(export_lines(spark, base))


def event_line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Lines per file and quality class."""
    return line_quality(classify_lines(export_lines(spark, base)))


def feature_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, non-finite count, range, mean and spread of each stored feature.

    One aggregate over the table computes all slots at once; the ten
    result rows are unpacked afterwards.
    """
    x = F.col("x")
    aggs = []
    for i in range(EVENT_DIMS):
        v = F.get(x, i)
        fin = F.when(is_finite(v), v)
        aggs += [
            F.count(fin).alias(f"n{i}"),
            F.count_if(v.isNotNull() & ~is_finite(v)).alias(f"nf{i}"),
            F.min(fin).alias(f"min{i}"),
            F.max(fin).alias(f"max{i}"),
            F.avg(fin).alias(f"mean{i}"),
            F.stddev_samp(fin).alias(f"sd{i}"),
        ]
    one = table(spark, base, "event_points").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("slot"),
                F.lit(FEATURE_NAMES[i]).alias("feature"),
                F.col(f"n{i}").alias("n"),
                F.col(f"nf{i}").alias("non_finite"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
            )
            for i in range(EVENT_DIMS)
        ]
    )
    return one.select(F.inline(rows))


def _labelled_lines(spark, base, model_path, keep=()):
    classified = classify_lines(export_lines(spark, base), keep=keep)
    points = keep_classes(classified, ["ok"], ["file_name", "line_no", "event_id", "line", "x", *[f"field_{p}" for p in keep]])
    centres = model_centres(model_table(spark, base), model_path)
    return nearest_centre(points, centres)


def events_per_cluster_by_day(spark: SparkSession, base: str, model_path: str = KMEANS_FULL) -> DataFrame:
    """Points and distinct events per event day and cluster."""
    labelled = _labelled_lines(spark, base, model_path, keep=[EVENT_DATE_FIELD]).withColumn(
        "event_date", date_of_field(F.col(f"field_{EVENT_DATE_FIELD}"))
    )
    return labelled.groupBy("event_date", "cluster_id").agg(
        F.count(F.lit(1)).alias("points"), F.countDistinct("event_id").alias("events")
    )


def cluster_top_locations(spark: SparkSession, base: str, model_path: str = KMEANS_FULL, top: int = 3) -> DataFrame:
    """The most frequent actor-1 locations of each cluster.

    Lines are counted per (cluster, location) with a partial aggregate
    before ranking, so a dominant location costs one row per task.
    """
    labelled = _labelled_lines(spark, base, model_path, keep=[ACTOR1_LOCATION_FIELD])
    counts = labelled.groupBy("cluster_id", F.col(f"field_{ACTOR1_LOCATION_FIELD}").alias("location")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    w = Window.partitionBy("cluster_id").orderBy(F.desc("lines"), F.asc("location"))
    return (
        counts.select("*", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= top)
        .select("cluster_id", "rank", "location", "lines")
    )
