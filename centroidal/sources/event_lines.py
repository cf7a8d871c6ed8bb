"""Raw tab-separated event export lines.

An export line is one event record: tab-separated fields, no quoting.
Ten fields become the clustering features; everything else is carried
along or ignored. Lines are classified before they become points so that
nothing is silently lost: blank and incomplete lines are dropped, short
and malformed ones are kept aside in a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.functions.rows import rows_where
from centroidal.functions.numbers import is_number, parse_double, parse_long, strip
from centroidal.functions.vectors import is_finite

# Feature names and their 0-based field positions in an export record,
# in the order they are packed into a point's vector.
FEATURES = [
    ("fraction_date", 4),
    ("goldstein_scale", 30),
    ("num_mentions", 31),
    ("num_sources", 32),
    ("num_articles", 33),
    ("avg_tone", 34),
    ("actor1_lat", 39),
    ("actor1_long", 40),
    ("actor2_lat", 46),
    ("actor2_long", 47),
]
FEATURE_NAMES = [name for name, _ in FEATURES]
FEATURE_POSITIONS = [pos for _, pos in FEATURES]

# A record needs fields up to the last feature position.
MIN_FIELDS = 48
EVENT_ID_FIELD = 0
EVENT_DATE_FIELD = 1
ACTOR1_LOCATION_FIELD = 36
DATE_ADDED_FIELD = 56

# Line classes, in the order they are tested; a line gets the first that applies.
CLASSES = ["blank", "short", "incomplete", "non_numeric", "non_finite", "ok"]
DROPPED = ["blank", "incomplete"]
QUARANTINED = ["short", "non_numeric", "non_finite"]


def fields_of(line: Column) -> Column:
    """Split on tabs, keeping every field, trailing empty ones included."""
    return F.split(line, "\t", -1)


def read_event_records(lines: DataFrame) -> DataFrame:
    """One row per line: ``file_name, line_no, n_fields, fields``."""
    fields = fields_of(F.col("line"))
    return lines.select(
        "file_name",
        "line_no",
        F.size(fields).cast("int").alias("n_fields"),
        fields.alias("fields"),
    )


def select_event_features(lines: DataFrame, positions=None, names=None) -> DataFrame:
    """Named double features of every record with at least 48 fields.

    Empty or non-numeric fields become null; NaN and infinities are kept.
    """
    positions = positions or FEATURE_POSITIONS
    names = names or FEATURE_NAMES
    fields = fields_of(F.col("line"))
    rec = lines.select("file_name", "line_no", fields.alias("f")).where(
        F.size("f") >= max(max(positions) + 1, MIN_FIELDS)
    )
    return rec.select(
        "file_name",
        "line_no",
        parse_long(F.get(F.col("f"), EVENT_ID_FIELD)).alias("event_id"),
        *[parse_double(strip(F.get(F.col("f"), p))).alias(n) for n, p in zip(names, positions)],
    )


def classify_lines(lines: DataFrame, positions=None, keep=()) -> DataFrame:
    """Give each line its class and, for ok lines, its point.

    Adds ``class``, ``event_id`` and ``x`` (the selected fields as doubles,
    null unless the line is ok). ``keep`` names extra field positions to
    return as string columns ``field_<n>``.
    """
    positions = positions or FEATURE_POSITIONS
    f = fields_of(F.col("line"))
    rec = lines.withColumn("_f", f)
    fc = F.col("_f")
    selected = F.array(*[F.get(fc, p) for p in positions])
    rec = rec.withColumn("_raw", selected).withColumn(
        "_txt", F.transform("_raw", lambda s: strip(s))
    )
    values = F.transform("_txt", lambda s: F.when(is_number(s), s.try_cast("double")))
    rec = rec.withColumn("_v", values)
    cls = (
        F.when(F.regexp_replace("line", "[ \r]", "") == "", "blank")
        .when(F.size(fc) < MIN_FIELDS, "short")
        .when(F.exists("_raw", lambda s: s == ""), "incomplete")
        .when(F.exists("_txt", lambda s: ~is_number(s)), "non_numeric")
        .when(F.exists("_v", lambda v: ~is_finite(v)), "non_finite")
        .otherwise("ok")
    )
    out = rec.withColumn("class", cls)
    extra = [F.get(fc, p).alias(f"field_{p}") for p in keep]
    return out.select(
        *[c for c in lines.columns],
        "class",
        parse_long(F.get(fc, EVENT_ID_FIELD)).alias("event_id"),
        F.when(F.col("class") == "ok", F.col("_v")).alias("x"),
        *extra,
    )


def keep_classes(classified: DataFrame, classes: list[str], columns: list[str]) -> DataFrame:
    """Rows of the given classes, with the given columns, classified once (see :func:`rows_where`)."""
    return rows_where(classified, F.col("class").isin(classes), columns)


def event_points(classified: DataFrame) -> DataFrame:
    """The ok lines as points: ``file_name, line_no, event_id, x``."""
    return keep_classes(classified, ["ok"], ["file_name", "line_no", "event_id", "x"])


def quarantine(classified: DataFrame) -> DataFrame:
    """Short and malformed lines with their class."""
    return keep_classes(classified, QUARANTINED, ["file_name", "line_no", "class", "line"])


def line_quality(classified: DataFrame) -> DataFrame:
    """Lines and first line number per file and class."""
    return classified.groupBy("file_name", "class").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")
    )


def event_date(line: Column) -> Column:
    """Field 1 of a line read as a ``yyyymmdd`` date; null when it is not a valid date."""
    return date_of_field(F.get(fields_of(line), EVENT_DATE_FIELD))


def date_of_field(raw: Column) -> Column:
    """A ``yyyymmdd`` field as a date; null when it is not a valid date."""
    return F.when(raw.rlike(r"^[0-9]{8}$"), F.try_to_date(raw, "yyyyMMdd"))
