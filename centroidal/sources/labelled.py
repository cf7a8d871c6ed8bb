"""Labelled CSV: coordinates followed by a cluster id, cluster 0 being noise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.numbers import INTEGER_PATTERN, is_finite_number, strip
from centroidal.functions.rows import rows_where
from centroidal.functions.vectors import to_csv


def parse_labelled_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(file_name, line_no, line)`` rows of ``x1,...,xd,cluster_id``.

    Blank lines are skipped. A line is ``ok`` when it has at least two
    fields, the last an integer and the others finite numbers; fields are
    trimmed. Returns ``file_name, line_no, status, line, x, cluster_id``.
    """
    body = lines.where(strip(F.col("line")) != "").select(
        "file_name",
        "line_no",
        "line",
        F.transform(F.split(F.col("line"), ",", -1), lambda s: strip(s)).alias("_f"),
    )
    n = F.size("_f")
    coords = F.slice("_f", 1, n - 1)
    last = F.element_at("_f", -1)
    ok = (n >= 2) & F.coalesce(last.rlike(INTEGER_PATTERN), F.lit(False)) & F.forall(coords, is_finite_number)
    return body.select(
        "file_name",
        "line_no",
        F.when(ok, "ok").otherwise("rejected").alias("status"),
        "line",
        F.when(ok, F.transform(coords, lambda t: t.cast("double"))).alias("x"),
        F.when(ok, last.try_cast("bigint")).alias("cluster_id"),
    )


def read_labelled(lines: DataFrame) -> DataFrame:
    """Kept rows: ``file_name, line_no, x, cluster_id``; noise stays."""
    parsed = parse_labelled_lines(lines)
    kept = (F.col("status") == "ok") & F.col("cluster_id").isNotNull()
    return rows_where(parsed, kept, ["file_name", "line_no", "x", "cluster_id"])


def rejected_labelled(lines: DataFrame) -> DataFrame:
    """Lines that do not parse: ``file_name, line_no, line``."""
    parsed = parse_labelled_lines(lines)
    return rows_where(parsed, (F.col("status") == "rejected") | F.col("cluster_id").isNull(), ["file_name", "line_no", "line"])


def labelled_line(x: str = "x", cluster_id: str = "cluster_id"):
    """The labelled CSV text of a row: coordinates, then the cluster id."""
    return F.concat_ws(",", to_csv(x), F.col(cluster_id).cast("bigint").cast("string"))


def write_labelled(labelled: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``x`` and ``cluster_id`` as labelled CSV text files."""
    labelled.select(labelled_line().alias("value")).write.mode(mode).text(path)
