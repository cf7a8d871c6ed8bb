"""Whitespace-separated point files, one point per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.functions.numbers import is_finite_number
from centroidal.functions.rows import rows_where


def parse_point_lines(lines: DataFrame, dims: int = 2) -> DataFrame:
    """Parse ``(file_name, line_no, line)`` rows of whitespace-separated numbers.

    Tokens are split on runs of white space. Lines without tokens are
    skipped. A line is ``ok`` when it has exactly ``dims`` tokens that are
    all finite numbers; every other line is ``rejected``. Returns
    ``file_name, line_no, status, line, x`` (x null when rejected).
    """
    tokens = F.filter(F.split(F.col("line"), r"\s+", -1), lambda t: t != "")
    parsed = lines.select("file_name", "line_no", "line", tokens.alias("_t")).where(F.size("_t") > 0)
    ok = (F.size("_t") == dims) & F.forall("_t", is_finite_number)
    return parsed.select(
        "file_name",
        "line_no",
        F.when(ok, "ok").otherwise("rejected").alias("status"),
        "line",
        F.when(ok, F.transform("_t", lambda t: t.cast("double"))).alias("x"),
    )


def read_points(lines: DataFrame, dims: int = 2) -> DataFrame:
    """The points of a point file: ``file_name, line_no, x``."""
    parsed = parse_point_lines(lines, dims)
    return rows_where(parsed, F.col("status") == "ok", ["file_name", "line_no", "x"])


def rejected_lines(lines: DataFrame, dims: int = 2) -> DataFrame:
    """Lines that are not points: ``file_name, line_no, line``."""
    parsed = parse_point_lines(lines, dims)
    return rows_where(parsed, F.col("status") == "rejected", ["file_name", "line_no", "line"])


def write_points_text(df: DataFrame, path: str, sep: str = ",", truncate: bool = False, x: str = "x") -> None:
    """Write each vector as one delimited text line.

    ``sep=','`` gives CSV points, ``sep='\\t'`` tab-separated centres; with
    ``truncate`` every value is truncated toward zero to a whole number.
    Numbers are printed so that they read back to the same doubles.
    """
    from centroidal.functions.vectors import to_csv, truncated_line

    line = truncated_line(x, sep) if truncate else to_csv(x, sep)
    df.select(line.alias("value")).write.text(path)
