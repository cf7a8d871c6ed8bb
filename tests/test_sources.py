"""Readers and writers: export lines, point files, labelled CSV, models and text round trips."""

import math

import pytest
from pyspark.sql import functions as F

from centroidal.functions.vectors import to_csv, truncated_line
from centroidal.operators.sampling import replicate_samples, sample_points
from centroidal.sources.event_lines import classify_lines, read_event_records, select_event_features
from centroidal.sources.labelled import labelled_line, parse_labelled_lines, read_labelled
from centroidal.sources.models import list_models, load_model
from centroidal.sources.point_text import parse_point_lines

# Made-up export records: 58 tab-separated fields, 'z' in unused positions.
VALUES = {4: "2015.5", 30: "-2.0", 31: "6", 32: "2", 33: "5", 34: "1.25", 39: "48.5", 40: "2.25", 46: "-33.5", 47: "151.0"}


def record(**changes):
    fields = ["z"] * 58
    fields[0] = "42"
    for p, v in VALUES.items():
        fields[p] = v
    for k, v in changes.items():
        fields[int(k[1:])] = v
    return "\t".join(fields)


def lines_df(spark, lines):
    return spark.createDataFrame([("f", i + 1, ln) for i, ln in enumerate(lines)], "file_name string, line_no bigint, line string")


def test_classify_lines(spark):
    short = "\t".join(["1"] * 20)
    empty_tail = "\t".join(record().split("\t")[:47] + [""] * 11)
    lines = [record(), record(), record(p26=""), record(p39=""), empty_tail, short, record(p30="abc"), record(p30="NaN"),
             record(p31=" 7 "), record(p31="1.200E+01"), "", " \r", record(p34="1,5"), record(p34="Infinity")]
    got = [r["class"] for r in classify_lines(lines_df(spark, lines)).orderBy("line_no").collect()]
    assert got == ["ok", "ok", "ok", "incomplete", "incomplete", "short", "non_numeric", "non_finite",
                   "ok", "ok", "blank", "blank", "non_numeric", "non_finite"]
    ok = classify_lines(lines_df(spark, [record(p31="1.200E+01")])).first()
    assert ok["x"] == [2015.5, -2.0, 12.0, 2.0, 5.0, 1.25, 48.5, 2.25, -33.5, 151.0] and ok["event_id"] == 42


def test_records_and_features(spark):
    df = lines_df(spark, ["", "a\tb\t\t", record(p30="NaN", p32="x")])
    recs = read_event_records(df).orderBy("line_no").collect()
    assert [r["n_fields"] for r in recs] == [1, 4, 58] and recs[1]["fields"] == ["a", "b", "", ""]
    feat = select_event_features(df).collect()
    assert len(feat) == 1 and math.isnan(feat[0]["goldstein_scale"]) and feat[0]["num_sources"] is None


def test_point_lines(spark):
    lines = ["   10    20", "1\t2\r", "", "1 2 3", "12o 4", " 1e3  -2.5 "]
    rows = parse_point_lines(lines_df(spark, lines)).orderBy("line_no").collect()
    assert [(r["line_no"], r["status"], r["x"]) for r in rows] == [
        (1, "ok", [10.0, 20.0]), (2, "ok", [1.0, 2.0]), (4, "rejected", None), (5, "rejected", None), (6, "ok", [1000.0, -2.5])]


def test_labelled_lines_round_trip(spark):
    lines = ["1.5,2.5,7", "1.5, 2.5 ,0 ", "x,1,2", "1,2", "3.25", ""]
    parsed = parse_labelled_lines(lines_df(spark, lines)).orderBy("line_no").collect()
    assert [(r["status"], r["x"], r["cluster_id"]) for r in parsed] == [
        ("ok", [1.5, 2.5], 7), ("ok", [1.5, 2.5], 0), ("rejected", None, None), ("ok", [1.0], 2), ("rejected", None, None)]
    kept = read_labelled(lines_df(spark, lines))
    again = read_labelled(lines_df(spark, [r["l"] for r in kept.select(labelled_line().alias("l")).collect()]))
    assert sorted((tuple(r["x"]), r["cluster_id"]) for r in again.collect()) == sorted(
        (tuple(r["x"]), r["cluster_id"]) for r in kept.collect())


def test_csv_text_reads_back_exactly(spark):
    vals = [0.1 + 0.2, 1e-4, -0.0, 5e-324, 1.7976931348623157e308, float("nan"), float("inf"), -123456789.125]
    line = spark.createDataFrame([(vals,)], "x array<double>").select(to_csv("x")).first()[0]
    back = [float(v) for v in line.split(",")]
    assert all((math.isnan(a) and math.isnan(b)) or a == b for a, b in zip(vals, back))


def test_truncated_lines(spark):
    df = spark.createDataFrame([([1.9, -2.7, -0.4, 1e6 + 0.5],)], "x array<double>")
    assert df.select(truncated_line("x")).first()[0] == "1\t-2\t0\t1000000"


def test_models_listing_and_loading(spark):
    rows = [("/models/KMeans/1.0/5", 1, [0.0, 0.0]), ("/models/KMeans/1.0/5", 2, [1.0, 1.0]),
            ("/models/KMeans/1.0E-4/6", 1, [0.0]), ("/models/demo/x", 1, [1.0, float("nan")]),
            ("/models/A/0.5/7", 3, [1.0]), ("/models/A/0.5/7", 3, [2.0])]
    df = spark.createDataFrame(rows, "model_path string, cluster_id int, centre array<double>")
    info = {r["model_path"]: r for r in list_models(df).collect()}
    assert info["/models/KMeans/1.0/5"]["usable"] and info["/models/KMeans/1.0/5"]["run_id"] == 5
    assert info["/models/KMeans/1.0E-4/6"]["algorithm"] is None
    assert not info["/models/demo/x"]["usable"] and not info["/models/A/0.5/7"]["usable"]
    assert load_model(df, "/models/KMeans/1.0/5").count() == 2
    for bad in ["/models/none/1.0/1", "/models/A/0.5/7"]:
        with pytest.raises(ValueError):
            load_model(df, bad)


def test_sampling_ignores_partitioning(spark):
    pts = spark.range(0, 3000).select(F.col("id").alias("point_id"), F.array(F.col("id").cast("double")).alias("x"))
    a = {r["point_id"] for r in sample_points(pts, 0.05, 7).collect()}
    b = {r["point_id"] for r in sample_points(pts.repartition(7), 0.05, 7).collect()}
    assert a == b and 80 < len(a) < 220
    reps = replicate_samples(pts, 0.05, 7, 3).groupBy("replicate").count().collect()
    assert sorted(r["replicate"] for r in reps) == [1, 2, 3]
    first = {r["point_id"] for r in replicate_samples(pts, 0.05, 7, 3).where("replicate = 1").collect()}
    assert first == {r["point_id"] for r in sample_points(pts, 0.05, 7, replicate=1).collect()}


def test_point_tables_and_text(spark, tmp_path):
    from centroidal.sources.point_text import write_points_text
    from centroidal.sources.tables import read_point_tables

    pts = spark.createDataFrame([(1, [1.9, -2.7])], "point_id bigint, x array<double>")
    pts.write.parquet(str(tmp_path / "p1"))
    pts.write.parquet(str(tmp_path / "p2" / "nested"))
    assert read_point_tables(spark, str(tmp_path / "p1"), str(tmp_path / "p2")).count() == 2
    write_points_text(pts, str(tmp_path / "tsv"), sep="\t", truncate=True)
    assert [r[0] for r in spark.read.text(str(tmp_path / "tsv")).collect()] == ["1\t-2"]


def test_command_line_resolves_queries():
    from centroidal.__main__ import resolve
    from centroidal.plans import model_queries

    assert resolve("model_queries.kmeans_cost_query") is model_queries.kmeans_cost_query
    with pytest.raises(SystemExit):
        resolve("model_queries.no_such_query")
