"""What jobs leave behind: resumed scores, stored counts, rejected and quarantined lines."""
from centroidal.plans.prepare import export_lines, prepare_events, read_prepared_points
from centroidal.plans.training import train
from centroidal.sources.labelled import read_labelled, rejected_labelled
from centroidal.sources.point_text import read_points, rejected_lines
from centroidal.sources.tables import read_point_tables


def _rows(scores):
    return sorted((r.model_path, r.measure, r.replicate, f"{r.value:.6f}" if r.value is not None else "none") for r in scores.collect())


def test_numbers_beyond_the_range_of_doubles_are_rejected(spark):
    lines = spark.createDataFrame([("f", 1, "1e999 5"), ("f", 2, "1e3 5")], "file_name string, line_no bigint, line string")
    assert [r.line_no for r in read_points(lines).collect()] == [2]
    assert [(r.file_name, r.line_no) for r in rejected_lines(lines).collect()] == [("f", 1)]
    lines = spark.createDataFrame([("f", 1, "-1e999,5,1"), ("f", 2, "1e3,5,1")], "file_name string, line_no bigint, line string")
    assert [r.line_no for r in read_labelled(lines).collect()] == [2]
    assert [(r.file_name, r.line_no) for r in rejected_labelled(lines).collect()] == [("f", 1)]


def test_quarantined_lines_are_no_points(spark, tmp_path):
    rows = [([1.0], None, "ok"), (None, "not a number", "non_numeric")]
    spark.createDataFrame(rows, "x array<double>, line string, class string").write.partitionBy("class").parquet(str(tmp_path / "p"))
    assert [r.x for r in read_point_tables(spark, str(tmp_path / "p")).collect()] == [[1.0]]


def test_counts_are_stored_with_lines_and_models(spark, data_dir, tmp_path):
    lines = export_lines(spark, f"{data_dir}/sf0.001")
    counts = prepare_events(lines, str(tmp_path / "p"))
    assert {r["class"]: r.lines for r in spark.read.json(str(tmp_path / "p" / "_line_counts")).collect()} == counts
    assert read_prepared_points(spark, str(tmp_path / "p")).count() == counts["ok"]
    assert sum(counts.values()) == lines.count()

    points = spark.createDataFrame([(i, [float(i % 7), float(i)]) for i in range(200)], "point_id bigint, x array<double>")
    _, counts = train(points, "KMeans", str(tmp_path / "m"), fraction=0.5)
    stored = spark.read.parquet(str(tmp_path / "m")).select("rows_total", "rows_sampled").distinct().collect()
    assert [r.asDict() for r in stored] == [counts]
    assert counts["rows_total"] == 200 > counts["rows_sampled"] > 0
