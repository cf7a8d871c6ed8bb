"""Raw export files, latest reports and batches of points, on small records made up for the tests."""

import pytest
from pyspark.sql import functions as F

from centroidal.plans import prepare
from centroidal.sources.event_lines import FEATURE_POSITIONS, classify_lines, select_event_features


def record(event_id, added="20150101", **fields):
    """A complete record; ``f30="x"`` sets field 30."""
    values = [""] * 58
    values[0], values[56] = str(event_id), added
    for position in FEATURE_POSITIONS:
        values[position] = str(position)
    for name, value in fields.items():
        values[int(name[1:])] = value
    return "\t".join(values)


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


@pytest.mark.parametrize("split", ["100b", "1000b", "3001b", "128m"])
def test_line_numbers_hold_for_any_split(spark, tmp_path, split):
    kinds = [record(1), record(2) + "\r", "", "\r", "short\tline", record(3, f30="abc"), record(4, f31="NaN"), record(5, f4=""), record(6, f57="é" * 300)]
    files = {
        "exports/20150101/events-000.tsv": [kinds[i % len(kinds)] for i in range(60)],
        "exports/20150102/a+b c%20.tsv": [kinds[-1], "", "", record(7)],
        "exports/20150102/empty.tsv": [],
    }
    for name, lines in files.items():
        path = tmp_path / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(x + "\n" for x in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        counts = prepare.prepare_files(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    expected = classify_lines(lines_frame(spark, rows)).collect()
    key = lambda r: (r.file_name, r.line_no)
    points = sorted(prepare.read_prepared_points(spark, str(tmp_path / "out")).collect(), key=key)
    assert [(*key(r), r.event_id, r.x) for r in points] == sorted((*key(r), r.event_id, r.x) for r in expected if r["class"] == "ok")
    bad = prepare.read_quarantine(spark, str(tmp_path / "out")).collect()
    assert sorted(map(tuple, bad)) == sorted((*key(r), r["class"], r.line) for r in expected if r["class"] in ("short", "non_numeric", "non_finite"))
    assert sum(counts.values()) == len(rows)


def test_the_latest_report_of_an_event_stays(spark):
    rows = [
        ("b", 1, record(1, "20150103", f31="1")),
        ("a", 9, record(1, " 20150104 ", f31="2")),
        ("c", 1, record(1, "20150105", f31="bad")),  # later, but no point
        ("a", 2, record(2, "", f31="3")),
        ("a", 10, record(2, "n/a", f31="4")),
        ("B", 11, record(2, "", f31="5")),
        ("a", 1, record("none")),
    ]
    latest = prepare.latest_points(classify_lines(lines_frame(spark, rows), keep=[56])).collect()
    assert sorted((r.event_id, r.file_name, r.line_no, r.x[2], r.reports) for r in latest) == [(1, "a", 9, 2.0, 2), (2, "a", 10, 4.0, 3)]


def test_batches_are_loaded_together(spark, data_dir):
    base = f"{data_dir}/odd"
    loaded = prepare.load_point_folders(spark, base)
    stored = spark.read.parquet(f"{base}/event_points.parquet").count()
    ok = classify_lines(spark.read.parquet(f"{base}/event_lines.parquet")).where("class = 'ok'").count()
    assert {r.batch: r["count"] for r in loaded.groupBy("batch").count().collect()} == {"earlier": stored, "exports": ok}
    assert loaded.where(F.col("x").isNull() | (F.size("x") != 10)).isEmpty()


def test_infinity_has_no_plus_sign(spark):
    rows = [("f", n, record(n, f30=text)) for n, text in enumerate(["Infinity", "-Infinity", "+Infinity", "+1.5"])]
    found = {r.line_no: (r["class"]) for r in classify_lines(lines_frame(spark, rows)).collect()}
    assert found == {0: "non_finite", 1: "non_finite", 2: "non_numeric", 3: "ok"}
    values = {r.line_no: r.goldstein_scale for r in select_event_features(lines_frame(spark, rows)).collect()}
    assert values == {0: float("inf"), 1: float("-inf"), 2: None, 3: 1.5}
