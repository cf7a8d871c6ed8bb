"""Columns named like internal ones, and the headers that archives must have; rows made up for the tests."""

import gzip
from datetime import UTC, datetime

from centroidal.llm import mixing, near_copies, sharding, warc
from centroidal.session import fresh_dir


def test_columns_named_like_internal_ones_stay(spark):
    rows = [(i, f"text number {i} of some", "ab"[i % 2], 1000 + i, f"s{i}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row long, shard string")
    assert sorted(map(tuple, near_copies.one_of_each(docs).collect())) == rows
    mixed = mixing.training_order(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows)
    path = fresh_dir(spark, "test-shards")
    sharding.write_shards(docs, path, limit=100)
    stored = spark.read.parquet(path)
    assert sorted(map(tuple, stored.select("doc_id", "text", "source", "_row", "shard_before").collect())) == rows


def test_every_archive_record_is_dated(spark):
    path = fresh_dir(spark, "test-dates")
    pages = spark.createDataFrame([(1, "http://a/", "x" * 5000), (2, "http://b/", "x" * 5000)], "page_id long, url string, html string")
    warc.write_archive(pages, path, segment_bytes=2000, written=datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC))
    files = spark.read.format("binaryFile").load(path).select("content").collect()
    heads = [fields for f in files for fields, _ in warc.parse_records(bytes(f.content))]
    assert len(heads) == 4 and {h["WARC-Date"] for h in heads} == {"2024-05-06T07:08:09Z"}
    assert all({"WARC-Record-ID", "WARC-Type", "Content-Length", "WARC-Target-URI"} <= set(h) for h in heads)
    assert b"WARC-Date: 2024" in gzip.decompress(bytes(files[0].content))
