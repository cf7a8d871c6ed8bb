"""Find near copies: documents whose sets of five-word runs are alike.

Candidates come from a MinHash LSH forest. Each tree orders the documents by
a sequence of min-hashes, so documents with a common prefix stand together.
The prefix that two documents must share is shortened until documents at the
threshold meet in some tree with the wanted recall. Every candidate pair is
then checked on the exact sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.rows import keyed_rows, with_row_key
from centroidal.llm.words import mix, powers, read_shingles, slices
from centroidal.operators.components import connected_components
from centroidal.session import fresh_dir
from centroidal.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 24
DEPTH = 7
LEVEL_BITS = 9
RECALL = 0.9999
#: Size of the blocks in which candidates are compared: two blocks meet in one task.
BLOCK_TEXTS, BLOCK_WORDS = 256, 500_000


def prefix_levels(threshold: float, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix, up to the depth of a tree, at which pairs of this similarity are found with this recall."""
    levels = DEPTH
    while levels > 1 and 1 - (1 - threshold**levels) ** trees < recall:
        levels -= 1
    return levels


def forest_keys(shingles: np.ndarray, first: np.ndarray, trees: int, levels: int) -> np.ndarray:
    """For each text and tree, the prefix of its signature as one number; texts without shingles get zeros."""
    full = np.flatnonzero(np.diff(first))
    keys = np.zeros((len(first) - 1, trees), np.int64)
    if not len(full):
        return keys
    rng = np.random.default_rng(4)
    codes = (shingles >> np.uint64(32)).astype(np.uint32)
    for tree in range(trees):
        for _ in range(levels):
            flip, factor = rng.integers(0, 2**32, 2, dtype=np.uint32)
            least = np.minimum.reduceat((codes ^ flip) * (factor | np.uint32(1)), first[full])
            part = mix(least.astype(np.uint64)) >> np.uint64(64 - LEVEL_BITS)
            keys[full, tree] = keys[full, tree] << LEVEL_BITS | part.astype(np.int64)
    return keys


def _signatures(trees: int, levels: int):
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            codes, first = read_shingles(piece.column("text"), SHINGLE_WORDS)
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            place = np.arange(len(codes)) - np.repeat(first[:-1], counts)
            rows = piece.column("_row").to_numpy()
            # Equal texts have equal runs in equal order; a text without words is only equal to itself.
            same = np.stack([mix(rows.astype(np.uint64)), np.zeros(len(rows), np.uint64)])
            if len(full):
                for k, base in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)):
                    same[k, full] = np.add.reduceat(codes * powers(base, int(counts.max()))[place], first[full])
            keys = forest_keys(codes, first, trees, levels)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), trees).cast(pa.list_(pa.int64()))
            columns = [pa.array(rows), pa.array(same[0].view(np.int64)), pa.array(same[1].view(np.int64)), pa.array(counts), lists]
            yield pa.RecordBatch.from_arrays(columns, ["_row", "same_a", "same_b", "runs", "keys"])

    return signatures


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Cut batches sorted by ``keys`` into one batch per key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            if held and last != tuple(values[:, start]):
                yield pa.concat_batches(held)
                held = []
            last = tuple(values[:, start])
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.concat_batches(held)


def similar(shingles: np.ndarray, first: np.ndarray, threshold: float) -> np.ndarray:
    """A square table of which texts have a Jaccard similarity of at least ``threshold``, from exact sets."""
    n = len(first) - 1
    codes, code = np.unique(shingles, return_inverse=True)
    pairs = np.unique(code * n + np.repeat(np.arange(n), np.diff(first)))
    code, text = pairs // n, pairs % n
    sizes = np.bincount(text, minlength=n)
    # Runs that stand in the same texts count together: one row for each such set of texts, with a weight.
    mark = np.random.default_rng(5).integers(1, 2**63, n, dtype=np.uint64)
    sets = np.add.reduceat(mark[text], np.flatnonzero(np.diff(code, prepend=-1))) if len(code) else np.empty(0, np.uint64)
    _, chosen, weight = np.unique(sets, return_index=True, return_counts=True)
    row_of = np.full(len(codes), -1)
    row_of[chosen] = np.arange(len(chosen))
    row, text = row_of[code], text[row_of[code] >= 0]
    row = row[row >= 0]
    order = np.argsort(row, kind="stable")
    row, text = row[order], text[order]
    shared = np.zeros((n, n))
    for start in range(0, len(chosen), 4096):
        low, high = np.searchsorted(row, [start, start + 4096])
        table = np.zeros((min(4096, len(chosen) - start), n), np.float32)
        table[row[low:high] - start, text[low:high]] = 1
        shared += (table * weight[start : start + 4096, None].astype(np.float32)).T @ table
    union = sizes[:, None] + sizes[None, :] - shared
    return shared / np.maximum(union, 1) >= threshold


def _verified(threshold: float):
    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["candidates", "low", "high"]):
            shingles, first = read_shingles(group.column("text"), SHINGLE_WORDS)
            link = similar(shingles, first, threshold)
            np.fill_diagonal(link, False)
            if group.column("low")[0] != group.column("high")[0]:
                block = group.column("block").to_numpy()
                link &= block[:, None] != block[None, :]
            rows = group.column("_row").to_numpy()
            root, last = rows.copy(), None
            while last is None or (root != last).any():
                last = root
                root = np.minimum(last, np.where(link, last[None, :], np.iinfo(np.int64).max).min(axis=1))
            linked = link.any(axis=1)
            links = link @ group.column("copies").to_numpy()
            columns = [pa.array(rows[linked]), pa.array(links[linked].astype(np.int64)), pa.array(root[linked])]
            yield pa.RecordBatch.from_arrays(columns, ["_row", "links", "root"])

    return verified


def near_copies(
    docs: DataFrame, threshold: float = THRESHOLD, trees: int = TREES, recall: float = RECALL, keyed: bool = False
) -> DataFrame:
    """One row per document: ``_row, doc_id, class_row, class_id, n_links``.

    ``n_links`` is the number of other documents whose set of five-word runs
    has a Jaccard similarity of at least ``threshold`` with this one's.
    Documents joined by such links, directly or through others, form a class,
    named by its first document in the order of doc_id. A text of one to four
    words is one run; null texts and texts without words have no links. With
    ``keyed``, ``docs`` comes from :func:`with_row_key` and keeps its ``_row``.

    Equal texts are merged first and count with their number. Candidates that
    the forest joins are compared in blocks of at most a few hundred texts, so
    a group of any size is spread over tasks; a task counts links and sends
    one row per document, never one per pair.
    """
    spark = docs.sparkSession
    levels = prefix_levels(threshold, trees, recall)
    texts = docs.select("_row", "doc_id", "text") if keyed else with_row_key(docs.select("doc_id", "text"), "doc_id")
    path = fresh_dir(spark, "forest-keys")
    schema = "_row bigint, same_a bigint, same_b bigint, runs bigint, keys array<bigint>"
    texts.select("_row", "text").mapInArrow(_signatures(trees, levels), schema).write.parquet(path)
    signed = spark.read.parquet(path)

    same = ["same_a", "same_b"]
    distinct = signed.groupBy(same).agg(F.min("_row").alias("text_row"), F.count(F.lit(1)).alias("copies"), F.first("runs").alias("runs"))
    firsts = signed.join(distinct.select("text_row"), F.col("_row") == F.col("text_row"), "left_semi").where("runs > 0")
    leaves = firsts.select("_row", F.posexplode("keys").alias("tree", "prefix"))
    shared = leaves.groupBy("tree", "prefix").agg(F.min("_row").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = leaves.join(shared, ["tree", "prefix"]).where("_row != hub").select(F.col("_row").alias("src"), F.col("hub").alias("dst"))
    candidates = connected_components(met).select(F.col("node").alias("_row"), F.col("component").alias("candidates"))

    weighed = candidates.join(distinct.withColumnRenamed("text_row", "_row"), "_row").select("_row", "candidates", "copies", "runs")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("runs") / BLOCK_WORDS))
    sized = weighed.groupBy("candidates").agg(blocks.alias("blocks"))
    dealt = (
        weighed.join(sized, "candidates")
        .withColumn("block", F.pmod(F.xxhash64("_row"), "blocks"))
        .select("_row", "candidates", "copies", "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
        .select("_row", "candidates", "copies", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    meeting = ["candidates", "low", "high"]
    verified = fresh_dir(spark, "verified-links")
    (
        texts.select("_row", "text")
        .join(dealt, "_row")
        .repartition(*meeting)
        .sortWithinPartitions(*meeting)
        .mapInArrow(_verified(threshold), "_row bigint, links bigint, root bigint")
        .write.parquet(verified)
    )
    links = spark.read.parquet(verified)
    classes = connected_components(links.select(F.col("_row").alias("src"), F.col("root").alias("dst")))
    counted = links.groupBy("_row").agg(F.sum("links").alias("links"))
    classed = (
        distinct.join(counted, F.col("text_row") == F.col("_row"), "left")
        .drop("_row")
        .join(classes, F.col("text_row") == F.col("node"), "left")
        .select(
            *same,
            F.coalesce("component", "text_row").alias("class_row"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    ids = texts.select("_row", "doc_id")
    return (
        signed.join(classed, same)
        .select("_row", "class_row", "n_links")
        .join(ids, "_row")
        .join(ids.select(F.col("_row").alias("class_row"), F.col("doc_id").alias("class_id")), "class_row")
        .select("_row", "doc_id", "class_row", "class_id", "n_links")
    )


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """The first document of every class of near copies, with the columns of ``docs``."""
    rows, columns = keyed_rows(docs, "doc_id", "text")
    kept = near_copies(rows, keyed=True, **options).where("_row = class_row").select("_row")
    return rows.join(kept, "_row", "left_semi").select(*columns)


def link_documents(spark: SparkSession, base: str) -> DataFrame:
    """Class and number of near copies of every row of the ``documents`` table."""
    return near_copies(read_table(spark, base, "documents")).select("doc_id", "class_id", "n_links")
