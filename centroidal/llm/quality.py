"""Score the quality of texts with random-indexing word vectors and a small neural network.

Random indexing gives each token a fixed sparse random vector; the vector of
a token is the sum of those of its neighbours in the whole corpus. A
document is the mean of its tokens' vectors, which a network of two layers
turns into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from centroidal.llm.rows import pack_columns
from centroidal.llm.words import Words, read_tokens, slices
from centroidal.sources.tables import read_table

#: Tokens share this many vectors of this many numbers; together they bound the size of a model.
SLOTS, DIMS = 1 << 14, 32
PARTS = 16
NEIGHBOURS = (1, 2)
HIDDEN = 32
THRESHOLD = 0.3
MAX_LABELLED = 20_000


class Network(NamedTuple):
    """Word vectors, the scaling of document vectors, two layers and the temperature of the result."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float


def _slots(tokens: Words) -> np.ndarray:
    return (tokens.codes % np.uint64(SLOTS)).astype(np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The random vector of each slot: two places and their signs."""
    rng = np.random.default_rng(6)
    return rng.integers(0, DIMS, (2, SLOTS)), rng.choice([-1.0, 1.0], (2, SLOTS))


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _index_vectors()
    total = np.zeros(SLOTS * DIMS)
    for piece in slices(batches, "text"):
        tokens = read_tokens(piece.column("text"))
        slot, text = _slots(tokens), tokens.text_of
        for step in NEIGHBOURS:
            near = text[step:] == text[:-step]
            left, right = slot[:-step][near], slot[step:][near]
            for a, b in ((left, right), (right, left)):
                for k in range(2):
                    total += np.bincount(a * DIMS + places[k, b], signs[k, b], SLOTS * DIMS)
    yield _part_batch(dict(enumerate(total.reshape(PARTS, -1))))


def _part_batch(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    sums = pa.array([p.tobytes() for p in parts.values()], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), sums], ["part", "sums"])


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums"), strict=True):
            parts[part] = parts.get(part, 0) + np.frombuffer(sums.as_buffer(), np.float64)
    yield _part_batch(parts)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of unit length for all token slots, learned from every text of ``docs``.

    A task adds up its own texts; the sums, of a fixed size, are added up
    part by part, so the Spark driver receives one table of vectors.
    """
    sums = docs.select("text").mapInArrow(_context_sums, "part int, sums binary")
    parts = sums.repartition(PARTS, "part").mapInArrow(_add_parts, "part int, sums binary").collect()
    total = np.zeros((PARTS, SLOTS * DIMS // PARTS))
    for row in parts:
        total[row["part"]] = np.frombuffer(row["sums"], np.float64)
    vectors = total.reshape(SLOTS, DIMS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean token vector of each text; zeros for a text without tokens."""
    tokens = read_tokens(texts)
    counts = np.diff(tokens.first)
    out = np.zeros((len(counts), DIMS))
    full = np.flatnonzero(counts)
    if len(full):
        out[full] = np.add.reduceat(vectors[_slots(tokens)], tokens.first[full], axis=0, dtype=np.float64) / counts[full, None]
    return out


def _hidden(x: np.ndarray, net: Network) -> np.ndarray:
    return np.maximum((x - net.mean) / net.spread @ net.w1 + net.b1, 0)


def _logits(x: np.ndarray, net: Network) -> np.ndarray:
    return _hidden(x, net) @ net.w2 + net.b2


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def probability(x: np.ndarray, net: Network) -> np.ndarray:
    """Calibrated probability of label 1 for document vectors."""
    return _sigmoid(_logits(x, net) / net.temperature)


def train_network(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, epochs: int = 60, batch: int = 64) -> Network:
    """Fit the two layers by Adam, then the temperature on a fifth of the rows that the fit did not see.

    Without rows every score is one half; with a single label the scores lean
    to it.
    """
    rng = np.random.default_rng(8)
    params = [rng.normal(0, (2 / DIMS) ** 0.5, (DIMS, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    if not len(y):
        return Network(vectors, np.zeros(DIMS), np.ones(DIMS), params[0], params[1], np.zeros(HIDDEN), 0.0, 1.0)
    order = rng.permutation(len(y))
    held, used = order[: len(y) // 5], order[len(y) // 5 :]
    mean, spread = x[used].mean(axis=0), x[used].std(axis=0) + 1e-6

    def network(temperature: float = 1.0) -> Network:
        return Network(vectors, mean, spread, *params[:3], float(params[3][0]), temperature)

    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // batch)):
            hidden = _hidden(x[rows], network())
            error = (_sigmoid(_logits(x[rows], network())) - y[rows]) / len(rows)
            back = np.outer(error, params[2]) * (hidden > 0)
            slopes = [((x[rows] - mean) / spread).T @ back + 1e-4 * params[0], back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
            step += 1
            for p, g, m, v in zip(params, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if not len(held):
        return network()

    def loss(temperature: float) -> float:
        p = np.clip(probability(x[held], network(temperature)), 1e-6, 1 - 1e-6)
        return -float(np.mean(y[held] * np.log(p) + (1 - y[held]) * np.log(1 - p)))

    return network(min(np.geomspace(0.25, 8, 41), key=loss))


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Network:
    """Learn word vectors from all of ``docs`` (``doc_id, text``) and the network from ``labels`` (``doc_id, label``).

    Labels other than 0 and 1 are passed over. At most ``max_labelled``
    labelled documents, chosen by a hash of their id, are used for the fit.
    """
    vectors = word_vectors(docs)
    chosen = (
        labels.where("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            rows = pa.array([v.tobytes() for v in document_vectors(piece.column("text"), vectors)], pa.binary())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("label"), rows], ["doc_id", "label", "vector"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # The chosen labels are few by their limit, so the texts need no shuffle.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "label", "text")
        .mapInArrow(pooled, f"doc_id {id_type}, label double, vector binary")
        .limit(2 * max_labelled)
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], bytes(r["vector"])))
    x = np.array([np.frombuffer(r["vector"], np.float64) for r in rows]).reshape(-1, DIMS)
    return train_network(x, np.array([r["label"] for r in rows]), vectors)


def score_quality(docs: DataFrame, net: Network) -> DataFrame:
    """``docs`` with ``score``: the probability, 0 to 1, that a text has label 1. Null and empty texts get a score too."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            score = pa.array(probability(document_vectors(piece.column("text"), net.vectors), net))
            yield pa.RecordBatch.from_arrays([*piece.columns, score], [*piece.schema.names, "score"])

    packed, others = pack_columns(docs, "doc_id", "text", results=("score",))
    schema = StructType(list(packed.schema)).add("score", DoubleType())
    return packed.mapInArrow(scored, schema).select("doc_id", "text", *others, "score")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, base: str) -> DataFrame:
    """The quality labels that may be learned from."""
    return read_table(spark, base, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))


def classify_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality score and decision for every row of the ``documents`` table."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, base)))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
