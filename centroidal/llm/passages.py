"""Remove passages that repeat across documents or within one.

Two equal runs of 20 words start at different places, so windows hashed at
every 20th word would miss them. A difference cover modulo 13 mends that:
whatever the two places are, some word of the run lies at a covered place in
both documents, and the eight words from there on (an anchor) are equal.
Only anchors at covered places are compared over the whole corpus; matches
are then extended to full windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from centroidal.llm.rows import pack_columns, with_row_key
from centroidal.llm.words import read_words, slices, word_runs
from centroidal.sources.tables import read_table

WINDOW = 20
#: Every difference modulo 13 is one of two of these.
PERIOD, COVER = 13, (0, 1, 3, 9)
PLACES = "key bigint, _row bigint, place int"


def _place_batch(codes: np.ndarray, rows: np.ndarray, places: np.ndarray, known: np.ndarray, spare: np.ndarray) -> pa.RecordBatch:
    """Rows for the shuffle, kept small: places already ``known`` to repeat are stored as -1 - place.

    A ``spare`` place needs no comparison with other tasks, so its key is that
    of its document instead of its hash; hashes are positive.
    """
    keys = np.where(spare, -1 - rows, (codes >> np.uint64(1)).view(np.int64))
    columns = [keys, rows, np.where(known, -1 - places, places).astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "_row", "place"])


def _place_lists(places: DataFrame, name: str) -> DataFrame:
    place = F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place"))
    return places.groupBy("_row").agg(F.collect_list(place).alias(name))


def _runs(piece: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text index and place in the text of every run of ``length`` words within a text; then the first words."""
    words = read_words(piece.column("text"))
    codes = word_runs(words.codes, length)
    text = words.text_of
    inside = np.flatnonzero(text[: len(codes)] == text[length - 1 :][: len(codes)])
    return codes[inside], text[inside], inside - words.first[text[inside]], words.first


def _anchors(window: int):
    length = window - PERIOD + 1
    covered = np.isin(np.arange(PERIOD), COVER)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            codes, text, place, _ = _runs(piece, length)
            at = covered[place % PERIOD]
            codes, rows, place = codes[at], piece.column("_row").to_numpy()[text[at]], place[at]
            _, first, group, count = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
            # An anchor repeated within the piece is known to repeat: one of its places speaks for it to other tasks.
            spare = np.ones(len(codes), bool)
            spare[first] = False
            # A few equal hashes only cost a closer look, so the lower bits needn't travel.
            yield _place_batch(codes >> np.uint64(15), rows, place, count[group] > 1, spare)

    return anchors


def _windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            codes, text, place, starts = _runs(piece, window)
            marks = np.zeros(starts[-1] + 1, np.int32)
            anchors = piece.column("anchors")
            owner = np.repeat(np.arange(len(anchors)), np.diff(anchors.offsets.to_numpy()))
            at = starts[owner] + anchors.flatten().to_numpy()
            # A window can only repeat if one of the anchors within it does.
            np.add.at(marks, np.maximum(at - PERIOD + 1, starts[owner]), 1)
            np.add.at(marks, at + 1, -1)
            may = np.cumsum(marks)[starts[text] + place] > 0
            codes, rows, place = codes[may], piece.column("_row").to_numpy()[text[may]], place[may]
            order = np.lexsort((place, rows, codes))
            codes, rows, place = codes[order], rows[order], place[order]
            later = np.zeros(len(codes), bool)
            later[1:] = codes[1:] == codes[:-1]
            yield _place_batch(codes, rows, place, later, later)

    return windows


def _kept(window: int, columns: list[str]):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            texts, total, removed = [], [], []
            for text, starts in zip(piece.column("text"), piece.column("starts"), strict=True):
                words = (text.as_py() or "").encode().split()  # bytes split at exactly the six separators
                gone = np.zeros(len(words) + 1, np.int32)
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + window, -1)
                gone = np.cumsum(gone)[:-1] > 0
                total.append(len(words))
                removed.append(int(gone.sum()))
                if removed[-1]:
                    words = [words[i] for i in np.flatnonzero(~gone)]
                texts.append(b" ".join(words))
            own = [piece.column(c) for c in columns]
            more = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([*own, *more], [*columns, "kept", "n_words", "n_removed"])

    return kept


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller doc_id or, in the same
    document, further to the front; so the first copy of a passage stays.
    Runs are judged on the input, not on what is left. ``docs`` has ``doc_id``
    and ``text``; the result adds ``kept`` (the remaining words joined by one
    space), ``n_words`` and ``n_removed``. A null text has no words. Rows with
    a null or repeated doc_id are ordered by :func:`with_row_key`.

    The texts are shuffled once, by document; all three readings use that
    shuffle. A passage that many documents share is sent to other tasks once
    for each two megabytes of text, not once for each document.
    """
    if window <= PERIOD:
        raise ValueError(f"a window needs more than {PERIOD} words")
    packed, others = pack_columns(docs, "doc_id", "text", results=("kept", "n_words", "n_removed"))
    # The filter drops nothing. Joins add it to their side; with it everywhere, Spark sees that the shuffles are the same.
    texts = with_row_key(packed, "doc_id").where("_row is not null").repartition("_row")
    same = Window.partitionBy("key")
    anchors = (
        texts.mapInArrow(_anchors(window), PLACES)
        .withColumn("n", F.count(F.lit(1)).over(same))
        .withColumn("least", F.min("place").over(same))
        .where("n > 1 or least < 0")
    )
    windows = texts.join(_place_lists(anchors, "anchors"), "_row").mapInArrow(_windows(window), PLACES)
    repeats = windows.withColumn("turn", F.row_number().over(same.orderBy("_row", "place"))).where("turn > 1 or place < 0")
    schema = StructType(list(packed.schema)).add("kept", StringType()).add("n_words", LongType()).add("n_removed", LongType())
    cut = texts.join(_place_lists(repeats, "starts"), "_row", "left").mapInArrow(_kept(window, packed.columns), schema)
    return cut.select("doc_id", "text", *others, "kept", "n_words", "n_removed")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated passages cut out and the columns of ``docs``.

    Documents without a repeat keep their text as it is; documents of which
    nothing is left go.
    """
    cut = remove_repeats(docs, window)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    left = cut.where("n_removed = 0 or n_removed < n_words").withColumn("text", text)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def deduplicate_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once passages of 20 words and more that also stand earlier are gone."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
