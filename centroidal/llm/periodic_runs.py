"""Find passages in which the same words come round again and again.

A run is a stretch of words in which words a period apart are equal, at
least four periods long. Long periods are found by minimizers at several
scales: each window of words is represented by the word group with the least
hash in it. Within a run, the representatives of two windows that lie one
period apart are equal and lie one period apart themselves, so each next
pair of equal representatives is a seed; the stretch around it is then
compared word by word. Periods too short for windows are found by comparing
all words with those a fixed distance further on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from centroidal.llm.rows import pack_columns
from centroidal.llm.words import read_words, slices, word_runs

#: A run has at least this many periods and this many words.
REPEATS, LEAST_WORDS = 4, 6
#: Periods up to this one are found by direct comparison.
SHORT = 8

RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
RESULTS = ("n_words", "runs", "collapsed")


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the first least hash of every ``window`` consecutive ones, without repeats."""
    n = len(hashes)
    place_bits = np.uint64(n.bit_length())
    # Upper bits of the hash, then the place: the least key is the first least hash.
    keys = (hashes >> place_bits << place_bits) | np.arange(n, dtype=np.uint64)
    full = np.concatenate([keys, np.full(-n % window, np.iinfo(np.uint64).max)]).reshape(-1, window)
    before = np.minimum.accumulate(full, axis=1).ravel()
    after = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(after[: n - window + 1], before[window - 1 : n])
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    return (least[new] & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)


def _seeds(codes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of next equal minimizers, for periods over ``scale / 2`` and up to ``scale``.

    Groups of ``scale`` words are no shorter than the period, so two of them
    less than a period apart always differ.
    """
    hashes = word_runs(codes, scale)
    if len(hashes) <= scale // 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places = _minimizers(hashes, scale // 2)
    places = places[np.argsort(hashes[places], kind="stable")]
    gaps = np.diff(places)
    seed = (hashes[places[1:]] == hashes[places[:-1]]) & (gaps > scale // 2) & (gaps <= scale)
    return places[:-1][seed], gaps[seed]


def _reach(codes: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on (``step`` 1) or before it (-1) equal those ``lag`` further on."""
    room = len(codes) - lag - at if step > 0 else at
    done, width = 0, 64
    while done < room:
        width = min(width, room - done)
        low = at + done if step > 0 else at - done - width
        differ = codes[low : low + width] != codes[low + lag : low + lag + width]
        if differ.any():
            return done + int(np.argmax(differ if step > 0 else differ[::-1]))
        done, width = done + width, width * 2
    return done


def _stretches(codes: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of all runs in which words ``lag`` apart are equal."""
    least = max(LEAST_WORDS, REPEATS * lag) - lag
    same = np.concatenate([[False], codes[lag:] == codes[:-lag], [False]])
    if len(same) - 2 < least:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    long = lengths >= least
    return starts[long], lengths[long] + lag


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of every run in a row of word hashes, by start, then period.

    ``longest`` bounds the length of a run; words that end a text must differ
    from all others.
    """
    found = [np.empty((0, 3), np.int64)]
    for lag in range(1, min(SHORT, longest // REPEATS) + 1):
        starts, lengths = _stretches(codes, lag)
        found.append(np.column_stack([starts, lengths, np.full(len(starts), lag)]))
    scale = 2 * SHORT
    while scale // 2 < longest // REPEATS:
        places, lags = _seeds(codes, scale)
        order = np.lexsort((places, lags))
        seen_lag, seen_end = 0, 0
        for at, lag in zip(places[order].tolist(), lags[order].tolist(), strict=True):
            if lag == seen_lag and at < seen_end:
                continue
            start = at - _reach(codes, at, lag, -1)
            seen_lag, seen_end = lag, at + _reach(codes, at, lag, 1)
            if seen_end - start >= (REPEATS - 1) * lag:
                found.append(np.array([[start, seen_end - start + lag, lag]]))
        scale *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch is also found at multiples of its smallest period, which comes first.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words of a text joined by one space, without those after the first period of a run."""
    words = text.split()  # bytes split at exactly the six separators
    if len(runs):
        gone = np.zeros(len(words) + 1, np.int32)
        np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
        np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0)]
    return b" ".join(words)


def _read_runs(columns: list[str]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            words = read_words(piece.column("text"))
            n_words = np.diff(words.first)
            # A word of its own after each text keeps runs within it.
            ends = np.arange(1, piece.num_rows + 1, dtype=np.uint64)
            runs = find_runs(np.insert(words.codes, words.first[1:], ends), int(n_words.max()))
            starts = words.first[:-1] + np.arange(piece.num_rows)
            text = np.searchsorted(starts, runs[:, 0], "right") - 1
            runs[:, 0] -= starts[text]
            bounds = np.searchsorted(text, np.arange(piece.num_rows + 1))
            kept = [_collapsed((t.as_py() or "").encode(), runs[a:b]) for t, a, b in zip(piece.column("text"), bounds, bounds[1:])]
            parts = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T], [f.name for f in RUN])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts)
            own = [piece.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*own, pa.array(n_words), lists, pa.array(kept, pa.binary()).cast(pa.string())], [*columns, *RESULTS])

    return read


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text and cut each down to its first period.

    ``docs`` has ``doc_id``, ``text`` and any other columns. The result adds ``n_words``,
    ``runs`` (an array of start, length and period, in words, by start, then
    period) and ``collapsed``: the words left, joined by one space. A run has
    at least 4 periods and 6 words, its period is the smallest one, and no
    neighbouring word continues it. Null and empty texts have no words and no
    runs; columns named like the results are replaced. Rows keep their place,
    so nothing is shuffled, and repeated rows give equal results.
    """
    packed, others = pack_columns(docs, "doc_id", "text", results=RESULTS)
    schema = StructType(list(packed.schema)).add("n_words", LongType()).add("runs", ArrayType(RUN)).add("collapsed", StringType())
    return packed.mapInArrow(_read_runs(packed.columns), schema).select("doc_id", "text", *others, *RESULTS)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """One row per document of :func:`collapse_runs`: how many runs it has and which repeats most.

    That is the run with the greatest length / period, compared exactly; of
    equal ones the first, then that of the smallest period. Documents without
    runs have nulls there. ``runs_sha256`` is the digest of a line
    ``start,length,period`` for each run, ``collapsed_sha256`` that of the
    text left.
    """
    longer = lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best)
    line = lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))
    return docs.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.reduce("runs", F.get("runs", F.lit(0)), longer).alias("best"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
