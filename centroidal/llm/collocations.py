"""Find phrases whose words keep together more than their parts' frequencies suggest.

Texts are cut into pieces at punctuation. Each word leads a window of four
words, padded at the end of its piece; only these windows are counted. The
count of a shorter phrase is the sum over the windows that start with it, so
one ROLLUP over the window's columns gives the counts of all phrases of one
to four words.

Most windows hold words that stand together too rarely for any phrase. Two
passes before count pairs, then triples of frequent pairs, by a hash; windows
are padded from the first rare pair or triple on. That leaves out no phrase,
since none is more frequent than a part of it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.words import caseless_words, mix, read_runs, slices
from centroidal.session import fresh_dir
from centroidal.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes if a longer one around it has this share of its count, in percent.
COVERED = 80
TOP = 2000
#: Frequent pairs and triples are known to all tasks by tables of so many bits (16 MB each), whatever the size of the
#: corpus. When more of them fall on the same bits, fewer windows are shortened; the counts stay exact.
TABLE_BITS = 27
#: Groups of words are counted by so many bits of their hash. Equal ones can only make a rare group seem frequent.
GROUP_BITS = 40
SLICE_BYTES = 8 << 20

ENDS = ".,;:!?\n\v\f\r"
KINDS, CODES = caseless_words(" \t" + ENDS)
_IS_END = np.zeros(256, bool)
_IS_END[list(ENDS.encode())] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """Texts of one language at a time, about ``SLICE_BYTES`` of them."""
    for piece in slices(batches, "text", SLICE_BYTES):
        langs = piece.column("lang").dictionary_encode()
        codes = langs.indices.to_numpy()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            yield lang, piece.column("text").take(pa.array(np.flatnonzero(codes == k)))


class _Groups:
    """Words of some texts of one language, and which of their groups may belong to a phrase.

    ``may[m]`` tells for each word whether the ``m`` words from it on lie in
    one piece and hold no group that ``tables`` (by size, from 2 on) lack.
    """

    def __init__(self, lang: str, texts: pa.Array, tables: list[np.ndarray]):
        words, self.data, self.starts = read_runs(texts, KINDS, CODES)
        n = len(self.starts)
        piece = np.cumsum(_IS_END[self.data])[self.starts] + words.text_of if n else self.starts
        joined = np.append(piece[1:] == piece[:-1], False)[:n]
        hashes = words.codes + np.uint64(zlib.crc32(lang.encode()))
        self.may, self.hashes = {1: np.ones(n, bool)}, {1: hashes}
        for m in range(2, len(tables) + 3):
            may = joined & self.may[m - 1]
            may[:-1] &= self.may[m - 1][1:]
            # The group less its last word, then that word.
            follows = np.append(words.codes[m - 1 :], np.zeros(m - 1, np.uint64))[:n]
            hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + follows)
            self.hashes[m] = hashes >> np.uint64(64 - GROUP_BITS)
            if m < len(tables) + 2:
                table, bit = tables[m - 2], self.hashes[m][may] >> np.uint64(GROUP_BITS - _bits(tables[m - 2]))
                may[may] = (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
            self.may[m] = may


def _bits(table: np.ndarray) -> int:
    return (len(table) * 64).bit_length() - 1


def _group_counts(tables: list[Broadcast]):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            groups = _Groups(lang, texts, [t.value for t in tables])
            m = len(tables) + 2
            found, n = np.unique(groups.hashes[m][groups.may[m]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    return counts


def _frequent_groups(texts: DataFrame, tables: list[Broadcast], least: int, bits: int) -> np.ndarray:
    """A table of bits, set for the groups that occur ``least`` times or more; they have one word more than those of the last table.

    Spark gathers the bits in numbers of 64, so at most ``2 ** bits / 64`` rows reach the driver.
    """
    counts = texts.mapInArrow(_group_counts(tables), "key long, n long").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))
    bit = F.shiftright("key", GROUP_BITS - bits)
    found = (
        counts.where(F.col("n") >= least)
        .groupBy(F.shiftright(bit, 6).alias("at"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftright(key, {GROUP_BITS - bits}) & 63))")).alias("mask"))
        .toArrow()
    )
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[found["at"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return table


def _windows(tables: list[Broadcast]):
    def counted(lang: str, texts: pa.Array) -> pa.RecordBatch:
        groups = _Groups(lang, texts, [t.value for t in tables])
        data, starts = groups.data, groups.starts
        # The words' bytes in a row, lower-cased, make an Arrow array; its dictionary numbers the words.
        inside = KINDS[data] != 0
        offsets = np.append(np.cumsum(inside)[starts] - 1, inside.sum()) if len(starts) else np.zeros(1, np.int64)
        spelled = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(_LOWER[data[inside]])).dictionary_encode()
        number = np.append(spelled.indices.to_numpy().astype(np.int64) + 1, np.zeros(LONGEST, np.int64))
        lead = [np.where(groups.may[m], number[m - 1 :][: len(starts)], 0) for m in range(1, LONGEST + 1)]  # 0 is padding
        # Number the first two words and the last two, then both together.
        _, left = np.unique(lead[0] << 32 | lead[1], return_inverse=True)
        _, right = np.unique(lead[2] << 32 | lead[3], return_inverse=True)
        _, at, n = np.unique(left << 32 | right, return_index=True, return_counts=True)
        take = lambda numbers: spelled.dictionary.take(pa.array(numbers - 1, mask=numbers == 0))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), *(take(x[at]) for x in lead), pa.array(n)], ["lang", *WORDS, "n"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            yield counted(lang, texts)

    return windows


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, table_bits: int = TABLE_BITS) -> DataFrame:
    """``lang, words, n``: every phrase of one to four words that occurs ``least`` times, and each language's total.

    ``docs`` has ``text`` and ``lang`` (null: ``und``). The total of all words
    of a language has an empty array of words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    tables: list[Broadcast] = []
    for _ in range(2, LONGEST):
        tables.append(docs.sparkSession.sparkContext.broadcast(_frequent_groups(texts, tables, least, table_bits)))
    windows = texts.mapInArrow(_windows(tables), "lang string, w1 string, w2 string, w3 string, w4 string, n long")
    counts = windows.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    sums = counts.rollup("lang", *WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    # Bits of the level stand for columns summed over; a column that isn't but is null holds padding.
    padded = [F.when(F.col("level").bitwiseAND(1 << (LONGEST - 1 - i)) == 0, F.col(w).isNull()).otherwise(False) for i, w in enumerate(WORDS)]
    whole = ~padded[0] & ~padded[1] & ~padded[2] & ~padded[3] & (F.col("level") < 1 << LONGEST)
    total = F.col("level") == (1 << LONGEST) - 1
    return sums.where(whole & (total | (F.col("n") >= least))).select("lang", F.array_compact(F.array(*WORDS)).alias("words"), "n")


def _whole_quotient(numerator: str, denominator: str) -> Column:
    """The quotient rounded down, of products beyond 64 bits too."""
    return F.expr(f"cast({numerator} as decimal(38, 0)) div cast({denominator} as decimal(38, 0))")


def score_phrases(phrases: DataFrame, covered: int = COVERED) -> DataFrame:
    """Score phrases of two words or more by their weakest cut.

    ``phrases`` is a result of :func:`count_phrases`. A phrase that occurs
    ``a`` times, cut into parts that occur ``l`` and ``r`` times, has the score
    2,000,000 a / (l + r), rounded down; the cut with the lowest score counts,
    the first one of equals. Phrases that stand in a longer one with
    ``covered`` percent of their count are left out.
    """
    long = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")
    part = lambda name, count: phrases.select("lang", F.col("words").alias(name), F.col("n").alias(count))
    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "*", F.slice("words", F.lit(1), F.col("cut")).alias("left"), F.expr("slice(words, cut + 1, size(words) - cut)").alias("right")
    )
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("score", _whole_quotient("2000000 * cast(a as decimal(20, 0))", "cast(l as decimal(20, 0)) + r"))
    scored = cuts.groupBy("lang", "words").agg(F.first("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    places = F.explode(F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))"))
    around = long.where(F.size("words") > 2).select("lang", places.alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "words"], "left").where(
        f"longer is null or 100 * cast(longer as decimal(20, 0)) < {covered} * cast(a as decimal(20, 0))"
    )
    return kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "weakest.l", "weakest.r", "weakest.score")


def find_collocations(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT, covered: int = COVERED, table_bits: int = TABLE_BITS) -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    ``docs`` has ``text`` and ``lang``; a null language counts as ``und``, null
    and empty texts have no words, and repeated rows count each time. Words
    end at spaces and tabs, phrases also at ``.,;:!?`` and line ends; A-Z count
    as a-z. Returns ``lang, rank, phrase, a, l, r, n, score``: see
    :func:`score_phrases`; ``n`` is the number of words of the language. Ranks
    go by score and count, the largest first, then by the phrase's bytes.

    The counted phrases are stored under the session's checkpoint folder,
    as several joins read them.
    """
    path = fresh_dir(docs.sparkSession, "phrases")
    count_phrases(docs, least, table_bits).write.parquet(path)
    phrases = docs.sparkSession.read.parquet(path)
    totals = phrases.where(F.size("words") == 0).select("lang", "n")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = score_phrases(phrases.where(F.size("words") > 0), covered).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def find_document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The first 2,000 collocations of each language, counted over all documents."""
    return find_collocations(read_table(spark, base, "documents").select("text", "lang"))
