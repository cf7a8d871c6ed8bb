"""Compare versions of a text by invertible Bloom lookup tables of its paragraphs.

Every paragraph has a digest that is added to three cells of a small table.
Subtracting the tables of two versions cancels what they share. Cells that
hold a single digest give it away; taking it out of its other cells uncovers
more, until all differing digests are found. If some stay entangled, the two
texts are compared again with larger tables.

The tables of all texts are rows of one DataFrame, so every step of peeling
is one aggregate over all of them. It is partitioned by text from the start
and not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.session import fresh_dir

#: Each digest lies in one cell of every third of a table. This is the third of a text's own fingerprint.
THIRD = 12
CHECK_BITS = 24
#: Times that each third of the tables is searched for single digests.
ROUNDS = 4
PARAGRAPH_END = r"\n|(?<=[.!?])\s+"
#: Paragraphs with more characters are cut further, into pieces of about this many characters.
LONG_PARAGRAPH, PIECE = 200, 64


def _check(digest: Column) -> Column:
    return F.xxhash64(digest).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))


def _pieces(paragraph: Column) -> Column:
    """Cut a paragraph before any three characters whose hash says so, whatever its script.

    An edit moves only the cuts beside it, so the other pieces stay equal. A
    word repeated on and on may hold no such place; a piece ends at four times
    the usual length at the latest.
    """
    following = lambda letters, i: F.xxhash64(*(F.get(letters, i + k) for k in (1, 2, 3)))
    marked = lambda letters: F.transform(
        letters, lambda x, i: F.when(F.pmod(following(letters, i), F.lit(PIECE)) == 0, F.concat(x, F.lit("\n"))).otherwise(x)
    )
    # The array around the letters makes them a variable, found once and not again for each letter.
    letters = F.array(F.regexp_extract_all(paragraph, F.lit("(?s)."), F.lit(0)))
    joined = F.array_join(F.flatten(F.transform(letters, marked)), "")
    return F.regexp_extract_all(joined, F.lit(rf"[^\n]{{1,{4 * PIECE}}}"), F.lit(0))


def paragraph_keys(text: Column) -> Column:
    """The distinct digests of a text's paragraphs: lines, cut after sentences, and within long ones. A null text has none.

    The low 24 bits of a digest check the others, which tells a single digest
    from several that are mixed in one cell.
    """
    cut = F.transform(F.split(text, PARAGRAPH_END), lambda p: F.when(F.length(p) > LONG_PARAGRAPH, _pieces(p)).otherwise(F.array(p)))
    paragraphs = F.array_distinct(F.filter(F.flatten(cut), lambda p: p != ""))
    digests = F.transform(paragraphs, lambda p: F.shiftright(F.xxhash64(p), CHECK_BITS))
    keys = F.transform(digests, lambda d: F.shiftleft(d, CHECK_BITS).bitwiseOR(_check(d)))
    return F.coalesce(keys, F.array().cast("array<bigint>"))


def _cell(key: Column, part: int) -> Column:
    """The cell of a digest in one third (0, 1 or 2) of its table."""
    return part * F.col("third") + F.pmod(F.xxhash64(F.lit(part), key), F.col("third"))


def _entry(cell: Column, n: Column, key: Column) -> Column:
    return F.struct(cell.cast("bigint").alias("cell"), n.cast("bigint").alias("n"), key.cast("bigint").alias("key"))


def _summed(entries: DataFrame) -> DataFrame:
    """Add up entries that lie in the same cell and drop cells that are empty then."""
    cells = entries.groupBy("pair", "third", F.col("e.cell").alias("cell")).agg(F.sum("e.n").alias("n"), F.bit_xor("e.key").alias("key"))
    return cells.where("cell < 0 or n != 0 or key != 0")


def difference_tables(pairs: DataFrame) -> DataFrame:
    """The table of ``left`` minus that of ``right``, for each ``pair``: one row ``pair, third, cell, n, key`` per cell in use.

    Cell -1 counts the digests that were taken out; it is there for every pair.
    """
    keys = F.posexplode(F.concat("left", "right", F.array(F.lit(0).cast("bigint")))).alias("at", "key")
    each = pairs.repartition("pair").select("pair", "third", F.size("left").alias("a"), F.size("right").alias("b"), keys)
    sign = F.when(F.col("at") < F.col("a"), 1).otherwise(-1)
    own = F.array(*(_entry(_cell(F.col("key"), part), sign, F.col("key")) for part in range(3)))
    nothing = F.array(_entry(F.lit(-1), F.lit(0), F.lit(0)))
    last = F.col("at") == F.col("a") + F.col("b")
    return _summed(each.select("pair", "third", F.explode(F.when(last, nothing).otherwise(own)).alias("e")))


def _peel(tables: DataFrame, part: int) -> DataFrame:
    """Take out every digest that is alone in its cell of one third; each digest has one cell there."""
    key, n, cell = F.col("key"), F.col("n"), F.col("cell")
    here = (cell >= part * F.col("third")) & (cell < (part + 1) * F.col("third"))
    single = here & (F.abs(n) == 1) & (_check(F.shiftright(key, CHECK_BITS)) == key.bitwiseAND(F.lit((1 << CHECK_BITS) - 1)))
    others = [_entry(_cell(key, p), -n, key) for p in range(3) if p != part]
    taken = F.array(_entry(F.lit(-1), F.lit(1), F.lit(0)), *others)
    return _summed(tables.select("pair", "third", F.explode(F.when(single, taken).otherwise(F.array(_entry(cell, n, key)))).alias("e")))


def differences(pairs: DataFrame) -> DataFrame:
    """``pair, d``: the number of digests in one text only, or null if the tables could not be resolved."""
    tables = difference_tables(pairs)
    for _ in range(ROUNDS):
        for part in range(3):
            tables = _peel(tables, part)
    return tables.groupBy("pair").agg(F.when(F.max("cell") < 0, F.sum("n")).alias("d"))


def fingerprints(texts: DataFrame) -> DataFrame:
    """``pair, fingerprint`` for ``pair, keys``: a text's own table, written as the cells in use.

    A cell has 26 hexadecimal digits: 2 for its place, 8 for the number of digests in it and 16 for their sum.
    """
    empty = F.array().cast("array<bigint>")
    tables = difference_tables(texts.select("pair", F.lit(THIRD).alias("third"), F.col("keys").alias("left"), empty.alias("right")))
    cell = F.concat(F.lpad(F.hex("cell"), 2, "0"), F.lpad(F.hex("n"), 8, "0"), F.lpad(F.hex("key"), 16, "0"))
    cells = tables.groupBy("pair").agg(F.sort_array(F.collect_list(F.when(F.col("cell") >= 0, cell))).alias("cells"))
    return cells.select("pair", F.array_join("cells", "").alias("fingerprint"))


def likeness(pairs: DataFrame) -> DataFrame:
    """``pair, likeness`` for ``pair, left, right``: the share of paragraphs that two texts have in common.

    ``left`` and ``right`` are digests from :func:`paragraph_keys`; ``pair`` is
    a unique bigint. The likeness is 1 for texts with the same paragraphs (also
    for two empty ones) and 0 for texts without a common one. Pairs whose
    tables can't be resolved are compared again with tables made for all their
    paragraphs, then with twice as large ones, and so on, so every pair is
    resolved, however long and however different its texts are.
    """
    spark = pairs.sparkSession
    path = fresh_dir(spark, "paragraph-differences")
    left, attempt, third = pairs, 0, F.lit(THIRD)
    while True:
        sizes = left.select("pair", F.size("left").alias("a"), F.size("right").alias("b"))
        differences(left.withColumn("third", third)).join(sizes, "pair").write.parquet(f"{path}/attempt={attempt}")
        failed = spark.read.parquet(f"{path}/attempt={attempt}").where("d is null").select("pair")
        if failed.isEmpty():
            break
        left = pairs.join(failed, "pair", "left_semi")
        third = F.greatest(F.lit(THIRD), F.size("left") + F.size("right")) * 2**attempt
        attempt += 1
    shared = (F.col("a") + F.col("b") - F.col("d")) / 2
    alike = F.when(shared + F.col("d") > 0, shared / (shared + F.col("d"))).otherwise(1.0)
    return spark.read.parquet(path).where("d is not null").select("pair", alike.alias("likeness"))
