"""Periodic runs against brute force, on small texts made up for the tests."""

import hashlib

import numpy as np
import pytest

from centroidal.llm import periodic_runs


def brute_force(words):
    """(start, length, period) of every maximal run, trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def expected_text(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def make_texts():
    rng = np.random.default_rng(4)
    few = lambda n, kinds: [f"w{x}" for x in rng.integers(0, kinds, n)]
    texts = [few(200, kinds) for kinds in (1, 2, 2, 3) for _ in range(6)]
    for period in (1, 2, 5, 8, 9, 15, 16, 17, 31, 32, 33, 64, 100):
        block = few(period, 50)
        texts.append(few(7, 50) + block * 4 + few(5, 50))  # exactly four periods
        texts.append(block * 6 + block[: period // 2] + ["end"])
        texts.append((block * 4)[:-1] + ["short"])  # one word less than four periods
    nested = (["a"] * 6 + few(10, 9)) * 5
    return [*texts, nested, nested + nested, ["x"] * 5, ["x"] * 6, []]


def test_runs_match_brute_force(spark):
    texts = make_texts()
    rows = [(i, " ".join(t) if t else None, i) for i, t in enumerate(texts)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert len(found) == len(texts)
    for r in found:
        runs = brute_force(texts[r.doc_id])
        assert [tuple(x) for x in r.runs] == runs, texts[r.doc_id]
        assert r.collapsed == expected_text(texts[r.doc_id], runs)
        assert r.n_words == len(texts[r.doc_id])


def test_summary_names_the_run_with_most_periods(spark):
    text = "a b a b a b a b x " + "c " * 8 + "y " + "d " * 8
    rows = [(1, text), (2, "nothing here"), (None, None), (1, text)]
    docs = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: tuple(r) for r in periodic_runs.summarize_runs(docs).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert found[1] == (1, 3, 9, 8, 1, 8000, digest("0,8,2\n9,8,1\n18,8,1\n"), digest("a b x c y d"))
    assert found[2] == (2, 0, None, None, None, None, digest(""), digest("nothing here"))
    assert found[None][-1] == digest("")


@pytest.mark.parametrize("scale", [16, 32, 64])
def test_long_periods_have_seeds(scale):
    rng = np.random.default_rng(scale)
    for period in range(scale // 2 + 1, scale + 1):
        codes = np.tile(rng.integers(1, 2**63, period, dtype=np.uint64), 4)
        _, gaps = periodic_runs._seeds(codes, scale)
        assert period in gaps


def test_an_empty_table_has_no_runs(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.summarize_runs(periodic_runs.collapse_runs(docs)).count() == 0
