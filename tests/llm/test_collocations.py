"""Collocations against brute force, on small texts made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from centroidal.llm import collocations


def brute_force(rows, top, least, covered):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            for m in range(1, 5):
                counts.setdefault(lang, Counter()).update(words[i : i + m] for i in range(len(words) - m + 1))
    found = []
    for lang, f in counts.items():
        wanted = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in wanted.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= covered * a and inside(q) for q, b in wanted.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("table_bits", [27, 6])
def test_collocations_match_brute_force(spark, table_bits):
    """With 6 bits nearly all groups of words count as frequent, which must not change a thing."""
    rng = np.random.default_rng(3)
    words = ["The", "the", "of", "é", "x\x01", "zz", "ABC", "(b)", "\U0001f600", "~", "rare1", "rare2"]
    odds = 1 / np.arange(1, len(words) + 1)
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ! ", "\x0b"]
    text = lambda n: "".join(w + m for w, m in zip(rng.choice(words, n, p=odds / odds.sum()), rng.choice(marks, n)))
    rows = [(text(n), lang) for n, lang in zip(rng.integers(0, 80, 120), rng.choice(["en", "fr", "und", None], 120))]
    rows += [("one two three four five", "en")] * 9 + [(None, "en"), ("", "de"), (" . ", None), ("single", "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    found = collocations.find_collocations(docs, top=40, least=4, table_bits=table_bits).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 40, 4, 80)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 2**61 + 1
    phrases = spark.createDataFrame([("en", ["a"], big), ("en", ["b"], big), ("en", ["a", "b"], big - 1)], "lang string, words array<string>, n long")
    [row] = collocations.score_phrases(phrases).collect()
    assert row.score == 2_000_000 * (big - 1) // (2 * big)


def test_an_empty_table_has_no_collocations(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
