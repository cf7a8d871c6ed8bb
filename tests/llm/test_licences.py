"""Licence scans against brute force, on small texts made up for the tests."""

import re

import numpy as np
import pyarrow as pa
import pytest

from centroidal.llm import licences
from centroidal.llm.licence_notices import NOTICES, PHRASES

split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


@pytest.mark.parametrize("kinds", [2, 3, 8])
def test_matching_statistics_match_brute_force(kinds):
    rng = np.random.default_rng(kinds)
    draw = lambda n: " ".join(f"w{x}" for x in rng.integers(0, kinds, n))
    notices, texts = [draw(n) for n in (2, 9, 30, 31)], [draw(n) for n in (0, 1, 2, 50, 200)] + ["other w1 w0 other"]
    hashed = licences._hashed(notices)
    automaton = licences.build_automaton(np.split(hashed.codes, hashed.first[1:-1]))
    words = licences._hashed(texts)
    found = {int(p): (int(n), sorted(automaton.ends[s])) for p, s, n in zip(*licences.matching_statistics(automaton, words))}
    known = [n.split() for n in notices]
    for text, first in zip(texts, words.first):
        text = text.split()
        for i in range(len(text)):
            for size in range(i + 1, 0, -1):
                part = text[i + 1 - size : i + 1]
                ends = [(k, at + size) for k, n in enumerate(known) for at in range(len(n) - size + 1) if n[at : at + size] == part]
                if ends:
                    break
            assert found.get(first + i) == ((size, ends) if ends and size > 1 else None)


def test_phrases_match_brute_force(spark):
    rng = np.random.default_rng(1)
    pool = ["CC", "by", "General", "public", "License", "all", "rights", "reserved", "ün", "x9", "cc-by"]
    texts = [" ".join(rng.choice(pool, n)) for n in rng.integers(0, 60, 300)]
    texts += [None, "", "cc\nBY", "ccby", "éCC by", "cc by cc by"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, labels int")
    found = licences.scan_licences(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        words = split(texts[r.doc_id])
        places = {label: [i for i in range(len(words)) if words[i : i + len(p.split())] == p.split()] for label, p in PHRASES.items()}
        every = sorted(i for p in places.values() for i in p)
        assert (r.n_words, r.n_base) == (len(words), len(every))
        assert (r.first_word, r.last_word) == ((every[0], every[-1]) if every else (None, None))
        assert r.base_labels == ",".join(sorted(label for label, p in places.items() if p))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_every_notice_is_found_in_other_text():
    scanner = licences.Scanner(NOTICES, PHRASES)
    filler = "some plain words that say nothing at all about any terms of use and go on for a while more than that "
    for label, texts in NOTICES.items():
        for text in texts:
            words = text.upper().split()
            [found] = scanner.scan(pa.array([filler + " ".join(words) + " " + filler])).to_pylist()
            assert label in found["labels"].split(","), (text, found)
            assert found["score"] == 1
            if len(words) > 30:
                words[14] = "changed"
                [found] = scanner.scan(pa.array([filler + " ".join(words)])).to_pylist()
                assert label in found["labels"].split(",")
    [plain] = scanner.scan(pa.array([filler * 3])).to_pylist()
    assert (plain["labels"], plain["spans"]) == ("", [])
    assert plain["score"] < 0.5


def test_an_empty_table_has_no_licences(spark):
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
