"""The corpus jobs against brute force and exact round trips, on small rows made up for the tests."""

import hashlib
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from centroidal.llm import bpe, fingerprints, mixing, near_copies, passages, quality, sharding, top_k, urls, warc
from centroidal.llm.words import slices
from centroidal.session import fresh_dir

DOCS = "doc_id bigint, text string, source string, anchors int"


def words(seed, n):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10_000, n)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, odd white space, null and empty texts; a column named like an internal one."""
    base, passage = words(1, 100), words(2, 30)
    texts = [
        " ".join(base),
        " ".join(base),
        " ".join([*base[:99], "changed"]),
        " ".join(words(3, 40) + passage),
        "\n".join(words(4, 7) + passage + words(5, 9)),
        " ".join(passage + passage),
        None,
        "",
        " \t odd  space\n\n here   <|endoftext|> end's 12 ½ ",
        "short",
    ]
    return [(i, t, [None, "a", "b"][i % 3], i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd(spark, rows):
    """Null and repeated ids."""
    return spark.createDataFrame([*rows, rows[3], (None, "no id at all", None, None), (None, None, None, None)], DOCS)


def test_passages_match_brute_force(docs, rows):
    seen, expected = {}, {}
    split = {i: (t or "").encode().split() for i, t, *_ in rows}
    for i, w in split.items():
        for at in range(len(w) - 19):
            seen.setdefault(tuple(w[at : at + 20]), (i, at))
    for i, w in split.items():
        gone = {k for at in range(len(w) - 19) if seen[tuple(w[at : at + 20])] != (i, at) for k in range(at, at + 20)}
        expected[i] = (b" ".join(x for k, x in enumerate(w) if k not in gone).decode(), len(w), len(gone))
    found = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in passages.remove_repeats(docs).collect()}
    assert found == expected


def test_near_copies_match_brute_force(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").encode().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    alike = lambda a, b: a != b and len(sets[a] & sets[b]) >= 0.8 * max(1, len(sets[a] | sets[b]))
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.near_copies(docs).collect()}
    assert {i: n for i, (_, n) in found.items()} == {a: sum(alike(a, b) for b in sets) for a in sets}
    assert [found[i][0] for i in range(4)] == [0, 0, 0, 3]


def test_bpe_codes_long_tables_in_little_memory():
    # Made-up words, 12 MB in all.
    texts = pa.array([" ".join(f"word{(n * 7 + i) % 5000}" for i in range(1000)) for n in range(1300)])
    vocabulary = bpe.Vocabulary({bytes([b]): b for b in range(256)} | {b"wo": 256, b"rd": 257}, {ord("w") << bpe.ID_BITS | ord("o"): 256, ord("r") << bpe.ID_BITS | ord("d"): 1 << bpe.ID_BITS | 257}, {})
    encoder, decoder = bpe.Encoder(vocabulary, bpe.compile_lexicon({})), bpe.Decoder(vocabulary)
    piece = next(slices(iter([pa.record_batch([texts], ["text"])]), "text", bpe.SLICE_BYTES)).column("text")
    tracemalloc.start()
    try:
        decoded = decoder.decode(*encoder.encode(piece))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert decoded.equals(piece)
    assert peak < 200 * 2**20


def test_bpe_matches_the_tokenizers_library(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in bpe.encode_and_decode(docs).collect():
        text = rows[r.doc_id][1] or ""
        assert r.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert r.decoded == text


def test_archives_give_back_every_page(spark):
    pages = [(0, "http://a/\n%", "x" * 100_000), (1, None, "WARC/1.1\r\n\r\nü"), (2, "u", "x" * 100_000), (3, "u", None), (4, "u", "")]
    path = fresh_dir(spark, "test-archive")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path, segment_bytes=5000)
    found = {r.page_id: r for r in warc.read_archive(spark, path).collect()}
    for i, url, html in pages:
        payload = (html or "").encode()
        assert (found[i].url, found[i].complete, found[i].payload_bytes) == (url, True, len(payload))
        assert found[i].payload_digest == warc.payload_digest(payload)
        assert found[i].payload is None if i in (2, 4) else bytes(found[i].payload) == payload
    assert {i: r.refers_to for i, r in found.items()} == {0: None, 1: None, 2: 0, 3: None, 4: 3}


def test_a_missing_segment_is_noticed():
    part = lambda n, total=None: {"segment": n, "total_bytes": total, "block": b"abc"}
    assert warc._joined([part(1), part(2, 6)]) == b"abcabc"
    assert warc._joined([part(2, 6)]) is None
    assert warc._joined([part(1), part(3, 6)]) is None
    assert warc.from_chunks(b"3\r\nab") is None


def test_mix_reaches_its_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "abc"[i % 3]) for i in range(600)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).collect()
    for source in "abc":
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 4
        assert own[0].target <= 2 * own[0].source_size
    assert all(r.taken == len(r.moments) * r.size <= 2 * r.size and r.moments == sorted(r.moments) for r in mixed)
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))


def test_tokens_keep_the_order_of_training(spark):
    rows = [(i, f"text {i} " + "w " * (i * 7 % 50), "abc"[i % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).collect()
    moments = sorted((m, r.doc_id) for r in mixed for m in r.moments)
    path = fresh_dir(spark, "test-order")
    corpus_pipeline.order_for_training(spark, docs, "").write.option("maxRecordsPerFile", 40).parquet(path)
    found = corpus_pipeline.tokenize(spark, spark.read.parquet(path), "").collect()
    assert [r.position for r in sorted(found, key=lambda r: r.position)] == list(range(len(moments)))
    assert [r.doc_id for r in sorted(found, key=lambda r: r.position)] == [i for _, i in moments]
    assert all(r.decoded == rows[r.doc_id][1] for r in found)


def test_shards_fit_their_limit(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 100).alias("text"))
    found = sharding.assign_shards(docs, limit=3000).collect()
    assert len({r.doc_id for r in found}) == len(found) == 500
    assert all(r.shard_bytes == sum(x.bytes for x in found if x.shard == r.shard) <= 3000 for r in found)


def test_url_rules_and_mined_rules(spark):
    pages = [(1, "http://x.example.com/en/1"), (2, "http://www.EXAMPLE.com/en/1"), (3, "http://a.net/es/"), (4, None), (5, "http://b.org/es/2"), (6, "x?://")]
    found = {r.page_id: r for r in urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert [found[i].rule for i in range(1, 7)] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None]
    assert (found[5].verdict, found[4].host, found[2].host) == ("block", "", "www.example.com")


def test_pages_are_judged_by_labels_and_not_by_the_list_alone(spark):
    """The list blocks most .net pages it knows; labels say that others are good, and that those of one host are not. All made up."""
    hosts = ["http://a.net/es/", "http://b.net/en/", "http://junk.org/en/"]
    pages = [(i, f"{hosts[i % 3]}{i}") for i in range(300)]
    base = fresh_dir(spark, "test-pages")
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{base}/pages.parquet")
    labels = [(i, int(i % 3 != 2), 0) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    found = {r.page_id: r.verdict for r in urls.judge_pages(spark, base).collect()}
    assert found == {i: ["block", "allow", "block"][i % 3] for i, _ in pages}


def test_no_mined_rule_is_left_out(spark):
    """Every combination of 14 tokens is a rule of confidence 1; a less sure one decides where none of them fits."""
    rows = [([f"t{i}" for i in range(14)], "block")] * 9 + [(["other"], "block")] * 9 + [(["other"], "allow")]
    rules = urls.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"))
    assert rules.count() == 2**14 - 1 + 1
    unlisted = spark.createDataFrame([(["other"],)], "tokens array<string>")
    assert urls.judge_by_rules(unlisted, rules).first().mined.verdict == "block"


def test_fingerprints_find_all_differences(spark):
    texts = [("\n".join(words(i, 5 * i)), "\n".join(words(i, 4 * i) + words(99, i))) for i in range(30)]
    pairs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "pair long, a string, b string")
    keys = pairs.select("pair", fingerprints.paragraph_keys(F.col("a")).alias("left"), fingerprints.paragraph_keys(F.col("b")).alias("right"))
    found = {r.pair: r.likeness for r in fingerprints.likeness(keys).collect()}
    for i, (a, b) in enumerate(texts):
        a, b = set(a.split("\n")) - {""}, set(b.split("\n")) - {""}
        assert found[i] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_long_paragraphs_have_many_fingerprint_digests(spark):
    """Texts without line ends and sentence marks, with and without spaces; the last quarter is edited. Made up for this test."""
    letters = lambda seed, n: "".join(chr(0x4E00 + x) for x in np.random.default_rng(seed).integers(0, 3000, n))
    texts = [(" ".join(words(1, 300)), " ".join(words(1, 300)[:225] + words(2, 75))), (letters(1, 2000), letters(1, 2000)[:1500] + letters(2, 500))]
    repeated = "again " * 500
    keys = [fingerprints.paragraph_keys(F.col(c)).alias(c) for c in "ab"]
    for r in spark.createDataFrame(texts, "a string, b string").select(*keys).collect():
        assert len(set(r.a) & set(r.b)) / len(set(r.a) | set(r.b)) > 0.4
    r = spark.createDataFrame([(repeated, repeated[:2250] + " ".join(words(2, 75)))], "a string, b string").select(*keys).first()
    assert set(r.a) & set(r.b)


def test_fingerprints_count_any_number_of_paragraphs(spark):
    text = "\n".join(f"line {i}" for i in range(5000))
    texts = spark.createDataFrame([(0, text)], "pair long, text string").select("pair", fingerprints.paragraph_keys(F.col("text")).alias("keys"))
    found = fingerprints.fingerprints(texts).first().fingerprint
    cells = [found[i : i + 26] for i in range(0, len(found), 26)]
    assert sum(int(c[2:10], 16) for c in cells) == 3 * 5000


def test_top_k_matches_brute_force(spark):
    values = np.random.default_rng(3).normal(size=(300, 8)).round(1)
    values[50:120] = values[50]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(300, None), (350, [float("nan")] * 8)]
    found = top_k.highest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole = np.floor(256 * values).astype(int)
    expected = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected |= {(q, n, int(i), int(scores[i])) for n, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_quality_tells_symbols_from_words(spark):
    docs = spark.createDataFrame([(i, " ".join(w + "$$$" * (i % 2) for w in words(i, 60))) for i in range(600)] + [(900, None)], "doc_id long, text string")
    labels = docs.where("doc_id < 500").select("doc_id", (1 - F.col("doc_id") % 2).alias("label"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert np.mean([(scores[i] > 0.5) == (i % 2 == 0) for i in range(500, 600)]) > 0.9
    assert 0 <= scores[900] <= 1


def test_odd_ids_and_empty_tables(odd):
    for job in (passages.remove_repeats, near_copies.near_copies, mixing.mix_sources, sharding.assign_shards):
        assert job(odd).count() == odd.count()
        assert job(odd.limit(0)).count() == 0
    assert hashlib.sha256(b"").hexdigest() in {r.ids_sha256 for r in bpe.token_digests(bpe.encode_and_decode(odd)).collect()}


@pytest.fixture(scope="module")
def unnamed(spark):
    """Many files' worth of documents, most without an id of their own; every text stands there twice. Made up for this test."""
    texts = [" ".join(words(i, 300 if i % 10 == 0 else 8)) for i in range(300)]
    rows = [(None if i % 4 else i // 8, t, "abc"[i % 3], n) for n in range(2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(16)


def test_one_copy_of_documents_without_ids(unnamed):
    kept = [r.text for r in near_copies.one_of_each(unnamed).collect()]
    assert sorted(kept) == sorted({r.text for r in unnamed.collect()})


def test_training_order_of_documents_without_ids(unnamed):
    targets = {r.source: r.target for r in mixing.mix_sources(unnamed).collect()}
    taken = dict.fromkeys(targets, 0)
    for r in mixing.training_order(unnamed).collect():
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s] - targets[s]) <= 150 for s in targets)


def test_written_shards_of_documents_without_ids(spark, unnamed):
    path = fresh_dir(spark, "test-shards")
    sharding.write_shards(unnamed, path, limit=4000)
    written = spark.read.parquet(path)
    assert sorted(r.text for r in written.collect()) == sorted(r.text for r in unnamed.collect())
    assert max(r.b for r in written.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("b")).collect()) <= 4000
