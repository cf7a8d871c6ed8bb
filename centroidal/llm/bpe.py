"""Byte-level BPE encoding and decoding of whole corpora.

The most frequent words of a corpus are encoded once and compiled into a
minimal acyclic transducer: an automaton in which words share beginnings and
endings, and whose arc numbers add up to the word's place in a table of
token ids. Tasks map it into memory. Words outside it are merged exactly.

Each task finds the different words of several megabytes of text, walks the
automaton and merges for all of them at once, and puts the texts together
from their ids.
"""

from __future__ import annotations

import json
import mmap
import os
import tempfile
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from centroidal.llm.words import slices, text_bytes
from centroidal.session import fresh_dir
from centroidal.sources.tables import read_table

#: How byte-level BPE splits a text into words before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A word enters the lexicon if it makes up at least this share of all words, so there are at most 1 / share.
LEXICON_SHARE = 1 / 200_000
WORDS = regex.compile(SPLIT).findall
#: Two numbers, the second below 2 ** ID_BITS, are kept as one.
ID_BITS = 24
#: Stands for two tokens that no merge joins, and is above all merges.
NO_MERGE = 1 << 62
#: Texts of so many bytes are coded together, which bounds a task's memory.
SLICE_BYTES = 4 << 20


class Vocabulary(NamedTuple):
    """Token ids by bytes, merges, and tokens that stand for themselves in a text.

    A merge is a number by a number: its rank and the id it makes, by the two ids it joins.
    """

    ids: dict[bytes, int]
    merges: dict[int, int]
    special: dict[str, int]


def _byte_letters() -> dict[str, int]:
    """The printable letter that vocabulary files write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec.get("normalizer"):
        raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
    added = spec.get("added_tokens", [])
    if spec["pre_tokenizer"]["add_prefix_space"] or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path} asks for prefix spaces or trimmed special tokens")
    letters = _byte_letters()
    as_bytes = lambda token: bytes(letters[c] for c in token)
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    special = {t["content"]: t["id"] for t in added}
    ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    pairs = [(as_bytes(a), as_bytes(b)) for a, b in merges]
    return Vocabulary(ids, {ids[a] << ID_BITS | ids[b]: n << ID_BITS | ids[a + b] for n, (a, b) in enumerate(pairs)}, special)


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for every start, as many as its count, in a row."""
    before = np.cumsum(counts) - counts
    spans = np.repeat(starts - before, counts)
    spans += np.arange(len(spans))
    return spans


class Merges:
    """Joins the bytes of many words to tokens at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.pairs = np.array(sorted(vocabulary.merges), np.int64)
        self.made = np.array([vocabulary.merges[p] for p in self.pairs.tolist()], np.int64)
        self.bytes = np.array([vocabulary.ids[bytes([b])] for b in range(256)], np.int64)
        # Where each token is made before it is part of a merge, equal pairs of a word can be joined together.
        mask = (1 << ID_BITS) - 1
        first_made = np.full(1 + max(vocabulary.ids.values()), -1, np.int64)
        np.maximum.at(first_made, self.made & mask, self.made >> ID_BITS)
        self.in_order = bool(np.all(np.maximum(first_made[self.pairs >> ID_BITS], first_made[self.pairs & mask]) < self.made >> ID_BITS))

    def _merge(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank and result of joining the tokens at and after each place; ``NO_MERGE`` at the end of a word."""
        found = np.full(len(at), NO_MERGE, np.int64)
        inside = np.flatnonzero(at + 1 < len(ids))
        inside = inside[word[at[inside]] == word[at[inside] + 1]]
        pair = ids[at[inside]] << ID_BITS | ids[at[inside] + 1]
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = self.pairs[place] == pair if len(self.pairs) else np.zeros(len(pair), bool)
        found[inside[known]] = self.made[place[known]]
        return found

    def join(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and their number for each word.

        Each round joins the neighbours of least rank in every word, the first
        ones first, until no pair can be joined.
        """
        data, offsets = text_bytes(words)
        ids, word = self.bytes[data], np.repeat(np.arange(len(words)), np.diff(offsets))
        rank = self._merge(ids, word, np.arange(len(ids)))
        done_ids, done_words = [ids[:0]], [word[:0]]
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            least = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            live = least < NO_MERGE
            done_ids.append(ids[~live])
            done_words.append(word[~live])
            ids, word, rank, least = ids[live], word[live], rank[live], least[live]
            at = np.flatnonzero(rank == least)
            if self.in_order:
                # In a row of equal tokens, pairs overlap: every second one is joined.
                row = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                at = at[(np.arange(len(at)) - np.repeat(row, np.diff(row, append=len(at)))) % 2 == 0]
            else:
                at = at[np.diff(word[at], prepend=-1) != 0]
            ids[at] = rank[at] & ((1 << ID_BITS) - 1)
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids, word, rank = ids[kept], word[kept], rank[kept]
            at = at - np.arange(len(at))
            for changed in (at, at[at > 0] - 1):
                rank[changed] = self._merge(ids, word, changed)
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


def compile_lexicon(words: dict[bytes, list[int]]) -> bytes:
    """Compile words and their token ids into one block of int32 values.

    The words are added in order. As soon as a branch is complete, its states
    are replaced by equal ones that exist already, which keeps the automaton
    minimal. An arc's number is the count of words that come before it in its
    state, so the numbers on a word's path add up to its place in the order.
    """
    order = sorted(words)
    known: dict[tuple, int] = {}
    states: list[tuple] = []  # (final, words from here, ((byte, target), ...))

    def store(final: bool, arcs: list[tuple[int, int]]) -> int:
        key = (final, tuple(arcs))
        if key not in known:
            known[key] = len(states)
            states.append((final, final + sum(states[t][1] for _, t in arcs), key[1]))
        return known[key]

    path: list[tuple[int, bool, list]] = [(0, False, [])]  # byte that led here, final, arcs so far
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            byte, final, arcs = path.pop()
            path[-1][2].append((byte, store(final, arcs)))

    for word in order:
        close(len(os.path.commonprefix([last, word])))
        for i in range(len(path) - 1, len(word)):
            path.append((word[i], i == len(word) - 1, []))
        last = word
    close(0)
    root = store(False, path[0][2])

    arcs = []
    for number, (is_final, _, own) in enumerate(states):
        before = int(is_final)
        for byte, target in own:
            arcs.append((number << 8 | byte, target, before))
            before += states[target][1]
    ids = [words[w] for w in order]
    keys, targets, before = zip(*arcs, strict=True) if arcs else ((), (), ())
    parts = [keys, targets, before, [s[0] for s in states], np.cumsum([0, *map(len, ids)]), list(chain.from_iterable(ids))]
    head = [root, *map(len, parts)]
    return np.concatenate([np.asarray(p, np.int32) for p in (head, *parts)]).tobytes()


class Lexicon:
    """A compiled lexicon, mapped into memory from an unnamed file."""

    def __init__(self, block: bytes):
        with tempfile.TemporaryFile() as f:
            f.write(block)
            f.flush()
            self.block = mmap.mmap(f.fileno(), len(block), access=mmap.ACCESS_READ)
        values = np.frombuffer(self.block, np.int32)
        self.root = int(values[0])
        cuts = 7 + np.cumsum([0, *values[1:7]])
        #: An arc's key is its state and byte; keys are sorted.
        self.keys, self.targets, self.before, self.final, self.offsets, self.ids = (values[a:b] for a, b in pairwise(cuts))

    def places(self, words: pa.Array) -> np.ndarray:
        """The place of each word in the table of ids, or -1 if it is not in the lexicon."""
        data, offsets = text_bytes(words)
        found = np.full(len(words), -1, np.int64)
        left = np.arange(len(words))
        state, place, depth = np.full(len(words), self.root, np.int64), np.zeros(len(words), np.int64), 0
        while len(left):
            ended = np.diff(offsets)[left] == depth
            final = ended & (self.final[state] > 0)
            found[left[final]] = place[final]
            left, state, place = left[~ended], state[~ended], place[~ended]
            keys = (state << 8 | data[offsets[left] + depth]).astype(np.int32)
            arc = np.searchsorted(self.keys, keys)
            on = arc < len(self.keys)
            on[on] = self.keys[arc[on]] == keys[on]
            left, state, place, depth = left[on], self.targets[arc[on]].astype(np.int64), place[on] + self.before[arc[on]], depth + 1
        return found


class Split(NamedTuple):
    """Texts as rows of units, and units as rows of words.

    A unit is a space with the characters up to the next one, the start of a
    text, or a text as a whole. ``words`` holds each word once;
    ``unit_words`` and ``unit_sizes`` the places there of each unit's words and
    their number; ``units`` those of all texts, and ``text`` the text of each.
    """

    words: pa.Array
    unit_words: np.ndarray
    unit_sizes: np.ndarray
    units: np.ndarray
    text: np.ndarray


def split_texts(texts: pa.Array, special: dict[str, int]) -> Split:
    """Split texts into words, each different part between spaces once.

    A space and the part after it are split on their own, which is right
    unless white space adjoins; texts where it does are split as a whole.
    Special tokens are words.
    """
    pieces, text = [t or "" for t in texts.to_pylist()], np.arange(len(texts))
    tokens = np.zeros(len(texts), bool)
    if any(token in piece for token in special for piece in pieces):
        longest_first = sorted(special, key=len, reverse=True)
        cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split
        cuts = [cut(piece) for piece in pieces]
        text = np.repeat(text, [len(c) for c in cuts])
        tokens = np.concatenate([np.arange(len(c)) % 2 == 1 for c in cuts])
        pieces = list(chain.from_iterable(cuts))
    parts = pc.split_pattern(pa.array(pieces, pa.string()), " ")
    sizes = np.diff(parts.offsets.to_numpy())
    piece = np.repeat(np.arange(len(pieces)), sizes)
    first = np.diff(piece, prepend=-1) != 0
    coded = parts.flatten().dictionary_encode()
    # Letters alone are one word with the space before them. They come first, then the other parts.
    plain = pc.utf8_is_alpha(coded.dictionary)
    names = coded.dictionary.filter(pc.invert(plain)).to_pylist()
    plain = plain.to_numpy(zero_copy_only=False)
    number = np.where(plain, np.cumsum(plain), plain.sum() + np.cumsum(~plain)) - 1
    edge = np.zeros(len(plain), bool)
    edge[~plain] = [not n or n[0].isspace() or n[-1].isspace() for n in names]
    part = coded.indices.to_numpy()
    whole = np.bincount(piece, edge[part], len(pieces)) > 0
    starts = coded.dictionary.take(pa.array(part[first])).to_pylist()
    others = [WORDS(" " + n) for n in names]
    for text_piece, start, as_whole, token in zip(pieces, starts, whole.tolist(), tokens.tolist(), strict=True):
        others.append([text_piece] if token else WORDS(text_piece if as_whole else start))
    used = first | ~(whole | tokens)[piece]
    spaced = pc.binary_join_element_wise(pa.scalar(""), coded.dictionary.filter(pa.array(plain)), " ")
    spelled = pa.concat_arrays([spaced, pa.array(chain.from_iterable(others), pa.string())]).dictionary_encode()
    sizes = np.concatenate([np.ones(len(spaced), np.int64), np.fromiter(map(len, others), np.int64)])
    units = np.where(first, len(plain) + piece, number[part])[used]
    return Split(spelled.dictionary, spelled.indices.to_numpy(), sizes, units, text[piece[used]])


class Encoder:
    """Token ids of texts."""

    def __init__(self, vocabulary: Vocabulary, lexicon: bytes):
        self.special, self.merges, self.lexicon = vocabulary.special, Merges(vocabulary), Lexicon(lexicon)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and their number for each text."""
        split = split_texts(texts, self.special)
        places = self.lexicon.places(split.words)
        new = np.flatnonzero(places < 0)
        merged, sizes = self.merges.join(split.words.take(pa.array(new)))
        ids = np.concatenate([self.lexicon.ids, merged, list(self.special.values())]).astype(np.int32)
        starts = self.lexicon.offsets[places].astype(np.int64)
        counts = self.lexicon.offsets[np.minimum(places + 1, len(self.lexicon.offsets) - 1)] - starts
        starts[new], counts[new] = len(self.lexicon.ids) + np.cumsum(sizes) - sizes, sizes
        for n, token in enumerate(self.special):
            if (at := pc.index(split.words, token).as_py()) >= 0:
                starts[at], counts[at] = len(ids) - len(self.special) + n, 1
        unit_starts = np.cumsum(split.unit_sizes) - split.unit_sizes
        words = split.unit_words[_spans(unit_starts[split.units], split.unit_sizes[split.units])]
        text = np.repeat(split.text, split.unit_sizes[split.units])
        return ids[_spans(starts[words], counts[words])], np.bincount(text, counts[words], len(texts)).astype(np.int64)


class Decoder:
    """Texts of token ids."""

    def __init__(self, vocabulary: Vocabulary):
        names = {i: t for t, i in vocabulary.ids.items()} | {i: t.encode() for t, i in vocabulary.special.items()}
        self.lengths = np.array([len(names.get(i, b"")) for i in range(max(names) + 1)], np.int64)
        self.letters = np.frombuffer(b"".join(names[i] for i in sorted(names)), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The text of each row of ids; bytes that are no UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        data = self.letters[_spans(self.starts[ids], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        texts = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        try:
            return texts.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``word, n``: how often each word stands in all texts of ``docs``."""
    special = vocabulary.special

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", SLICE_BYTES):
            split = split_texts(piece.column("text"), special)
            units = np.bincount(split.units, minlength=len(split.unit_sizes))
            n = np.bincount(split.unit_words, np.repeat(units, split.unit_sizes), len(split.words))
            yield pa.RecordBatch.from_arrays([split.words, pa.array(n.astype(np.int64))], ["word", "n"])

    counts = docs.select("text").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(~F.col("word").isin(list(special)))


def build_lexicon(docs: DataFrame, vocabulary: Vocabulary, share: float = LEXICON_SHARE) -> bytes:
    """Compile the frequent words of all texts; whether a word is among them changes speed, never results."""
    counted = fresh_dir(docs.sparkSession, "word-counts")
    count_words(docs, vocabulary).write.parquet(counted)
    counts = docs.sparkSession.read.parquet(counted)
    total = counts.agg(F.sum("n")).first()[0] or 0
    # At most 1 / share words can be as frequent as this.
    words = counts.where(F.col("n") >= max(2, total * share)).select("word").toArrow()["word"].combine_chunks()
    ids, sizes = Merges(vocabulary).join(words)
    return compile_lexicon({w.encode(): own.tolist() for w, own in zip(words.to_pylist(), np.split(ids, np.cumsum(sizes)[:-1]))})


def _id_lists(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(ids))


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Encode texts and turn the ids back: ``doc_id``, the columns to ``keep``, ``ids, decoded``.

    ``tokenizer`` is the path of a byte-level BPE file; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. A null or
    empty text has no ids and decodes to an empty one.
    """
    vocabulary = read_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, build_lexicon(docs, vocabulary)))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(*shared.value), Decoder(shared.value[0])
        for piece in slices(batches, "text", SLICE_BYTES):
            found = encoder.encode(piece.column("text"))
            own = [piece.column(c) for c in ("doc_id", *keep)]
            yield pa.RecordBatch.from_arrays([*own, _id_lists(*found), decoder.decode(*found)], ["doc_id", *keep, "ids", "decoded"])

    own = docs.select("doc_id", *keep, "text")
    schema = StructType([f for f in own.schema if f.name != "text"]).add("ids", ArrayType(IntegerType())).add("decoded", StringType())
    return own.mapInArrow(coded, schema)


def decode(coded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of the token ``ids``, to stored rows; null ids have an empty text."""
    shared = coded.sparkSession.sparkContext.broadcast(vocabulary)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                piece = batch.slice(start, 200)
                ids = piece.column("ids")
                texts = decoder.decode(ids.flatten().to_numpy(), ids.value_lengths().fill_null(0).to_numpy())
                yield pa.RecordBatch.from_arrays([*piece.columns, texts], [*piece.schema.names, "decoded"])

    return coded.mapInArrow(decoded, StructType(list(coded.schema)).add("decoded", StringType()))


def token_digests(coded: DataFrame) -> DataFrame:
    """Token count and digests of the ids and of the decoded text."""
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests for every row of the ``documents`` table."""
    return token_digests(encode_and_decode(read_table(spark, base, "documents").select("doc_id", "text")))
