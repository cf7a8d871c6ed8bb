"""Find licence notices in texts, also shortened or changed ones.

The words of all notices form one suffix automaton, whose states stand for
the word sequences that occur in them. A text is streamed through it: after
each word, the state tells the longest sequence ending there that some notice
holds too (the matching statistics). Long matches that stand in the order of
a notice are chained; the share of the notice that a chain covers tells
whether the text carries that licence.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from centroidal.llm.licence_notices import NOTICES, PHRASES
from centroidal.llm.rows import pack_columns
from centroidal.llm.words import Words, caseless_words, read_runs, slices
from centroidal.sources.tables import read_table

#: Words are runs of letters, digits and characters beyond ASCII.
KINDS, CODES = caseless_words("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: Matches of fewer words are not chained, and a chain ends where so many words of the text match nothing.
LEAST_MATCH, LARGEST_GAP = 3, 20
#: A notice counts as found when a chain covers this share of its words.
LEAST_COVER = 0.75

SPAN = StructType().add("label", StringType()).add("first_word", LongType()).add("last_word", LongType()).add("cover", DoubleType())
RESULTS = (
    StructType()
    .add("n_words", LongType())
    .add("n_base", LongType())
    .add("first_word", LongType())
    .add("last_word", LongType())
    .add("base_labels", StringType())
    .add("labels", StringType())
    .add("score", DoubleType())
    .add("spans", ArrayType(SPAN))
)


class Automaton(NamedTuple):
    """Suffix automaton of several word sequences.

    ``edges`` holds state * number of words + word, sorted, and ``targets``
    the states that these lead to. ``length`` and ``link`` are those of each
    state: its longest sequence, and the state of its longest suffix that
    occurs in more places. ``ends`` lists (sequence, words up to the end of
    the occurrence) for each state.
    """

    words: np.ndarray
    pairs: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    length: np.ndarray
    link: np.ndarray
    ends: list[list[tuple[int, int]]]


def _hashed(texts: Sequence[str]) -> Words:
    return read_runs(pa.array(texts, pa.string()), KINDS, CODES)[0]


def build_automaton(sequences: Sequence[np.ndarray]) -> Automaton:
    """The automaton of some rows of word hashes. Its size grows with their length, not with the texts scanned."""
    words = np.unique(np.concatenate(sequences))
    steps: list[dict[int, int]] = [{}]
    length, link, ends = [0], [-1], [[]]

    def state(words_up_to: int, like: int | None = None) -> int:
        steps.append({} if like is None else dict(steps[like]))
        length.append(words_up_to)
        link.append(0 if like is None else link[like])
        ends.append([])
        return len(steps) - 1

    def split(at: int, word: int) -> int:
        """The state of the sequences of ``at`` followed by ``word``, apart from longer ones that occur elsewhere."""
        old = steps[at][word]
        if length[old] == length[at] + 1:
            return old
        new = state(length[at] + 1, old)
        link[old] = new
        while at >= 0 and steps[at].get(word) == old:
            steps[at][word] = new
            at = link[at]
        return new

    for number, sequence in enumerate(sequences):
        last = 0
        for place, word in enumerate(np.searchsorted(words, sequence).tolist(), 1):
            if word in steps[last]:
                last = split(last, word)
            else:
                new, at = state(length[last] + 1), last
                while at >= 0 and word not in steps[at]:
                    steps[at][word] = new
                    at = link[at]
                if at >= 0:
                    link[new] = split(at, word)
                last = new
            ends[last].append((number, place))
    for at in sorted(range(1, len(steps)), key=length.__getitem__, reverse=True):
        ends[link[at]] += ends[at]
    ends[0] = []
    table = sorted((at * len(words) + word, to) for at, own in enumerate(steps) for word, to in own.items())
    edges, targets = np.array(table, np.int64).T
    pairs = np.unique(np.concatenate([_pairs(np.searchsorted(words, s), len(words)) for s in sequences]))
    return Automaton(words, pairs, edges, targets, np.array(length), np.array(link), ends)


def _pairs(words: np.ndarray, n: int) -> np.ndarray:
    return words[:-1].astype(np.int64) * n + words[1:]


def _within(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted table, and whether it does."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def matching_statistics(automaton: Automaton, texts: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(place, state, length)`` of the longest match ending at each word, where it has two words or more.

    Such matches lie in stretches of words of which each two neighbours stand
    together in some notice. All stretches of a batch are streamed at once.
    """
    n = len(automaton.words)
    known = np.flatnonzero(np.isin(texts.codes, automaton.words))
    word = np.searchsorted(automaton.words, texts.codes[known])
    text = np.searchsorted(texts.first, known, "right")
    joined = (np.diff(known) == 1) & (text[1:] == text[:-1])
    joined[joined] = _within(_pairs(word, n)[joined], automaton.pairs)[1]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]])))
    start, size = edges[::2], edges[1::2] - edges[::2] + 1
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    state, length = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    places, states, lengths = [], [], []
    for step in range(int(size[0]) if len(size) else 0):
        live = int(np.searchsorted(-size, -step, "left"))  # stretches with more words than that
        start, state, length = start[:live], state[:live], length[:live]
        todo = np.arange(live)
        while len(todo):
            at, found = _within(state[todo] * n + word[start[todo] + step], automaton.edges)
            state[todo[found]] = automaton.targets[at[found]]
            length[todo[found]] += 1
            todo = todo[~found]
            # Every word has an edge from the first state, so this ends.
            state[todo] = automaton.link[state[todo]]
            length[todo] = automaton.length[state[todo]]
        places.append(known[start + step])
        states.append(state.copy())
        lengths.append(length.copy())
    if not places:
        return (np.empty(0, np.int64),) * 3
    places, states, lengths = (np.concatenate(x) for x in (places, states, lengths))
    order = np.argsort(places)
    order = order[lengths[order] > 1]
    return places[order], states[order], lengths[order]


class Scanner:
    """Notices and phrases, ready to be found in batches of texts."""

    def __init__(self, notices: Mapping[str, Sequence[str]], phrases: Mapping[str, str]):
        named = [(label, text) for label, texts in notices.items() for text in texts]
        hashed = _hashed([text for _, text in named] + list(phrases.values()))
        sequences = np.split(hashed.codes, hashed.first[1:-1])
        if min(map(len, sequences)) < 2:
            raise ValueError("notices and phrases need two words or more")
        self.labels = [label for label, _ in named]
        self.sizes = [len(s) for s in sequences]
        self.phrases = list(phrases)
        self.automaton = build_automaton(sequences)
        # A phrase ends wherever the match is as long as it and its state stands for a suffix of the match.
        self.phrase_in = np.zeros((len(phrases), len(self.automaton.length)), bool)
        for k, size in enumerate(self.sizes[len(named) :]):
            own = {at for at, ends in enumerate(self.automaton.ends) if (len(named) + k, size) in ends}
            top = min((at for at in own if self.automaton.length[at] >= size), key=self.automaton.length.__getitem__)
            for at in range(len(self.automaton.length)):
                up = at
                while up > 0 and up != top:
                    up = self.automaton.link[up]
                self.phrase_in[k, at] = up == top

    def phrase_places(self, places: np.ndarray, states: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and first word of each occurrence of a phrase."""
        sizes = np.array(self.sizes[len(self.labels) :], np.int64)
        k, at = np.nonzero(self.phrase_in[:, states] & (lengths >= sizes[:, None]))
        return k, places[at] - sizes[k] + 1

    def chains(self, places: np.ndarray, states: np.ndarray, lengths: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Label, first and last word and share of each notice that the matches of one text cover, at least in part.

        ``places`` are the last words of matches that can't be continued, in
        order. Where chains overlap by more than half, only the one that covers
        most words stays.
        """
        breaks = np.flatnonzero((places - lengths + 1)[1:] - places[:-1] > LARGEST_GAP) + 1
        kept = []
        for group in np.split(np.arange(len(places)), breaks):
            found = self._chain([(int(places[i]), int(lengths[i]), self.automaton.ends[states[i]]) for i in group])
            own: list[tuple[str, int, int, float]] = []
            for _, cover, label, first, last in sorted(found, key=lambda x: (-x[0], -x[1], x[2])):
                if all(2 * (min(last, b) - max(first, a) + 1) <= last - first + 1 for _, a, b, _ in own):
                    own.append((label, first, last, cover))
            kept += own
        return kept

    def _chain(self, matches: list[tuple[int, int, list[tuple[int, int]]]]) -> list[tuple[int, float, str, int, int]]:
        """For each notice, the matches in its order that cover most of its words."""
        best: dict[int, np.ndarray] = {}
        for place, length, ends in matches:
            new = []
            for notice, end in ends:
                if notice >= len(self.labels):
                    continue
                # By words of the notice used so far: words covered, last and first word in the text.
                chain = best.setdefault(notice, np.tile(np.array([[0], [-1], [-1]]), self.sizes[notice] + 1))
                gain = np.minimum(np.minimum(length, end - np.arange(end)), place - chain[1, :end])
                before = int(np.argmax(chain[0, :end] + gain))
                first = chain[2, before] if chain[0, before] else place - length + 1
                new.append((notice, end, (chain[0, before] + gain[before], place, first)))
            for notice, end, value in new:
                if value[0] > best[notice][0, end]:
                    best[notice][:, end] = value
        found = []
        for notice, chain in best.items():
            covered, last, first = (int(x) for x in chain[:, np.argmax(chain[0])])
            found.append((covered, covered / self.sizes[notice], self.labels[notice], first, last))
        return found

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """The columns of ``RESULTS`` for each text."""
        words = read_runs(texts, KINDS, CODES)[0]
        places, states, lengths = matching_statistics(self.automaton, words)
        text_of = lambda at: np.searchsorted(words.first, at, "right") - 1
        phrase, first = self.phrase_places(places, states, lengths)
        whole = np.ones(len(places), bool)
        whole[:-1] = (places[1:] != places[:-1] + 1) | (lengths[1:] != lengths[:-1] + 1)
        whole &= lengths >= LEAST_MATCH
        places, states, lengths = places[whole], states[whole], lengths[whole]

        rows = [{"n_words": int(n), "n_base": 0, "base_labels": "", "labels": "", "score": 0.0, "spans": []} for n in np.diff(words.first)]
        order = np.argsort(first, kind="stable")
        phrase, first = phrase[order], first[order]
        for t, at in _by_text(text_of(first)):
            own = first[at] - words.first[t]
            base = sorted({self.phrases[k] for k in np.unique(phrase[at])})
            names = ",".join(base)
            rows[t] |= {"n_base": len(own), "first_word": int(own[0]), "last_word": int(own[-1]), "base_labels": names, "labels": names, "score": 1.0}
        for t, at in _by_text(text_of(places)):
            chains = self.chains(places[at] - words.first[t], states[at], lengths[at])
            spans = [c for c in chains if c[-1] >= LEAST_COVER]
            labels = {*filter(None, rows[t]["base_labels"].split(",")), *(label for label, *_ in spans)}
            score = max([rows[t]["score"], *(cover for *_, cover in chains)])
            rows[t] |= {"labels": ",".join(sorted(labels)), "score": score, "spans": [dict(zip(SPAN.names, c, strict=True)) for c in spans]}
        return pa.array(rows, to_arrow_type(RESULTS))


def _by_text(texts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each text of a sorted list, and its part of the list."""
    bounds = np.flatnonzero(np.diff(texts, prepend=-1, append=-1))
    return ((int(texts[a]), slice(a, b)) for a, b in zip(bounds, bounds[1:]))


def scan_licences(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Add the licences that each text names.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count
    as a-z. ``docs`` has ``doc_id`` and ``text``; the result adds

    * ``n_words``, and ``n_base``: the places where a phrase stands, with
      ``first_word`` and ``last_word``, where the first and the last one start;
    * ``base_labels``: the labels of these phrases; ``labels``: also those of
      the notices of which a chain of matches covers three quarters; both
      sorted and joined by commas;
    * ``spans``: these notices with their first and last word and the share covered;
    * ``score``: the largest share covered of any notice, 1 if a phrase stands in the text.

    Null and empty texts have no words, no labels and the score 0. Columns
    named like the results are replaced. Nothing is shuffled, and repeated
    rows give equal results.
    """
    scanner = Scanner(notices, phrases)
    packed, others = pack_columns(docs, "doc_id", "text", results=tuple(RESULTS.names))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            columns = [*piece.columns, *scanner.scan(piece.column("text")).flatten()]
            yield pa.RecordBatch.from_arrays(columns, [*packed_names, *RESULTS.names])

    packed_names = packed.columns
    found = packed.mapInArrow(scan, StructType([*packed.schema, *RESULTS]))
    return found.select("doc_id", "text", *others, *RESULTS.names)


def scan_documents(spark: SparkSession, base: str) -> DataFrame:
    """Licences named in the whole texts of all documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return scan_licences(docs).drop("text")
