"""Personal data in texts: exact patterns, and a skip-chain conditional random field for what they miss.

Patterns find e-mail and IP addresses, card and phone numbers in their full
form. People also write them in part: "+1 (555) 010-7788" at the top of a text is
"010-7788" further down. The random field labels every word with a digit or an
@ sign. Neighbouring words share potentials, and so do distant words that are
equal or end in the same digits, so a label found in one place reaches the
others. Words that a pattern matched keep its label.

The potentials are fitted one kind at a time (piecewise) on words that the
patterns labelled in a bounded sample of documents. Labels are inferred by loopy
message passing with a fixed number of rounds, for many documents at once; no
edge joins two documents, so each is labelled from its own text alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarts.llm.words import NOT_BLANK, Texts, byte_class, find_words, slices, texts_of

#: Kinds of personal data, in the order in which they are listed; label 0 stands for none.
KINDS = ("email", "ip", "card", "phone")
#: Documents used for fitting, and the length up to which one is among them.
SAMPLE_TEXTS = 2000
SAMPLE_BYTES = 32 << 10
#: Probability from which on a word that no pattern matched is taken as personal data.
LEAST_PROBABILITY = 0.9
#: Rounds of message passing.
ROUNDS = 8

SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

_LABELS = 1 + len(KINDS)
_DIGIT = byte_class((0x30, 0x39))
_MARKED = _DIGIT | byte_class((0x40, 0x40))
#: Digits at the end by which two words are similar, and the least length of words that are compared at all.
_SAME_DIGITS = 7
_SAME_LENGTH = 6

#: How much more likely two similar words are to have one label than two. The patterns
#: do not label numbers written in part, so this is set, not fitted.
_AGREEMENT = np.exp(4.0)
#: How sure the label of a word is that a pattern matched, as a log-odds ratio.
_CERTAIN = 20.0

_LOCAL_PART = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(rb"[^0-9]+")
_NO_LETTER_OR_DIGIT = re.compile(rb"[^0-9A-Za-z\x80-\xff]+")
#: Stands around words without being part of a number or an address.
_AROUND = b".,;:!?\"'()[]{}<>|*$%#=~`"

Span = tuple[int, int, int]


def passes_luhn(digits: bytes) -> bool:
    """Whether the last digit is the right check digit for those before it."""
    values = [d - ord("0") for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def pattern_spans(text: bytes) -> list[Span]:
    """Personal data in its full form: (kind, start, end) in bytes, by kind and start.

    Spans of one kind never overlap, those of two kinds may. The time taken
    grows in proportion to the text, whatever it holds.
    """
    found = []
    at, free = text.find(b"@"), 0
    while at >= 0:
        # The part before the @ sign is read backwards; no earlier start could reach past this sign.
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((0, start, free))
        at = text.find(b"@", free)
    for m in _IP.finditer(text):
        parts = [p.lstrip(b"0") for p in m[0].split(b".")]
        if all(len(p) < 4 and int(p or b"0") < 256 for p in parts):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub(b"", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NO_DIGIT.sub(b"", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


@dataclass
class Graph:
    """Words with a digit or an @ sign in several texts, and the edges between them.

    ``labels`` holds the kind that a pattern found (from 1), 0 for none and -1
    for words that are similar to a labelled one, which nothing is known of.
    ``next_to`` and ``similar`` are pairs of words.
    """

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    labels: np.ndarray
    next_to: np.ndarray
    similar: np.ndarray


_CONTEXTS = 64
_SIZES = np.array([1, 3, 5, 7, 8, 13, 20])
_N_FEATURES = 11 + len(_SIZES) + _CONTEXTS


def _features(word: bytes, digits: bytes, before: bytes, joined_before: bool, joined_after: bool) -> list[int]:
    """Numbers of the properties that a word has: its form, its neighbours and the word before it."""
    parts = word.split(b".")
    four = len(parts) == 4 and all(p.isdigit() for p in parts)
    flags = [
        True, b"@" in word, len(digits) < len(_NO_LETTER_OR_DIGIT.sub(b"", word)), four and all(len(p) < 4 and int(p) < 256 for p in parts), four,
        b"-" in word, word[:1] == b"+", len(digits) > 12 and passes_luhn(digits), joined_before, joined_after, b"/" in word,
    ]
    size = len(flags) + int(np.searchsorted(_SIZES, len(digits), side="right")) - 1
    context = len(flags) + len(_SIZES) + sum(_NO_LETTER_OR_DIGIT.sub(b"", before[-40:]).lower()) % _CONTEXTS
    return [*(i for i, flag in enumerate(flags) if flag), *([size] if digits else []), context]


def build_graph(texts: Texts, spans: list[list[Span]]) -> Graph:
    """The graph of several texts, given what the patterns found in each."""
    words = find_words(texts, NOT_BLANK)
    marks = np.concatenate([[0], np.cumsum(_MARKED[texts.data])])
    nodes = np.flatnonzero(marks[words.ends] > marks[words.starts])
    text = np.searchsorted(words.first, nodes, side="right") - 1
    adjacent = (np.diff(nodes) == 1) & (np.diff(text) == 0)
    next_to = np.stack([np.flatnonzero(adjacent), np.flatnonzero(adjacent) + 1], axis=1)
    labels = np.zeros(len(nodes), dtype=np.int64)
    for i, own in enumerate(spans):
        for kind, start, end in own:
            begin = texts.offsets[i]
            labels[np.searchsorted(words.ends[nodes], begin + start, side="right") : np.searchsorted(words.starts[nodes], begin + end)] = kind + 1

    features = np.zeros((len(nodes), _N_FEATURES), dtype=np.float32)
    starts, ends = words.starts[nodes], words.ends[nodes]
    similar, seen, in_text = [], {}, -1
    for n, (word, t) in enumerate(zip(nodes.tolist(), text.tolist())):
        raw = texts.data[starts[n] : ends[n]].tobytes()
        core = raw.lstrip(_AROUND)
        starts[n] += len(raw) - len(core)
        core = core.rstrip(_AROUND)
        ends[n] = starts[n] + len(core)
        digits = _NO_DIGIT.sub(b"", core)
        before = texts.data[words.starts[word - 1] : words.ends[word - 1]].tobytes() if word > words.first[t] else b""
        features[n, _features(core, digits, before, n > 0 and adjacent[n - 1], n < len(adjacent) and adjacent[n])] = 1
        if t != in_text:
            seen, in_text = {}, t
        plain = _NO_LETTER_OR_DIGIT.sub(b"", core).lower()
        for key in {(False, plain)} if len(digits) < _SAME_DIGITS else {(False, plain), (True, digits[-_SAME_DIGITS:])}:
            if len(key[1]) >= _SAME_LENGTH and seen.setdefault(key, n) != n:
                similar.append((seen[key], n))
    similar = np.unique(np.array(similar, dtype=np.int64).reshape(-1, 2), axis=0)
    for a, b in (similar.T, similar.T[::-1]):
        labels[b[(labels[a] > 0) & (labels[b] == 0)]] = -1
    return Graph(text, starts, ends, features, labels, next_to, similar)


@dataclass
class RandomField:
    """Log-potentials: of a word's features and labels, and of neighbouring words' labels."""

    weights: np.ndarray
    neighbours: np.ndarray


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def fit(texts: list[bytes], steps: int = 400) -> RandomField:
    """Fit the potentials on what the patterns find in the texts; equal input gives an equal field.

    Words and pairs of neighbours are fitted apart. Without texts every word
    that no pattern matched is most likely of no kind.
    """
    joined = Texts(np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64))
    graph = build_graph(joined, [pattern_spans(t) for t in texts])
    known = graph.labels >= 0
    features, wanted = graph.features[known], np.eye(_LABELS)[graph.labels[known]]
    weights = np.zeros((_N_FEATURES, _LABELS))
    weights[0, 0] = 3.0
    prior, speed = weights.copy(), np.zeros_like(weights)
    for _ in range(steps if len(features) else 0):
        gradient = features.T @ (np.exp(_log_softmax(features @ weights)) - wanted) / len(features) + 1e-4 * (weights - prior)
        speed = 0.9 * speed - gradient
        weights = weights + speed
    # How much more often two labels stand side by side than their shares would make them.
    pairs = graph.labels[graph.next_to]
    pairs = pairs[(pairs >= 0).all(axis=1)]
    counts = np.bincount(pairs @ [_LABELS, 1], minlength=_LABELS**2).reshape(_LABELS, _LABELS)
    share = np.bincount(graph.labels[known], minlength=_LABELS) + 1.0
    expected = np.outer(share, share) / share.sum() ** 2
    # A few pairs as expected are added, so that little evidence changes little.
    neighbours = np.log((counts + counts.T + 20 * expected) / (counts.sum() * 2 + 20) / expected)
    return RandomField(weights, np.clip(neighbours, -4, 4))


def label_probabilities(field: RandomField, graph: Graph) -> np.ndarray:
    """The probability of each label for each word, after ``ROUNDS`` rounds of loopy message passing."""
    own = _log_softmax(graph.features @ field.weights)
    fixed = np.flatnonzero(graph.labels > 0)
    own[fixed] = -_CERTAIN
    own[fixed, graph.labels[fixed]] = 0
    agree = np.log(np.where(np.eye(_LABELS, dtype=bool), _AGREEMENT, 1))
    edges = np.concatenate([graph.next_to, graph.similar])
    potentials = np.stack([field.neighbours, agree])[np.repeat([0, 1], [len(graph.next_to), len(graph.similar)])]
    n = len(edges)
    # Every edge carries a message each way; message i + n answers message i.
    source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
    potentials = np.concatenate([potentials, potentials])
    messages = np.zeros((2 * n, _LABELS))
    believed = own
    for _ in range(ROUNDS if n else 0):
        others = believed[source] - np.roll(messages, n, axis=0)
        sent = others[:, :, None] + potentials
        most = sent.max(axis=1)
        messages = 0.5 * messages + 0.5 * _log_softmax(most + np.log(np.exp(sent - most[:, None]).sum(axis=1)))
        believed = own.copy()
        np.add.at(believed, target, messages)
    return np.exp(_log_softmax(believed))


def _could_be(kind: int, text: bytes) -> bool:
    """Whether a text has what its kind needs at least: an @ sign, four numbers, or the right number of digits."""
    numbers = [n for n in _NO_DIGIT.split(text) if n]
    digits = sum(map(len, numbers))
    return (b"@" in text, len(numbers) == 4, 12 <= digits <= 19, 7 <= digits <= 15)[kind]


def _added_spans(field: RandomField, graph: Graph, texts: Texts) -> list[tuple[int, Span]]:
    """(text, span) of each run of neighbouring words that no pattern matched and that surely have one label."""
    probability = label_probabilities(field, graph)
    label = probability.argmax(axis=1)
    sure = (graph.labels <= 0) & (label > 0) & (probability.max(axis=1) >= LEAST_PROBABILITY) & (graph.ends > graph.starts)
    joined = np.zeros(len(label) + 1, dtype=bool)
    joined[graph.next_to[:, 1]] = True
    out = []
    for n in np.flatnonzero(sure).tolist():
        if out and joined[n] and sure[n - 1] and label[n - 1] == label[n]:
            out[-1] = (out[-1][0], (*out[-1][1][:2], int(graph.ends[n])))
        else:
            out.append((int(graph.text[n]), (int(label[n]) - 1, int(graph.starts[n]), int(graph.ends[n]))))
    return [(text, (kind, a, b)) for text, (kind, a, b) in out if _could_be(kind, texts.data[a:b].tobytes())]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def find_in_texts(field: RandomField, texts: Texts) -> list[tuple[list[Span], list[Span]]]:
    """For each text what the patterns find, and what the field adds; places are in characters."""
    marks = np.concatenate([[0], np.cumsum(_MARKED[texts.data])])
    holding = np.flatnonzero(np.diff(marks[texts.offsets]))
    found = [([], []) for _ in range(len(texts.offsets) - 1)]
    if not len(holding):
        return found
    # Only texts with a digit or an @ sign are looked at further.
    parts = [texts.data[texts.offsets[i] : texts.offsets[i + 1]] for i in holding.tolist()]
    some = Texts(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]))
    characters = np.concatenate([[0], np.cumsum((some.data & 0xC0) != 0x80)])
    spans = [pattern_spans(p.tobytes()) for p in parts]
    place = lambda at, i: int(characters[at] - characters[some.offsets[i]])
    for i, own in enumerate(spans):
        begin = int(some.offsets[i])
        found[holding[i]][0].extend((kind, place(begin + a, i), place(begin + b, i)) for kind, a, b in own)
    for i, (kind, a, b) in _added_spans(field, build_graph(some, spans), some):
        found[holding[i]][1].append((kind, place(a, i), place(b, i)))
    return found


def _find(field: RandomField) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = find_in_texts(field, texts_of(batch["text"]))
            counts = np.array([np.bincount([k for k, _, _ in base], minlength=len(KINDS)) for base, _ in found], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], *map(pa.array, counts.T),
                pa.array([hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found]),
                pa.array([_written(base + added) for base, added in found]),
            ], names=["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return run


def fit_on(documents: DataFrame, sample_texts: int = SAMPLE_TEXTS, sample_bytes: int = SAMPLE_BYTES) -> RandomField:
    """Fit on at most ``sample_texts`` documents of at most ``sample_bytes`` each that hold a digit or an @ sign."""
    short = documents.where((F.octet_length("text") <= sample_bytes) & F.col("text").rlike("[0-9@]"))
    # Ids are drawn before texts are read.
    drawn = short.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts).distinct()
    rows = short.join(F.broadcast(drawn), "doc_id").select(F.col("text").cast("binary").alias("text"), F.xxhash64("doc_id").alias("order"))
    return fit([bytes(r["text"]) for r in rows.orderBy("order", "text").limit(sample_texts).collect()])


def find_personal_data(documents: DataFrame, field: RandomField) -> DataFrame:
    """Personal data in the whole text of every document.

    Columns: doc_id; n_email, n_ip, n_card, n_phone (found by the patterns);
    base_sha256 (of the patterns' spans as ``kind:start:end``, joined by commas, in
    the order of ``KINDS`` and places); spans (the same list with what the random
    field adds, as text). Places count characters, ends are exclusive. A null
    text counts as empty and holds nothing. Every row is looked at by itself,
    repeated ones too; other columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_find(field), SCHEMA)
