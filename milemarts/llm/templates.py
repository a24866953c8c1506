"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts are made canonical word by word: numbers, names (capitalised inside a
sentence) and units (after a number) become typed placeholders, other words are
lower-cased. A capitalised word that opens a sentence may be either, so it is
looked up as a plain word and as a name. Runs of five canonical words (three for short items) are looked
up among those of the benchmark. Around a hit, the item is aligned with the
document word by word, in the item's order, so a changed word costs that word
only. What fills an item's slots must be consistent: a changed value of the item
stands for one value in the document throughout, as in a re-parameterised question.
A document holds an item if most of its words are aligned, or a long stretch
of unchanged ones. Items of under five words, or of little but placeholders, are
looked up by their plain words, numbers included, and only unchanged words count.

The benchmark's run hashes go to all tasks in blocks of bounded size, so a
larger benchmark means more passes over the documents, not more memory.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarts.llm.words import ALPHANUMERIC, Texts, byte_class, find_words, hash_shingles, hash_words, slices, texts_of
from milemarts.sources import tables

#: Canonical words in a run.
WIDTH = 5
#: Canonical words in a run of items so short that one changed word may leave no longer run.
SHORT_WIDTH = 3
#: Share of an item's words that a document must hold.
LEAST_SHARE = 0.8
#: Unchanged words in one stretch that are enough without that share: this part of the item, or so many.
STRETCH_SHARE, STRETCH_WORDS = 0.75, 13
#: Words compared at a time.
COMPARED = 1 << 20
#: Text of benchmark items sent to the tasks at a time.
BLOCK_BYTES = 2 << 20

UNITS = "km m cm mm mile miles feet inches kg g mg pounds tons litres liters ml gallons seconds minutes hours days weeks months years dollars euros cents percent degrees"

_DIGIT, _UPPER = byte_class((0x30, 0x39)), byte_class((0x41, 0x5A))
_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n:\""))
_NUMBER, _NAME, _UNIT = (np.uint64(v) for v in (0x4E554D4245523031, 0x4E414D4530303032, 0x554E495430303033))

SCHEMA = "doc_id long, item_id long, share double, first_word long, last_word long, changed_slots int"
TYPES = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("share", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("changed_slots", pa.int32())])


def _hash_text(text: str) -> np.ndarray:
    texts = Texts(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))
    return hash_words(texts, find_words(texts, ALPHANUMERIC))


_UNIT_HASHES = _hash_text(UNITS)


#: Places in the benchmark that a text's runs may have before items are looked at by their words first.
MANY_PLACES = 20_000


class Canonical:
    """Canonical words of several texts, with the plain word behind each slot."""

    def __init__(self, texts: Texts):
        words = find_words(texts, ALPHANUMERIC)
        plain, data = hash_words(texts, words), texts.data
        before = np.concatenate([words.starts[:1], words.ends[:-1]]) if len(words.starts) else words.starts
        opens = np.zeros(len(plain) + 1, dtype=bool)
        opens[words.first[:-1]] = True
        ends_before = np.concatenate([[0], np.cumsum(_SENTENCE_END[data])])
        opens = opens[:-1] | (ends_before[words.starts] > ends_before[before])
        digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
        number = digits[words.ends] - digits[words.starts] == words.ends - words.starts
        # 1,000 and 3.5 are one number each.
        joined = np.zeros(len(plain), dtype=bool)
        joined[1:] = number[1:] & number[:-1] & (words.starts[1:] - words.ends[:-1] == 1) & ~opens[1:]
        dots = np.flatnonzero(number[1:] & number[:-1] & (words.starts[1:] - words.ends[:-1] == 1)) + 1
        joined[dots] |= np.isin(data[words.starts[dots] - 1], list(b".,"))
        joined[words.first[:-1][words.first[:-1] < len(plain)]] = False
        name = _UPPER[data[words.starts]] & ~opens & ~number
        unit = np.zeros(len(plain), dtype=bool)
        after_number = np.flatnonzero(number[:-1]) + 1 if len(plain) else np.zeros(0, np.int64)
        unit[after_number] = np.isin(plain[after_number], _UNIT_HASHES) & ~opens[after_number]
        canonical = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, plain)))
        keep = ~joined
        kept_before = np.concatenate([[0], np.cumsum(keep)])
        self.first = kept_before[words.first]
        self.slot = (number | unit | name)[keep]
        # A number of several parts is told apart by all of them.
        part = np.arange(len(plain)) - np.maximum.accumulate(np.where(keep, np.arange(len(plain)), 0))
        self.plain = np.add.reduceat(plain * (2 * part + 1).astype(np.uint64), np.flatnonzero(keep)) if len(plain) else plain
        self.words = canonical[keep]
        self.may_name = (_UPPER[data[words.starts]] & ~number & ~unit)[keep]

    def runs(self, width: int, reading: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first word and number of slots of each run of ``width`` words.

        They are read as "plain" words or canonical, with sentence-opening
        capitalised words as "words" or as "names".
        """
        names = reading == "names"
        read = self.plain if reading == "plain" else np.where(self.may_name, _NAME, self.words) if names else self.words
        hashes, at = hash_shingles(read, self.first, width)
        counts = np.diff(at)
        starts = np.arange(at[-1]) + np.repeat(self.first[:-1] - at[:-1], counts)
        whole = np.repeat(np.diff(self.first) >= width, counts)
        starts, slots = starts[whole], np.concatenate([[0], np.cumsum(self.slot | self.may_name if names else self.slot)])
        return hashes[whole], starts, slots[starts + width] - slots[starts]


class Benchmark:
    """Items of one block, and where each of their runs occurs."""

    def __init__(self, ids: list[int], text: pa.Array):
        self.ids, self.items = ids, Canonical(texts_of(text))
        self.sizes = np.diff(self.items.first)
        self.longest = int(self.sizes.max(initial=0))
        self.kinds, hashes, places = [], [], []
        self.exact = np.ones(len(ids), dtype=bool)
        for width, reading, most in ((w, r, m) for w, m in ((WIDTH, self.longest), (SHORT_WIDTH, 2 * WIDTH)) for r in ("words", "names")):
            runs, starts, slots = self.items.runs(width, reading)
            # A run of little but placeholders would match too much.
            use = (slots <= width // 2) & (self.sizes[self._item_at(starts)] <= most)
            if (width, reading) == (WIDTH, "words"):
                self.exact[self._item_at(starts[use])] = False
            use &= ~self.exact[self._item_at(starts)]
            if use.any():
                self.kinds.append((width, reading))
                hashes.append(runs[use])
                places.append(starts[use])
        for width in range(1, WIDTH + 1):
            # Shorter items are one window of their own length.
            runs, starts, _ = self.items.runs(width, "plain")
            item = self._item_at(starts)
            use = self.exact[item] & (np.minimum(self.sizes[item], WIDTH) == width)
            if use.any():
                self.kinds.append((width, "plain"))
                hashes.append(runs[use])
                places.append(starts[use])
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.places = self.hashes[order], np.concatenate([np.zeros(0, np.int64), *places])[order]
        self.low = np.zeros(1 << 18, dtype=bool)
        self.low[(self.hashes & np.uint64(0x3FFFF)).astype(np.int64)] = True

    def _item_at(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.items.first, places, side="right") - 1

    def hits(self, texts: Canonical) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words of runs that some item has, in order, and the range of their places in the benchmark."""
        found = [(np.zeros(0, np.int64),) * 3]
        for kind in self.kinds:
            runs, starts, _ = texts.runs(*kind)
            maybe = np.flatnonzero(self.low[(runs & np.uint64(0x3FFFF)).astype(np.int64)])
            left, right = (np.searchsorted(self.hashes, runs[maybe], side=side) for side in ("left", "right"))
            hit = right > left
            found.append((starts[maybe[hit]], left[hit], right[hit]))
        at, left, right = (np.concatenate(part) for part in zip(*found))
        order = np.argsort(at, kind="stable")
        return at[order], left[order], right[order]

    def _equal_words(self, texts: Canonical, row: int, item: np.ndarray, start: np.ndarray) -> np.ndarray:
        """How many words of each item the text has in place if the item's first word stands at ``start``."""
        begin, end = texts.first[row], texts.first[row + 1]
        out = [np.zeros(0, np.int64)]
        for part in np.array_split(np.arange(len(item)), 1 + int(self.sizes[item].sum()) // COMPARED):
            if len(part):
                size = self.sizes[item[part]]
                into = np.cumsum(size) - size
                word = np.arange(size.sum()) - np.repeat(into, size)
                here = np.repeat(start[part], size) + word
                there, own = np.clip(here, begin, end - 1), np.repeat(self.items.first[item[part]], size) + word
                same = (texts.words[there] == self.items.words[own]) | (texts.plain[there] == self.items.plain[own]) | (texts.may_name[there] & self.items.may_name[own])
                out.append(np.add.reduceat((same & (here >= begin) & (here < end)).astype(np.int64), into))
        return np.concatenate(out)

    def _align(self, number: int, texts: Canonical, begin: int, end: int) -> np.ndarray:
        """For each word of the item, the word from ``begin`` to ``end`` it is aligned with, or -1."""
        own = slice(self.items.first[number], self.items.first[number + 1])
        at = np.full(self.sizes[number], -1)
        item, text = (x.plain if self.exact[number] else x.words for x in (self.items, texts))
        for i, j, n in SequenceMatcher(None, item[own].tolist(), text[begin:end].tolist(), autojunk=False).get_matching_blocks():
            at[i : i + n] = np.arange(begin + j, begin + j + n)
        if not self.exact[number]:
            # Names left over, as one of the two opens a sentence, belong beside their neighbours.
            used = set(at.tolist())
            for i in np.flatnonzero((at < 0) & self.items.may_name[own]).tolist():
                beside = [int(at[k]) + i - k for k in (i - 1, i + 1) if 0 <= k < len(at) and at[k] >= 0]
                free = [j for j in beside if begin <= j < end and j not in used and texts.may_name[j]]
                if free:
                    at[i] = free[0]
                    used.add(free[0])
        return at

    def _cover(self, number: int, texts: Canonical, begin: int, end: int) -> tuple[float, int, int, int] | None:
        """Share of the item that the words from ``begin`` to ``end`` hold, its first and last word, changed values; None if too little."""
        at = self._align(number, texts, begin, end)
        own = slice(self.items.first[number], self.items.first[number + 1])
        plain, slot = self.items.plain[own], self.items.slot[own]
        covered = at >= 0
        unchanged = covered & (plain == texts.plain[at])
        votes = defaultdict(Counter)
        changed = np.flatnonzero(covered & ~unchanged).tolist()
        for i in changed:
            votes[int(plain[i])][int(texts.plain[at[i]])] += 1
        filling = {value: max(seen.items(), key=lambda x: (x[1], -x[0]))[0] for value, seen in votes.items()}
        for i in changed:
            if int(texts.plain[at[i]]) != filling[int(plain[i])]:
                # Filled in two ways: the words around it speak of something else. A word that opens a sentence may just be another word.
                around = WIDTH // 2 if slot[i] else 0
                covered[max(0, i - around) : i + around + 1] = False
        share = float(covered.mean())
        stretch = np.cumsum(~covered | (np.diff(at, prepend=at[0] - 1) != 1))
        longest = np.bincount(stretch, weights=covered & unchanged).max()
        if share < LEAST_SHARE and longest < min(STRETCH_WORDS, STRETCH_SHARE * len(at)):
            return None
        return share, int(at[covered].min()), int(at[covered].max()), len(filling)

    def _possible(self, texts: Canonical, begin: int, end: int) -> np.ndarray:
        """Whether a text has enough of each item's words, wherever they stand, to hold the item."""
        own, there = self.items, slice(begin, end)
        present = np.isin(own.words, texts.words[there]) | np.isin(own.plain, texts.plain[there]) | own.may_name
        before = np.concatenate([[0], np.cumsum(present)])
        share = (before[own.first[1:]] - before[own.first[:-1]]) / np.maximum(self.sizes, 1)
        # Words since the last one that is missing, within the item.
        word = np.arange(len(present))
        start = np.maximum(np.maximum.accumulate(np.where(present, 0, word + 1)), np.repeat(own.first[:-1], self.sizes))
        longest = np.zeros(len(self.ids), np.int64)
        np.maximum.at(longest, np.repeat(np.arange(len(self.ids)), self.sizes), word + 1 - start)
        return (share >= LEAST_SHARE) | (longest >= np.minimum(STRETCH_WORDS, STRETCH_SHARE * self.sizes))

    def match(self, texts: Canonical, row: int, at: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple]:
        """Items that a text holds: id, share, first and last word, changed values."""
        begin, end = int(texts.first[row]), int(texts.first[row + 1])
        places = self.places
        if (right - left).sum() > MANY_PLACES:
            # A phrase that many items share: leave out those whose other words are not there.
            keep = self._possible(texts, begin, end)[self._item_at(places)]
            before = np.concatenate([[0], np.cumsum(keep)])
            places, left, right = places[keep], before[left], before[right]
        counts = right - left
        place = places[np.arange(counts.sum()) + np.repeat(left - np.cumsum(counts) + counts, counts)]
        item = self._item_at(place)
        # Where the item's first word would stand, counted from the earliest such place.
        start = np.repeat(at, counts) - (place - self.items.first[item]) - begin + self.longest
        span = end - begin + self.longest + 1
        item, start = np.divmod(np.unique(item * span + start), span)
        equal = self._equal_words(texts, row, item, start + begin - self.longest)
        # One copy of an item spans little more than its length, so its hits share one of two overlapping stretches.
        stretch = start // (self.sizes[item] + WIDTH)
        groups, which = np.unique(np.concatenate([item * (span + 1) + stretch, item * (span + 1) + stretch + 1]), return_inverse=True)
        start, number = np.tile(start, 2), groups // (span + 1)
        words = np.bincount(which, weights=np.tile(equal, 2), minlength=len(groups))
        first, last = np.full(len(groups), span), np.zeros(len(groups), np.int64)
        np.minimum.at(first, which, start)
        np.maximum.at(last, which, start)
        best = {}
        for group in np.flatnonzero(words >= np.minimum(STRETCH_WORDS, self.sizes[number] / 2)).tolist():
            i = int(number[group])
            if i in best and best[i][0] == 1:
                continue
            from_word = int(first[group]) + begin - self.longest
            to_word = int(last[group]) + begin - self.longest + int(self.sizes[i])
            found = self._cover(i, texts, max(begin, from_word), min(end, to_word))
            if found and (i not in best or found[0] > best[i][0]):
                best[i] = found
        return [(self.ids[i], share, a - begin, b - begin, changed) for i, (share, a, b, changed) in best.items()]


def _matches(benchmark: Benchmark, batch: pa.RecordBatch) -> Iterator[tuple[int, list[tuple]]]:
    """Rows of the batch that hold benchmark items, and those items."""
    texts = Canonical(texts_of(batch["text"]))
    hits = benchmark.hits(texts)
    rows, bounds = np.unique(np.searchsorted(texts.first, hits[0], side="right") - 1, return_index=True)
    for row, a, b in zip(rows.tolist(), bounds.tolist(), [*bounds[1:].tolist(), len(hits[0])]):
        found = benchmark.match(texts, row, *(part[a:b] for part in hits))
        if found:
            yield row, found


def _find(ids: list[int], text: pa.Array) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(ids, text)
        for batch in slices(batches, "text"):
            rows = [(batch["doc_id"][row].as_py(), *item) for row, found in _matches(benchmark, batch) for item in found]
            columns = zip(*rows) if rows else [[] for _ in TYPES]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, TYPES)], schema=TYPES)

    return run


def _drop(ids: list[int], text: pa.Array) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(ids, text)
        for batch in slices(batches, "text"):
            keep = np.ones(len(batch), dtype=bool)
            keep[[row for row, _ in _matches(benchmark, batch)]] = False
            yield batch.filter(pa.array(keep))

    return run


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], pa.Array]]:
    """Ids and texts of the benchmark's items, in blocks of about ``BLOCK_BYTES``; at least one block."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(F.col("text").isNotNull())
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield part["item_id"].to_pylist(), part["text"].combine_chunks() if len(part) else pa.array([], pa.string())


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in documents: doc_id, item_id, share of the item's words, place, changed slot values.

    Whole documents are compared with every item of any number. Null and
    empty texts hold nothing; an item with fewer than five words is found
    wherever its words follow each other.
    Repeated items and documents give repeated rows. Rows without doc_id are
    reported with a null id.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = tables.fresh_dir(documents.sparkSession, "benchmark")
    for block in _blocks(benchmark):
        texts.mapInArrow(_find(*block), SCHEMA).write.mode("append").parquet(path)
    return documents.sparkSession.read.parquet(path)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for block in _blocks(benchmark):
        documents = documents.mapInArrow(_drop(*block), documents.schema)
    return documents
