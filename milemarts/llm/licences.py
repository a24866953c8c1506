"""Find licence notices in documents with a suffix automaton of licence texts.

The automaton holds every run of words of all licence phrases and notices.
Reading a document word by word gives its matching statistics: the longest run
ending at each word that some notice contains. A phrase occurs where it is a
suffix of that run. Long runs are chained, in the order of the notice, into
the part of a notice that the document covers.

Most words of a document occur in no notice and only reset the automaton, so
they are skipped with numpy; the automaton reads the few stretches in which
at least three licence words follow each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from milemarts.llm.words import ALPHANUMERIC, Texts, find_words, hash_words, slices, texts_of

#: Short phrases that name a licence wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

_MIT_WARRANTY = (
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability "
    "fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable for any claim damages or other liability"
)
_UNLICENSE = (
    "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or distribute this software "
    "either in source code form or as a compiled binary for any purpose commercial or non commercial and by any means"
)

#: Notices and parts of common licences, recognised also when cut or altered.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction": "mit",
    "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so": "mit",
    _MIT_WARRANTY: "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer redistributions in binary form must reproduce the above copyright notice": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    _UNLICENSE: "unlicense",
    f"{_UNLICENSE} {_MIT_WARRANTY}": "unlicense",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation": "agpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa",
}
#: Words of a match that counts towards a notice.
LONG_MATCH = 4
#: Words between two matches of one chain, at most.
CHAIN_GAP = 16
#: Part of a notice that a chain must cover.
LEAST_COVER = 0.6

SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, spans array<struct<label:string,first_word:long,last_word:long,cover:double>>"
_SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("cover", pa.float64())])


class LicenceAutomaton:
    """Suffix automaton over the words of several texts, with phrases to report exactly."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES):
        self.next, self.link, self.length, self.places = [{}], [-1], [0], [{}]
        texts = [*((label, phrase.split(), True) for phrase, label in phrases.items()), *((label, text.split(), False) for text, label in notices.items())]
        self.sizes = [len(words) for _, words, _ in texts]
        self.labels = [label for label, _, _ in texts]
        for number, (_, words, _) in enumerate(texts):
            state = 0
            for at, word in enumerate(words):
                state = self._extend(state, word)
                self.places[state].setdefault(number, at)
        # A shorter run occurs wherever the longer runs that end with it do.
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for number, at in self.places[state].items():
                above = self.places[self.link[state]]
                above[number] = min(at, above.get(number, at))
        ends: dict[int, list[tuple[int, str]]] = {}
        for label, words, is_phrase in texts:
            if is_phrase:
                state = 0
                for word in words:
                    state = self.next[state][word]
                ends.setdefault(state, []).append((len(words), label))
        self.phrases = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=lambda s: self.length[s]):
            self.phrases[state] = self.phrases[self.link[state]] + ends.get(state, [])
        self.vocabulary = sorted({word for _, words, _ in texts for word in words})

    def _add(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.places.append({})
        return len(self.next) - 1

    def _split(self, state: int, target: int, word: str) -> int:
        """Give the shorter runs of ``target`` a state of their own and return it."""
        clone = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: str) -> int:
        """The state of the text read so far plus ``word``."""
        if word in self.next[last]:
            target = self.next[last][word]
            return target if self.length[target] == self.length[last] + 1 else self._split(last, target, word)
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state != -1:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, target, word)
        return new

    def statistics(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest known run that ends with it."""
        state, length = 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            else:
                state, length = 0, 0
            yield state, length

    def scan(self, words: list[str], first: int) -> tuple[list[tuple[int, str]], list[tuple[int, int, int, int]]]:
        """Phrases (start, label) and long matches (notice, place in it, start, length) of a stretch."""
        phrases, matches = [], []
        found = list(self.statistics(words))
        for i, (state, length) in enumerate(found):
            phrases += [(first + i - size + 1, label) for size, label in self.phrases[state] if size <= length]
            if length >= LONG_MATCH and (i + 1 == len(found) or found[i + 1][1] != length + 1):
                matches += [(number, at - length + 1, first + i - length + 1, length) for number, at in self.places[state].items() if at - length + 1 >= 0]
        return phrases, matches

    def chain(self, matches: list[tuple[int, int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Notices covered well enough: label, first and last word in the document, cover.

        Licences share much of their wording. Of notices that overlap, the one
        covered best stays; of equally covered ones, that with more words.
        """
        out, open_chains = [], {}

        def close(number: int) -> None:
            covered, first, last, _ = open_chains.pop(number)
            cover = covered / self.sizes[number]
            if cover >= LEAST_COVER:
                out.append((first, last, min(1.0, cover), self.sizes[number], self.labels[number]))

        for number, at, start, length in sorted(matches, key=lambda m: (m[2], -m[3])):
            if number in open_chains:
                covered, first, last, reached = open_chains[number]
                overlap = max(0, last + 1 - start, reached - at)
                if start - last <= CHAIN_GAP and at + length > reached:
                    open_chains[number] = (covered + max(0, length - overlap), first, max(last, start + length - 1), at + length)
                    continue
                if start <= last:
                    continue
                close(number)
            open_chains[number] = (length, start, start + length - 1, at + length)
        for number in list(open_chains):
            close(number)
        kept, together, reached = [], [], -1
        for found in [*sorted(out), None]:
            if found is None or found[0] > reached:
                # Nothing before this word overlaps anything after it.
                for first, last, cover, _, label in sorted(together, key=lambda s: (-s[2], -s[3], s)):
                    if all(last < k[1] or k[2] < first for k in kept[-len(together) :]):
                        kept.append((label, first, last, cover))
                together = []
            if found:
                together.append(found)
                reached = max(reached, found[1])
        return sorted(kept, key=lambda s: (s[1], s[0]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = LicenceAutomaton()
    raw = [w.encode() for w in automaton.vocabulary]
    known = Texts(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(w) for w in raw])]))
    hashes = np.sort(hash_words(known, find_words(known, ALPHANUMERIC)))
    low = np.zeros(1 << 16, dtype=bool)
    low[(hashes & np.uint64(0xFFFF)).astype(np.int64)] = True
    for batch in slices(batches, "text"):
        texts = texts_of(batch["text"])
        words = find_words(texts, ALPHANUMERIC)
        own = hash_words(texts, words)
        maybe = np.flatnonzero(low[(own & np.uint64(0xFFFF)).astype(np.int64)])
        maybe = maybe[hashes[np.minimum(np.searchsorted(hashes, own[maybe]), len(hashes) - 1)] == own[maybe]]
        document = np.searchsorted(words.first, maybe, side="right") - 1
        breaks = np.flatnonzero((np.diff(maybe) != 1) | (np.diff(document) != 0)) + 1
        begins, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(maybe)]])
        phrases, matches = {}, {}
        for a, b in zip(begins.tolist(), ends.tolist()):
            if b - a < 3:
                continue
            doc, first = int(document[a]), int(maybe[a])
            stretch = [texts.data[words.starts[w] : words.ends[w]].tobytes().lower().decode() for w in range(first, first + b - a)]
            found, long_ones = automaton.scan(stretch, first - int(words.first[doc]))
            phrases.setdefault(doc, []).extend(found)
            matches.setdefault(doc, []).extend(long_ones)
        rows = []
        for doc, (doc_id, n_words) in enumerate(zip(batch["doc_id"].to_pylist(), words.counts().tolist())):
            base, spans = phrases.get(doc, []), automaton.chain(matches.get(doc, []))
            starts, base_labels = [s for s, _ in base], {label for _, label in base}
            score = 1.0 if base else max((s[3] for s in spans), default=0.0)
            rows.append((doc_id, n_words, len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(base_labels)), ",".join(sorted(base_labels | {s[0] for s in spans})), score, [dict(zip(("label", "first_word", "last_word", "cover"), s)) for s in spans]))
        kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.float64(), pa.list_(_SPAN)]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])


def scan_licences(documents: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document, one row each.

    ``n_base`` counts the places of the short phrases, ``first_word`` and
    ``last_word`` are the smallest and largest start (words from 0), null if
    there is none. ``labels`` adds notices whose chained matches cover enough
    of them; ``score`` is 1 for a phrase, else the best cover. A null or
    empty text has no words and no labels.
    """
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_scan, SCHEMA)
