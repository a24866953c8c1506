"""Encode whole texts with a byte-level BPE tokenizer, each distinct word once.

A byte-level BPE tokenizer never joins bytes across a single white-space
character that stands between two words, nor a letter with the punctuation
after it, so a text may be cut there. Words repeat a lot; each distinct piece goes through the tokenizer once per worker
(while it is remembered) and whole texts are put together from the pieces'
ids with numpy. Strings of added tokens, such as ``<|endoftext|>``, are found first
and stay whole. The ids are those of encoding each text as a whole.
"""

from __future__ import annotations

import itertools
import json
import os
import re

import numpy as np
import pyarrow as pa

from milemarts.llm.words import NOT_BLANK, Texts, byte_class, texts_of

#: Distinct pieces a worker remembers before it forgets those that did not come up again.
REMEMBERED = 400_000
#: Bytes given to the tokenizer as one text.
JOINED_BYTES = 1 << 15
_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
#: All ASCII punctuation but the apostrophe, which the tokenizer joins to letters after it.
_PUNCTUATION = byte_class((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def _may_end_unicode_space(data: np.ndarray) -> np.ndarray:
    """Whether a non-ASCII white-space character may end at each byte (C2 xx, E1-E3 xx xx)."""
    out = np.zeros(len(data), dtype=bool)
    out[1:] |= data[:-1] == 0xC2
    out[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    return out


def cut_pieces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the pieces (with the end of the last), and which of them can be joined to others.

    A joinable piece is one white-space character, then text that neither
    starts nor ends with white space.
    """
    data, n = texts.data, len(texts.data)
    blank = ~NOT_BLANK[data]
    ends_space = blank | _may_end_unicode_space(data)
    starts_space = blank | (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
    cut = np.zeros(n, dtype=bool)
    cut[1:-1] = blank[1:-1] & ~ends_space[:-2] & ~starts_space[2:]
    inner = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    single = cut.copy()
    single[inner] = False  # the character before it belongs to another text
    cut[1:] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
    cut[inner] = True
    cut[:1] = True
    starts = np.flatnonzero(cut)
    bounds = np.append(starts, n)
    ends = bounds[1:] - 1
    return bounds, single[starts] & ~ends_space[ends]


class WordEncoder:
    """Encodes batches of texts with the tokenizer file at ``path``.

    Strings of added tokens stand for these tokens, or with ``added_as_text`` for themselves.
    """

    def __init__(self, path: str, added_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = added_as_text
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        vocab, added = stored["model"]["vocab"], stored.get("added_tokens") or []
        # The vocabulary writes one character for each byte of a token.
        self.token_bytes = np.zeros(max([*vocab.values(), *(t["id"] for t in added)]) + 1, dtype=np.int64)
        for token, i in vocab.items():
            self.token_bytes[i] = len(token)
        added = [] if added_as_text else added
        strings = sorted((t["content"].encode() for t in added), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, strings))) if strings else None
        # Tokens that look at the text around them need the whole text.
        self.needs_text = any(t.get(k) for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
        # Joined pieces could spell a token that has white space.
        self.may_join = not any(c.isspace() for t in added for c in t["content"])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, dtype=np.uint16 if len(self.token_bytes) <= 1 << 16 else np.uint32)
        self.used = 0
        self.bounds = np.zeros(1 << 20, dtype=np.int64)
        self.again = np.zeros(1 << 20, dtype=bool)

    def _forget_rare(self) -> None:
        """Keep the pieces that came up again since the last time, unless they alone fill half of the memory."""
        kept = np.flatnonzero(self.again[: len(self.known)])
        if len(kept) > REMEMBERED // 2:
            return self._forget()
        pieces, begin = list(self.known), self.bounds[kept]
        count = self.bounds[kept + 1] - begin
        out_at = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - out_at[:-1], count) + np.arange(out_at[-1])]
        self._forget()
        self._remember([pieces[i] for i in kept.tolist()], ids, count)

    def _remember(self, pieces: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        at = len(self.known)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while at + len(pieces) >= len(self.bounds):
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
            self.again = np.concatenate([self.again, np.zeros_like(self.again)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.bounds[at + 1 : at + 1 + len(pieces)] = self.used + np.cumsum(counts)
        self.used += len(ids)
        self.known.update(zip(pieces, range(at, at + len(pieces))))

    def _learn(self, joined: list[str], n_bytes: np.ndarray, alone: list[str]) -> None:
        encode = self.tokenizer.encode_batch_fast
        if joined:
            ends = np.cumsum(n_bytes)
            cuts = np.flatnonzero(np.diff(ends // JOINED_BYTES, prepend=0)).tolist()
            groups = ["".join(joined[a:b]) for a, b in zip([0, *cuts], [*cuts, len(joined)]) if a < b]
            ids = np.concatenate([np.array(e.ids, np.int64) for i in range(0, len(groups), 8) for e in encode(groups[i : i + 8], add_special_tokens=False)])
            upto = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends, side="right")
            self._remember(joined, ids, np.diff(upto, prepend=0))
        if alone:
            parts = [np.array(e.ids, np.int64) for i in range(0, len(alone), 64) for e in encode(alone[i : i + 64], add_special_tokens=False)]
            self._remember(alone, np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts)))

    def _added_spans(self, texts: Texts) -> np.ndarray:
        """Start and end of each added token in the texts, or of the texts that have one if it needs them whole."""
        out, at, data = [], 0, texts.data.tobytes()
        while self.added and (found := self.added.search(data, at)):
            text = int(np.searchsorted(texts.offsets, found.start(), side="right"))
            begin, end = int(texts.offsets[text - 1]), int(texts.offsets[text])
            inside = self.added.match(data, found.start(), end)  # not across two texts
            if inside:
                out.append((begin, end) if self.needs_text else inside.span())
            at = out[-1][1] if inside else found.start() + 1
        return np.array(out, dtype=np.int64).reshape(-1, 2)

    def _pieces(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """``cut_pieces`` with every added token as a piece, and what stands between them cut like texts."""
        spans = self._added_spans(texts)
        bounds, joinable = cut_pieces(Texts(texts.data, np.sort(np.concatenate([texts.offsets, spans.ravel()]))))
        span = np.searchsorted(spans[:, 0], bounds) - 1  # the last one that starts before
        keep = np.ones(len(bounds), dtype=bool)
        if len(spans):
            keep = (span < 0) | (bounds >= spans[span, 1])
        return bounds[keep], joinable[keep[:-1]] & self.may_join

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin (with the end of the last)."""
        if not len(texts.data):
            return np.zeros(0, self.ids.dtype), np.zeros(len(texts.offsets), np.int64)
        if len(self.known) > REMEMBERED:
            self._forget_rare()
        bounds, joinable = self._pieces(texts)
        pieces = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(texts.data)))
        coded = pieces.dictionary_encode()
        distinct, which = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        can_join = np.zeros(len(distinct), dtype=bool)
        can_join[which] = joinable  # the same piece may also open a text, where it reads the same
        entry = np.fromiter(map(self.known.get, distinct, itertools.repeat(-1)), np.int64, len(distinct))
        new = entry < 0
        self.again[entry[~new]] = True
        join, alone = np.flatnonzero(new & can_join), np.flatnonzero(new & ~can_join)
        at = len(self.known)
        entry[join] = at + np.arange(len(join))
        entry[alone] = at + len(join) + np.arange(len(alone))
        n_bytes = np.diff(texts_of(coded.dictionary).offsets)
        self._learn([distinct[i] for i in join.tolist()], n_bytes[join], [distinct[i] for i in alone.tolist()])
        begin = self.bounds[entry][which]
        count = (self.bounds[entry + 1] - self.bounds[entry])[which]
        out_at = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - out_at[:-1], count) + np.arange(out_at[-1])]
        return ids, out_at[np.searchsorted(bounds, texts.offsets)]
