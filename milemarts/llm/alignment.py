"""Alignment of two tokenizers over a corpus: which token ids stand for the same text, and how often.

Both tokenizers cut the same bytes. Where tokens of both end at one byte, the
text falls into groups; two tokens are linked if their bytes overlap. How many
documents hold an id pair tells how well the two vocabularies correspond.

Copies need no work of their own: documents are shuffled by their full text,
each distinct text is encoded and aligned once, its pairs count as often as the
text occurs, and the measures are joined back to the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milemarts.llm.tokens import WordEncoder
from milemarts.llm.words import Texts, slices, texts_of
from milemarts.sources import tables

_ALIGNED_SCHEMA = (
    "number long, text_sha256 string, copies long, n_a long, n_b long, n_groups long, n_links long, "
    "groups_sha256 string, pairs array<long>, links array<int>"
)
#: An id takes at most so many bits in a pair.
ID_BITS = 20
#: Measures of a document, all 0 for one without tokens.
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

_tokenizers: dict[tuple[str, str], TokenizerPair] = {}


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters stand for themselves; the other bytes, in ascending
    order, are written as the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Ids:
    """Token ids of several texts; text i has values[at[i]:at[i+1]]."""

    values: np.ndarray
    at: np.ndarray

    def of(self, keep: np.ndarray) -> Ids:
        """The same without the ids of some texts."""
        counts = np.diff(self.at)
        return Ids(self.values[np.repeat(keep, counts)], np.concatenate([[0], np.cumsum(counts * keep)]))


class Spelling:
    """The bytes that each id of a vocabulary stands for."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens])
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def texts(self, ids: Ids) -> Texts:
        """What the ids spell."""
        sizes = self.sizes[ids.values]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return Texts(self._bytes[np.repeat(self._starts[ids.values] - ends[:-1], sizes) + np.arange(ends[-1])], ends[ids.at])


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a piece tokenizer with byte fallback (B), both given plain text.

    B puts a space before each text, so A is given the text with one.
    """

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = WordEncoder(a_path, added_as_text=True), SentencePieceProcessor(model_file=b_path)
        byte_of, tokens = _byte_of_character(), [b""] * len(self.a.token_bytes)
        for token, i in self.a.tokenizer.get_vocab().items():
            tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.a_spelling = Spelling(tokens)
        self.b_spelling = Spelling([bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode() for piece, is_byte in pieces])

    def encode(self, column: pa.Array) -> tuple[Ids, Ids]:
        """The ids of each text by A and by B; none where their bytes are not those of the text."""
        column = column.fill_null("")
        spaced = texts_of(pc.binary_join_element_wise(pa.scalar(" ", column.type), column, pa.scalar("", column.type)))
        a = Ids(*self.a.encode(spaced))
        of_b = [np.array(ids, dtype=np.int64) for ids in self.b.encode(column.to_pylist(), num_threads=1)]
        b = Ids(np.concatenate([np.zeros(0, np.int64), *of_b]), np.concatenate([[0], np.cumsum([len(ids) for ids in of_b])]).astype(np.int64))
        keep = np.diff(spaced.offsets) > 1
        for spelling, ids in ((self.a_spelling, a), (self.b_spelling, b)):
            keep &= _same_texts(spelling.texts(ids), spaced)
        return a.of(keep), b.of(keep)


def _same_texts(a: Texts, b: Texts) -> np.ndarray:
    """Whether each text of ``a`` has the bytes of that of ``b``."""
    if np.array_equal(a.offsets, b.offsets) and np.array_equal(a.data, b.data):
        return np.ones(len(a.offsets) - 1, dtype=bool)
    spans = zip(a.offsets[:-1], a.offsets[1:], b.offsets[:-1], b.offsets[1:])
    return np.array([np.array_equal(a.data[i:j], b.data[k:m]) for i, j, k, m in spans], dtype=bool)


def _tokenizers_of(a_path: str, b_path: str) -> TokenizerPair:
    """The worker's tokenizers, kept from task to task."""
    if (a_path, b_path) not in _tokenizers:
        _tokenizers[a_path, b_path] = TokenizerPair(a_path, b_path)
    return _tokenizers[a_path, b_path]


@dataclass
class Alignment:
    """How the ids of several texts correspond.

    Text i has ``groups[i]`` groups, written out as ``written[i]``. Its linked
    id pairs are ``pairs[at[i]:at[i+1]]``, each once, with the number of links in
    ``links``; a pair is A's id shifted by ``ID_BITS`` plus B's id.
    """

    groups: np.ndarray
    written: list[bytes]
    pairs: np.ndarray
    links: np.ndarray
    at: np.ndarray


def _write_groups(ids: np.ndarray, separators: np.ndarray, first: np.ndarray) -> list[bytes]:
    """The ids of each text as decimal numbers, each but a text's last followed by its separator."""
    ids = ids.astype(np.int32)
    places = 10 ** np.arange(len(str(int(ids.max(initial=0)))), dtype=np.int32)[::-1]
    characters = np.empty((len(ids), len(places) + 1), dtype=np.uint8)
    characters[:, :-1] = ids[:, None] // places % 10 + ord("0")
    characters[:, -1] = separators
    shown = np.ones(characters.shape, dtype=bool)
    shown[:, : len(places) - 1] = ids[:, None] >= places[:-1]
    shown[first[1:][np.diff(first) > 0] - 1, -1] = False
    ends = np.concatenate([[0], np.cumsum(shown.sum(axis=1))])[first].tolist()
    flat = characters[shown].tobytes()
    return [flat[a:b] for a, b in zip(ends[:-1], ends[1:])]


def align(a_ids: Ids, b_ids: Ids, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Alignment:
    """Align the ids that A and B give the same texts; ``a_sizes`` and ``b_sizes`` hold the bytes of each id."""
    a, b, n_texts = a_ids.values.astype(np.int64), b_ids.values, len(a_ids.at) - 1
    a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    # What ends at each byte, and how much of it ended before.
    n = int(a_ends[-1]) + 1 if len(a) else 1
    of_a, of_b = np.zeros((2, n), dtype=bool)
    of_a[a_ends], of_b[b_ends] = True, True
    before = lambda ending: np.cumsum(ending) - ending
    common = before(of_a & of_b)
    text_of_a = np.repeat(np.arange(n_texts), np.diff(a_ids.at))

    # Between two neighbouring ends lies the overlap of exactly one A token and one B token.
    ends = np.flatnonzero(of_a | of_b)
    link_a, link_b = before(of_a)[ends], before(of_b)[ends]
    keys, links = np.unique((text_of_a[link_a] << 2 * ID_BITS) + (a[link_a] << ID_BITS) + b[link_b], return_counts=True)
    at = np.searchsorted(keys, np.arange(n_texts + 1) << 2 * ID_BITS)

    # Ids by group, A's before B's.
    group = np.concatenate([common[a_ends], common[b_ends]])
    side = np.repeat([0, 1], [len(a), len(b)])
    order = np.argsort(2 * group + side, kind="stable")
    group, side, ids = group[order], side[order], np.concatenate([a, b])[order]
    same_group, same_side = np.diff(group, append=-1) == 0, np.diff(side, append=-1) == 0
    separators = np.where(same_group, np.where(same_side, ord(","), ord("|")), ord(";"))
    groups = np.bincount(text_of_a[(of_a & of_b)[a_ends]], minlength=n_texts)
    return Alignment(groups, _write_groups(ids, separators, a_ids.at + b_ids.at), keys & (1 << 2 * ID_BITS) - 1, links, at)


def _align_texts(a_path: str, b_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = _tokenizers_of(a_path, b_path), TaskContext.get().partitionId() << 33
        for batch in slices(batches, "text"):
            a, b = pair.encode(batch["text"])
            found = align(a, b, pair.a_spelling.sizes, pair.b_spelling.sizes)
            n_a, n_b = np.diff(a.at), np.diff(b.at)
            offsets = pa.array(found.at.astype(np.int32))
            columns = {
                "number": pa.array(number + np.arange(len(batch))),
                "text_sha256": batch["text_sha256"], "copies": batch["copies"],
                "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(found.groups.astype(np.int64)),
                "n_links": pa.array(n_a + n_b - found.groups),
                "groups_sha256": pa.array([hashlib.sha256(text).hexdigest() if text else "" for text in found.written]),
                "pairs": pa.ListArray.from_arrays(offsets, pa.array(found.pairs)),
                "links": pa.ListArray.from_arrays(offsets, pa.array(found.links.astype(np.int32))),
            }
            number += len(batch)
            yield pa.RecordBatch.from_pydict(columns)

    return run


def align_distinct_texts(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Every distinct text of the documents once, with its number of copies, aligned; stored, so it is done once."""
    spark, path = documents.sparkSession, tables.fresh_dir(documents.sparkSession, "alignment")
    distinct = documents.where(F.octet_length("text") > 0).groupBy("text").agg(F.count("*").alias("copies"))
    distinct = distinct.select("text", F.sha2("text", 256).alias("text_sha256"), "copies")
    distinct.mapInArrow(_align_texts(a_path, b_path), _ALIGNED_SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, documents (how many hold it linked) and is_best (whether no pair of its A id is in more)."""
    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("documents"))
    # An A id has no more pairs than B has ids.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    return counts.withColumn("is_best", F.col("documents") == most)


def alignment_measures(documents: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per document: how tokenizer A's ids correspond to B's, and how common these links are in the corpus.

    ``a_path`` is a byte-level BPE vocabulary for the tokenizers library,
    ``b_path`` a piece model with byte fallback. Columns: doc_id; n_a, n_b (ids),
    n_groups, n_links; n_best (links whose pair is in as many documents as any
    pair of the same A id); count_sum (over links, documents with that pair);
    groups_sha256 (of ``a1,a2|b1;a3|b2,b3``). Null and empty texts, and texts
    that a tokenizer does not keep byte for byte, have no tokens: zeros and ''.
    Every row is a document, repeated ids and rows without doc_id included;
    other columns are ignored.
    """
    aligned = align_distinct_texts(documents, a_path, b_path)
    # Two vocabularies can have over a billion pairs, so these are never broadcast.
    linked = aligned.select("number", F.inline(F.arrays_zip("pairs", "links"))).withColumnRenamed("pairs", "pair").join(pair_counts(aligned).hint("merge"), "pair")
    sums = linked.groupBy("number").agg(
        F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum")
    )
    measured = aligned.drop("pairs", "links", "copies").join(sums, "number", "left").drop("number")
    own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2("text", 256).alias("text_sha256"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in MEASURES]
    return own.join(measured, "text_sha256", "left").select("doc_id", *counts, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
