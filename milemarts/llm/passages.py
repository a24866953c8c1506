"""Remove passages that repeat across documents, by hashing sentences and lines.

Texts are cut at line ends, sentence ends and the ends of longer clauses, since
repeated passages are also pasted into the middle of lines. Each unit is normalised (lower case, single
blanks) and hashed; digests are grouped over the whole corpus, and the
occurrence that ranks first (smallest doc_id, then position) is kept. Later
occurrences go if neighbouring repeated units add up to a passage of
``LEAST_WORDS``, or of ``LEAST_LETTERS`` in scripts without blanks between words:
a short sentence that many texts happen to share stays. Spans keep the offsets
of the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milemarts.sources import tables

#: Words that a removed passage has at least.
LEAST_WORDS = 20
#: The same for Chinese, Japanese, Thai and other scripts that put no blanks between words, in letters.
LEAST_LETTERS = 40
#: Words or such letters of a clause that ends a unit; the items of a list are shorter and stay together.
CLAUSE_WORDS, CLAUSE_LETTERS = 6, 12
_LETTERS = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_UNSPACED = re.compile(f"[{_LETTERS}]")
#: A line end, a sentence end (one full stop, exclamation or question mark before white space, or one of another script), or else a clause end.
_END = re.compile(r"\n|(?<![.!?])[.!?](?=\s)|[。！？｡．؟۔।॥።။។]|([,;:](?=\s)|[，、；：､،؛]|(?<=[" + _LETTERS + r"])[ \u3000])")

UNIT_SCHEMA = "doc_id long, text_key long, unit int, start int, stop int, n_words int, n_letters int, digest long, check long"
UNIT_TYPES = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("unit", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("n_words", pa.int32()), ("n_letters", pa.int32()), ("digest", pa.int64()), ("check", pa.int64())])


def _ends(text: str, unspaced: bool) -> Iterator[int]:
    """Where the units of a text end."""
    clause = 0
    for m in _END.finditer(text):
        part, clause = (text[clause : m.end()] if m[1] else ""), m.end()
        if not m[1] or len(part.split()) >= CLAUSE_WORDS or unspaced and len(_UNSPACED.findall(part)) >= CLAUSE_LETTERS:
            yield clause
    yield len(text)


def units_of(text: str) -> list[tuple[int, int, int, int, bytes]]:
    """Start, end, words, letters of scripts without blanks, and 16-byte digest of each unit that has words."""
    out, start, unspaced = [], 0, not text.isascii() and bool(_UNSPACED.search(text))
    for end in _ends(text, unspaced):
        unit = text[start:end]
        words = unit.split()
        if words:
            letters = len(_UNSPACED.findall(unit)) if unspaced else 0
            out.append((start, end, len(words), letters, hashlib.blake2b(" ".join(words).lower().encode(), digest_size=16).digest()))
        start = end
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"]):
            text = text.as_py() or ""
            found = units_of(text)
            if not found:
                continue
            n = len(found)
            start, stop, words, letters, digests = zip(*found)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(n, 2)
            columns = [pa.repeat(doc_id, n), pa.repeat(key, n), np.arange(n), start, stop, words, letters, halves[:, 0], halves[:, 1]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, UNIT_TYPES)], schema=UNIT_TYPES)


def _document_keys() -> list[Column]:
    """What tells documents apart: doc_id, and a hash of the text where ids repeat."""
    return [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")]


def repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """Passages to remove: doc_id, start and stop (characters of the original text), n_words, kept_doc_id.

    ``kept_doc_id`` has the first occurrence of the passage's first unit.
    Null and empty texts have no units. Rows equal in doc_id and text count
    as one document, so a repeated row is not cut because of itself; documents
    without doc_id rank first.
    """
    spark, path = documents.sparkSession, tables.fresh_dir(documents.sparkSession, "passages")
    documents.select(*_document_keys(), "text").mapInArrow(_cut, UNIT_SCHEMA).write.parquet(f"{path}/units")
    units = spark.read.parquet(f"{path}/units")
    place = F.struct("doc_id", "text_key", "unit")
    first = units.groupBy("digest", "check").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    # Stored, so that the join deals out its rows anew and can split those of a very common line.
    first.write.parquet(f"{path}/first")
    later = units.join(spark.read.parquet(f"{path}/first"), ["digest", "check"]).where(place != F.col("first"))
    own = ["doc_id", "text_key"]
    # Units without a gap between them share (unit - rank).
    run = F.col("unit") - F.dense_rank().over(Window.partitionBy(*own).orderBy("unit"))
    once = later.dropDuplicates([*own, "unit"]).withColumn("run", run)
    return (
        once.groupBy(*own, "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.sum("n_words").alias("n_words"), F.sum("n_letters").alias("n_letters"), F.min_by("first", "unit").alias("first"))
        .where((F.col("n_words") >= least_words) | (F.col("n_letters") >= least_letters))
        .select("doc_id", "start", "stop", "n_words", F.col("first.doc_id").alias("kept_doc_id"), "text_key")
    )


def cut_spans(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """The text without the given character spans."""
    if not text or not spans:
        return text
    out, at = [], 0
    for start, stop in sorted(spans):
        out.append(text[at:start])
        at = max(at, stop)
    return "".join([*out, text[at:]])


@F.pandas_udf(T.StringType())
def _without_spans(texts: pd.Series, removed: pd.Series) -> pd.Series:
    return pd.Series([cut_spans(t, [] if spans is None else [(s["start"], s["stop"]) for s in spans]) for t, spans in zip(texts, removed)], dtype=object)


def _spans_by_document(passages: DataFrame) -> DataFrame:
    """The removed spans of each document in one row; a text's own length bounds their number."""
    spans = F.sort_array(F.collect_list(F.struct("start", "stop", "n_words", "kept_doc_id"))).alias("_removed")
    return passages.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(spans)


def _with_spans(documents: DataFrame, passages: DataFrame, how: str) -> DataFrame:
    """Each document as ``_row``, with ``_text`` and its spans in ``_removed``."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row")
    keyed = documents.select(row, *_document_keys(), F.col("text").alias("_text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return keyed.join(_spans_by_document(passages), same, how)


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents without the passages that ``repeated_passages`` found in them.

    All rows and columns stay; only ``text`` changes. Texts may end up empty,
    and null texts stay null. The places of what was removed are in ``passages``.
    """
    cut = _with_spans(documents, passages, "left").withColumn("_cut", _without_spans("_text", "_removed"))
    return cut.select(*[F.col("_cut").alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in documents.columns])


def cut_documents(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Only the documents that lose passages: doc_id, removed (places in the original text and who keeps them), text."""
    return _with_spans(documents, passages, "inner").select("doc_id", F.col("_removed").alias("removed"), _without_spans("_text", "_removed").alias("text"))
