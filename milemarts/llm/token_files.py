"""Write documents as compressed token-id shards and read them back.

Documents are range-partitioned and sorted by id, encoded as whole texts, and
packed into shards of a few MB of text (see ``grammar``). Shards are rows of a
Parquet table, written by Spark's own committer, so a lost executor or a
repeated task leaves no partial or double shard, on any storage Spark writes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milemarts.llm import grammar
from milemarts.llm.words import slices, texts_of

#: Closes every document.
END_ID = 2
#: Text packed into one shard; a longer document has a shard of its own.
SHARD_TEXT_BYTES = 2 << 20

SHARD_SCHEMA = "part int, shard int, doc_ids array<long>, n_tokens long, data binary"
_encoders: dict[str, object] = {}


def _encoder(path: str):
    """The worker's encoder, kept from task to task with the words it knows."""
    from milemarts.llm.tokens import WordEncoder

    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _pack(tokenizer_path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_path), TaskContext.get().partitionId()
        for n, batch in enumerate(slices(batches, "text", SHARD_TEXT_BYTES)):
            ids, starts = encoder.encode(texts_of(batch["text"]))
            shard = grammar.compress(ids, starts, len(encoder.token_bytes), end_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([n], pa.int32()), pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())), pa.array([int(shard.n_tokens.sum())], pa.int64()), pa.array([shard.to_bytes()], pa.binary())],
                names=["part", "shard", "doc_ids", "n_tokens", "data"],
            )

    return run


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Store the ids of all documents, in ascending doc_id order, as shards at ``path``.

    A null text counts as empty and holds only its end id; documents without
    doc_id come first; documents with equal ids stand next to each other, by
    text. An empty table stores no shard. Other columns are not stored.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(_pack(tokenizer_path, end_id), SHARD_SCHEMA).write.parquet(path)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            shard = grammar.Shard.from_bytes(batch["data"][row].as_buffer())
            table = shard.expansions()
            n = len(shard.n_tokens)
            sums = np.fromiter((zlib.crc32(shard.decode(i, table)) for i in range(n)), np.int64, n)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(batch["part"][row], n), pa.repeat(batch["shard"][row], n), batch["doc_ids"][row].values, pa.array(np.cumsum(shard.n_tokens) - shard.n_tokens), pa.array(shard.n_tokens), pa.array(sums)],
                names=["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"],
            )


def read_digests(shards: DataFrame) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    Every document is decoded from its shard; the checksum is over its ids as
    little-endian unsigned 32-bit integers, the end id included.
    """
    documents = shards.select("part", "shard", "doc_ids", "data").mapInArrow(_unpack, "part int, shard int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    before = F.sum("n_tokens").over(Window.orderBy("part", "shard")) - F.col("n_tokens")  # one row per shard
    starts = shards.select("part", "shard", before.alias("before"))
    return documents.join(starts, ["part", "shard"]).select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
