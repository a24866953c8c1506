"""Ranked lexical search: the best-matching documents of each query item, by pipelined term partitioning.

The index is split by term. Every term belongs to one owner, the rarest terms
to the first. Items travel in bundles from owner to owner and carry a sparse
accumulator, the partial scores of the documents found so far; each owner adds
the contributions of its own terms. The last one selects the best documents.

All scores are whole numbers, so the order of additions does not matter.
Between two owners an item drops the documents that can no longer reach its
best ones, even if they held all terms still to come.

Documents are dealt into blocks of bounded size, and a bundle meets the terms
of one block at a time (``cogroup``). A word that every document holds is
therefore spread over all blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milemarts.llm.words import ALPHANUMERIC, Texts, find_words, hash_words, slices, texts_of
from milemarts.sources import tables

#: Documents in a block, and items in a bundle (on average).
BLOCK = 4096
BUNDLE = 256
#: The first owner has the terms in at most this share of the documents, and so on.
OWNER_SHARES = (1 / 64, 1 / 8, 1)
#: Terms are dealt to owners by the top bits of their hash; the table of owners has a fixed size.
SLOT_BITS = 20
#: No term adds more than its weight times this.
_MOST = 1_000_000
_NO_OWNER = 255

_INDEX_SCHEMA = "owner int, block long, place int, doc_id long, terms array<long>, factors array<int>"
_ITEM_SCHEMA = "bundle long, block long, item_id long, terms array<long>, weights array<long>, owners array<int>, places array<int>, scores array<long>"
_FOUND_SCHEMA = "item_id long, doc_id long, score long"


def _slots(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slot(term):
    return F.shiftrightunsigned(term, 64 - SLOT_BITS)


def _postings(texts: Texts, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; then text, term and occurrences of every distinct wanted term, by term."""
    words = find_words(texts, ALPHANUMERIC)
    terms, sizes = hash_words(texts, words), words.counts()
    text = np.repeat(np.arange(len(sizes)), sizes)
    keep = wanted[_slots(terms)]
    terms, text = terms[keep], text[keep]
    order = np.argsort(terms, kind="stable")
    terms, text = terms[order], text[order]
    new = np.ones(len(terms), dtype=bool)
    new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    return sizes, text[starts], terms[starts], np.diff(np.append(starts, len(terms)))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    every = np.ones(1 << SLOT_BITS, dtype=bool)
    for batch in slices(batches, "text"):
        _, item, terms, _ = _postings(texts_of(batch["text"]), every)
        yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(item)), pa.array(terms.view(np.int64))], names=["item_id", "term"])


def _count(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents with each wanted term; the row without term has all documents with terms, and all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, _, terms, _ = _postings(texts_of(batch["text"]), wanted)
            distinct, documents = np.unique(terms, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "term": pa.array([None, *distinct.view(np.int64).tolist()], pa.int64()),
                "documents": pa.array([int((sizes > 0).sum()), *documents.tolist()], pa.int64()),
                "occurrences": pa.array([int(sizes.sum()), *[0] * len(distinct)], pa.int64()),
            })

    return run


def _index(owner_of_slot: np.ndarray, documents: int, occurrences: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each owner, a row per document with its terms there and what each adds per unit of weight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId() << 32, 0
        for batch in slices(batches, "text"):
            sizes, text, terms, times = _postings(texts_of(batch["text"]), owner_of_slot != _NO_OWNER)
            length = 100 - 90 + 90 * sizes * documents // occurrences
            factors = 1_000_000_000 * times // (1000 * times + 8 * length[text])
            owners = owner_of_slot[_slots(terms)]
            order = np.lexsort((text, owners))
            text, terms, factors, owners = text[order], terms[order], factors[order], owners[order]
            place = seen + np.arange(len(batch))
            for owner in range(len(OWNER_SHARES)):
                first, last = np.searchsorted(owners, [owner, owner + 1])
                at = pa.array(np.searchsorted(text[first:last], np.arange(len(batch) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(batch), owner, dtype=np.int32)), pa.array(part + place // BLOCK), pa.array((place % BLOCK).astype(np.int32)), batch["doc_id"],
                    pa.ListArray.from_arrays(at, pa.array(terms[first:last].view(np.int64))),
                    pa.ListArray.from_arrays(at, pa.array(factors[first:last].astype(np.int32))),
                ], names=["owner", "block", "place", "doc_id", "terms", "factors"])
            seen += len(batch)

    return run


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a list column, and the row of each."""
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _visit(owner: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What one owner does with a bundle and the documents of a block; the last one returns the k best of each item."""
    last = owner == len(OWNER_SHARES) - 1

    def run(items: pa.Table, documents: pa.Table) -> pa.Table:
        doc_ids, places = documents["doc_id"].to_numpy(), documents["place"].to_numpy()
        terms, row = _flat(documents["terms"])
        order = np.argsort(terms, kind="stable")
        terms, at, factors = terms[order], places[row[order]], _flat(documents["factors"])[0][order].astype(np.int64)
        doc_of = np.zeros(BLOCK, dtype=np.int64)
        doc_of[places] = doc_ids
        carried, found = [], []
        for item in items.to_pylist():
            sums = np.zeros(BLOCK, dtype=np.int64)
            sums[item["places"]] = item["scores"]
            own = [(t, w) for t, w, o in zip(item["terms"], item["weights"], item["owners"]) if o == owner]
            begin, end = (np.searchsorted(terms, [t for t, _ in own], side).tolist() for side in ("left", "right"))
            for (_, weight), a, b in zip(own, begin, end):
                sums[at[a:b]] += weight * factors[a:b]
            alive = np.flatnonzero(sums)
            if len(alive) > k:
                to_come = _MOST * sum(w for w, o in zip(item["weights"], item["owners"]) if o > owner)
                alive = alive[sums[alive] + to_come >= np.partition(sums[alive], -k)[-k]]
            if last:
                alive = alive[np.lexsort((doc_of[alive], -sums[alive]))[:k]]
                found.append((item["item_id"], doc_of[alive], sums[alive]))
            else:
                carried.append(item | {"places": alive, "scores": sums[alive]})
        if not last:
            return pa.Table.from_pylist(carried, schema=items.schema)
        counts = [len(d) for _, d, _ in found]
        item_ids = pa.array([i for i, _, _ in found], pa.int64()).take(pa.array(np.repeat(np.arange(len(found)), counts)))
        join = lambda arrays: pa.array(np.concatenate([np.zeros(0, np.int64), *arrays]))
        return pa.table({"item_id": item_ids, "doc_id": join(d for _, d, _ in found), "score": join(s for _, _, s in found)})

    return run


def _weigh(terms: DataFrame, counts: DataFrame, documents: int) -> DataFrame:
    """Items' terms that documents hold, with weight and owner; terms that share a slot have one owner."""
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("documents") + 1))).cast("long")
    most = F.max("documents").over(Window.partitionBy(_slot("term")))
    owner = F.coalesce(*[F.when(most <= share * documents, i) for i, share in enumerate(OWNER_SHARES)])
    known = counts.where("term is not null").join(terms.select("term").distinct(), "term", "left_semi")
    return known.select("term", weight.alias("weight"), owner.alias("owner"))


def best_documents(items: DataFrame, documents: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    ``items`` has item_id and text, ``documents`` doc_id and text. Terms are runs
    of letters and digits, any non-ASCII character among them, read with A-Z as
    a-z. A term that few documents hold weighs more; one that a document repeats,
    or that stands in a short document, adds more of its weight. Equal scores go
    to the smaller doc_id; documents that score 0 are not returned.

    A null text has no terms. Rows with equal item_id are one item with the
    terms of all of them, rows without item_id too. Rows with equal doc_id are
    documents of their own; rows without doc_id take no part. Without items or
    documents the result is empty. Other columns are ignored.
    """
    spark, path = documents.sparkSession, tables.fresh_dir(documents.sparkSession, "ranked_search")
    stored = lambda df, name: (df.write.parquet(f"{path}/{name}"), spark.read.parquet(f"{path}/{name}"))[1]
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    terms = items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(_item_terms, "item_id long, term long")
    terms = stored(terms.distinct(), "terms")

    # One mark per slot, however many items there are; what else falls into a slot is never matched.
    wanted = np.zeros(1 << SLOT_BITS, dtype=bool)
    wanted[terms.select(_slot("term").alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    counts = texts.select("text").mapInArrow(_count(wanted), "term long, documents long, occurrences long")
    counts = stored(counts.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")), "counts")
    total = counts.where("term is null").first()
    n_documents, n_terms = (total["documents"], total["occurrences"]) if total else (0, 0)
    weights = stored(_weigh(terms, counts, n_documents), "weights")
    slots = weights.select(_slot("term").alias("slot"), "owner").distinct().toArrow()
    owner_of_slot = np.full(1 << SLOT_BITS, _NO_OWNER, dtype=np.uint8)
    owner_of_slot[slots["slot"].to_numpy()] = slots["owner"].to_numpy()

    texts.mapInArrow(_index(owner_of_slot, n_documents, max(1, n_terms)), _INDEX_SCHEMA).write.partitionBy("owner").parquet(f"{path}/index")
    held_by = lambda owner: spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index").where(F.col("owner") == owner)
    bundles = max(1, -(-terms.select("item_id").distinct().count() // BUNDLE))
    every_bundle = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1).cast("long"))).alias("bundle")

    asked = terms.join(weights, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", "weight", "owner")).alias("asked"))
    asked = asked.select(
        F.pmod(F.xxhash64("item_id"), F.lit(bundles)).alias("bundle"), "item_id", F.col("asked.term").alias("terms"), F.col("asked.weight").alias("weights"), F.col("asked.owner").alias("owners")
    )
    nothing = [F.array().cast("array<int>").alias("places"), F.array().cast("array<long>").alias("scores")]
    carried = held_by(0).select("block").distinct().select("block", every_bundle).join(asked, "bundle").select("bundle", "block", "item_id", "terms", "weights", "owners", *nothing)
    for owner in range(len(OWNER_SHARES)):
        held = held_by(owner).select(every_bundle, "block", "place", "doc_id", "terms", "factors")
        schema = _FOUND_SCHEMA if owner == len(OWNER_SHARES) - 1 else _ITEM_SCHEMA
        carried = carried.groupBy("bundle", "block").cogroup(held.groupBy("bundle", "block")).applyInArrow(_visit(owner, k), schema)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return carried.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
