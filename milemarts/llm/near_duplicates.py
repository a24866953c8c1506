"""Near-duplicate documents: MinHash signatures joined through an inverted index.

A document's shingles are the distinct runs of ``width`` words. Its signature
has one minimum per hash function, and each (coordinate, value) pair is a
posting list of documents. Two documents are candidates if they meet in at
least ``MATCHES`` of the ``COORDINATES`` lists, which holds for pairs at the
similarity threshold but for a few in a million.

Merging all lists would be hopeless for common values, so long lists are
skipped: a pair with enough common lists also meets in one of each side's
shortest lists (all but the ``MATCHES - 1`` longest), and only those are
merged. Documents that share fewer than ``MATCHES`` values with anyone drop out
before that. Every link is confirmed on the full shingle sets.

Large groups are never expanded into all pairs. Documents with equal sets are
one class from the start. Each class is then compared with the most central
one it meets. Lists whose members all belong to one group by then are done;
in the others only the members outside the largest group are compared, in
blocks of bounded size, and links that join nothing new are not returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarts.llm.components import smallest_reachable
from milemarts.llm.words import NOT_BLANK, find_words, hash_shingles, hash_words, mix, slices, texts_of
from milemarts.sources import tables

#: Words in a shingle.
WIDTH = 5
#: Shared part of two documents' shingles from which they are linked, in percent.
LEAST_PERCENT = 80
#: Hash functions of a signature, and how many of them two candidates agree in.
COORDINATES = 40
MATCHES = 20
#: Documents on either side of a block that is compared in one go.
BLOCK = 512

_rng = np.random.Generator(np.random.PCG64(5))
_XOR = _rng.integers(0, 2**63, COORDINATES, dtype=np.uint64)
_FACTOR = _rng.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, where each text's begin, and an id of each whole set."""
    texts = texts_of(batch["text"])
    words = find_words(texts, NOT_BLANK)
    shingles, at = hash_shingles(hash_words(texts, words), words.first, width)
    sets = [np.unique(shingles[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    ids = np.fromiter((int(mix(s ^ _XOR[0]).sum(dtype=np.uint64)) ^ (len(s) * 0x9E3779B97F4A7C15 & (1 << 64) - 1) for s in sets), np.uint64, len(sets))
    return np.concatenate([*sets, shingles[:0]]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64), ids.view(np.int64)


def _lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.view(np.int64)))


def _sign(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, at, ids = _shingle_sets(batch, width)
            filled = np.flatnonzero(np.diff(at))
            values = np.zeros((len(filled), COORDINATES), dtype=np.uint64)
            for k in range(COORDINATES if len(filled) else 0):
                values[:, k] = np.minimum.reduceat((shingles ^ _XOR[k]) * _FACTOR[k], at[filled])
            values = mix(values + np.arange(COORDINATES, dtype=np.uint64))  # equal values of two coordinates differ
            ends = np.zeros(len(batch) + 1, dtype=np.int64)
            ends[filled + 1] = COORDINATES
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(at)), pa.array(ids), _lists(values.reshape(-1), np.cumsum(ends))],
                names=["doc_id", "n_shingles", "set_id", "signature"],
            )

    return run


def _full_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, at, ids = _shingle_sets(batch, width)
            yield pa.RecordBatch.from_arrays([pa.array(ids), _lists(shingles, at)], names=["set_id", "shingles"])

    return run


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows with equal ``key``, which follow each other, as one table each."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start == end:
                continue
            if waiting and waiting[0][key][0].as_py() != values[start]:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting = []
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _flat(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """All elements of a list column, and where each row's begin."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    return column.flatten(), np.concatenate([[0], np.cumsum(sizes)])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In each block of a posting list, pairs of an outsider and a member that agree in enough coordinates.

    A pair meets in several lists; it is returned in the first of them only.
    Returns a row per outsider with its partners, and one without for each partner.
    """
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    for table in _groups(batches, "cell"):
        values, at = _flat(table["shared"])
        rows = np.repeat(np.arange(len(table)), np.diff(at))
        position = values.field("position").to_numpy()
        tokens, order = np.zeros((2, len(table), COORDINATES), dtype=np.int64)
        tokens[rows, position] = values.field("token").to_numpy()
        order[rows, position] = np.arange(len(rows)) - at[rows]  # from the shortest list to the longest
        ids, label, size = (table[c].to_numpy() for c in ("set_id", "label", "n_shingles"))
        outside, token = table["outside"].to_numpy(zero_copy_only=False), table["token"][0].as_py()
        members = np.flatnonzero(~outside)
        out, partners = [], set()
        for s in np.flatnonzero(outside).tolist():
            same = (tokens[members] == tokens[s]) & (tokens[s] != 0)
            first = np.where(same, order[s], COORDINATES).min(axis=1)
            here = order[s][np.flatnonzero(tokens[s] == token)[0]]
            small, large = np.minimum(size[members], size[s]), np.maximum(size[members], size[s])
            keep = (same.sum(axis=1) >= MATCHES) & (first == here) & (label[members] != label[s]) & (100 * small >= LEAST_PERCENT * large)
            found = ids[members[keep]]
            if len(found):
                out.append((ids[s], label[s], found))
                partners.update(zip(found.tolist(), label[members[keep]].tolist()))
        if out:
            cell = table["cell"][0].as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*[(cell, *o) for o in out], *[(cell, i, g, None) for i, g in partners]), kinds)],
                names=["cell", "set_id", "label", "partners"],
            )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links confirmed on full sets, leaving out those between documents already joined."""
    for table in _groups(batches, "cell"):
        values, at = _flat(table["shingles"])
        shingles = values.to_numpy().view(np.uint64)
        ids, group = table["set_id"].to_numpy(), table["label"].to_numpy().copy()
        size = np.diff(at)
        row_of = dict(zip(ids.tolist(), range(len(ids))))
        links = []
        for s, partners in enumerate(table["partners"].to_pylist()):
            rows = np.array([row_of[p] for p in partners or ()], dtype=np.int64)
            own = shingles[at[s] : at[s + 1]]
            for start in range(0, len(rows), 64):
                some = rows[start : start + 64]
                some = some[group[some] != group[s]]
                if not len(some):
                    continue
                theirs = np.concatenate([shingles[at[r] : at[r + 1]] for r in some])
                hit = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
                common = np.add.reduceat(hit, np.concatenate([[0], np.cumsum(size[some])[:-1]]), dtype=np.int64)
                for r in some[100 * common >= LEAST_PERCENT * (size[some] + size[s] - common)].tolist():
                    if group[r] != group[s]:
                        links.append((ids[s], ids[r]))
                        group[group == group[r]] = group[s]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*links)], names=["a", "b"])


def _links(documents: DataFrame, classes: DataFrame, width: int, path: str) -> DataFrame:
    """Links between classes (set ids) that join all near-duplicates; stored under ``path``."""
    spark = documents.sparkSession
    stored = lambda df, name: (df.write.parquet(f"{path}/{name}"), spark.read.parquet(f"{path}/{name}"))[1]

    # Values that no other class has are never merged, and a class needs enough of the others.
    tokens = classes.select("set_id", "n_shingles", F.posexplode("first.signature").alias("position", "token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("length")).where("length > 1")
    shared = F.sort_array(F.collect_list(F.struct("length", "token", "position"))).alias("shared")
    active = stored(tokens.join(common, "token").groupBy("set_id", "n_shingles").agg(shared).where(F.size("shared") >= MATCHES), "active")

    merged = F.slice("shared", 1, F.size("shared") - MATCHES + 1)
    central = F.aggregate("shared", F.lit(0).cast("long"), lambda total, x: total + x["length"])
    posts = active.select("set_id", "n_shingles", central.alias("central"), F.explode(merged).alias("post")).select("set_id", "n_shingles", "central", "post.token")
    posts = stored(posts, "posts")
    lists = posts.groupBy("token").agg(F.max(F.struct("central", "set_id", "n_shingles")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    hubs = posts.join(lists, "token").groupBy("set_id", "n_shingles").agg(F.max("hub").alias("hub"))
    near_size = 100 * F.least("n_shingles", "hub.n_shingles") >= LEAST_PERCENT * F.greatest("n_shingles", "hub.n_shingles")
    to_hub = stored(hubs.where((F.col("set_id") != F.col("hub.set_id")) & near_size).select("set_id", F.col("hub.set_id").alias("hub")), "to_hub")

    # Full sets of the classes that can have a link at all, from one document of each.
    wanted = active.join(classes.select("set_id", "first.doc_id"), "set_id").select("doc_id", "set_id")
    texts = documents.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").select("text")
    sets = texts.mapInArrow(_full_sets(width), "set_id long, shingles array<long>").join(active.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])
    sets = stored(sets, "sets")

    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    both = to_hub.join(sets, "set_id").join(sets.select(F.col("set_id").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub")
    stars = stored(both.where(100 * common >= LEAST_PERCENT * (F.size("shingles") + F.size("hub_shingles") - common)).select(F.col("set_id").alias("a"), F.col("hub").alias("b")), "stars")

    # A class is in the group of its hub, unless it is a hub itself.
    members = stars.join(stars.select(F.col("b").alias("a")).distinct(), "a", "left_anti").select(F.col("a").alias("set_id"), F.col("b").alias("hub"))
    grouped = posts.select("token", "set_id").join(members, "set_id", "left").select("token", "set_id", F.coalesce("hub", "set_id").alias("label"))
    largest = grouped.groupBy("token", "label").agg(F.count("*").alias("n")).groupBy("token").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n"))
    unsettled = largest.where("n > main.n").select("token", F.col("main.label").alias("main"), F.ceil(F.col("n") / BLOCK).alias("blocks"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("outside_blocks"))
    rows = grouped.join(unsettled, "token")
    block = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "set_id"), F.col(n))
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    inside = rows.select("token", "set_id", "label", F.lit(False).alias("outside"), block(1, "blocks").alias("i"), numbers("outside_blocks").alias("j"))
    outside = rows.where("label != main").select("token", "set_id", "label", F.lit(True).alias("outside"), numbers("blocks").alias("i"), block(2, "outside_blocks").alias("j"))
    cells = inside.unionByName(outside).withColumn("cell", F.xxhash64("token", "i", "j")).drop("i", "j").join(active, "set_id")
    pairs = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_candidates, "cell long, set_id long, label long, partners array<long>")
    pairs = stored(pairs, "pairs")
    # A class can be an outsider and a partner in one block; its set is needed once.
    once = pairs.groupBy("cell", "set_id", "label").agg(F.flatten(F.collect_list("partners")).alias("partners"))
    more = once.join(sets, "set_id").repartition("cell").sortWithinPartitions("cell").mapInArrow(_confirm, "a long, b long")
    return stars.unionByName(stored(more, "more"))


def near_duplicates(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id reachable by links), kept.

    A text with fewer than ``width`` words is one shingle; null, empty and
    blank texts have none and are linked with nothing. Rows with equal doc_id
    are one document that has the links of each of its texts. Documents
    without doc_id are linked with nothing: they have no component and are
    kept.
    """
    spark, path = documents.sparkSession, tables.fresh_dir(documents.sparkSession, "near_duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.mapInArrow(_sign(width), "doc_id long, n_shingles long, set_id long, signature array<long>").write.parquet(f"{path}/signatures")
    signed = spark.read.parquet(f"{path}/signatures")
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_id", "n_shingles").agg(F.min(F.struct("doc_id", "signature")).alias("first"))
    classes.write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    own = signed.select("doc_id", "set_id", "n_shingles")
    links = _links(texts, classes, width, path)
    # Texts that share a doc_id are one document.
    twice = own.where("n_shingles > 0 and doc_id is not null").groupBy("doc_id").agg(F.min("set_id").alias("b"), F.max("set_id").alias("a")).where("a != b")
    several = own.where("n_shingles > 0").join(twice.select("doc_id", "b"), "doc_id").select(F.col("set_id").alias("a"), "b")
    roots = smallest_reachable(links.unionByName(several))
    rooted = classes.select("set_id", F.col("first.doc_id").alias("first")).join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = rooted.join(roots.select("root").distinct(), "root", "left_semi").groupBy("root").agg(F.min("first").alias("smallest"))
    component = rooted.join(smallest, "root", "left").select("set_id", F.coalesce("smallest", "first").alias("component_id"))
    found = own.join(component, "set_id", "left")
    component_id = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return found.select("doc_id", "n_shingles", component_id.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id, with all its columns.

    Of rows with equal doc_id one stays. Documents without doc_id all stay.
    """
    # Names that no column of the documents has.
    taken = {c.lower() for c in documents.columns}
    gone, twice, whole = (next(n for i in range(len(taken) + 1) if (n := f"_{stem}{i}") not in taken) for stem in ("gone", "twice", "whole"))
    removed = near_duplicates(documents, width).where(~F.col("kept")).select(F.col("doc_id").alias(gone)).distinct()
    path = tables.fresh_dir(documents.sparkSession, "removed")
    removed.write.parquet(path)  # its size is then known, and a small table is broadcast
    left = documents.join(documents.sparkSession.read.parquet(path), F.col("doc_id") == F.col(gone), "left_anti")
    repeated = documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias(twice)).where(F.col(twice) > 1).select(F.col("doc_id").alias(twice))
    if repeated.isEmpty():
        return left
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    one = left.join(repeated, F.col("doc_id") == F.col(twice), "left_semi").groupBy("doc_id").agg(F.min_by(row, F.col("text")).alias(whole)).select(f"{whole}.*")
    return left.join(repeated, F.col("doc_id") == F.col(twice), "left_anti").unionByName(one)
