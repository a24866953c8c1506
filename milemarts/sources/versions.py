"""Stored tables whose changes are published together, as the last step of a run.

A store is a folder. Every write of a table goes to a new folder in it; a
*version* lists the folders, and the partitions in them, that make up each
table. A run stages any number of writes and then publishes one new version, a
single small file. Readers therefore see all tables as they were or all as they
are now. A run that fails leaves them as they were and can be repeated; what it
had written is named by no version and is never read.

A write adds rows to a table, replaces the partitions that it holds, or replaces
the whole table. Nothing else is rewritten. Earlier versions stay readable, and
one of them can be put back.
"""

from __future__ import annotations

import functools
import json
import uuid
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LINES = "position int, table_name string, folder string, columns string, part_column string, parts array<string>, properties map<string,string>"


@dataclass(frozen=True)
class Piece:
    """One write of a table; of its partitions only ``parts`` are still current (None: all)."""

    folder: str
    columns: str
    part_column: str | None
    parts: tuple[str | None, ...] | None


class Store:
    """The tables of the store at ``path``, as of its latest version or the given one."""

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark, self.path = spark, path
        self.version, self.properties, self.pieces = 0, {}, {}
        rows = self._rows(version)
        for r in sorted(rows, key=lambda r: r["position"]):
            self.version, self.properties = r["version"], dict(r["properties"])
            parts = None if r["parts"] is None else tuple(r["parts"])
            self.pieces.setdefault(r["table_name"], []).append(Piece(r["folder"], r["columns"], r["part_column"], parts))
        if version is not None and not rows:
            raise ValueError(f"the store at {path} has no version {version}")

    def _rows(self, version: int | None) -> list:
        """The lines of a version: one per write that still counts, so few."""
        try:
            known = self.spark.read.schema(f"{_LINES}, version long").parquet(f"{self.path}/_versions")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        wanted = known.agg(F.max("version")).first()[0] if version is None else version
        return known.where(F.col("version") == F.lit(wanted)).collect()

    def _frame(self, piece: Piece, parts: list[str | None] | None = None) -> DataFrame:
        """The rows of a piece, or of those of its partitions that ``parts`` names."""
        schema = T.StructType.fromJson(json.loads(piece.columns))
        rows = self.spark.read.schema(schema).parquet(f"{self.path}/{piece.folder}").select(*schema.names)
        for some in (piece.parts, parts):
            if some is not None:
                part, named = F.col(piece.part_column).cast("string"), [p for p in some if p is not None]
                rows = rows.where((part.isNull() if None in some else F.lit(False)) | part.isin(named))
        return rows

    def read(self, name: str, parts: list[str | None] | None = None) -> DataFrame | None:
        """A table, or only the named partitions of it; None if it was never written."""
        return self._union(self.pieces.get(name, []), parts)

    def _union(self, pieces: list[Piece], parts: list[str | None] | None = None) -> DataFrame | None:
        """The rows of all ``pieces``; columns that a later write added are NULL in earlier ones."""
        frames = [self._frame(p, parts) for p in pieces]
        return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames) if frames else None

    def change(self) -> Change:
        """Start a run's writes."""
        return Change(self)


class Change:
    """Writes that no reader sees until :meth:`publish`."""

    def __init__(self, store: Store):
        self.before, self.pieces = store, {name: list(pieces) for name, pieces in store.pieces.items()}

    def read(self, name: str) -> DataFrame | None:
        """A table as it will be once the writes so far are published."""
        return self.before._union(self.pieces.get(name, []))

    def _write(self, name: str, rows: DataFrame, part_column: str | None) -> tuple[Piece, DataFrame]:
        folder = f"{name}/{uuid.uuid4().hex}"
        if part_column:
            # Few, large files for each partition; one that is too big for a task is split.
            rows.hint("rebalance", part_column).write.partitionBy(part_column).parquet(f"{self.before.path}/{folder}")
        else:
            rows.write.parquet(f"{self.before.path}/{folder}")
        piece = Piece(folder, rows.schema.json(), part_column, None)
        return piece, self.before._frame(piece)

    def add(self, name: str, rows: DataFrame, part_column: str | None = None) -> DataFrame:
        """Add rows to a table; returns them as stored."""
        piece, stored = self._write(name, rows, part_column)
        self.pieces.setdefault(name, []).append(piece)
        return stored

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Put ``rows`` in place of the whole table; returns them as stored."""
        piece, stored = self._write(name, rows, None)
        self.pieces[name] = [piece]
        return stored

    def replace_parts(self, name: str, rows: DataFrame, part_column: str) -> DataFrame:
        """Put ``rows`` in place of the partitions that they belong to; returns them as stored.

        Partitions are meant to be few (dates, or a fixed number of user
        parts): their names are part of the version.
        """
        piece, stored = self._write(name, rows, part_column)
        new = tuple(r[0] for r in stored.select(F.col(part_column).cast("string")).distinct().collect())
        older = [replace(p, parts=tuple(x for x in p.parts if x not in new)) for p in self.pieces.get(name, [])]
        self.pieces[name] = [*(p for p in older if p.parts), replace(piece, parts=new)]
        return stored

    def publish(self, **properties: str) -> Store:
        """Make all writes current at once, and set properties of the store."""
        store = self.before
        number, kept = store.version + 1, store.properties | properties
        lines = [(name, piece) for name, pieces in self.pieces.items() for piece in pieces]
        rows = [
            (i, name, p.folder, p.columns, p.part_column, None if p.parts is None else list(p.parts), kept) for i, (name, p) in enumerate(lines)
        ]
        # One file, so a version is there as a whole or not at all; a second run that publishes the same number fails.
        store.spark.createDataFrame(rows, _LINES).coalesce(1).write.parquet(f"{store.path}/_versions/version={number}")
        return Store(store.spark, store.path, number)


def put_back(store: Store, version: int) -> Store:
    """Publish the tables of an earlier version again, as a new one."""
    change = store.change()
    earlier = Store(store.spark, store.path, version)
    change.pieces = earlier.pieces
    return change.publish(**earlier.properties)


def changed_rows(before: Store, after: Store, name: str, ignore: tuple[str, ...] = ()) -> int:
    """How many rows of a table were not there in an earlier version, repeated rows counted by their number.

    Only what was written in between, and what that replaced, is compared.
    """
    old, new = ({p.folder: p for p in s.pieces.get(name, [])} for s in (before, after))
    added = [after._frame(p) for folder, p in new.items() if folder not in old]
    gone = []
    for folder, piece in old.items():
        if folder not in new:
            gone.append(before._frame(piece))
        elif piece.parts != new[folder].parts:
            gone.append(before._frame(piece, [p for p in piece.parts if p not in new[folder].parts]))
    if not added:
        return 0
    rows = functools.reduce(DataFrame.unionByName, added).drop(*ignore)
    for frame in gone:
        rows = rows.exceptAll(frame.select(*rows.columns))
    return rows.count()
