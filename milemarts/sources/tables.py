"""Reading inputs and storing tables as Parquet.

Every table the jobs keep is Parquet, partitioned by ``dt`` where it has one.
Working folders for multi-step jobs live under the session's checkpoint
folder, which on a cluster is shared storage that survives lost executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from milemarts import schema as S


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_landed_events(spark: SparkSession, path: str) -> DataFrame:
    """Landed event records, read with their declared schema."""
    return spark.read.schema(S.LANDED_EVENTS).parquet(path)


def read_member_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.MEMBER_PROFILES).parquet(path)


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(S.LANDING_FILES).parquet(path)


def read_events_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Headed event CSV files as landed text, with the landing columns added.

    Every field is read as text exactly as written (no trimming, quotes and
    line breaks inside quoted fields kept); an empty field reads as NULL,
    which the loader treats as missing like any missing-value token.
    Columns are selected by header name. All files must have the same header;
    one that differs, in column order too, raises an error instead of being
    misread. ``received_at`` is each file's modification time and
    ``source_file`` its path; ``line_no`` is unknown for CSV input and left
    NULL. ``multiline`` allows quoted fields with line breaks (long campaign
    tags), at the cost of reading each file in one task.
    """
    from pyspark.sql import functions as F

    text_cols = [f.name for f in S.LANDED_EVENTS.fields][:8]
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    S.require_columns(raw, text_cols, "event CSV")
    return raw.select(
        *[F.col(c).cast("string").alias(c) for c in text_cols],
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
    )


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    partition_by: str | list[str] | None = None,
    dynamic: bool = False,
) -> None:
    """Store ``df`` as Parquet.

    ``dynamic=True`` replaces only the partitions present in ``df`` and
    keeps the others, which is how incremental refreshes rewrite touched
    ``dt`` partitions. A partitioned write is first rebalanced on the
    partition columns: adaptive execution then groups each partition's rows
    into few tasks (few, large files) and splits a partition that is too
    big for one task, so a hot day never lands in a single writer.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    if cols:
        df = df.hint("rebalance", *cols)
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    if cols:
        # A partitioned table without rows has no file to tell its schema.
        df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").parquet(os.path.join(path, SCHEMA_FOLDER))


#: Holds an empty table with the columns of a partitioned one; readers skip names with an underscore.
SCHEMA_FOLDER = "_schema"
TEXT_PARTITIONS = ("dt",)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored table.

    Without ``schema`` the stored schema is used, except that a ``dt``
    partition column always reads back as text (``yyyyMMdd``), never as the
    number Spark would infer from the folder names.
    """
    if schema is None:
        try:
            inferred = spark.read.parquet(path).schema
        except AnalysisException as e:
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            inferred = spark.read.parquet(os.path.join(path, SCHEMA_FOLDER)).schema
        schema = T.StructType(
            [T.StructField(f.name, T.StringType(), True) if f.name in TEXT_PARTITIONS else f for f in inferred.fields]
        )
    return spark.read.schema(schema).parquet(path)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been stored there yet.

    Works on any file system Spark reads (local, HDFS, object stores): an
    absent folder, or one without files and stored schema, is reported by
    Spark as a missing path.
    """
    try:
        return read_table(spark, path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, the place for job working data.

    On a cluster ``spark.checkpoint.dir`` must name shared storage: without it
    each executor would write to its own disk, so this raises ``ValueError``.
    Only a local session (as in tests) gets a fresh local folder, which is
    then set as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="milemarts-"))
    return spark.sparkContext.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the shared root."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
