"""Ready-to-run corpus jobs: each takes (spark, folder of input tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarts.llm import alignment, licences, mixing, near_duplicates, nearest, passages, personal_data, quality, ranked_search, templates, token_files, warc
from milemarts.sources import tables


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(data_dir, name))


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_tokenizer_path() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mix takes of every document."""
    return mixing.mixed_sizes(_read(spark, data_dir, "documents"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids in the token shards written from all texts."""
    path = tables.fresh_dir(spark, "tokens")
    token_files.write_tokens(_read(spark, data_dir, "documents"), path, tokenizer_path())
    return token_files.read_digests(spark.read.parquet(path))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record as read back from WARC archives written from the pages."""
    folder = tables.fresh_dir(spark, "warc")
    warc.write_archives(_read(spark, data_dir, "pages"), folder)
    return warc.read_records(spark.read.parquet(f"{folder}/index"), folder).drop("payload")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has, and where these stood."""
    documents = _read(spark, data_dir, "documents")
    return passages.cut_documents(documents, passages.repeated_passages(documents))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan_licences(_read(spark, data_dir, "documents")).drop("spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document, from a network fitted on labelled documents."""
    documents = _read(spark, data_dir, "documents")
    network = quality.fit_on(documents, _read(spark, data_dir, "labels"))
    return quality.score_documents(documents, network).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return nearest.nearest(_read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark questions found in documents, re-parameterised ones included."""
    return templates.find_benchmark_items(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and decision for every document, over shingles of four words."""
    return near_duplicates.near_duplicates(_read(spark, data_dir, "documents"), width=4)


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: e-mail and IP addresses, card and phone numbers."""
    documents = _read(spark, data_dir, "documents")
    return personal_data.find_personal_data(documents, personal_data.fit_on(documents))


def item_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(_read(spark, data_dir, "benchmark"), _read(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of two tokenizers correspond in every document."""
    return alignment.alignment_measures(_read(spark, data_dir, "documents"), tokenizer_path(), piece_tokenizer_path())
