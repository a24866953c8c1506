"""From raw documents to token shards, in five stages over the whole corpus.

Each stage takes (spark, docs, folder of input tables) and works on all that
the stage before it kept, which ``run`` stores as Parquet in between. All but
the last return the columns of the documents.
"""

from pyspark.sql import DataFrame, SparkSession

from milemarts.llm import jobs, mixing, near_duplicates, quality, templates, token_files
from milemarts.sources import tables


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(tables.table_path(sf_dir, name))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network, fitted on labelled ones, rejects."""
    return quality.keep_good(docs, quality.fit_on(docs, _table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question, changed or not."""
    return templates.drop_contaminated(docs, _table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target shares of words; documents are left out or repeated."""
    return mixing.mix_sources(docs)


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and store the mix, and return what its shards hold of each document."""
    path = tables.fresh_dir(spark, "tokens")
    token_files.write_tokens(docs, path, jobs.tokenizer_path())
    return token_files.read_digests(spark.read.parquet(path))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix_sources),
    ("tokens", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = _table(spark, sf_dir, "documents")
    path = tables.fresh_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
