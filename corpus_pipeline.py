"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir). Its output is written to Parquet and read back as the next
stage's input. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from bandledger.llm import bpe, exact_dedup, jaccard, jobs, mixing, quality
from bandledger.llm.corpus import checkpoint_table, repartition_if_small


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match apart from whitespace, keeping the row with the lowest ID.

    Null and empty texts are treated as equal. Null IDs sort last.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest ID in each cluster.

    Documents match at a Jaccard similarity threshold of 80% on five-word shingles. Texts that are
    null or contain no words never match and are kept. Null IDs sort last.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(width=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their weights. A document appears up to three times, with the same ID.

    Texts that are null or contain no words are never sampled. Null is treated as its own source.
    """
    return mixing.mix_corpus(docs, jobs.DEFAULT_MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, n_tokens and token IDs for each row. Null text produces no tokens."""
    return bpe.encode(docs, jobs.read_vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, checkpointing each to the shared directory."""
    docs = jobs.read_corpus(spark, sf_dir)
    if (repartitioned := repartition_if_small(docs)) is not docs:
        # A small corpus with few files would otherwise run the first stages in a single task.
        docs = checkpoint_table(repartitioned)
    for _, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir))
    return docs
