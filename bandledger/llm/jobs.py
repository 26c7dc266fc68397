"""Jobs that run the corpus operators on the tables in an input directory, with production settings.

When an operator's output is as large as its input, the job returns digests of that output.
"""

import os
import re

from pyspark.sql import DataFrame, SparkSession

from bandledger import storage, workspace
from bandledger.errors import MissingInputError
from bandledger.llm import (
    backoff,
    bpe,
    chat,
    exact_dedup,
    filter_audit,
    jaccard,
    mixing,
    pii,
    pii_patterns,
    quality,
    spelling,
    substrings,
    suffix_array,
    warc,
)
from bandledger.llm.corpus import repartition_if_small
from bandledger.sources.files import literal_path

# Weights cycle 5, 2, 1, 5, ... over sources in code point order; the mix is the size of the corpus.
DEFAULT_MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), share=1.0, most_epochs=3)
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(storage.join(data_dir, f"{table}.parquet"))


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Read the 50k byte-level vocabulary from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}"
        )
    return bpe.Vocabulary.read(os.path.join(vocab_dir, RANK_FILE))


def read_dictionary(tokenizer_dir: str | None = None) -> list[str]:
    """Return common English words, taken from the vocabulary's lowercase whole-word tokens."""
    tokens = read_vocabulary(tokenizer_dir).tokens.drop_null().to_pylist()
    return [
        token.decode()[1:] for token in tokens if re.fullmatch(b" [a-z]{4,}", token)
    ]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 90 percent Jaccard similarity on three-word shingles."""
    similarity = jaccard.SimilarityConfig(width=3, percent=90)
    return jaccard.near_duplicate_groups(read_corpus(spark, data_dir), similarity)


def personal_data_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the PII spans in each document and list them as ``kind:start:end``."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    tagger = pii.train_tagger(docs, dictionary=read_dictionary(tokenizer_dir))
    detections = pii.detect_pii(docs, tagger)

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = pii_patterns.KINDS
    return detections.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(f'filter(spans, s -> s.kind IN {kinds})')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules."""
    return quality.assess_quality(repartition_if_small(read_corpus(spark, data_dir)))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return exact_dedup.exact_duplicates(read_corpus(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using leave-one-out trigram counts."""
    return backoff.score_documents(read_corpus(spark, data_dir), order=3)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read it back and summarize each record's payload."""
    output_dir = archive_dir or workspace.new_scratch_path(spark, "archive")
    index = warc.write_archive(read_corpus(spark, data_dir, "pages"), output_dir)
    records = warc.read_records(index, output_dir).selectExpr(
        "* EXCEPT (url, payload)",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    resolved = warc.resolve_revisits(records, "payload_bytes", "payload_digest")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of 35 words or more and summarize the remaining text."""
    deduped = substrings.remove_repeated_passages(
        read_corpus(spark, data_dir), window=35
    )
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated substrings of 400 bytes or more and summarize the remaining bytes."""
    deduped = suffix_array.remove_repeated_bytes(
        read_corpus(spark, data_dir), window=400
    )
    return deduped.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map likely misspellings of five letters or more to their more frequent spelling."""
    words = spelling.extract_words(read_corpus(spark, data_dir), shortest=5)
    return spelling.group_variants(words, shortest=5)


def filter_interactions(
    spark: SparkSession,
    data_dir: str,
    audit_dir: str | None = None,
    batches: int = 3,
    expected_docs: int | None = None,
) -> DataFrame:
    """Report what each of the five filters removes per language, for all 120 filter orderings.

    Document files are streamed in roughly ``batches`` micro-batches. With ``audit_dir``, later runs
    are incremental and read only new files. If the corpus will grow to many times its current size,
    set ``expected_docs`` on the first run.
    """
    docs = read_corpus(spark, data_dir)
    files_per_batch = max(-(-len(docs.inputFiles()) // batches), 1)
    # A streaming source can read a single-file table only through a glob pattern.
    path_glob = storage.join(literal_path(data_dir), "{documents.parquet}")
    reader = spark.readStream.schema(docs.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    filters = filter_audit.standard_filters()
    counters = filter_audit.count_outcomes(
        reader.parquet(path_glob),
        read_corpus(spark, data_dir, "labels"),
        filters,
        audit_dir or workspace.new_scratch_path(spark, "audit"),
        expected_docs or docs.count(),
    )
    return filter_audit.build_filter_order_report(counters, filters)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, alongside its source's target."""
    return mixing.plan_mix(read_corpus(spark, data_dir), DEFAULT_MIX_CONFIG).selectExpr(
        "doc_id",
        "size",
        "sources[0].source_size AS source_size",
        "sources[0].target AS target",
        "taken",
        "sources[0].source AS source",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training text, with the ranges to compute the loss on."""
    return chat.format_conversations(read_corpus(spark, data_dir, "conversations"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    docs = read_corpus(spark, data_dir)
    vocabulary = read_vocabulary(tokenizer_dir)
    return bpe.encode(docs, vocabulary, packed=True, round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


JOBS = (
    quality_verdicts,
    exact_copies,
    near_duplicate_groups,
    repeated_passages,
    repeated_bytes,
    spelling_variants,
    filter_interactions,
    personal_data_report,
    language_model_scores,
    source_mix,
    token_round_trip,
    formatted_conversations,
    archived_pages,
)
