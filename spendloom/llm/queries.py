"""Ready-to-run corpus jobs that take ``(spark, source_dir)`` and share their settings with the corpus pipeline.

The source directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2

from spendloom.llm import mixing, quality_rules, sharding, toxicity, warc
from spendloom.llm.neighbours import build_vector_index
from spendloom.llm.packing import pack_pieces
from spendloom.llm.simhash import find_near_duplicate_groups
from spendloom.llm.substring_dedup import deduplicate_passages_with_stats
from spendloom.llm.tokenizing import tokenize_documents
from spendloom.llm.url_filter import apply_url_rules
from spendloom.llm.words import null_to_empty, word_count, words
from spendloom.sources.files import create_literal_df
from spendloom.sources.scratch import scratch_folder, stage

URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)
PASSAGE_WORDS = 50
SHARD_COUNT = 40
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT = 1
QUERY_ID_STEP = 50
NEIGHBOURS = 5
TOXIC_SCORE = 0.7
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MAX_COPIES = 3


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(
        read_table(spark, source_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents. Return per-document word counts and the remaining words' SHA-256."""
    deduplicated = deduplicate_passages_with_stats(
        _read_document_texts(spark, source_dir), PASSAGE_WORDS
    )
    checksum = sha2(concat_ws(" ", words("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", checksum.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs calibrated for its language."""
    documents = read_table(spark, source_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics_df = stage(quality_rules.measure(documents).drop("text")).rows
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics_df, read_table(spark, source_dir, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_rules.apply_quality_rules(metrics_df, cutoffs).select(
        "doc_id", *metric_cols, "base_failed", "kept", "broken_rule"
    )


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes, words and rows. Identical texts share a shard."""
    weighted = sharding.with_sharding_columns(_read_document_texts(spark, source_dir))
    with_checksum = weighted.withColumn(
        "text_crc32", crc32(null_to_empty("text"))
    ).drop("text")
    return sharding.assign_shards(with_checksum, SHARD_COUNT).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_document_texts(spark, source_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenize the documents and return the training sequence and offset assigned to each piece."""
    return pack_pieces(
        build_document_pieces(_read_document_texts(spark, source_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to scratch WARC archives with deduplicated payloads, then read them back into a page index."""
    archive_dir = scratch_folder(spark, "archives")
    warc.archive_pages(read_table(spark, source_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir)).drop("url")


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top five cosine neighbours of each vector whose id is divisible by 50, at a measured recall of 95%."""
    embeddings = read_table(spark, source_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    index = build_vector_index(embeddings)
    return index.search(
        queries, NEIGHBOURS, index.probes_for(queries, NEIGHBOURS)
    ).drop("probe")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    documents = _read_document_texts(spark, source_dir)
    model = toxicity.train_toxicity_model(
        documents, read_training_labels(spark, source_dir)
    )
    scored = toxicity.score_toxicity(documents, model, TOXIC_SCORE)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how many words each document contributes to the mix, with source weights cycling through 5, 2 and 1."""
    documents = read_table(spark, source_dir, "documents")
    doc_sizes = documents.select("doc_id", "source", word_count("text").alias("size"))
    weights = mixing.build_cyclic_weights(documents, SOURCE_WEIGHT_CYCLE)
    mix_plan = mixing.plan_mix(doc_sizes, weights, size="size", max_copies=MAX_COPIES)
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the two thirds of the labels used for training. The rest are held out to measure accuracy."""
    return read_table(spark, source_dir, "labels").filter(~_is_held_out())


def build_document_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_documents(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, word_by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _read_document_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
