"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the source table directory. Every stage except the last preserves its input columns. Empty input produces
empty output at every stage.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from spendloom.llm import mixing, packing, queries, simhash, substring_dedup, toxicity
from spendloom.llm.stages import run_stages
from spendloom.session import build_session
from spendloom.sources.scratch import scratch_folder
from spendloom.sources.store import TableStore


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and drop those it flags. Null and empty texts are kept."""
    model = toxicity.train_toxicity_model(
        docs, queries.read_training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model, queries.TOXIC_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, drop fully duplicated documents, and recompute ``n_chars``."""
    deduplicated = substring_dedup.drop_repeated_passages(docs, queries.PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights. Copies keep the original ID."""
    return mixing.mix_documents(
        docs,
        mixing.build_cyclic_weights(docs, queries.SOURCE_WEIGHT_CYCLE),
        max_copies=queries.MAX_COPIES,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies and null texts, and assign each token chunk a position in a sequence."""
    return packing.pack_pieces(
        queries.build_document_pieces(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written under ``spark.checkpoint.dir`` and read back."""
    return run_stages(
        TableStore(spark, scratch_folder(spark, "pipeline")), STAGES, sf_dir
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Write one table per stage, then a "sequences" table with one row of token IDs per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--sources",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument("--store", required=True, help="folder of the stored tables")
    parser.add_argument(
        "--run-id",
        required=True,
        help="give that of a stopped run to skip the stages it finished",
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendloom").setLevel(logging.INFO)
    assembly_stage = (
        "sequences",
        lambda spark, pieces, sf_dir: packing.assemble_sequences(pieces),
    )
    run_stages(
        TableStore(build_session(), options.store),
        [*STAGES, assembly_stage],
        options.sources,
        options.run_id,
    )


if __name__ == "__main__":
    main()
