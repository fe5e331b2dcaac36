import random

import numpy as np
import pytest

import corpus_pipeline
from spendloom.llm import cli, queries, queries_sql
from spendloom.sources.scratch import stage
from spendloom.sources.store import TableStore
from tests.comparing import assert_matches_sql, collect_rows
from tests.llm.corpora import (
    Document,
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    generate_random_text,
    with_conflicting_columns,
)
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_packing import check_and_get_sequence_lengths
from tests.test_lost_executors import losing_executors

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
EXPECTED_COLUMNS = {
    queries.url_verdicts: "page_id host path rule verdict",
    queries.repeated_passages: "doc_id n_words n_removed kept_sha256",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.balanced_shards: "doc_id size text_crc32 law shard slot grown_shard",
    queries.simhash_groups: "doc_id fingerprint component_id",
    queries.packed_sequences: "doc_id piece start length ids_crc32 sequence_id offset",
    queries.archived_pages: "page_id payload_bytes payload_digest record_type refers_to",
    queries.nearest_neighbours: "query_id rank vec_id score",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.source_mix: "doc_id size source_size target taken",
    corpus_pipeline.run: "doc_id piece start length ids ids_crc32 sequence_id offset",
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        create_partitioned_df(spark, [], schema).write.parquet(
            str(source_dir / f"{name}.parquet")
        )
    return str(source_dir)


@pytest.mark.parametrize("query", EXPECTED_COLUMNS, ids=lambda query: query.__name__)
def test_empty_tables_give_empty_results(spark, empty_dir, tokenizer_dir, query):
    result = query(spark, empty_dir)
    assert (
        " ".join(result.columns).startswith(EXPECTED_COLUMNS[query])
        and not result.collect()
    )


@pytest.mark.parametrize("name", ["url_verdicts", "repeated_passages"])
def test_queries_match_reference_sql(spark, data_dir, name):
    source_dir = str(data_dir / "sf0.01")
    assert_matches_sql(
        getattr(queries, name)(spark, source_dir),
        getattr(queries_sql, name.upper()),
        source_dir,
    )


def test_toxicity_precision_and_recall_on_held_out_samples(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    held_out_df = queries.toxicity_scores(spark, source_dir).filter("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, source_dir, "labels"), "doc_id"
    )
    predicted, toxic = np.array(collect_rows(labelled_df, "predicted", "toxic"), bool).T
    assert toxic[predicted].mean() >= 0.9 and predicted[toxic].mean() >= 0.8


def test_nearest_neighbours_meet_recall_target_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    embeddings_df = queries.read_table(spark, source_dir, "embeddings").sort("vec_id")
    vectors = np.array([row.embedding for row in embeddings_df.collect()])
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(vectors, 50, 5)
    }
    actual = collect_rows(
        queries.nearest_neighbours(spark, source_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)


def test_archived_pages_and_source_mix_are_unaffected_by_executor_loss(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    jobs = queries.archived_pages, queries.source_mix
    with losing_executors(spark):
        results_with_failures = [collect_rows(job(spark, source_dir)) for job in jobs]
    assert results_with_failures == [
        collect_rows(job(spark, source_dir)) for job in jobs
    ]


def test_every_pipeline_stage_takes_effect(spark, odd, empty_dir, tokenizer_dir):
    rng = random.Random(12)
    prefix = generate_random_text(rng, 400)
    shared_passage = generate_random_text(rng, 60)
    unique_text = generate_random_text(rng, 300)
    # The abusive text is synthetic test data.
    toxic_documents = [
        Document(
            2_000 + i,
            f"{generate_random_text(rng, 30)} stupid idiot, worthless bastard",
        )
        for i in range(20)
    ]
    near_duplicates = [
        Document(1_000, f"{prefix} {shared_passage}"),
        Document(1_001, f"{prefix}\n{shared_passage}"),
    ]
    documents_df = create_partitioned_df(
        spark,
        [
            *odd,
            *toxic_documents,
            *near_duplicates,
            Document(1_002, f"{shared_passage} {unique_text}"),
        ],
    )
    df = with_conflicting_columns(
        documents_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    results = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        input_df = df
        df = stage(apply_stage(spark, df, empty_dir)).rows
        results[name] = df.collect()
        assert df.dtypes == input_df.dtypes or name == "best_fit_packing"
    ids = {name: [row.doc_id for row in rows] for name, rows in results.items()}

    assert len(ids["toxicity"]) == len(odd) + 3 and 2_000 not in ids["toxicity"]
    assert {1_000, 1_001, 1_002}.intersection(ids["simhash_near_dedup"]) == {
        1_000,
        1_002,
    }
    assert [
        (row.text, row.n_chars)
        for row in results["substring_dedup"]
        if row.doc_id == 1_002
    ] == [(unique_text, len(unique_text))]
    assert len(ids["source_mixing"]) > len(set(ids["source_mixing"]))
    assert_conflicting_columns_preserved(results["source_mixing"])
    assert sum(row.piece == 0 for row in results["best_fit_packing"]) == len(
        ids["source_mixing"]
    )
    assert max(check_and_get_sequence_lengths(results["best_fit_packing"])) <= 4096


def test_cli_exposes_all_jobs_and_writes_output(spark, data_dir, tmp_path):
    assert {*cli.JOBS.values(), corpus_pipeline.run} == set(EXPECTED_COLUMNS)
    source_dir = str(data_dir / "sf0.001")
    output_dir = str(tmp_path / "verdicts")
    cli.main(["url_verdicts", "--sources", source_dir, "--output", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), queries_sql.URL_VERDICTS, source_dir
    )


def test_pipeline_cli_writes_stages_and_sequences_once_per_run_id(
    spark, data_dir, tokenizer_dir, tmp_path
):
    for _ in range(2):
        corpus_pipeline.main(
            [
                "--sources",
                str(data_dir / "sf0.001"),
                "--store",
                str(tmp_path),
                "--run-id",
                "night",
            ]
        )
    store = TableStore(spark, str(tmp_path))
    versions = {name: store.head(name).number for name in store.names()}
    assert versions == dict.fromkeys([*dict(corpus_pipeline.STAGES), "sequences"], 1)
    lengths = sorted(len(row.ids) // 4 for row in store.read("sequences").collect())
    assert lengths and lengths == sorted(
        check_and_get_sequence_lengths(store.read("best_fit_packing").collect())
    )
