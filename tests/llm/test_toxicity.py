"""Tests for toxicity scoring. The abusive texts and foreign insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from spendloom.llm.label_model import fit_label_model
from spendloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from spendloom.llm.voters import VoterEnsemble
from tests.comparing import collect_rows
from tests.llm.corpora import (
    Document,
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    generate_random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
ENGLISH_TOXIC_WORDS = ["Idiot!", "morons", "stupid,", "WORTHLESS", "bastard"]
FOREIGN_TOXIC_WORDS = [
    f"zörpf{first}{last}" for first in "abcdefgh" for last in "aeiou"
]


def make_corpus() -> list[Document]:
    """Build a corpus where every tenth document has toxic English words and the next has toxic words in an unknown language."""
    rng, documents = random.Random(9), []
    for doc_id in range(900):
        words = generate_random_text(rng, rng.randint(20, 200)).split()
        words += (
            rng.sample({0: ENGLISH_TOXIC_WORDS, 1: FOREIGN_TOXIC_WORDS}[doc_id % 10], 3)
            if doc_id % 10 < 2
            else []
        )
        words += ["garbage"] if doc_id % 50 == 7 else []
        documents.append(Document(doc_id, " ".join(rng.sample(words, len(words)))))
    return documents


@pytest.fixture(scope="module")
def model(spark):
    documents = make_corpus()
    near_duplicates = [
        Document(1_000 + 10 * i, f"{documents[0].text} {i}") for i in range(200)
    ]
    labels = [
        (d.doc_id, int(d.doc_id % 10 < 2)) for d in (*documents[:300], *near_duplicates)
    ] + [(None, 1), (5, None)]
    return train_toxicity_model(
        create_partitioned_df(spark, documents + near_duplicates),
        create_partitioned_df(spark, labels * 2, LABELS_SCHEMA),
    )


def test_voters_match_whole_words_ignoring_case_and_punctuation():
    voters = VoterEnsemble()
    texts = pa.array(
        ["You are such an IDIOT.Kill\nyourself", "foolproof trashcan", None]
    )
    triggered_voters = [
        {name for name, vote in zip(voters.names, result.votes) if vote}
        for result in voters.examine(texts)
    ]
    assert triggered_voters == [
        {"name_calling", "threats", "repeated", "dense", "personal_attack"},
        set(),
        set(),
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(10)
    true_labels = rng.random(40_000) < 0.2
    vote_rates = np.array([[0.01, 0.02, 0.01, 0.03, 0.2], [0.7, 0.6, 0.5, 0.8, 0.4]])
    votes = rng.random((len(true_labels), 5)) < vote_rates[true_labels.astype(int)]
    votes = np.column_stack([votes, votes[:, 4]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    label_model = fit_label_model(patterns, counts, np.full(len(patterns), np.nan))
    assert label_model.prior == pytest.approx(0.2, abs=0.03)
    assert label_model.accuracies == pytest.approx(
        [true_labels[voter_votes == 1].mean() for voter_votes in votes.T], abs=0.08
    )
    assert (
        label_model.correlations[4, 5] > 0.99
        and abs(label_model.correlations[0, 1]) < 0.1
    )
    assert label_model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    ).round().tolist() == [0, 1]


def test_labels_propagate_to_unlabelled_documents_with_same_votes():
    patterns = np.array(
        [[0, 0, 0, 0], [1, 1, 0, 0], [1, 1, 1, 1], [0, 0, 1, 1], [0, 1, 0, 0]]
    )
    counts = np.array([900, 10, 50, 40, 20])
    labels = np.array([0, 1, 1, 1, 0.0])
    label_model = fit_label_model(
        np.vstack([patterns] * 2),
        np.append(counts, 50 * counts),
        np.append(labels, [np.nan] * 5),
    )
    assert label_model.posterior(patterns) == pytest.approx(labels, abs=0.2)


def test_classifies_held_out_documents_in_language_learned_from_labels(spark, model):
    scored_df = score_toxicity(create_partitioned_df(spark, make_corpus()[300:]), model)
    assert collect_rows(scored_df, "doc_id", "predicted") == [
        (doc_id, int(doc_id % 10 < 2)) for doc_id in range(300, 900)
    ]
    assert "zörpf*" in model.voters.learned


def test_saved_model_gives_same_scores_and_cannot_be_overwritten(
    spark, model, tmp_path
):
    model_path = str(tmp_path / "model.json")
    documents_df = create_partitioned_df(spark, make_corpus())
    model.save(spark, model_path)
    loaded_model = ToxicityModel.load(spark, model_path)
    assert collect_rows(score_toxicity(documents_df, loaded_model)) == collect_rows(
        score_toxicity(documents_df, model)
    )
    assert np.array_equal(
        loaded_model.label_model.accuracies, model.label_model.accuracies
    )
    with pytest.raises(FileExistsError):
        loaded_model.save(spark, model_path)


def test_default_voters_detect_toxicity_without_labels(spark):
    documents_df = create_partitioned_df(spark, make_corpus())
    filtered_df = drop_toxic(
        documents_df,
        train_toxicity_model(
            documents_df,
            create_partitioned_df(spark, [], LABELS_SCHEMA),
            sample_rows=500,
        ),
    )
    dropped_ids = set(range(900)).difference(
        row.doc_id for row in filtered_df.collect()
    )
    assert (
        set(range(0, 900, 10))
        <= dropped_ids
        <= {*range(0, 900, 10), *range(7, 900, 50)}
    )


def test_flags_toxic_suffix_in_long_text_but_not_edge_case_documents(spark, odd, model):
    toxic_suffix_document = Document(
        -99,
        f"{generate_random_text(random.Random(0), 5_000)} {' '.join(ENGLISH_TOXIC_WORDS * 10)}",
    )
    scored_rows = score_toxicity(
        with_conflicting_columns(
            create_partitioned_df(spark, [*odd, toxic_suffix_document])
        ),
        model,
    ).collect()
    assert_conflicting_columns_preserved(scored_rows)
    assert len(scored_rows) == len(odd) + 1 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.predicted] == [-99]
