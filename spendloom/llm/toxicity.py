"""Toxicity scoring with weak supervision (Ratner et al., "Data programming", 2016).

1. Labelled texts, if any, are used to add learned lexicons to the given voters (labelling functions).
2. The voters are applied to all documents, and Spark counts each distinct vote pattern.
3. A label model estimates the voters' accuracies and correlations from those counts.
4. Its posteriors become soft labels for a sample of texts, whether previously labelled or not. The sample is
   used to learn more terms and to train a logistic regression on term counts, which produces the scores.

A score depends only on the text and the model.
"""

import json
import math
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    greatest,
    least,
    lit,
    size,
    transform,
    xxhash64,
)

from spendloom.functions.common import ColumnOrName
from spendloom.llm.label_model import LabelModel, fit_label_model
from spendloom.llm.learning import hash_sample_condition, minimise_with_adam, sigmoid
from spendloom.llm.lexicons import learn_terms
from spendloom.llm.voters import VoteResult, VoterEnsemble
from spendloom.llm.words import let, words
from spendloom.llm.workers import apply_arrow_udf
from spendloom.operators.dedup import deduplicate
from spendloom.operators.joins import lookup
from spendloom.sources.files import publish_text, read_text
from spendloom.sources.scratch import stage, temporary_stages

# The label model takes each distinct vote pattern once, so this bounds its input size.
MAX_VOTERS = 18
MAX_LEARNED_TERMS = 2_000

TRAINING_STEPS = 400
DEDUP_SHINGLE_WORDS = 5

# Prior variances of the per-term weights and the summary feature weights (L2 regularisation).
TERM_VARIANCE = 1.0
SUMMARY_VARIANCE = 100.0

_SUMMARY_FEATURES = (
    "bias",
    "any_flagged",
    "several_flagged",
    "flagged",
    "flagged_per_1000_characters",
)
_ARROW_FEATURE_TYPE = pa.struct({"index": pa.int32(), "value": pa.float32()})


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the terms of ``voters``, with the label model that produced its training labels."""

    voters: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the toxicity probability of the untruncated text. Null and empty texts score as non-toxic."""
        return apply_arrow_udf(self._scores, "double", text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file, so that its terms can be reviewed and it can be reused on later crawls."""
        publish_text(
            spark,
            path,
            json.dumps(asdict(self), default=np.ndarray.tolist, ensure_ascii=False),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`. It reproduces the original scores exactly."""
        payload = json.loads(read_text(spark, path))
        label_params = payload["label_model"]
        label_model = LabelModel(
            label_params["prior"],
            np.array(label_params["joint"]),
            np.array(label_params["parents"]),
        )
        return cls(
            VoterEnsemble(**payload["voters"]),
            label_model,
            np.array(payload["weights"]),
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        weights = self.weights.tolist()
        features = map(_extract_features, self.voters.examine(texts))
        return pa.array(
            sigmoid(
                np.array(
                    [sum(weights[i] * value for i, value in row) for row in features]
                )
            )
        )


@temporary_stages()
def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    voters: VoterEnsemble | None = None,
    sample_rows: int = 20_000,
) -> ToxicityModel:
    """Train a model on the documents and ``labels``, a possibly empty DataFrame of ``doc_id`` and ``toxic``.

    The label model uses vote counts from all documents. Lexicons are learned from at most ``sample_rows`` labelled
    texts, and the classifier from at most ``sample_rows`` texts; most near duplicates are removed from both samples.
    Null labels and ids are ignored, and a document is toxic if any of its labels is 1.
    """
    voters = voters or VoterEnsemble()
    if len(voters.names) > MAX_VOTERS:
        raise ValueError(
            f"there are {len(voters.names)} voters; merge some to get at most {MAX_VOTERS}"
        )
    grouped_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = stage(
        grouped_labels.agg(F.max(col("toxic") == 1).cast("double").alias("toxic"))
    ).rows

    # Safe to broadcast: the sample has at most sample_rows ids.
    sampled_labels = broadcast(
        doc_labels.filter(
            hash_sample_condition(doc_labels, xxhash64("doc_id"), sample_rows)
        )
    )
    labelled = stage(
        _deduplicate_by_minhash(
            documents.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .drop("doc_id")
        )
    ).rows
    voters = _with_learned_terms(voters, labelled)
    label_model = _fit_label_model_from_documents(documents, doc_labels, voters)

    texts = documents.select("text")
    sampled_texts = _deduplicate_by_minhash(
        texts.filter(hash_sample_condition(texts, xxhash64("text"), sample_rows))
    )
    posterior = apply_arrow_udf(
        partial(_predict_posteriors, voters=voters, label_model=label_model),
        "double",
        "text",
    )
    examples = stage(sampled_texts.withColumn("toxic", posterior)).rows
    voters = _with_learned_terms(voters, examples)
    return ToxicityModel(voters, label_model, _fit_classifier(examples, voters))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label: 1 if the score is at least ``threshold``, otherwise 0."""
    scored = documents.withColumn("score", model.score())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep only the documents that score below ``threshold``, leaving their columns unchanged."""
    return documents.filter(model.score() < threshold)


def _with_learned_terms(voters: VoterEnsemble, examples: DataFrame) -> VoterEnsemble:
    return replace(
        voters,
        learned=sorted({*voters.learned, *learn_terms(examples, MAX_LEARNED_TERMS)}),
    )


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Keep one example per MinHash value, which near duplicates usually share.

    Without this, near duplicates would make all of their words look predictive.
    """

    def compute_minhash(tokens: Column) -> Column:
        return array_min(
            transform(tokens, lambda _, i: xxhash64(get_shingle(tokens, i)))
        )

    def get_shingle(tokens: Column, start: Column) -> Column:
        last_start = greatest(size(tokens) - DEDUP_SHINGLE_WORDS, lit(0))
        return F.slice(tokens, least(start, last_start) + 1, DEDUP_SHINGLE_WORDS)

    hashed = examples.withColumn("family", let(words("text"), compute_minhash))
    return deduplicate(hashed, ["family"], examples.columns).drop("family")


def _fit_label_model_from_documents(
    documents: DataFrame, doc_labels: DataFrame, voters: VoterEnsemble
) -> LabelModel:
    doc_votes = documents.select(
        "doc_id",
        apply_arrow_udf(
            partial(_compute_vote_bitmasks, voters=voters), "long", "text"
        ).alias("ballot"),
    )
    counts = (
        lookup(doc_votes, doc_labels, "doc_id")
        .groupBy("ballot", "toxic")
        .count()
        .toArrow()
    )
    counts = counts.sort_by([("ballot", "ascending"), ("toxic", "ascending")])
    votes = _unpack_votes(counts["ballot"].to_numpy(), voters)
    return fit_label_model(
        votes, counts["count"].to_numpy(), counts["toxic"].to_numpy()
    )


def _compute_vote_bitmasks(texts: pa.Array, voters: VoterEnsemble) -> pa.Array:
    """Pack each text's votes into an integer bitmask."""
    bitmasks = (
        sum(vote << i for i, vote in enumerate(result.votes))
        for result in voters.examine(texts)
    )
    return pa.array(bitmasks, pa.int64())


def _unpack_votes(bitmasks: np.ndarray, voters: VoterEnsemble) -> np.ndarray:
    return bitmasks[:, None] >> np.arange(len(voters.names)) & 1


def _predict_posteriors(
    texts: pa.Array, voters: VoterEnsemble, label_model: LabelModel
) -> pa.Array:
    return pa.array(
        label_model.posterior(
            _unpack_votes(_compute_vote_bitmasks(texts, voters).to_numpy(), voters)
        )
    )


def _extract_features(found: VoteResult) -> list[tuple[int, float]]:
    """Return a text's non-zero features as (index, value) pairs: ``_SUMMARY_FEATURES`` first, then one per term."""
    n_flagged = found.n_flagged
    density = 1_000 * found.n_flagged / max(found.n_characters, 1)
    summary = (
        1,
        n_flagged > 0,
        n_flagged > 1,
        math.log1p(n_flagged),
        math.log1p(density),
    )
    term_features = (
        (len(summary) + term_id, math.log1p(count))
        for term_id, count in sorted(found.matches.items())
    )
    return [
        (i, float(value)) for i, value in (*enumerate(summary), *term_features) if value
    ]


def _extract_features_batch(texts: pa.Array, voters: VoterEnsemble) -> pa.Array:
    return pa.array(
        map(_extract_features, voters.examine(texts)), pa.list_(_ARROW_FEATURE_TYPE)
    )


def _fit_classifier(examples: DataFrame, voters: VoterEnsemble) -> np.ndarray:
    """Fit a logistic regression on soft labels, collecting only the bounded sample's sparse features to the driver."""
    features = apply_arrow_udf(
        partial(_extract_features_batch, voters=voters),
        "array<struct<index: int, value: float>>",
        "text",
    )
    collected = examples.select(
        xxhash64("text").alias("key"), "toxic", features.alias("features")
    ).toArrow()
    table = collected.sort_by("key")
    entries = pc.list_flatten(table["features"])
    targets = table["toxic"].to_numpy()
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["features"]).to_numpy()
    )
    columns, values = (
        pc.struct_field(entries, name).to_numpy() for name in ("index", "value")
    )
    variances = np.repeat(
        [SUMMARY_VARIANCE, TERM_VARIANCE], [len(_SUMMARY_FEATURES), len(voters.terms)]
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(np.bincount(rows, weights[columns] * values, len(targets)))
            - targets
        )
        return (
            np.bincount(columns, errors[rows] * values, len(weights))
            + weights / variances
        )

    return minimise_with_adam(
        compute_gradient, np.zeros(len(variances)), TRAINING_STEPS, rate=0.3
    )
