"""Shared model utilities: target encoding and model persistence in a table store.

Vendor and item cardinality grows with the data, so these keys are target encoded (mean historical label)
instead of one-hot encoded. The per-key statistics are stored as tables and applied with a regular join.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from spendloom.operators.joins import lookup
from spendloom.sources.files import unique_name
from spendloom.sources.store import MissingTableError, TableStore

# Weight of the global mean in the smoothed target encoding, as a number of rows.
SMOOTHING_WEIGHT = 3


def compute_target_stats(train_df: DataFrame, key: str) -> DataFrame:
    """Return the count and sum of ``label`` for each key in the training data."""
    return train_df.groupBy(key).agg(
        count("label").alias("past_rows"), F.sum("label").alias("past_sum")
    )


def with_target_encoding(
    df: DataFrame, stats_df: DataFrame, key: str, global_mean: float, in_training: bool
) -> DataFrame:
    """Add the target encoding ``track_record`` and ``novelty``, which decays from 1 (unseen key) toward 0.

    During training, each row's own label is excluded (leave-one-out) to avoid target leakage.
    """
    own_count, own_label = ("1", "label") if in_training else ("0", "0")
    weight = f"(coalesce(past_rows, 0) - {own_count} + {SMOOTHING_WEIGHT})"
    return lookup(df, stats_df, key).selectExpr(
        *df.columns,
        f"(coalesce(past_sum, 0) - {own_label} + double({SMOOTHING_WEIGHT * global_mean})) / {weight} AS track_record",
        f"{SMOOTHING_WEIGHT} / {weight} AS novelty",
    )


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into a feature vector, replacing nulls with 0."""
    values = ", ".join(f"coalesce(double({sql}), 0)" for sql in features)
    return array_to_vector(expr(f"array({values})")).alias("features")


def publish_model(
    store: TableStore,
    name: str,
    model: Model | None,
    stats_df: DataFrame,
    **metadata: Any,
) -> None:
    """Save the model, then publish its target statistics as table ``name`` with the model path in the metadata."""
    model_path = f"{name}/models/{unique_name()}" if model else None
    if model:
        model.save(f"{store.root}/{model_path}")
    store.replace(name, stats_df, {"model": model_path, **metadata})


def load_model(
    store: TableStore, name: str, model_class: type[Model]
) -> tuple[Model | None, DataFrame, dict]:
    """Load the model, target statistics and metadata saved by :func:`publish_model`."""
    metadata = store.notes(name)
    if not metadata:
        raise MissingTableError(f"no model {name!r} has been trained in {store.root}")
    model = (
        model_class.load(f"{store.root}/{metadata['model']}")
        if metadata["model"]
        else None
    )
    return model, store.read(name), metadata
