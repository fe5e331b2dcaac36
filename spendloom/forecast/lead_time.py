"""Model that predicts a new order's lead time in days from data available at entry time.

Uses ridge regression on log-transformed days, so predictions reflect typical deliveries and are not
skewed by rare, very late ones. The model is fitted in a single pass over the training orders.
"""

import logging
import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expr,
    lit,
    log1p,
    pmod,
    trim,
    when,
    xxhash64,
)

from spendloom.forecast import models
from spendloom.operators.joins import lookup
from spendloom.sources.extracts import Sources
from spendloom.sources.store import TableStore
from spendloom.warehouse.facts import POSTED

log = logging.getLogger(__name__)

MODEL = "lead_time_model"
PREDICTIONS = "lead_time_predictions"
MAX_PLAUSIBLE_DAYS = 365

# Number of feature hashing buckets used to encode each order's item category distribution.
CATEGORY_SLOTS = 16

FEATURES = (
    "track_record",
    "novelty",
    "log1p(promised_days) - track_record",
    "(log1p(promised_days) - track_record) * novelty",
    "promised_days IS NULL",
    "log1p(line_count)",
    "log1p(abs(quantity))",
    *(f"category_share_{slot}" for slot in range(CATEGORY_SLOTS)),
)


def order_examples(sources: Sources) -> DataFrame:
    """Return the earliest version of each order with aggregated line features and ``actual_days``, if plausible."""
    category_slot = pmod(xxhash64(trim("item_category")), lit(CATEGORY_SLOTS)).alias(
        "slot"
    )
    items = sources.latest("item_master").select("item_id", category_slot)
    line_features = (
        lookup(sources.latest("purchase_order_lines"), items, "item_id")
        .groupBy("po_id")
        .agg(
            count("*").alias("line_count"),
            F.sum(col("quantity").cast("double")).alias("quantity"),
            *(
                expr(f"count_if(slot = {slot}) / count(1) AS category_share_{slot}")
                for slot in range(CATEGORY_SLOTS)
            ),
        )
    )
    posted_receipts = sources.latest("goods_receipts").filter(
        col("gr_status") == POSTED
    )
    first_receipts = posted_receipts.groupBy("po_id").agg(
        F.min("receipt_date").alias("arrived")
    )
    orders = (
        sources.earliest("purchase_orders")
        .join(line_features, "po_id", "left")
        .join(first_receipts, "po_id", "left")
    )

    def lead_time_or_null(end_date_column: str, alias: str):
        days = datediff(end_date_column, "po_date")
        return when(days.between(0, MAX_PLAUSIBLE_DAYS), days).alias(alias)

    return orders.select(
        *line_features.columns,
        "vendor_id",
        "created_at",
        lead_time_or_null("expected_delivery", "promised_days"),
        lead_time_or_null("arrived", "actual_days"),
    )


def train(store: TableStore, examples: DataFrame) -> None:
    """Fit the model to the examples with non-null ``actual_days`` and save it."""
    train_df = examples.filter("actual_days IS NOT NULL").withColumn(
        "label", log1p("actual_days")
    )
    global_mean, median_days, has_label_variance = train_df.selectExpr(
        "avg(label)", "median(actual_days)", "min(actual_days) < max(actual_days)"
    ).first()
    target_stats = models.compute_target_stats(train_df, "vendor_id")
    model = None
    if has_label_variance:
        encoded_df = models.with_target_encoding(
            train_df, target_stats, "vendor_id", global_mean, in_training=True
        )
        estimator = LinearRegression(solver="normal", regParam=1e-3)
        model = estimator.fit(
            encoded_df.select("label", models.feature_vector(FEATURES))
        )
    models.publish_model(
        store, MODEL, model, target_stats, overall=global_mean, median_days=median_days
    )


def predict(store: TableStore, examples: DataFrame) -> DataFrame:
    """Score the examples with the saved model, then write and return their ``predicted_days``.

    The table metadata records the mean absolute error of both the model and a baseline that always predicts
    the training median. Predictions fall back to that median if no model could be fitted.
    """
    model, target_stats, metadata = models.load_model(
        store, MODEL, LinearRegressionModel
    )
    predicted_days = median_days = lit(metadata["median_days"]).cast("double")
    if model:
        encoded_df = models.with_target_encoding(
            examples, target_stats, "vendor_id", metadata["overall"], in_training=False
        )
        examples = model.transform(
            encoded_df.select("*", models.feature_vector(FEATURES))
        )
        predicted_days = expr(
            f"expm1(least(greatest(prediction, 0), {math.log1p(MAX_PLAUSIBLE_DAYS)}))"
        )
    eval_metrics = {
        "mean_absolute_error": avg(F.abs(col("predicted_days") - col("actual_days"))),
        "baseline_error": avg(F.abs(median_days - col("actual_days"))),
    }
    scored_df = examples.select(
        "po_id", "actual_days", predicted_days.alias("predicted_days")
    )
    log.info(
        "lead time model: %s",
        store.replace(PREDICTIONS, scored_df, metrics=eval_metrics).notes,
    )
    return store.read(PREDICTIONS)
