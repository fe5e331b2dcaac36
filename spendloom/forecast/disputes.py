"""Logistic regression model that predicts the probability of a new invoice being disputed.

Features use only data available at entry time: line variances against the order, the amount, the dates and
the vendor's history. Statuses, the approved amount and later versions are used for the label only, if at all.
"""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr, lit

from spendloom.forecast import models
from spendloom.operators.joins import lookup
from spendloom.sources.extracts import Sources
from spendloom.sources.store import TableStore

log = logging.getLogger(__name__)

MODEL = "dispute_model"
PREDICTIONS = "dispute_predictions"

# Clerks tolerate some overcharge. Indicator features at these fractions of the agreed price let the model learn how much.
OVERCHARGE_STEPS = (0, 0.01, 0.02, 0.05, 0.1)

FEATURES = (
    "log(track_record / (1 - track_record))",
    *(f"worst_overcharge > {threshold}" for threshold in OVERCHARGE_STEPS),
    "billed_over_ordered",
    "log1p(line_count)",
    "log1p(abs(total_amount_claimed))",
    "log1p(abs(days_to_receive))",
    "days_to_receive IS NULL",
)


def invoice_examples(sources: Sources) -> DataFrame:
    """Return the earliest version of each invoice with aggregated line features and the ``was_disputed`` label."""
    order_lines = sources.latest("purchase_order_lines").select(
        "po_line_id", "quantity", "agreed_unit_price"
    )
    overcharge_expr = (
        "try_divide(double(invoiced_unit_price), double(agreed_unit_price)) - 1"
    )
    line_features = (
        lookup(sources.latest("invoice_lines"), order_lines, "po_line_id")
        .groupBy("invoice_id")
        .agg(
            count("*").alias("line_count"),
            expr(f"max({overcharge_expr}) AS worst_overcharge"),
            expr("bool_or(quantity_billed > quantity) AS billed_over_ordered"),
        )
    )
    disputes = (
        sources.raw("invoices")
        .filter("invoice_status = 'Disputed'")
        .groupBy("invoice_id")
        .count()
    )
    invoices = (
        sources.earliest("invoices")
        .join(line_features, "invoice_id", "left")
        .join(disputes, "invoice_id", "left")
    )
    return invoices.selectExpr(
        *line_features.columns,
        "vendor_id",
        "created_at",
        "total_amount_claimed",
        "datediff(received_date, invoice_date) AS days_to_receive",
        "count IS NOT NULL AS was_disputed",
    )


def train(store: TableStore, examples: DataFrame) -> None:
    """Fit the model to the examples and save it."""
    train_df = examples.withColumn("label", col("was_disputed").cast("double"))
    base_rate = train_df.agg(avg("label")).first()[0] or 0.0
    target_stats = models.compute_target_stats(train_df, "vendor_id")
    model = None
    if 0 < base_rate < 1:
        encoded_df = models.with_target_encoding(
            train_df, target_stats, "vendor_id", base_rate, in_training=True
        )
        estimator = LogisticRegression(regParam=1e-3, tol=1e-4, family="binomial")
        model = estimator.fit(
            encoded_df.select("label", models.feature_vector(FEATURES))
        )
    models.publish_model(store, MODEL, model, target_stats, overall=base_rate)


def predict(store: TableStore, examples: DataFrame) -> DataFrame:
    """Score the examples with the saved model, then write and return their ``dispute_score``.

    The area under the ROC curve is recorded in the table metadata if both classes are present. If the
    training data had only one class, every invoice is scored with the training base rate.
    """
    model, target_stats, metadata = models.load_model(
        store, MODEL, LogisticRegressionModel
    )
    score = lit(metadata["overall"])
    if model:
        encoded_df = models.with_target_encoding(
            examples, target_stats, "vendor_id", metadata["overall"], in_training=False
        )
        examples = model.transform(
            encoded_df.select("*", models.feature_vector(FEATURES))
        )
        score = vector_to_array(col("probability"))[1]
    scored_df = examples.select(
        "invoice_id", "was_disputed", score.alias("dispute_score")
    )
    write_result = store.replace(
        PREDICTIONS, scored_df, metrics={"disputed": count_if("was_disputed")}
    )

    predictions = store.read(PREDICTIONS)
    if 0 < write_result.notes["disputed"] < write_result.row_count:
        eval_df = predictions.selectExpr(
            "dispute_score AS rawPrediction", "double(was_disputed) AS label"
        )
        eval_metrics = {
            **write_result.notes,
            "area_under_roc": BinaryClassificationEvaluator().evaluate(eval_df),
        }
        log.info("dispute model: %s", store.annotate(PREDICTIONS, eval_metrics).notes)
    return predictions
