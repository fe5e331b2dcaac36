"""Compare approximate aggregates with exact results and evaluate the models on holdout data."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import bool_and, expr

from spendloom.forecast import disputes, lead_time
from spendloom.plans import analytics
from spendloom.plans.dimensions_sql import source_ctes, with_ctes
from spendloom.plans.facts_sql import star_ctes
from spendloom.sources.extracts import Sources
from spendloom.sources.scratch import stage
from tests.builders import make_sources, write_sources
from tests.comparing import assert_same_rows, connect, collect_rows

IS_PAST = "created_at < TIMESTAMP_NTZ '2025-07-01 00:00:00'"


@pytest.fixture(params=["sample", "awkward"])
def source_dir(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.1")


def roughly(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_monthly_activity(spark, source_dir):
    sql = with_ctes(
        source_ctes("invoices", "invoice_lines"),
        """SELECT if(month IS NOT NULL, 'month', if(year IS NOT NULL, 'year', 'all')), coalesce(month, year, 0),
            count(*), count(DISTINCT vendor_id), count(DISTINCT item_id), count(DISTINCT po_line_id)
        FROM (SELECT *, year(invoice_date) AS year, strftime(invoice_date, '%Y%m')::INT AS month
              FROM latest_invoice_lines JOIN latest_invoices USING (invoice_id))
        GROUP BY ROLLUP (year, month) ORDER BY 1, 2""",
    )
    expected = [
        (*row[:3], *map(roughly, row[3:]))
        for row in connect(source_dir).sql(sql).fetchall()
    ]
    assert (
        collect_rows(analytics.approx_monthly_activity(spark, source_dir)) == expected
    )


def test_column_profile(spark, source_dir):
    profile = analytics.approx_column_profile(spark, source_dir).collect()
    connection = connect(source_dir)
    assert len(profile) == 36
    for table, column, *metrics in profile:
        *counts, distinct_count = connection.sql(
            f"""SELECT count(*), count(*) - count({column}),
                if(typeof(min({column})) = 'VARCHAR', count(*) FILTER ({column}::VARCHAR = ''), NULL),
                count(DISTINCT {column}) FROM {table}"""
        ).fetchall()[0]
        assert metrics == [*counts, roughly(distinct_count)]


def test_lead_time_quantiles(spark, source_dir):
    sql = """SELECT vendor_bk, list_sort(list(lead_time_days))
        FROM fact_receipt JOIN dim_vendor USING (vendor_sk) GROUP BY vendor_bk"""
    lead_times = dict(connect(source_dir).sql(with_ctes(star_ctes(), sql)).fetchall())
    estimates = analytics.approx_lead_time_quantiles(spark, source_dir).collect()
    assert len(estimates) == len(lead_times)
    for vendor, count, min_days, max_days, *quantiles in estimates:
        days = lead_times[vendor]
        assert (count, min_days, max_days) == (len(days), days[0], days[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            rank_tolerance = 0.01 * count + 1
            assert value in days
            assert (
                bisect_left(days, value) + 1 - rank_tolerance
                <= probability * count
                <= bisect_right(days, value) + rank_tolerance
            )


def test_lead_time_model_beats_median_baseline_on_holdout(spark, warehouse, data_dir):
    examples_df = stage(
        lead_time.order_examples(Sources.from_folder(spark, data_dir / "sf0.01"))
    ).rows
    lead_time.train(warehouse, examples_df.where(IS_PAST))
    predictions = lead_time.predict(
        warehouse, examples_df.where(f"NOT {IS_PAST}")
    ).toPandas()

    median = examples_df.where(IS_PAST).toPandas().actual_days.median()
    model_mae, baseline_mae = (
        (predictions.actual_days - estimate).abs().mean()
        for estimate in (predictions.predicted_days, median)
    )
    assert predictions.predicted_days.between(0, 366).all()
    assert model_mae < 0.7 * baseline_mae
    reported_metrics = warehouse.notes(lead_time.PREDICTIONS)
    assert reported_metrics == pytest.approx(
        {"mean_absolute_error": model_mae, "baseline_error": baseline_mae}
    )


def test_dispute_model_has_high_auc_on_holdout(spark, warehouse, data_dir):
    examples_df = stage(
        disputes.invoice_examples(Sources.from_folder(spark, data_dir / "sf0.01"))
    ).rows
    disputes.train(warehouse, examples_df.where(IS_PAST))
    predictions = disputes.predict(
        warehouse, examples_df.where(f"NOT {IS_PAST}")
    ).toPandas()

    positive_ranks = predictions.dispute_score.rank()[predictions.was_disputed]
    negative_count = (~predictions.was_disputed).sum()
    auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / negative_count
    assert predictions.dispute_score.between(0, 1).all()
    assert auc > 0.8
    assert warehouse.notes(disputes.PREDICTIONS)["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_features_do_not_leak_future_data(spark):
    later_update = {"updated_at": "2024-09-01", "vendor_id": 2}
    updated_sources = make_sources(
        spark,
        purchase_orders=[{}, later_update | {"expected_delivery": "2024-08-01"}],
        purchase_order_lines=[
            {"quantity_received": 3, "quantity_invoiced": 2, "line_status": "Invoiced"}
        ],
        goods_receipts=[{"receipt_date": "2024-08-01"}],
        invoices=[
            {"match_status": "Failed", "total_approved_amount": 1},
            later_update | {"invoice_status": "Disputed"},
        ],
    )
    for build_examples, label_column, expected_labels in (
        (lead_time.order_examples, "actual_days", [12, 153]),
        (disputes.invoice_examples, "was_disputed", [False, True]),
    ):
        before_df, after_df = build_examples(make_sources(spark)), build_examples(
            updated_sources
        )
        assert [
            df.first()[label_column] for df in (before_df, after_df)
        ] == expected_labels
        assert_same_rows(
            before_df.drop(label_column).collect(),
            after_df.drop(label_column).collect(),
        )


def test_models_handle_edge_case_rows(spark, awkward_dir):
    lead_times_df = analytics.predict_lead_time(spark, awkward_dir)
    assert lead_times_df.agg(
        bool_and(expr("coalesce(predicted_days BETWEEN 0 AND 366, false)"))
    ).first()[0]
    scores_df = analytics.predict_invoice_dispute(spark, awkward_dir)
    assert scores_df.agg(
        bool_and(expr("coalesce(dispute_score BETWEEN 0 AND 1, false)"))
    ).first()[0]


@pytest.mark.parametrize(
    ("past", "days"), [([], None), ([{}], 12)], ids=["no past", "one outcome"]
)
def test_models_handle_insufficient_training_data(spark, tmp_path, past, days):
    new_row = {"po_id": 2, "invoice_id": 2, "created_at": "2025-07-01"}
    input_dir = write_sources(
        tmp_path, purchase_orders=[*past, new_row], invoices=[*past, new_row]
    )
    assert collect_rows(analytics.predict_lead_time(spark, input_dir)) == [
        (2, None, days)
    ]
    assert collect_rows(analytics.predict_invoice_dispute(spark, input_dir)) == [
        (2, False, 0)
    ]
