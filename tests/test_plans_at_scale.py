"""Test physical plan properties whose effects only appear on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, struct

from spendloom.analytics.spend import _build_weighted_date_pairs
from spendloom.operators import joins
from spendloom.operators.dedup import latest_rows
from spendloom.operators.joins import lookup, with_group_totals
from spendloom.operators.ordered import OrderedGroups
from spendloom.plans.catalog import QUERIES
from spendloom.session import map_concurrently
from spendloom.sources.extracts import Sources
from spendloom.sources.scratch import stage
from spendloom.warehouse.facts import FACTS
from spendloom.warehouse.runs import load_star
from tests.comparing import assert_matches_sql
from tests.test_queries import get_query_sql

ROW_COUNT = 240_000


@pytest.fixture
def nothing_is_small(configure):
    """Disable automatic broadcasts and lower AQE thresholds so Spark treats the test tables as large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, ROW_COUNT, 1, 24).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5003) AS key", "xxhash64(id) AS noise"
    )


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def largest_task_share(df):
    stats_df = (
        df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max(struct("*")))
    )
    partition_sizes = [size for _, size, _ in stats_df.collect()]
    assert sum(partition_sizes) == ROW_COUNT
    return max(partition_sizes) / ROW_COUNT


def test_skew_join_splits_hot_key_when_other_side_is_grouped(nothing_is_small, skewed):
    latest_df = latest_rows(skewed, ["key"], "id").selectExpr("key", "id AS latest_id")
    assert largest_task_share(skewed.join(latest_df, "key")) > 1 / 3
    assert largest_task_share(lookup(skewed, latest_df, "key")) < 0.1
    assert (
        largest_task_share(
            with_group_totals(skewed, ["key"], F.count("*").alias("size"))
        )
        < 0.1
    )


def test_running_total_splits_skewed_group_across_partitions(
    spark, nothing_is_small, skewed
):
    totals_df = OrderedGroups(skewed, ["key"], ["id"]).running_total(
        spark.range(5003).toDF("key"), "id", "total"
    )
    assert largest_task_share(totals_df) < 0.1


def test_semi_join_broadcasts_ids_only_up_to_row_limit(
    spark, nothing_is_small, skewed, plan_of, monkeypatch
):
    at_limit_df, over_limit_df = (spark.range(count).toDF("key") for count in (2, 3))
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 2)
    assert "hashpartitioning" not in plan_of(
        joins.semi_join(skewed, at_limit_df, "key")
    )
    shuffled_df = joins.semi_join(skewed, over_limit_df, "key")
    assert "Broadcast" not in plan_of(shuffled_df)
    assert shuffled_df.count() == skewed.filter("key < 3").count()


def test_merges_match_sql_when_ids_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 1)

    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), get_query_sql(name), awkward_dir
        )

    map_concurrently(spark, check_query, [f"{fact.name}_merge" for fact in FACTS])


@pytest.mark.parametrize("fact", FACTS, ids=lambda fact: fact.name)
def test_affected_by_filters_all_related_tables_when_ids_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, fact
):
    sources = Sources.from_folder(spark, awkward_dir)
    changed_df = stage(sources.latest(fact.documents).limit(6)).rows

    def count_related_rows(inputs: Sources) -> list[int]:
        return map_concurrently(
            spark, lambda related: inputs.raw(related[0]).count(), fact.related
        )

    baseline_counts = count_related_rows(fact.affected_by(sources, changed_df))
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 1)
    assert count_related_rows(fact.affected_by(sources, changed_df)) == baseline_counts
    assert all(
        0 < filtered < total
        for filtered, total in zip(baseline_counts, count_related_rows(sources))
    )


@pytest.fixture(params=["fact_invoice", "fact_requisition"])
def star_with_hot_key(request, spark, warehouse, skewed):
    """Return a table getter where one fact has a third of its rows on one key over 701 days; others have unique keys."""
    unique_keys_df = spark.range(5003).selectExpr("id", "id AS key", "id AS noise")
    date_key_expr = "date_format(DATE '2024-01-01' + int(id % 701), 'yyyyMMdd')"

    def get_table(name):
        exprs = {
            "po_bk": "key",
            "requisition_bk": "key",
            "product_sk": "key",
            "vendor_sk": "key",
        }
        exprs |= {
            "requisition_date_sk": date_key_expr,
            "invoice_date_sk": date_key_expr,
        }
        table_df = warehouse.table(name)
        if name in ("dim_date", "dim_location", "dim_employee", "fact_receipt"):
            return table_df
        exprs.setdefault(table_df.columns[0], "noise")
        source_df = skewed if name == request.param else unique_keys_df
        return source_df.selectExpr(
            *(
                f"CAST({exprs.get(c, 'NULL')} AS {dtype}) AS {c}"
                for c, dtype in table_df.dtypes
            )
        )

    return get_table


def test_cycle_time_weighting_avoids_partition_skew_on_hot_key(
    nothing_is_small, star_with_hot_key
):
    for name, pairs_df in _build_weighted_date_pairs(star_with_hot_key).items():
        stats_df = (
            pairs_df.withColumn("task", spark_partition_id())
            .groupBy("task")
            .agg(F.count("*"), F.sum("weight"))
        )
        _, partition_sizes, weights = zip(*stats_df.collect())
        assert sum(weights) == ROW_COUNT, name
        if name == "cycle_po_to_receipt":
            # This stage needs only counts of the other facts, so it keeps one row per order line.
            assert sum(partition_sizes) == 5003
        else:
            assert max(partition_sizes) < 0.1 * sum(partition_sizes), name


def test_deduplication_reduces_rows_before_shuffle(skewed, plan_of):
    plan = plan_of(latest_rows(skewed, ["key"], "id"))
    assert re.search(
        r"WindowGroupLimit\n[^\n]*\n[^\n]*Partial\n+\(\d+\) Exchange", plan
    )


def test_scan_uses_watermark_pushdown_and_column_pruning(spark, awkward_dir, plan_of):
    sources = Sources.from_folder(spark, awkward_dir)
    incremental_sources = sources.with_table(
        "invoices", sources.arrived_after("invoices", "2025-01-01 00:00:00")
    )
    plan = plan_of(incremental_sources.latest("invoices").select("vendor_id"))
    assert "GreaterThan(updated_at,2025-01-01T00:00)" in plan
    assert "struct<invoice_id:bigint,vendor_id:bigint,updated_at:timestamp_ntz>" in plan
