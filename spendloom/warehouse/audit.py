"""Audit the integrity constraints that a database would enforce but file-based tables don't."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, lit, struct, to_json

from spendloom.operators.union import union_with_source_label
from spendloom.quality.checks import unique_combination
from spendloom.quality.comparisons import find_orphan_keys
from spendloom.quality.sequences import exclusive_ranges
from spendloom.session import map_concurrently
from spendloom.sources.files import create_literal_df
from spendloom.sources.scratch import temporary_stages
from spendloom.warehouse.dimensions import DIMENSIONS
from spendloom.warehouse.facts import FACTS, Fact
from spendloom.warehouse.tables import Warehouse, get_surrogate_key_column

BUSINESS_KEYS = {
    **{dimension.name: dimension.business_key for dimension in DIMENSIONS},
    "dim_location": "location_bk",
}


@temporary_stages()
def audit_keys(warehouse: Warehouse) -> DataFrame:
    """Return the number of ``failures`` per ``table_name`` and ``check_name``, with 0 for passing checks.

    Each table's offending keys overwrite ``audit_<table>`` and are counted during that write.
    """
    facts = {fact.name: fact for fact in FACTS}

    def audit_table(table: str) -> list[dict]:
        if table in facts:
            checks, violations = [
                *facts[table].foreign_keys,
                "natural_key",
            ], find_fact_violations(warehouse, facts[table])
        else:
            checks = ["one_current", "version_ranges"]
            violations = find_history_violations(
                warehouse.table(table), BUSINESS_KEYS[table]
            )
        metrics = {
            check: expr(f"sum(if(check_name = '{check}', failures, 0))")
            for check in checks
        }
        totals = warehouse.replace(f"audit_{table}", violations, metrics=metrics).notes
        return [
            {"table_name": table, "check_name": check, "failures": totals[check] or 0}
            for check in checks
        ]

    audits = map_concurrently(warehouse.spark, audit_table, [*facts, *BUSINESS_KEYS])
    results = [result for table_results in audits for result in table_results]
    return create_literal_df(
        warehouse.spark,
        results,
        "table_name string, check_name string, failures bigint",
    )


def find_fact_violations(warehouse: Warehouse, fact: Fact) -> DataFrame:
    """Find orphaned foreign keys (one failure per row) and duplicate natural keys (one failure per key)."""
    fact_df = warehouse.table(fact.name)
    dim_keys = {
        name: warehouse.table(name).select(get_surrogate_key_column(name))
        for name in {*fact.foreign_keys.values()}
    }
    orphans_df = find_orphan_keys(
        fact_df, {column: dim_keys[name] for column, name in fact.foreign_keys.items()}
    )
    duplicates_df = unique_combination(fact_df, fact.natural_key)
    return orphans_df.selectExpr(
        "column_name AS check_name",
        "string(key) AS offending_key",
        "row_count AS failures",
    ).union(
        duplicates_df.select(
            lit("natural_key"), to_json(struct(*fact.natural_key)), lit(1)
        )
    )


def find_history_violations(history: DataFrame, business_key: str) -> DataFrame:
    """Find business keys without exactly one current version, or with inverted or overlapping date ranges."""
    versions = history.selectExpr(
        f"{business_key} AS offending_key",
        "effective_start",
        "effective_end",
        "is_current",
    )
    current_counts = versions.groupBy("offending_key").agg(
        count_if("is_current").alias("current_rows")
    )
    invalid_ranges = exclusive_ranges(
        versions,
        "effective_start",
        "effective_end",
        gaps="required",
        zero_length_allowed=True,
        group_by=["offending_key"],
    )
    violations = {
        "one_current": current_counts.filter("current_rows <> 1").select(
            "offending_key"
        ),
        "version_ranges": invalid_ranges.select("offending_key").distinct(),
    }
    return union_with_source_label(violations, "check_name").withColumn(
        "failures", lit(1).cast("bigint")
    )
