"""Spend aggregated by management hierarchy and by groups of duplicate vendor records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, trim

from spendloom.functions.arithmetic import MONEY_TOTAL_TYPE, money_total, null_to_zero
from spendloom.functions.text import ascii_lower
from spendloom.operators.components import connected_components
from spendloom.operators.hierarchy import roll_up_hierarchy
from spendloom.operators.joins import with_group_totals
from spendloom.sources.extracts import Sources

VENDOR_MATCH_COLUMNS = ("tax_id", "email", "phone")


def manager_spend_rollup(sources: Sources) -> DataFrame:
    """Return each employee's hierarchy position and requisition spend, individually and including all reports."""
    employees = sources.latest("employee_master").selectExpr(
        "employee_id AS node", "manager_id AS parent"
    )
    requisitions = sources.latest("requisitions").withColumnRenamed(
        "requested_by_id", "node"
    )
    return roll_up_hierarchy(
        _with_document_totals(employees, requisitions, "node")
    ).selectExpr(
        "node AS employee_id",
        "ancestors AS superior_count",
        "top AS top_employee_id",
        f"CAST(amount AS {MONEY_TOTAL_TYPE}) AS own_amount",
        "size AS team_size",
        f"CAST(total AS {MONEY_TOTAL_TYPE}) AS team_amount",
    )


def duplicate_vendor_groups(sources: Sources) -> DataFrame:
    """Return each vendor with the ID, size and order total of its duplicate group.

    Groups are connected components over shared identifiers. Vendors sharing an identifier are linked to
    the smallest vendor ID among them rather than pairwise.
    """
    vendors = sources.latest("vendor_master")
    normalized = vendors.select(
        "vendor_id",
        *(ascii_lower(trim(name)).alias(name) for name in VENDOR_MATCH_COLUMNS),
    )
    identifiers = normalized.unpivot(
        "vendor_id", list(VENDOR_MATCH_COLUMNS), "kind", "value"
    ).filter("value <> ''")
    shared_identifiers = with_group_totals(
        identifiers,
        ["kind", "value"],
        F.min("vendor_id").alias("least_id"),
        count("*").alias("holders"),
        having="holders > 1",
    )
    components = connected_components(
        shared_identifiers.select("vendor_id", "least_id")
    ).toDF("vendor_id", "firm")

    vendor_totals = _with_document_totals(
        vendors.select("vendor_id"), sources.latest("purchase_orders"), "vendor_id"
    )
    members = vendor_totals.join(components, "vendor_id", "left").withColumn(
        "firm", coalesce("firm", "vendor_id")
    )
    return with_group_totals(
        members,
        ["firm"],
        F.min("vendor_id").alias("group_id"),
        count("*").alias("group_size"),
        money_total("amount").alias("group_amount"),
    ).drop("firm", "amount")


def _with_document_totals(
    records: DataFrame, documents: DataFrame, join_key: str
) -> DataFrame:
    """Add ``amount``, the sum of ``total_amount`` over each record's documents, defaulting to 0."""
    totals = documents.groupBy(join_key).agg(F.sum("total_amount").alias("amount"))
    return records.join(totals, join_key, "left").withColumn(
        "amount", null_to_zero("amount")
    )
