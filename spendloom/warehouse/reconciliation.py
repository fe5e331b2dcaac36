"""Source-to-fact reconciliation: every source line must be loaded or excluded for a known reason."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from spendloom.functions.arithmetic import line_amount, sum_quantity
from spendloom.operators.joins import lookup
from spendloom.operators.union import union_with_source_label
from spendloom.session import map_concurrently
from spendloom.sources.extracts import Sources
from spendloom.sources.schemas import SOURCES
from spendloom.sources.scratch import stage, temporary_stages
from spendloom.warehouse.facts import (
    FACTS,
    INVOICE,
    POSTED,
    PURCHASE_ORDER,
    RECEIPT,
    REQUISITION,
    Fact,
)
from spendloom.warehouse.tables import Warehouse

log = logging.getLogger(__name__)

SUMMARY_TABLE = "reconciliation"
LOADED, UNEXPLAINED = "loaded", "unexplained"


class RequiredReference(NamedTuple):
    """A required foreign key from ``column`` to ``source``, with the ``reason`` reported when it has no match.

    ``brings`` lists the columns of ``source`` that later references use as join keys.
    """

    reason: str
    column: str
    source: str
    brings: Sequence[str] = ()
    where: str = "true"


class Reconciliation(NamedTuple):
    """Line counts and control totals per fact and outcome, plus any discrepancies found."""

    summary: DataFrame
    faults: list[str]


_ITEM_REFERENCE = RequiredReference("no_item", "item_id", "item_master")
_VENDOR_REFERENCE = RequiredReference("no_vendor", "vendor_id", "vendor_master")

# Order matters: only the first unmatched reference is reported.
REQUIRED_REFERENCES = {
    REQUISITION: (
        RequiredReference(
            "no_requisition", "requisition_id", "requisitions", ["requested_by_id"]
        ),
        RequiredReference("no_requester", "requested_by_id", "employee_master"),
        _ITEM_REFERENCE,
    ),
    PURCHASE_ORDER: (
        RequiredReference(
            "no_order", "po_id", "purchase_orders", ["vendor_id", "ordered_by_id"]
        ),
        _VENDOR_REFERENCE,
        _ITEM_REFERENCE,
        RequiredReference("no_buyer", "ordered_by_id", "employee_master"),
    ),
    RECEIPT: (
        RequiredReference("no_receipt", "gr_id", "goods_receipts", ["received_by_id"]),
        RequiredReference(
            "not_posted", "gr_id", "goods_receipts", where=f"gr_status = '{POSTED}'"
        ),
        RequiredReference(
            "no_order_line", "po_line_id", "purchase_order_lines", ["po_id", "item_id"]
        ),
        RequiredReference("no_order", "po_id", "purchase_orders", ["vendor_id"]),
        _VENDOR_REFERENCE,
        _ITEM_REFERENCE,
        RequiredReference("no_receiver", "received_by_id", "employee_master"),
    ),
    INVOICE: (
        RequiredReference("no_invoice", "invoice_id", "invoices", ["vendor_id"]),
        RequiredReference(
            "no_order_line", "po_line_id", "purchase_order_lines", ["po_id"]
        ),
        RequiredReference("no_order", "po_id", "purchase_orders"),
        _VENDOR_REFERENCE,
        _ITEM_REFERENCE,
    ),
}

# Source quantity and unit price columns used to compute each fact's control measure.
_MEASURES = {
    REQUISITION: ("quantity", "estimated_unit_price"),
    PURCHASE_ORDER: ("quantity", "agreed_unit_price"),
    RECEIPT: ("quantity_received", None),
    INVOICE: ("quantity_billed", "invoiced_unit_price"),
}


@temporary_stages()
def reconcile(
    warehouse: Warehouse, sources: Sources, facts: Sequence[Fact] = FACTS
) -> Reconciliation:
    """Reconcile the sources against the fact tables and write the summary table.

    Lines missing from a fact are written to ``<fact>_left_out`` with their exclusion reason. A discrepancy is
    reported if no reason is found, or if a fact's row count or total differs from that of its loaded source lines.
    """

    def reconcile_fact(fact: Fact) -> tuple[DataFrame, list[str]]:
        lines_df = stage(classify_source_lines(warehouse, sources, fact)).rows
        warehouse.replace(
            f"{fact.name}_left_out", lines_df.filter(col("outcome") != LOADED)
        )
        aggregates = F.count("*").alias("line_count"), sum_quantity("measure").alias(
            "control_total"
        )
        summary_df = lines_df.groupBy("outcome").agg(*aggregates)
        totals_by_outcome = {
            outcome: (count, total) for outcome, count, total in summary_df.collect()
        }
        return summary_df, _find_discrepancies(warehouse, fact, totals_by_outcome)

    summaries, discrepancies = zip(
        *map_concurrently(warehouse.spark, reconcile_fact, facts)
    )
    warehouse.replace(
        SUMMARY_TABLE,
        union_with_source_label(
            dict(zip((fact.name for fact in facts), summaries)), "table_name"
        ),
    )
    result = Reconciliation(
        warehouse.read(SUMMARY_TABLE),
        [message for messages in discrepancies for message in messages],
    )
    for message in result.faults:
        log.error(message)
    return result


def classify_source_lines(
    warehouse: Warehouse, sources: Sources, fact: Fact
) -> DataFrame:
    """Return each distinct source line's id, ``outcome`` and ``measure``. Only missing lines get reference checks."""
    quantity_col, price_col = _MEASURES[fact]
    lines_df = sources.latest(fact.lines).withColumn(
        "measure",
        line_amount(quantity_col, price_col) if price_col else col(quantity_col),
    )
    foreign_keys = [
        name
        for name in lines_df.columns
        if any(ref.column == name for ref in REQUIRED_REFERENCES[fact])
    ]
    loaded_df = (
        warehouse.table(fact.name)
        .select(fact.line_id)
        .distinct()
        .withColumn("outcome", lit(LOADED))
    )
    joined_df = stage(
        lines_df.select(fact.line_id, "measure", *foreign_keys).join(
            loaded_df, fact.line_id, "left"
        )
    ).rows

    missing_df = joined_df.filter("outcome IS NULL")
    for ref in REQUIRED_REFERENCES[fact]:
        eligible_df = sources.latest(ref.source).filter(ref.where)
        lookup_df = eligible_df.selectExpr(
            f"{SOURCES[ref.source].id_column} AS _id", "true AS _met", *ref.brings
        )
        outcome = coalesce("outcome", when(isnull("_met"), ref.reason))
        missing_df = (
            lookup(missing_df, lookup_df, {ref.column: "_id"})
            .withColumn("outcome", outcome)
            .drop("_met")
        )
    columns = fact.line_id, "outcome", "measure"
    excluded_df = missing_df.fillna(UNEXPLAINED, "outcome").select(*columns)
    return joined_df.filter("outcome IS NOT NULL").select(*columns).union(excluded_df)


def _find_discrepancies(
    warehouse: Warehouse, fact: Fact, totals_by_outcome: dict[str, tuple]
) -> list[str]:
    actual = tuple(
        warehouse.table(fact.name)
        .agg(F.count("*"), sum_quantity(fact.control_measure))
        .first()
    )
    expected = totals_by_outcome.get(LOADED, (0, 0))
    discrepancies = []
    if UNEXPLAINED in totals_by_outcome:
        discrepancies.append(
            f"{fact.name} lacks {totals_by_outcome[UNEXPLAINED][0]} lines for no known reason"
        )
    if actual != expected:
        discrepancies.append(
            f"{fact.name} has {actual[0]} rows totalling {actual[1]}, not {expected[0]} totalling {expected[1]}"
        )
    return discrepancies
