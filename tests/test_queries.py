"""Test cases for comparing each catalog query's columns, types and rows with its reference SQL in DuckDB."""

import importlib
import os

import pytest

from spendloom.plans.catalog import QUERIES

MAX_CONCURRENT_QUERIES = 5

# Only queries whose logic depends on counts, samples or persisted state are run against empty sources.
SENSITIVE_TO_EMPTY_SOURCES = (
    "warehouse_full_load",
    "source_ingest",
    "fact_receipt_merge",
    "spend_rollup",
    "manager_spend_rollup",
    "duplicate_vendor_groups",
    "stream_receipt_progress",
    "stream_vendor_history",
    "pivot_discovered_values",
    "single_value_with_default",
    "date_spine_receipts",
    "vendor_nearest_location",
    "check_sequential_values",
    "check_suite_severity",
    "cycle_time_summary",
    "number_series_missing_lines",
    "source_to_fact_reconciliation",
)


def get_query_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


CASES = [
    *(
        (dataset, name)
        for dataset in ("sample", "awkward")
        for name in QUERIES
        if get_query_sql(name)
    ),
    *(("empty", name) for name in SENSITIVE_TO_EMPTY_SOURCES),
]


def test_only_masking_approximate_and_prediction_queries_lack_reference_sql():
    assert {name.split("_")[0] for name in QUERIES if not get_query_sql(name)} == {
        "mask",
        "approx",
        "predict",
    }
