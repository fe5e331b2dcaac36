"""Type 2 slowly changing dimensions (SCD2): one row per record version, with an inclusive effective date range.

A backlog of extracts is applied in a single pass rather than one by one: a row opens a version exactly
when its hash differs from the previous hash. Each extract is first deduplicated by business key, so a
window partition never holds more rows than there are extracts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    date_sub,
    expr,
    inline,
    lag,
    lead,
    lit,
    when,
)

from spendloom.functions.hashing import change_hash
from spendloom.operators.dedup import latest_rows
from spendloom.operators.joins import lookup
from spendloom.operators.ordered import number_rows

OPEN_END_DATE = date(9999, 12, 31)
HASH_COLUMN = "source_row_hash"


@dataclass(frozen=True, eq=False)
class Scd2Spec:
    """Configuration for building SCD2 versions from master data with an ``extract_date`` column.

    ``attributes`` maps target columns to SQL expressions over the source. ``tracked`` lists the SQL string
    expressions used for change detection. If records in one extract share a code, the highest id is kept.
    """

    source_id: str
    source_code: str
    surrogate_key: str
    business_key: str
    attributes: Mapping[str, str]
    tracked: Sequence[str]


def build_snapshots(extracts_df: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Return the attributes and change hash of each business key in each extract.

    The repartition by key that change detection needs happens before adding the hash, which doesn't compress.
    """
    latest_df = latest_rows(
        extracts_df, [spec.source_code, "extract_date"], spec.source_id
    )
    return latest_df.repartition(spec.source_code).select(
        col(spec.source_code).alias(spec.business_key),
        "extract_date",
        spec.source_id,
        *(expr(f"{sql} AS {name}") for name, sql in spec.attributes.items()),
        change_hash([expr(sql) for sql in spec.tracked]).alias(HASH_COLUMN),
    )


def mark_changes(
    snapshots_df: DataFrame, spec: Scd2Spec, history_df: DataFrame | None = None
) -> DataFrame:
    """Add the flags ``is_new``, for a key without a current version, and ``opens_version``.

    ``history_df`` must have at most one current version per key. A current version with a null hash can't be
    compared and is therefore never replaced.
    """
    previous_hash = lag(HASH_COLUMN).over(_business_key_window(spec))
    is_comparable = "true"
    comparison_df = snapshots_df
    if history_df is not None:
        current_df = history_df.filter("is_current").selectExpr(
            spec.business_key, f"{HASH_COLUMN} AS _hash", "true AS _stored"
        )
        comparison_df = snapshots_df.join(current_df, spec.business_key, "left")
        previous_hash = coalesce(previous_hash, "_hash")
        is_comparable = "(_stored IS NULL OR _hash IS NOT NULL)"
    return comparison_df.withColumn("_previous", previous_hash).selectExpr(
        *snapshots_df.columns,
        f"{is_comparable} AND _previous IS NULL AS is_new",
        f"{is_comparable} AND NOT {HASH_COLUMN} <=> _previous AS opens_version",
    )


def build_new_versions(
    snapshots_df: DataFrame,
    spec: Scd2Spec,
    history_df: DataFrame | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Build the versions to insert into ``history_df``, with their ``extract_date`` but no surrogate keys.

    A version starts on its extract date, or on ``run_date`` if given, and ends the day before the next
    one starts. If two versions share a start date, the first therefore ends before it starts.
    ``is_first`` marks the earliest new version of each business key.
    """
    start = col("extract_date") if run_date is None else lit(run_date)
    window = _business_key_window(spec)
    date_cols = {
        "effective_start": start,
        "_next": lead(start).over(window),
        "_before": lag(start).over(window),
    }
    changes_df = mark_changes(snapshots_df, spec, history_df).filter("opens_version")
    return changes_df.withColumns(date_cols).selectExpr(
        spec.business_key,
        *spec.attributes,
        "effective_start",
        f"coalesce(date_sub(_next, 1), DATE '{OPEN_END_DATE}') AS effective_end",
        "_next IS NULL AS is_current",
        HASH_COLUMN,
        "extract_date",
        "_before IS NULL AS is_first",
    )


def build_history(snapshots_df: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Lazily build the full history from the snapshots alone, without surrogate keys."""
    return build_new_versions(snapshots_df, spec).drop("extract_date", "is_first")


def apply_extracts(
    history_df: DataFrame | None,
    extracts_df: DataFrame,
    spec: Scd2Spec,
    first_key: int = 1,
    run_date: date | None = None,
    on_insert: Mapping[str, Column] | None = None,
    on_expire: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the full history after merging the extracts, expiring superseded versions and inserting new ones.

    New surrogate keys start at ``first_key``, ordered by extract date and business key. Keys missing from an
    extract stay current. ``on_insert`` and ``on_expire`` set additional columns on new and expired versions.
    """
    new_versions_df = build_new_versions(
        build_snapshots(extracts_df, spec), spec, history_df, run_date
    )
    keyed_df = number_rows(
        new_versions_df,
        ["extract_date", spec.business_key],
        spec.surrogate_key,
        first_key,
    )
    inserts_df = keyed_df.drop("extract_date", "is_first").withColumns(
        dict(on_insert or {})
    )
    if history_df is None:
        return inserts_df

    successors_df = keyed_df.filter("is_first").selectExpr(
        spec.business_key, "effective_start AS _replaced_on"
    )
    should_expire = expr("is_current AND _replaced_on IS NOT NULL")
    expiry_updates = {
        "effective_end": date_sub("_replaced_on", 1),
        "is_current": lit(False),
        **(on_expire or {}),
    }
    updated_df = lookup(history_df, successors_df, spec.business_key).withColumns(
        {
            name: when(should_expire, value).otherwise(col(name))
            for name, value in expiry_updates.items()
        }
    )
    return updated_df.drop("_replaced_on").unionByName(inserts_df)


def find_attribute_changes(history_df: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Return one row per version and changed ``attribute``, comparing ``old_value`` and ``new_value`` as strings."""
    new_values = expr(
        f"array({', '.join(f'string({name})' for name in spec.attributes)})"
    )
    old_values = lag(new_values).over(
        Window.partitionBy(spec.business_key).orderBy(
            "effective_start", "effective_end"
        )
    )
    versions_df = history_df.select(
        col(spec.business_key).alias("business_key"),
        col("effective_start").alias("changed_on"),
        lit(list(spec.attributes)).alias("attribute"),
        old_values.alias("old_value"),
        new_values.alias("new_value"),
    )
    exploded_df = versions_df.select(
        "business_key",
        "changed_on",
        inline(arrays_zip("attribute", "old_value", "new_value")),
    )
    return exploded_df.filter("NOT old_value <=> new_value")


def _business_key_window(spec: Scd2Spec) -> WindowSpec:
    return Window.partitionBy(spec.business_key).orderBy("extract_date")
