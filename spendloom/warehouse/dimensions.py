"""SCD Type 2 vendor, product and employee dimensions, built from master data extracts."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    xxhash64,
)

from spendloom.functions.dates import timestamp_literal
from spendloom.functions.hashing import redact
from spendloom.operators import scd2
from spendloom.operators.columns import mask_columns
from spendloom.operators.union import union_with_source_label
from spendloom.quality.checks import unique
from spendloom.session import start
from spendloom.sources.extracts import Sources
from spendloom.sources.scratch import temporary_stages
from spendloom.warehouse.tables import (
    AUDIT_COLUMNS,
    LoadReport,
    Run,
    Warehouse,
    report_load,
)


@dataclass(frozen=True, eq=False)
class Dimension(scd2.Scd2Spec):
    """An SCD2 dimension with target table ``name``, source table ``master`` and PII columns ``personal``."""

    name: str
    master: str
    personal: Sequence[str] = ()


# Country and tax id are stored but not tracked for changes. Stored null defaults differ from those used in the hash.
VENDOR = Dimension(
    name="dim_vendor",
    master="vendor_master",
    source_id="vendor_id",
    source_code="vendor_code",
    surrogate_key="vendor_sk",
    business_key="vendor_bk",
    attributes={
        "vendor_name": "vendor_name",
        "contact_name": "coalesce(contact_name, 'Unknown')",
        "city": "coalesce(city, 'Unknown')",
        "country": "coalesce(country, 'Unknown')",
        "tax_id": "coalesce(tax_id, 'Unknown')",
        "payment_terms": "payment_terms",
        "vendor_status": "vendor_status",
    },
    tracked=(
        "vendor_name",
        "coalesce(contact_name, '')",
        "coalesce(city, '')",
        "payment_terms",
        "vendor_status",
    ),
    personal=("contact_name", "tax_id"),
)

PRODUCT = Dimension(
    name="dim_product",
    master="item_master",
    source_id="item_id",
    source_code="item_code",
    surrogate_key="product_sk",
    business_key="product_bk",
    attributes={
        "product_name": "item_name",
        "description": "coalesce(description, '')",
        "unit_of_measure": "unit_of_measure",
        "category": "item_category",
        "accounting_type": "accounting_type",
        "gl_account": "coalesce(gl_account, '00000')",
    },
    tracked=(
        "item_name",
        "coalesce(description, '')",
        "unit_of_measure",
        "item_category",
        "accounting_type",
        "coalesce(gl_account, '')",
    ),
)

EMPLOYEE = Dimension(
    name="dim_employee",
    master="employee_master",
    source_id="employee_id",
    source_code="employee_code",
    surrogate_key="employee_sk",
    business_key="employee_bk",
    attributes={
        name: name
        for name in ("full_name", "email", "department", "job_title", "is_active")
    },
    tracked=("full_name", "email", "department", "job_title", "string(int(is_active))"),
    personal=("full_name", "email"),
)

DIMENSIONS = (VENDOR, PRODUCT, EMPLOYEE)


@temporary_stages()
def load_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    sources: Sources,
    run: Run,
    run_date: date | None = None,
) -> LoadReport:
    """Incrementally apply the extracts dated after the watermark. The load is idempotent.

    If the last applied extract has late-arriving rows, it is reapplied, which affects only their business keys.
    Versions are effective from their extract date unless ``run_date`` is given. Expired and new versions are
    committed together.
    """
    name = dimension.name
    head = warehouse.head(dimension.name)
    metadata = head.notes if head else {"watermark": None, "last_key": 0}
    watermark = metadata["watermark"]
    extracts = sources.arrived_after(dimension.master, metadata["watermark"])
    extracts_from_watermark = extracts.unionByName(
        sources.arrived_at(dimension.master, watermark)
    )
    checksums = start(
        warehouse.spark,
        lambda: _compute_extract_checksums(extracts_from_watermark, dimension),
    )
    if head:
        stored_checksum = metadata.get("checksum")
        current_checksum = checksums.result().get(watermark)
        if stored_checksum and current_checksum and current_checksum != stored_checksum:
            extracts = extracts_from_watermark
        elif checksums.result().keys() <= {watermark}:
            return report_load(
                name,
                warehouse.annotate(
                    name, {**metadata, "run_id": run.run_id, "expired": 0}
                ),
            )

    existing = warehouse.table(name)
    history = scd2.apply_extracts(
        existing.withColumn("_expired", lit(False)) if head else None,
        extracts,
        dimension,
        first_key=metadata["last_key"] + 1,
        run_date=run_date,
        on_insert={**_audit_columns(run), "_expired": ~col("is_current")},
        on_expire={
            "dw_update_date": timestamp_literal(run.time),
            "_expired": lit(True),
        },
    )
    new_watermark = max(checksums.result(), default=None)
    version = warehouse.replace(
        name,
        history,
        notes={
            "run_id": run.run_id,
            "watermark": new_watermark,
            "checksum": checksums.result().get(new_watermark),
        },
        metrics={
            "expired": count_if("_expired"),
            "last_key": _max_surrogate_key(dimension),
        },
        columns=existing.columns,
    )
    return report_load(name, version)


def import_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    history: DataFrame,
    loaded_through: date,
    run: Run,
) -> LoadReport:
    """Import an external SCD2 history that covers the extracts up to ``loaded_through``.

    Surrogate key gaps and missing hashes are allowed, and missing audit columns are added. A history with
    multiple current versions of a business key raises ``ValueError``, since it would duplicate fact rows.
    """
    duplicate = unique(history.filter("is_current"), dimension.business_key).first()
    if duplicate:
        raise ValueError(
            f"{dimension.name} has {duplicate.row_count} current versions of {duplicate[0]!r}"
        )
    missing_columns = {
        name: expr
        for name, expr in _audit_columns(run).items()
        if name not in history.columns
    }
    schema = warehouse.table(dimension.name).schema
    df = history.withColumns(missing_columns).select(
        *(col(field.name).cast(field.dataType) for field in schema)
    )
    version = warehouse.replace(
        dimension.name,
        df,
        notes={
            "run_id": run.run_id,
            "watermark": loaded_through.isoformat(),
            "expired": 0,
        },
        metrics={"last_key": _max_surrogate_key(dimension)},
    )
    return report_load(dimension.name, version)


def import_and_backfill(
    warehouse: Warehouse,
    dimension: Dimension,
    legacy_history: DataFrame,
    loaded_through: date,
    sources: Sources,
    run_date: date,
) -> DataFrame:
    """Import a legacy history, backfill later extracts effective ``run_date``, and return the dimension."""
    import_dimension(warehouse, dimension, legacy_history, loaded_through, Run())
    load_dimension(warehouse, dimension, sources, Run(), run_date)
    return warehouse.table(dimension.name).drop(*AUDIT_COLUMNS)


def publish_masked(
    warehouse: Warehouse,
    dimension: Dimension,
    mask: Callable[[Column], Column] = redact,
) -> str:
    """Write a copy of the dimension with its PII columns masked, and return the masked table's name."""
    name = f"{dimension.name}_masked"
    warehouse.replace(
        name, mask_columns(warehouse.table(dimension.name), dimension.personal, mask)
    )
    return name


def build_history_view(sources: Sources, dimension: Dimension) -> DataFrame:
    """Build the SCD2 history directly from the master extracts, for analyses that need no surrogate keys."""
    return scd2.build_history(_observations(sources, dimension), dimension)


def count_changes_by_extract(
    sources: Sources, dimensions: Iterable[Dimension] = DIMENSIONS
) -> DataFrame:
    """Count SCD2 changes per ``dimension`` and ``extract_date``, starting from an empty history."""
    columns = ("extract_date", "is_new", "opens_version")
    changes = {
        dim.name: scd2.mark_changes(_observations(sources, dim), dim).select(*columns)
        for dim in dimensions
    }
    counts = (
        union_with_source_label(changes, "dimension")
        .groupBy("dimension", "extract_date")
        .agg(
            count("*").alias("source_codes"),
            count_if("opens_version").alias("inserted"),
            count_if("is_new").alias("new_codes"),
        )
    )
    cumulative_codes = F.sum("new_codes").over(
        Window.partitionBy("dimension").orderBy("extract_date")
    )
    return counts.withColumn("current_rows", cumulative_codes).selectExpr(
        "dimension",
        "extract_date",
        "source_codes",
        "inserted",
        "inserted - new_codes AS expired",
        "source_codes - inserted AS unchanged",
        "current_rows - source_codes AS absent",
        "current_rows",
    )


def _compute_extract_checksums(
    master: DataFrame, dimension: Dimension
) -> dict[str, str]:
    """Return a checksum per extract date, used to detect rows added to an extract."""
    checksum = concat_ws(":", count("*"), bit_xor(xxhash64(dimension.source_id)))
    return {
        day.isoformat(): digest
        for day, digest in master.groupBy("extract_date").agg(checksum).collect()
    }


def _observations(sources: Sources, dimension: Dimension) -> DataFrame:
    return scd2.build_snapshots(sources.raw(dimension.master), dimension)


def _audit_columns(run: Run) -> dict[str, Column]:
    load_time = timestamp_literal(run.time)
    return {
        "dw_insert_date": load_time,
        "dw_update_date": load_time,
        "run_id": lit(run.run_id),
    }


def _max_surrogate_key(dimension: Dimension) -> Column:
    return greatest(F.max(dimension.surrogate_key), lit(0))
