"""Queries that build and publish dimensions."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.operators.union import union_with_source_label
from spendloom.plans.workspace import stored_star
from spendloom.session import map_concurrently
from spendloom.sources.extracts import Sources
from spendloom.warehouse.dimensions import (
    EMPLOYEE,
    PRODUCT,
    VENDOR,
    Dimension,
    count_changes_by_extract,
    publish_masked,
)
from spendloom.warehouse.tables import AUDIT_COLUMNS


def dim_vendor_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vendor history: a version per change of name, contact, city, payment terms or status."""
    return _load_and_read_dimension(spark, source_dir, VENDOR)


def dim_product_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the SCD2 product dimension, tracking name, description, unit, category and accounting attributes."""
    return _load_and_read_dimension(spark, source_dir, PRODUCT)


def dim_employee_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the SCD2 employee dimension, tracking name, email, department, job title and active flag."""
    return _load_and_read_dimension(spark, source_dir, EMPLOYEE)


def dim_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count inserted, expired and unchanged versions per dimension and extract."""
    return count_changes_by_extract(Sources.from_folder(spark, source_dir))


def mask_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish PII-masked employee and vendor dimensions and return each version's masked name and identifier."""
    dimensions = (EMPLOYEE, VENDOR)
    names = [dimension.name for dimension in dimensions]
    warehouse = stored_star(spark, source_dir, dimensions=names)

    def publish_and_read(dimension: Dimension) -> DataFrame:
        name_column, identifier_column = dimension.personal
        return warehouse.read(publish_masked(warehouse, dimension)).selectExpr(
            f"{dimension.surrogate_key} AS surrogate_key",
            f"{dimension.business_key} AS business_key",
            "effective_start",
            "is_current",
            f"{name_column} AS masked_name",
            f"{identifier_column} AS masked_identifier",
        )

    return union_with_source_label(
        dict(zip(names, map_concurrently(spark, publish_and_read, dimensions))),
        "dimension",
    )


def _load_and_read_dimension(
    spark: SparkSession, source_dir: str, dimension: Dimension
) -> DataFrame:
    return (
        stored_star(spark, source_dir, dimensions=[dimension.name])
        .table(dimension.name)
        .drop(*AUDIT_COLUMNS)
    )
