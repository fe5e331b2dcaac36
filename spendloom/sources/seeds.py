"""CSV seeds: manually maintained or exported files with a header, loaded with declared or inferred column types.

Spark's CSV parser is lenient: it reads ``1,5`` as 15, rounds extra decimal places and accepts ``2024`` as a date.
Fields are therefore read as strings and cast only if they fully match the pattern for their type.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    expr,
    format_string,
    inline,
    length,
    lit,
    posexplode,
    raise_error,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from spendloom.operators.columns import quoted
from spendloom.sources.store import TableStore, Version

# RFC 4180 quoting (backslash is not an escape character), with no whitespace trimming.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # With the default (NUL), the reader would drop NUL characters from values that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_NUMBER = r"-?[0-9]+(\.[0-9]+)?"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_MAX_DIGITS = 38

# Supported seed types, each mapped to its kind and the regex its values must match.
_TYPE_FORMATS = {
    IntegralType: ("integer", "-?[0-9]+"),
    DecimalType: ("decimal", _NUMBER),
    FractionalType: ("float", f"{_NUMBER}([eE][-+]?[0-9]+)?|NaN|-?Infinity"),
    DateType: ("date", _DATE),
    TimestampNTZType: ("timestamp", f"{_DATE} {_TIME}"),
    TimestampType: ("timestamp", f"{_DATE} {_TIME}(Z|[-+][0-9]{{2}}:[0-9]{{2}})?"),
    BooleanType: ("boolean", "(?i)true|false"),
    StringType: ("text", None),
}

# An undeclared column gets the first type that matches all its values. Decimal scale is derived from the data.
_INFERENCE_CANDIDATES = (
    LongType(),
    DecimalType(),
    DateType(),
    TimestampNTZType(),
    BooleanType(),
)


def write_seed(df: DataFrame, folder: str) -> None:
    """Export ``df`` to a new CSV directory that round-trips losslessly through :func:`read_seed`.

    The only exception is the empty string, which is read back as null.
    """
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    plain_decimal_df = df.withColumns(
        {name: col(quoted(name)).try_cast("string") for name in decimal_cols}
    )
    formats = {
        "timestampNTZFormat": _TIME_FORMAT,
        "timestampFormat": f"{_TIME_FORMAT}XXX",
    }
    plain_decimal_df.write.options(**_DIALECT, **formats).csv(
        folder, lineSep="\n", quoteAll=True
    )


def read_seed(
    spark: SparkSession, path: str, schema: StructType | str, line_ending: str = "\n"
) -> DataFrame:
    """Read CSV files, treating empty fields as null.

    Fails if the header differs from ``schema`` or a value can't be cast exactly; cast errors report the value,
    file and column. Values may contain line breaks, so each file is read by one task: split a large seed
    across many files. The line ending is explicit because auto-detection also rewrites line breaks
    inside values.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    string_schema = StructType(
        [StructField(name, StringType()) for name in target_schema.names]
    )
    return _read_raw_csv(spark, path, line_ending, string_schema).select(
        *map(_cast_or_raise, target_schema)
    )


def infer_schema(
    spark: SparkSession, path: str, declared_ddl: str = "", line_ending: str = "\n"
) -> StructType:
    """Return the CSV schema, using the types in ``declared_ddl`` and inferring the rest from a full scan.

    Inference picks the first match among bigint, decimal, date, timestamp and boolean. Columns with no match,
    or with only nulls, fall back to string.
    """
    raw_df = _read_raw_csv(spark, path, line_ending)
    types = {
        field.name: field.dataType
        for field in (StructType.fromDDL(declared_ddl) if declared_ddl else ())
    }
    if missing_cols := sorted(set(types) - set(raw_df.columns)):
        raise ValueError(f"{path} doesn't have the declared columns {missing_cols}")
    if undeclared_cols := [name for name in raw_df.columns if name not in types]:
        stats = raw_df.agg(
            *(_type_inference_stats(col(quoted(name))) for name in undeclared_cols)
        ).first()
        types.update(zip(undeclared_cols, map(_infer_type, stats)))
    return StructType([StructField(name, types[name]) for name in raw_df.columns])


def load_seed(
    store: TableStore,
    table: str,
    path: str,
    schema: str,
    line_ending: str = "\n",
    infer_others: bool = False,
) -> Version:
    """Overwrite ``table`` with the contents of CSV files. If validation fails, the table is unchanged.

    With ``infer_others``, ``schema`` may be partial or empty. The table's notes record the declared columns.
    """
    full_schema = (
        infer_schema(store.spark, path, schema, line_ending) if infer_others else schema
    )
    notes = {"declared": StructType.fromDDL(schema).names if schema else []}
    return store.replace(
        table, read_seed(store.spark, path, full_schema, line_ending), notes
    )


def describe_seed(store: TableStore, table: str) -> DataFrame:
    """Profile each column of a loaded seed: its kind, whether it was declared, and row, null and distinct counts."""
    df = store.read(table)
    declared_cols = store.notes(table)["declared"]
    unpivoted_df = df.select(
        posexplode(array(*(col(quoted(name)).cast("string") for name in df.columns)))
    )
    value_counts = unpivoted_df.groupBy("pos", "col").count()

    def profile_column(position: int, field: StructField) -> Column:
        return struct(
            lit(field.name).alias("column_name"),
            lit(_get_kind_and_pattern(field.dataType)[0]).alias("column_kind"),
            lit(field.name in declared_cols).alias("is_declared"),
            expr(
                f"coalesce(sum(count) FILTER (WHERE pos = {position}), 0) AS row_count"
            ),
            expr(
                f"coalesce(sum(count) FILTER (WHERE pos = {position} AND col IS NULL), 0) AS null_count"
            ),
            expr(f"count(col) FILTER (WHERE pos = {position}) AS distinct_count"),
        )

    profile_df = value_counts.agg(
        array(*(profile_column(*item) for item in enumerate(df.schema))).alias(
            "columns"
        )
    )
    return profile_df.select(inline("columns"))


def _read_raw_csv(
    spark: SparkSession, path: str, line_ending: str, schema: StructType | None = None
) -> DataFrame:
    reader = spark.read.options(**_DIALECT)
    return reader.csv(
        path,
        schema,
        lineSep=line_ending,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def _get_kind_and_pattern(data_type: DataType) -> tuple[str, str | None]:
    for type_class, kind_and_pattern in _TYPE_FORMATS.items():
        if isinstance(data_type, type_class):
            return kind_and_pattern
    raise ValueError(f"a seed can't have a column of type {data_type.simpleString()}")


def _matches_pattern(raw_col: Column, pattern: str) -> Column:
    return raw_col.rlike(rf"\A(?:{pattern})\z")


def _try_cast_exact(raw_col: Column, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for values the type can't represent exactly."""
    _, pattern = _get_kind_and_pattern(data_type)
    if isinstance(data_type, DecimalType):
        pattern = rf"(?!.*\.[0-9]{{{data_type.scale},}}[1-9]){pattern}"
    return (
        when(_matches_pattern(raw_col, pattern), raw_col.try_cast(data_type))
        if pattern
        else raw_col
    )


def _cast_or_raise(field: StructField) -> Column:
    raw_col = col(quoted(field.name))
    msg = f"column {field.name} of type {field.dataType.simpleString()} can't hold"
    error = raise_error(
        format_string("%s: %s '%s'", "_metadata.file_name", lit(msg), raw_col)
    )
    return coalesce(
        _try_cast_exact(raw_col, field.dataType), when(raw_col.isNotNull(), error)
    ).alias(field.name)


def _type_inference_stats(raw_col: Column) -> Column:
    """Aggregate which candidate types match every value, and the maximum integer and fractional digit counts."""

    def matches_type(data_type: DataType) -> Column:
        if isinstance(data_type, DecimalType):
            return _matches_pattern(raw_col, _NUMBER)
        return when(
            raw_col.isNotNull(), _try_cast_exact(raw_col, data_type).isNotNull()
        )

    def max_match_length(pattern: str) -> Column:
        return F.max(length(regexp_extract(raw_col, pattern, 1)))

    return struct(
        array(
            *(bool_and(matches_type(data_type)) for data_type in _INFERENCE_CANDIDATES)
        ).alias("fits"),
        max_match_length(r"\A-?0*([0-9]*)").alias("whole"),
        max_match_length(r"\A-?[0-9]+\.([0-9]*)").alias("written"),
        max_match_length(r"\A-?[0-9]+\.([0-9]*[1-9])").alias("significant"),
    )


def _infer_type(stats: Row) -> DataType:
    for data_type, all_match in zip(_INFERENCE_CANDIDATES, stats.fits):
        if all_match and not isinstance(data_type, DecimalType):
            return data_type
        if all_match and stats.whole + stats.significant <= _MAX_DIGITS:
            return DecimalType(
                _MAX_DIGITS, min(stats.written, _MAX_DIGITS - stats.whole)
            )
    return StringType()
