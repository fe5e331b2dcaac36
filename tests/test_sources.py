from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from spendloom.operators.columns import ColumnMismatchError
from spendloom.session import map_concurrently
from spendloom.sources import discovery, files, seeds
from spendloom.sources import store as store_module
from spendloom.sources.extracts import Sources
from spendloom.sources.schemas import SOURCES
from spendloom.sources.scratch import scratch_folder, stage, temporary_stages
from spendloom.sources.store import MissingTableError, TableStore
from spendloom.warehouse.ingest import ingest
from tests.builders import make_df, make_source_table, make_sources, write_sources
from tests.comparing import assert_same_rows, collect_rows

ID_VALUE_SCHEMA = "id bigint, value string"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"), rows_per_slice=10)


def test_read_missing_table_raises_unless_schema_is_given(store):
    assert store.read("absent", ID_VALUE_SCHEMA).isEmpty()
    with pytest.raises(MissingTableError):
        store.read("absent")


def test_previous_snapshot_stays_readable_after_replace(spark, store):
    store.replace("t", make_df(spark, ID_VALUE_SCHEMA, (1, "old")))
    snapshot_df = store.read("t")
    store.replace("t", snapshot_df.withColumn("value", lit("new")))
    assert (collect_rows(snapshot_df), collect_rows(store.read("t"))) == (
        [(1, "old")],
        [(1, "new")],
    )
    (unused_folder,) = store.unused_folders()
    assert all(unused_folder in file for file in snapshot_df.inputFiles())


def test_failed_or_interrupted_write_leaves_data_and_metadata_unchanged(
    spark, store, stop_before_publishing
):
    store.replace("t", make_df(spark, ID_VALUE_SCHEMA, (1, "old")), {"watermark": 1})
    with pytest.raises(Exception, match="broken row"):
        store.replace(
            "t",
            spark.range(9).selectExpr(
                "id", "if(id = 8, raise_error('broken row'), 'new') AS value"
            ),
        )
    stop_before_publishing("t")
    with pytest.raises(InterruptedError):
        store.merge(
            "t", make_df(spark, ID_VALUE_SCHEMA, (1, "new")), ["id"], {"watermark": 2}
        )
    assert (collect_rows(store.read("t")), store.notes("t")) == (
        [(1, "old")],
        {"watermark": 1},
    )


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.publish_text(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{tmp_path}/1.json", "second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "first"


def test_merge_rewrites_only_affected_partitions(spark, store):
    v1 = store.merge(
        "t", make_df(spark, ID_VALUE_SCHEMA, *((i, "old") for i in range(40))), ["id"]
    )
    v2 = store.merge(
        "t", make_df(spark, ID_VALUE_SCHEMA, (39, "new"), (40, "new")), ["id"]
    )
    assert (v2.written, v2.replaced, v2.row_count) == (2, 1, 41)
    assert len(set(v1.folders) & set(v2.folders)) == 3
    assert collect_rows(store.read("t")) == [
        (i, "new" if i > 38 else "old") for i in range(41)
    ]
    assert store.read("t", near=make_df(spark, "id bigint", 12)).count() == 10


def test_sparse_ids_do_not_inflate_partition_count(spark, tmp_path):
    sparse_df = spark.range(500).selectExpr("xxhash64(id) AS id", "'old' AS value")
    assert (
        len(
            TableStore(spark, f"{tmp_path}/usual").merge("t", sparse_df, ["id"]).folders
        )
        == 1
    )
    assert (
        3
        <= len(
            TableStore(spark, f"{tmp_path}/fine", rows_per_slice=100)
            .merge("t", sparse_df, ["id"])
            .folders
        )
        <= 7
    )


@pytest.mark.parametrize("key", ["id", "value"], ids=["integer key", "text key"])
def test_merge_after_full_reload_reuses_unaffected_partitions(spark, store, key):
    df = spark.range(100).selectExpr("id * id AS id", "string(id) AS value")
    v1 = store.replace_sliced("t", df, df.select(key))
    v2 = store.merge("t", make_df(spark, ID_VALUE_SCHEMA, (49, "7")), [key])
    assert len(v1.folders) == 10 and len(v1.folders.keys() & v2.folders.keys()) == 9
    assert collect_rows(store.read("t")) == collect_rows(df)


def test_merge_splits_oversized_partition_and_repartitions_on_key_change(spark, store):
    df = spark.range(60).selectExpr("id", "string(id) AS value")
    assert len(store.merge("t", df.filter("id < 15"), ["id"]).folders) == 1
    assert len(store.merge("t", df.filter("id >= 15"), ["id"]).folders) == 6
    store.merge("t", make_df(spark, ID_VALUE_SCHEMA, (-1, "59")), ["value"])
    assert collect_rows(store.read("t"), "id") == [(i,) for i in range(-1, 59)]


def test_append_reuses_existing_folders_until_compaction_or_split(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_SLICE", 3)
    batches = [(0, 30), (30, 31), (31, 32), (32, 33), (33, 60)]
    folders = [
        store.append("t", spark.range(*batch), "id").folders.keys() for batch in batches
    ]
    assert [len(version_folders) for version_folders in folders] == [3, 4, 5, 3, 6]
    assert folders[0] < folders[1] < folders[2] and len(folders[0] & folders[4]) == 2
    assert collect_rows(store.read("t")) == collect_rows(spark.range(60))
    assert store.read("t", near=spark.range(99, 100)).count() == 10


def test_merge_updates_and_deletes_rows_after_replace(spark, store):
    store.replace(
        "t", make_df(spark, ID_VALUE_SCHEMA, (1, "a"), (25, "b"), (-(2**63), "c"))
    )
    store.merge("t", make_df(spark, ID_VALUE_SCHEMA, (1, "new")), ["id"])
    version = store.merge(
        "t",
        make_df(spark, ID_VALUE_SCHEMA),
        ["id"],
        replacing=make_df(spark, "id bigint", 25),
    )
    assert collect_rows(store.read("t")) == [(-(2**63), "c"), (1, "new")]
    assert version.row_count == 2


def test_merge_on_composite_string_key(spark, store):
    schema = "number string, line int, value int"
    store.merge(
        "t", make_df(spark, schema, ("a", 1, 0), ("a", 2, 0)), ["number", "line"]
    )
    store.merge(
        "t", make_df(spark, schema, ("a", 2, 1), ("b", 1, 1)), ["number", "line"]
    )
    assert collect_rows(store.read("t")) == [("a", 1, 0), ("a", 2, 1), ("b", 1, 1)]
    with pytest.raises(ValueError, match="can't merge"):
        store.merge(
            "t", make_df(spark, "number string, line int", ("a", 1)), ["number", "line"]
        )


def test_discovers_tables_by_pattern_and_prefix(spark, store, stop_before_publishing):
    for name in ("sales_1", "sales_22", "old_sales_1"):
        store.replace(name, spark.range(1))
    stop_before_publishing("sales_3")
    with pytest.raises(InterruptedError):
        store.replace("sales_3", spark.range(1))
    assert list(discovery.tables_by_pattern(store, "%SALES__")) == [
        "old_sales_1",
        "sales_1",
    ]
    assert list(discovery.tables_by_prefix(store, "sales", exclude="%1")) == [
        "sales_22"
    ]
    assert not discovery.tables_by_pattern(store, "sales.1")


def test_discovers_catalog_tables_across_schemas(spark, tmp_path):
    for schema in ("shop_north", "shop_south"):
        spark.sql(f"CREATE SCHEMA {schema} LOCATION '{tmp_path}/{schema}'")
        for view in ("sales", "staff"):
            spark.sql(f"CREATE VIEW {schema}.{view} AS SELECT 1 AS id")
    tables = discovery.catalog_tables_by_pattern(spark, "SHOP%", "s%", exclude="staff")
    assert list(tables) == ["shop_north.sales", "shop_south.sales"]


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert scratch_folder(
        make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_fake_session({}), "x")


def test_temporary_stages_removes_only_tables_staged_in_context(spark):
    def exists(staged):
        return files.find_last_match(spark, staged.rows.inputFiles()[0]) is not None

    outer_table = stage(spark.range(3))
    with temporary_stages():
        temp_tables = map_concurrently(spark, stage, [outer_table.rows, spark.range(2)])
        assert all(map(exists, temp_tables))
    assert exists(outer_table) and not any(map(exists, temp_tables))


def test_as_of_cutoff_is_inclusive_and_does_not_filter_line_tables(spark):
    versions = [
        {"updated_at": "2025-01-01"},
        {"updated_at": "2025-01-01 00:00:00.000001", "po_status": "Closed"},
    ]
    snapshot = make_sources(spark, purchase_orders=versions).as_of(datetime(2025, 1, 1))
    assert collect_rows(snapshot.latest("purchase_orders"), "po_status") == [("Open",)]
    assert snapshot.as_of(datetime(2000, 1, 1)).raw("purchase_order_lines").count() == 1


def test_seed_round_trip_preserves_values(spark, store, awkward_dir, tmp_path):
    df = Sources.from_folder(spark, awkward_dir).raw("requisitions")
    seeds.write_seed(df.repartition(3), f"{tmp_path}/csv")
    seeds.load_seed(store, "seed", f"{tmp_path}/csv", SOURCES["requisitions"].schema)
    expected = [
        [None if value == "" else value for value in row] for row in df.collect()
    ]
    assert_same_rows(store.read("seed").collect(), expected)


def test_seed_round_trip_preserves_special_character_sequences(spark, tmp_path):
    strings = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product('\0\r\n"\\, #\ufeff', repeat=length)
    ]
    seeds.write_seed(
        make_df(spark, ID_VALUE_SCHEMA, *enumerate(strings)), f"{tmp_path}/csv"
    )
    assert collect_rows(
        seeds.read_seed(spark, f"{tmp_path}/csv", ID_VALUE_SCHEMA)
    ) == list(enumerate(strings))


@pytest.mark.parametrize(
    "content",
    ["id,other\n1,a\n", "value,id\na,1\n", "id,value\none,a\n", "id,value\n1,a,b\n"],
)
def test_load_seed_rejects_invalid_header_or_value(store, tmp_path, content):
    # The malformed files are synthetic test data.
    (tmp_path / "seed.csv").write_text(content)
    with pytest.raises(Exception, match="seed.csv"):
        seeds.load_seed(store, "seed", f"{tmp_path}/seed.csv", ID_VALUE_SCHEMA)
    assert store.names() == []


@pytest.mark.parametrize(
    ("data_type", "text"),
    [
        ("decimal(18,2)", "1,5"),
        ("decimal(18,2)", "1.239"),
        ("decimal(3,2)", "10"),
        ("date", "2024"),
        ("date", "2024-03-01 junk"),
        ("date", "2023-02-29"),
        ("timestamp_ntz", "2024-03-01 10:00:00.1234567"),
        ("smallint", "40000"),
        ("bigint", " 1"),
        ("bigint", "1\n"),
        ("boolean", "yes"),
    ],
)
def test_load_seed_rejects_values_a_permissive_parser_would_coerce(
    store, tmp_path, data_type, text
):
    # The invalid values are synthetic test data.
    (tmp_path / "seed.csv").write_text(f'id,value\n1,"{text}"\n')
    with pytest.raises(Exception, match="seed.csv: column value"):
        seeds.load_seed(
            store, "seed", f"{tmp_path}/seed.csv", f"id int, value {data_type}"
        )


def test_load_seed_infers_undeclared_types_from_all_values_in_all_files(
    store, tmp_path
):
    columns = {
        "account": ("007", "12", "string"),
        "amount": ("1.500", "2", "decimal(5,2)"),
        "whole": ("-9223372036854775808", "007", "bigint"),
        "beyond": ("1", "9223372036854775808", "decimal(38,0)"),
        "price": ("1", "-0.250", "decimal(38,3)"),
        "too_wide": ("9" * 30, "0." + "1" * 9, "string"),
        "day": ("2024-02-29", "", "date"),
        "no_day": ("2024-02-29", "2023-02-29", "string"),
        "time": ("2024-01-01 00:00:00", "2024-01-01 23:59:59.5", "timestamp_ntz"),
        "mixed": ("2024-01-01", "2024-01-01 00:00:00", "string"),
        "flag": ("TRUE", "true", "boolean"),
        "padded": ("1", "1 ", "string"),
        "blank": ("", "", "string"),
    }
    (tmp_path / "csv").mkdir()
    for part in (0, 1):
        lines = ",".join(columns), ",".join(case[part] for case in columns.values())
        (tmp_path / "csv" / f"{part}.csv").write_text("\n".join(lines))
    seeds.load_seed(
        store,
        "seed",
        f"{tmp_path}/csv",
        "amount decimal(5,2), account string",
        infer_others=True,
    )
    assert store.read("seed").dtypes == [
        (name, case[2]) for name, case in columns.items()
    ]
    assert collect_rows(store.read("seed"), "account", "amount") == [
        ("007", Decimal("1.5")),
        ("12", 2),
    ]
    column_stats = {
        name: tuple(stats)
        for name, *stats in seeds.describe_seed(store, "seed").collect()
    }
    assert [column_stats[name] for name in ("amount", "day", "flag")] == [
        ("decimal", True, 2, 0, 2),
        ("date", False, 2, 1, 1),
        ("boolean", False, 2, 0, 1),
    ]
    with pytest.raises(ValueError, match="absent"):
        seeds.infer_schema(store.spark, f"{tmp_path}/csv", "absent int")


def test_read_seed_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "seed.csv").write_bytes(b'id,value\r\n1,a\r\n2,"b\r\nc"\r\n')
    assert collect_rows(
        seeds.read_seed(spark, f"{tmp_path}/seed.csv", ID_VALUE_SCHEMA, "\r\n")
    ) == [(1, "a"), (2, "b\r\nc")]


def test_ingest_quarantines_foreign_key_violations_and_is_idempotent(store, tmp_path):
    orders = [{}, {}, {"updated_at": "2024-05-01", "vendor_id": 8, "ordered_by_id": 9}]
    source_dir = write_sources(tmp_path / "sources", purchase_orders=orders)
    ingest(store, source_dir)
    summary = {
        name: tuple(counts) for name, *counts in ingest(store, source_dir).collect()
    }
    assert summary["purchase_orders"] == (3, 1, 1, 1, 0)
    quarantined_df = store.read("quarantined_purchase_orders")
    assert collect_rows(quarantined_df, "po_id", "failed_references") == [
        (1, ["vendor_id", "ordered_by_id"])
    ]
    assert store.read("staged_purchase_orders").isEmpty()
    lines_df = Sources.from_folder(store.spark, source_dir).raw("purchase_order_lines")
    assert collect_rows(store.read("staged_purchase_order_lines")) == collect_rows(
        lines_df
    )


def test_ingest_rejects_schema_mismatch_and_reports_columns(store, tmp_path):
    source_dir = write_sources(tmp_path / "sources")
    renamed_table = make_source_table("invoices", [{}]).rename_columns(
        {"due_date": "deadline"}
    )
    pq.write_table(renamed_table, Path(source_dir, "invoices.parquet"))
    with pytest.raises(
        ColumnMismatchError, match="invoices: missing .*due_date.*extra .*deadline"
    ):
        ingest(store, source_dir)
    assert store.names() == []
