"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones are durable. Instead, every write goes
to a new directory, and a small numbered JSON manifest then lists the directories that make up the table::

    <root>/<table>/data/<unique name>/...parquet
    <root>/<table>/versions/00000007.json

A job that fails before writing the manifest leaves the table unchanged. Metadata such as watermarks (``notes``)
is stored in the same manifest, so it is committed atomically with the data. Nothing is ever deleted. Each table
supports only one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from spendloom.operators.joins import KeySet
from spendloom.sources import files
from spendloom.sources.scratch import temporary_stages
from spendloom.sources.slices import FIRST_SLICE, MAX_SLICES, ROWS_PER_SLICE, Slicing

# A task writes one file per slice (key-range partition) it has rows for. With more slices than this, that creates too
# many small files, so new rows are first repartitioned by slice, salted to spread each slice over several tasks.
MAX_FILES_PER_TASK = 32
LANES_PER_SLICE = 8

# Each append adds a directory to every slice it writes to. A slice is compacted once it has this many.
MAX_FOLDERS_PER_SLICE = 32

_SLICE = "_slice"


class MissingTableError(LookupError):
    """Raised when a table has never been written."""


@dataclass(frozen=True)
class Version:
    """A committed table snapshot, with row counts for the write that produced it.

    ``folders`` maps each data directory to the lower bound of its slice.
    """

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, int] = field(default_factory=dict)
    sliced_by: str | None = None
    cuts: Sequence[int] = ()
    row_count: int = 0
    written: int = 0
    replaced: int = 0
    notes: dict[str, Any] = field(default_factory=dict)

    def slicing(self, column: str) -> Slicing:
        """Return the partitioning spec for ``column``: a single slice unless it is the table's partition column."""
        return Slicing(column, tuple(self.cuts) if column == self.sliced_by else ())

    def folders_near(self, keys_df: DataFrame) -> list[str]:
        """Return the directories that may contain a value from the first column of ``keys_df``."""
        slicing = self.slicing(keys_df.columns[0])
        if not slicing.cuts:
            return list(self.folders)
        matching_slices = {
            start
            for (start,) in keys_df.select(slicing.start(keys_df)).distinct().collect()
        }
        return [
            folder for folder, start in self.folders.items() if start in matching_slices
        ]


class TableStore:
    """Read and write versioned tables under one root directory."""

    def __init__(
        self, spark: SparkSession, root: str, rows_per_slice: int = ROWS_PER_SLICE
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.rows_per_slice = rows_per_slice

    def names(self) -> list[str]:
        """List the tables that have a committed version."""
        return [
            name for name in files.list_names(self.spark, self.root) if self.head(name)
        ]

    def head(self, table: str) -> Version | None:
        """Return the table's current version, or None if the table doesn't exist."""
        manifest_path = files.find_last_match(
            self.spark, f"{self.root}/{table}/versions/*.json"
        )
        return (
            Version(**json.loads(files.read_text(self.spark, manifest_path)))
            if manifest_path
            else None
        )

    def notes(self, table: str) -> dict[str, Any]:
        """Return the latest commit's metadata, or an empty dict if the table doesn't exist."""
        head = self.head(table)
        return head.notes if head else {}

    def read(
        self, table: str, schema: str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current snapshot; later writes don't affect the result.

        If ``schema`` is given, a missing table reads as empty. ``near`` holds values of the merge key's
        first column and is used to prune slices that can't contain any of them.
        """
        head = self.head(table)
        if head is None:
            if schema is None:
                raise MissingTableError(f"no table {table!r} in {self.root}")
            return self._scan([], schema)
        folders = head.folders if near is None else head.folders_near(near)
        return self._scan(folders, schema or StructType.fromJson(head.schema))

    def replace(
        self,
        table: str,
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
        metrics: Mapping[str, Column] | None = None,
        columns: Sequence[str] = ("*",),
    ) -> Version:
        """Overwrite the table with the selected ``columns`` of ``df``.

        ``metrics`` are aggregated over ``df`` during the write and added to the notes.
        """
        head = self.head(table)
        folder = _new_data_folder(table)
        schema = df.select(*columns).schema
        count, metric_values = files.write_parquet(
            df, f"{self.root}/{folder}", metrics, columns=columns
        )
        snapshot = Version(
            schema=schema.jsonValue(), folders={folder: FIRST_SLICE}, row_count=count
        )
        return self._publish(
            table, head, snapshot, {**(notes or {}), **metric_values}, count
        )

    def replace_sliced(
        self,
        table: str,
        df: DataFrame,
        ids: DataFrame,
        notes: Mapping[str, Any] | None = None,
    ) -> Version:
        """Overwrite the table with ``df``, range-partitioned for merges on the single column of ``ids``.

        ``ids`` only determines the slice boundaries, so any cheap source with roughly the same values will do.
        """
        head = self.head(table)
        slicing = self._refined(Version(), ids, ids.count())
        folders, count, _ = self._write_slices(table, slicing, df)
        snapshot = _replace_folders(
            Version(schema=df.schema.jsonValue()), slicing, [], folders, count
        )
        return self._publish(table, head, snapshot, notes, count)

    def replace_routed(
        self, df: DataFrame, target_table: Column, columns: Mapping[str, Sequence[str]]
    ) -> dict[str, Version]:
        """Overwrite several tables in one pass, routing each row to the table named by ``target_table``.

        ``columns`` maps each table to the columns in its schema.
        """
        heads = {table: self.head(table) for table in columns}
        folder = _new_data_folder(next(iter(columns)))
        count_exprs = {table: count_if(col("_table") == table) for table in columns}
        routed_df = df.withColumn("_table", target_table)
        _, counts = files.write_parquet(
            routed_df, f"{self.root}/{folder}", count_exprs, "_table"
        )
        versions = {}
        for table, table_cols in columns.items():
            schema = StructType([df.schema[name] for name in table_cols])
            folders = {f"{folder}/_table={table}": FIRST_SLICE} if counts[table] else {}
            snapshot = Version(
                schema=schema.jsonValue(), folders=folders, row_count=counts[table]
            )
            versions[table] = self._publish(
                table, heads[table], snapshot, {}, counts[table]
            )
        return versions

    @temporary_stages()
    def merge(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        notes: Mapping[str, Any] | None = None,
        replacing: DataFrame | None = None,
    ) -> Version:
        """Upsert ``df``, replacing existing rows that have the same ``key``.

        Pass every key to replace as ``replacing`` when some are deleted without a new row. The table is
        range-partitioned by the first key column, and only the affected slices are rewritten.
        """
        head = self._head_for(table, df)
        stale_keys = (
            KeySet(df, key) if replacing is None else KeySet.distinct(replacing, key)
        )
        df = stale_keys.rows if replacing is None else df
        if head.number and not stale_keys.count:
            return self.annotate(table, notes)
        affected = head.folders_near(stale_keys.keys)
        existing_df, n_existing = self._counted(head, affected)
        retained_df = stale_keys.filter(existing_df, keep=False)
        slicing = self._refined(
            head,
            retained_df.select(key[0]).union(stale_keys.keys.select(key[0])),
            n_existing + stale_keys.count,
        )
        folders, n_new, n_retained = self._write_slices(
            table,
            slicing,
            df,
            retained_df if affected else None,
            stale_keys.is_broadcast,
        )
        return self._publish(
            table,
            head,
            _replace_folders(
                head, slicing, affected, folders, n_new + n_retained - n_existing
            ),
            notes,
            n_new,
        )

    def append(self, table: str, df: DataFrame, sliced_by: str) -> Version:
        """Append ``df`` to the table. Note that ``df`` is evaluated more than once.

        A slice is rewritten only when it is split, or compacted on reaching ``MAX_FOLDERS_PER_SLICE`` directories.
        """
        head = self._head_for(table, df)
        ids = df.select(sliced_by)
        if head.cuts and head.sliced_by != sliced_by:
            raise ValueError(f"{table} is sliced by {head.sliced_by}, not {sliced_by}")
        existing_df, n_existing = self._counted(head, head.folders_near(ids))
        slicing = self._refined(
            head, existing_df.select(sliced_by).union(ids), n_existing + ids.count()
        )
        rewrite_slices = {
            start
            for start, n in Counter(head.folders.values()).items()
            if n >= MAX_FOLDERS_PER_SLICE
        }
        rewrite_slices.update(
            map(
                head.slicing(sliced_by).start_at,
                set(slicing.cuts).difference(head.cuts),
            )
        )
        affected = [
            folder for folder, start in head.folders.items() if start in rewrite_slices
        ]
        folders, n_new, _ = self._write_slices(
            table, slicing, df, self._scan(affected, df.schema) if affected else None
        )
        return self._publish(
            table,
            head,
            _replace_folders(head, slicing, affected, folders, n_new),
            head.notes,
            n_new,
        )

    def annotate(self, table: str, notes: Mapping[str, Any] | None) -> Version:
        """Replace an existing table's notes in a metadata-only commit."""
        head = self.head(table)
        if head is None:
            raise MissingTableError(f"no table {table!r} in {self.root}")
        return self._publish(table, head, head, notes, written=0)

    def attach(self, table: str, df: DataFrame) -> str:
        """Write sidecar data too large for a table's notes, and return the relative path to store there instead."""
        folder = _new_data_folder(table)
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def attached(self, name: str, schema: StructType | str) -> DataFrame:
        """Read sidecar data written by :meth:`attach`."""
        return self._scan([name], schema)

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by any current version or its notes, for a retention job to delete."""
        heads = {
            table: self.head(table) or Version()
            for table in files.list_names(self.spark, self.root)
        }
        references = (
            str(name)
            for head in heads.values()
            for name in (*head.folders, *head.notes.values())
        )
        referenced_folders = {"/".join(name.split("/")[:3]) for name in references}
        return [
            f"{self.root}/{table}/data/{name}"
            for table in heads
            for name in files.list_names(self.spark, f"{self.root}/{table}/data")
            if f"{table}/data/{name}" not in referenced_folders
        ]

    def _scan(self, folders: Iterable[str], schema: StructType | str) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else files.create_literal_df(self.spark, [], schema)
        )

    def _head_for(self, table: str, df: DataFrame) -> Version:
        """Validate the schema of ``df`` and return the current version, or an empty one if the table is missing."""
        head = self.head(table) or Version(schema=df.schema.jsonValue())
        schema = StructType.fromJson(head.schema)
        if sorted(df.dtypes) != sorted(
            (column.name, column.dataType.simpleString()) for column in schema
        ):
            raise ValueError(
                f"can't merge {df.schema.simpleString()} into {schema.simpleString()}"
            )
        return head

    def _counted(self, head: Version, folders: Sequence[str]) -> tuple[DataFrame, int]:
        df = self._scan(folders, StructType.fromJson(head.schema))
        if len(folders) == len(head.folders):
            return df, head.row_count
        return df, df.count() if folders else 0

    def _refined(self, head: Version, ids: DataFrame, count: int) -> Slicing:
        rows_per_slice = max(
            self.rows_per_slice, max(head.row_count, count) // MAX_SLICES
        )
        return head.slicing(ids.columns[0]).refined(ids, count, rows_per_slice)

    def _write_slices(
        self,
        table: str,
        slicing: Slicing,
        df: DataFrame,
        kept: DataFrame | None = None,
        kept_is_clustered: bool = True,
    ) -> tuple[dict[str, int], int, int]:
        """Write new and retained rows to one directory per slice. Return the directories and both row counts.

        Rows are shuffled only to limit the files per task. Retained rows that come directly from a scan are
        already clustered by slice and are never shuffled.
        """

        def assign_slices(part_df: DataFrame, is_new: bool) -> DataFrame:
            part_df = part_df.withColumn("_is_new", lit(is_new))
            if not slicing.cuts:
                return part_df
            part_df = part_df.withColumn(_SLICE, slicing.start(part_df))
            salt = pmod(xxhash64(slicing.column), lit(LANES_PER_SLICE))
            needs_shuffle = len(slicing.cuts) >= MAX_FILES_PER_TASK and (
                is_new or not kept_is_clustered
            )
            return part_df.repartition(_SLICE, salt) if needs_shuffle else part_df

        output_df = (
            assign_slices(df, True)
            if kept is None
            else assign_slices(df, True).unionByName(assign_slices(kept, False))
        )
        folder = _new_data_folder(table)
        columns = output_df.drop("_is_new").columns
        path = f"{self.root}/{folder}"
        partition_col = _SLICE if slicing.cuts else None
        count, metrics = files.write_parquet(
            output_df, path, {"new": count_if("_is_new")}, partition_col, columns
        )
        folders = {folder: FIRST_SLICE}
        if slicing.cuts:
            names = (
                name
                for name in files.list_names(self.spark, path)
                if name.startswith(f"{_SLICE}=")
            )
            folders = {
                f"{folder}/{name}": int(name.partition("=")[2]) for name in names
            }
        return folders, metrics["new"], count - metrics["new"]

    def _publish(
        self,
        table: str,
        head: Version | None,
        snapshot: Version,
        notes: Mapping[str, Any] | None,
        written: int,
    ) -> Version:
        """Commit ``snapshot`` as the version after ``head``. ``written`` is the number of new rows."""
        head = head or Version()
        replaced = head.row_count + written - snapshot.row_count
        version = replace(
            snapshot,
            number=head.number + 1,
            written=written,
            replaced=replaced,
            notes=dict(notes or {}),
        )
        manifest_path = f"{self.root}/{table}/versions/{version.number:08d}.json"
        files.publish_text(self.spark, manifest_path, json.dumps(asdict(version)))
        self._after_publishing(table)
        return version

    def _after_publishing(self, table: str) -> None:
        """Post-commit hook for subclasses."""


def _new_data_folder(table: str) -> str:
    return f"{table}/data/{files.unique_name()}"


def _replace_folders(
    head: Version,
    slicing: Slicing,
    removed: Iterable[str],
    new: dict[str, int],
    row_delta: int,
) -> Version:
    remaining = {
        folder: head.folders[folder]
        for folder in sorted(head.folders.keys() - set(removed))
    }
    resliced = replace(head, sliced_by=slicing.column, cuts=slicing.cuts)
    return replace(
        resliced, folders=remaining | new, row_count=head.row_count + row_delta
    )
