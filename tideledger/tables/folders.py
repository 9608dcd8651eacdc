"""Immutable Parquet folders that store a table's data, each written by a single Spark job."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tideledger.filesystem import FileSystem
from tideledger.operators.joins import is_large
from tideledger.operators.schemas import conform_losslessly, empty_frame
from tideledger.tables.parquet import (
    Layout,
    estimate_rows_per_file,
    parse_partition_value,
    read_folder,
    estimate_compressed_rows_per_file,
    write_folder,
)

_DATA_DIR = "data"


@dataclass(frozen=True)
class Folder:
    """A set of Parquet files produced by a single write.

    ``path`` is relative to the table root so the table can be relocated. ``subfolders`` lists the
    active partitions, or is None if the folder is unpartitioned. ``own_types`` holds the on-disk types
    of columns that were widened after the folder was written.

    An *attached* folder is external to the table. Its ``own_types`` holds its full schema, and
    ``projection`` holds the SQL expressions that map it to the table's columns.
    """

    path: str
    subfolders: Sequence[str] | None = None
    own_types: Mapping[str, Mapping] = field(default_factory=dict)
    projection: Sequence[str] = ()

    @property
    def is_attached(self) -> bool:
        return bool(self.projection)

    @property
    def parts(self) -> list[str]:
        """The paths that can be independently replaced and later deleted."""
        if self.subfolders is None:
            return [self.path]
        return [f"{self.path}/{name}" for name in self.subfolders]

    def remembering(self, old_fields: Sequence[StructField]) -> Folder:
        """Return this folder with ``old_fields`` recorded as its on-disk types after a schema change."""
        return (
            self
            if self.is_attached
            else replace(
                self,
                own_types={**_serialize_fields_by_name(old_fields), **self.own_types},
            )
        )

    def scan_schema(self, table_schema: StructType) -> StructType:
        """Return the read schema, using this folder's on-disk types. Missing columns are read as null."""
        stored_fields = {
            name: StructField.fromJson(field_json)
            for name, field_json in self.own_types.items()
        }
        return StructType(
            list(stored_fields.values())
            if self.is_attached
            else [stored_fields.get(f.name, f) for f in table_schema]
        )


class DataFolderStore:
    """Writes, reads and deletes the data folders of the table at ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None
    ) -> None:
        self.root = f"{path}/{_DATA_DIR}"
        self._spark = spark
        self._path = path
        self._partition_by = partition_by
        self._files = FileSystem(spark, path)
        self._written: set[str] = set()
        self._rows_per_file: int | None = None

    def size_files_for(self, df: DataFrame, layout: Layout) -> None:
        """Estimate rows per file from ``df``, a cheaper proxy for the output, unless already estimated."""
        if layout.max_file_bytes and not self._rows_per_file:
            self._rows_per_file = (
                estimate_compressed_rows_per_file(df, layout, self.root)
                if is_large(df)
                else estimate_rows_per_file(df, layout)
            )

    def write(
        self, df: DataFrame, layout: Layout, instant: str, is_distributed: bool = False
    ) -> Folder:
        """Write ``df`` to a new folder, which is invisible to readers until a table version references it."""
        # Use a Hive-style name so that partition discovery works across many folders in a single scan.
        path = f"{_DATA_DIR}/_write={instant}-{uuid.uuid4().hex[:12]}"
        self._rows_per_file = write_folder(
            df,
            f"{self._path}/{path}",
            layout,
            self._rows_per_file,
            is_distributed=is_distributed,
        )
        folder = Folder(path, self._subfolders(path) if layout.partition_by else None)
        self._written.update(folder.parts)
        return folder

    def attached(
        self, path: str, schema: StructType, projection: Sequence[str]
    ) -> tuple[Folder, DataFrame]:
        """Wrap an external dataset as an attached folder and return the folder and its rows."""
        location = FileSystem(self._spark, path).qualified(path)
        folder = Folder(
            location,
            own_types=_serialize_fields_by_name(schema.fields),
            projection=list(projection),
        )
        return folder, self._scan([folder], schema)

    def read(self, folders: Sequence[Folder], schema: StructType) -> DataFrame:
        """Read ``folders`` with the table's ``schema``, using one scan per group of compatible folders."""
        scan_groups = defaultdict(list)
        for folder in folders:
            scan_groups[
                json.dumps(
                    [folder.subfolders is None, folder.own_types, folder.projection]
                )
            ].append(folder)
        scans = [
            self._scan(group, group[0].scan_schema(schema))
            for group in scan_groups.values()
        ]
        scans = [conform_losslessly(scan, schema) for scan in scans]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_frame(self._spark, schema)
        )

    def free_own(self, referenced_parts: set[str]) -> None:
        """Delete the parts written by this instance that are not in ``referenced_parts``."""
        for part in self._written - referenced_parts:
            self._files.discard(f"{self._path}/{part}")
            self._written.remove(part)

    def unused(self, referenced_parts: set[str]) -> list[str]:
        """Return the full paths of all stored parts not in ``referenced_parts``, regardless of writer."""
        parent_folders = {part.rpartition("/")[0] for part in referenced_parts}
        stored_parts = []
        for name in self._files.names(self.root):
            folder = f"{_DATA_DIR}/{name}"
            if folder in parent_folders:
                stored_parts += [
                    f"{folder}/{subfolder}" for subfolder in self._subfolders(folder)
                ]
            else:
                stored_parts.append(folder)
        return [
            f"{self._path}/{part}"
            for part in stored_parts
            if part not in referenced_parts
        ]

    def _scan(self, folders: Sequence[Folder], schema: StructType) -> DataFrame:
        first_folder = folders[0]
        reader = self._spark.read.schema(schema)
        if first_folder.is_attached:
            return reader.parquet(*[folder.path for folder in folders]).selectExpr(
                *first_folder.projection
            )
        paths = [f"{self._path}/{part}" for folder in folders for part in folder.parts]
        if first_folder.subfolders is None:
            return reader.parquet(*paths)
        return read_folder(self._spark, self.root, schema, self._partition_by, paths)

    def _subfolders(self, folder: str) -> list[str]:
        return [
            name for name in self._files.names(f"{self._path}/{folder}") if "=" in name
        ]


def split_by_partition(
    folders: Sequence[Folder], partition_values: set[str | None]
) -> tuple[list[Folder], list[Folder]]:
    """Split ``folders`` into parts that contain none of ``partition_values`` and parts that may contain some."""
    unaffected, affected = [], []
    for folder in folders:
        if folder.subfolders is None:
            affected.append(folder)
            continue
        matched = [
            name
            for name in folder.subfolders
            if parse_partition_value(name) in partition_values
        ]
        unmatched = [
            name
            for name in folder.subfolders
            if parse_partition_value(name) not in partition_values
        ]
        if matched:
            affected.append(replace(folder, subfolders=matched))
        if unmatched:
            unaffected.append(replace(folder, subfolders=unmatched))
    return unaffected, affected


def _serialize_fields_by_name(columns: Sequence[StructField]) -> dict[str, Mapping]:
    return {column.name: column.jsonValue() for column in columns}
