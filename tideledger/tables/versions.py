"""Table version metadata. Each version is a small JSON manifest listing its data folders."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tideledger.filesystem import FileSystem
from tideledger.functions.times import EARLIEST_INSTANT
from tideledger.operators.schemas import widen, with_integer_shadow_columns
from tideledger.tables.folders import Folder
from tideledger.tables.spec import TableSpec


class BatchId(NamedTuple):
    """Identifies a micro-batch by its stream's checkpoint ID and its batch number."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """Metadata for a single table version.

    ``base`` holds one row per record; ``log`` holds unmerged changes. This version serves reads as of
    ``merged_through`` or later. Earlier reads use older versions, back to version number ``oldest``
    and instant ``earliest``. ``last_batches`` maps each stream to its last committed batch number.
    """

    spec: TableSpec
    columns: Mapping
    number: int = -1
    instant: str = EARLIEST_INSTANT
    operation: str = "create"
    base: Sequence[Folder] = ()
    log: Sequence[Folder] = ()
    merged_through: str = EARLIEST_INSTANT
    earliest: str = EARLIEST_INSTANT
    oldest: int = 0
    last_batches: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def parts(self) -> set[str]:
        return {part for folder in (*self.base, *self.log) for part in folder.parts}

    def widened_for(self, incoming_schema: StructType) -> Version:
        """Return a copy with the schema widened to accommodate ``incoming_schema``."""
        old_schema = self.schema
        new_schema = with_integer_shadow_columns(
            widen(old_schema, incoming_schema), old_schema, incoming_schema
        )
        changed_fields = [
            column
            for column in old_schema
            if column.dataType != new_schema[column.name].dataType
        ]
        base, log = (
            [folder.remembering(changed_fields) for folder in layer]
            for layer in (self.base, self.log)
        )
        return replace(self, columns=new_schema.jsonValue(), base=base, log=log)

    def merged_into(self, base_folders: Sequence[Folder]) -> Version:
        """Return a fully merged copy, with ``base_folders`` as its base and an empty log."""
        non_empty_folders = [folder for folder in base_folders if folder.parts]
        return replace(
            self, base=non_empty_folders, log=[], merged_through=self.instant
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Version:
        fields = json.loads(text)
        fields["spec"] = TableSpec(**fields["spec"])
        for layer in ("base", "log"):
            fields[layer] = [Folder(**folder) for folder in fields[layer]]
        return cls(**fields)


class VersionStore:
    """Stores the version manifests of the table at ``path``, numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = f"{path}/versions"
        self._files = FileSystem(spark, path)
        self._known: dict[int, Version] = {}

    def latest(self) -> Version | None:
        """Find the latest version by exponential search, since long-running streams create too many to list."""
        number, step = -1, 1
        while step:
            if self._files.exists(self._file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return self._get(number) if number >= 0 else None

    def backwards_from(self, head: Version) -> Iterator[Version]:
        """Iterate over ``head`` and the older versions it retains, newest first."""
        return map(self._get, range(head.number, head.oldest - 1, -1))

    def add(self, version: Version) -> None:
        """Publish a version atomically. Fails if another writer has committed the same version number."""
        self._files.publish_text(self._file(version.number), version.to_json())
        self._known = {
            number: cached
            for number, cached in self._known.items()
            if number >= version.oldest
        }
        self._known[version.number] = version

    def _get(self, number: int) -> Version:
        if number not in self._known:
            self._known[number] = Version.from_json(
                self._files.read_text(self._file(number))
            )
        return self._known[number]

    def _file(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"
