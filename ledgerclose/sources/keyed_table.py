"""Upserts and deletes on plain Parquet."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerclose.sources.folders import Folder
from ledgerclose.sources.record_log import RecordLog


class KeyedTable:
    """A merge-on-read table with one row per key and increasing version numbers.

    Each merge writes its changes to a separate folder and then appends a record to ``commits``.
    Merges are therefore atomic and idempotent: an interrupted one can be retried, and a repeated
    one is ignored. After ``compact_after`` merges, the next one also writes a full snapshot to keep
    reads cheap. Keys may be null. Only one writer at a time is supported.
    """

    def __init__(
        self, folder: Folder, schema: str, keys: Sequence[str], compact_after: int = 16
    ) -> None:
        self._folder = folder
        self._schema = schema
        self._change_schema = StructType.fromDDL(f"{schema}, deleted boolean")
        self._keys = list(keys)
        self._compact_after = compact_after
        self.commits = RecordLog(folder / "commits")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table using the schema and keys recorded in its first commit."""
        folder = Folder(spark, path)
        commits = RecordLog(folder / "commits")
        if not commits:
            raise FileNotFoundError(f"{path} holds no keyed table")
        return cls(folder, commits[0]["schema"], commits[0]["keys"])

    @property
    def next_version(self) -> int:
        return self.commits[-1]["version"] + 1 if self.commits else 0

    def has(self, version: int) -> bool:
        return version < self.next_version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, or the latest version by default."""
        versions = self._versions_in_use(version)
        if not versions:
            return self._folder.spark.createDataFrame([], self._schema).limit(0)
        snapshot = self._folder.read(f"snapshots/version={versions[0]}", self._schema)
        if len(versions) == 1:
            return snapshot
        return self._apply(snapshot, self._latest_changes(versions[1:]))

    def merged_rows(self, version: int) -> DataFrame:
        """Return the rows upserted by the given version."""
        if version == self.commits[0]["version"]:
            return self.read(version)
        return _exclude_deleted(self._latest_changes([version]))

    def merge(
        self,
        version: int,
        df: DataFrame,
        delete_where: Column | None = None,
        **metadata: Any,
    ) -> None:
        """Upsert ``df`` (one row per key); rows matching ``delete_where`` delete their key instead.

        Columns not in the table schema are dropped. ``metadata`` is stored in the commit.
        """
        if self.has(version):
            return
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        changes = df.withColumn("deleted", is_deleted).to(self._change_schema)
        if self.commits:
            changes = self._folder.write(f"changes/version={version}", changes)
            should_compact = len(self._versions_in_use()) > self._compact_after
            snapshot = self._apply(self.read(), changes) if should_compact else None
        else:
            snapshot = _exclude_deleted(changes)
            metadata |= {"schema": " ".join(self._schema.split()), "keys": self._keys}
        if snapshot is not None:
            self._folder.write(f"snapshots/version={version}", snapshot)
        self.commits.append(
            version=version, is_snapshot=snapshot is not None, **metadata
        )

    def _versions_in_use(self, max_version: int | None = None) -> list[int]:
        """Return the latest snapshot version and the versions after it, up to ``max_version``."""
        versions: list[int] = []
        for commit in reversed(self.commits):
            if max_version is None or commit["version"] <= max_version:
                versions.insert(0, commit["version"])
                if commit["is_snapshot"]:
                    break
        return versions

    def _latest_changes(self, versions: list[int]) -> DataFrame:
        base_path = f"{self._folder.path}/changes"
        reader = self._folder.spark.read.schema(self._change_schema).option(
            "basePath", base_path
        )
        changes = reader.parquet(
            *(f"{base_path}/version={version}" for version in versions)
        )
        if len(versions) > 1:
            dedup_window = Window.partitionBy(self._keys).orderBy(F.desc("version"))
            changes = changes.withColumn(
                "age", F.row_number().over(dedup_window)
            ).filter("age = 1")
        return changes.select(self._change_schema.names)

    def _apply(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        join_condition = [target[key].eqNullSafe(changes[key]) for key in self._keys]
        return target.join(changes, join_condition, "left_anti").unionByName(
            _exclude_deleted(changes)
        )


def _exclude_deleted(changes: DataFrame) -> DataFrame:
    return changes.filter("not deleted").drop("deleted")
