"""Folders on the cluster's file system for job outputs and intermediate tables."""

import tempfile
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerclose.session import is_local
from ledgerclose.sources.formats import read_options, write_options


@dataclass(frozen=True)
class Folder:
    """A folder of named datasets on any Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Write or overwrite the named dataset and return a DataFrame that reads it back."""
        df.write.save(
            f"{self.path}/{name}",
            format=file_format,
            mode="overwrite",
            partitionBy=list(partition_by),
            partitionOverwriteMode="static",
            **write_options(file_format),
        )
        return self.read(name, df.schema, file_format).select(*map(quoted, df.columns))

    def read(
        self, name: str, schema: StructType | str, file_format: str = "parquet"
    ) -> DataFrame:
        return self.spark.read.load(
            f"{self.path}/{name}", file_format, schema, **read_options(file_format)
        )

    def has(self, name: str) -> bool:
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def has_file(self, name: str) -> bool:
        file_system, path = self._locate(name)
        return file_system.isFile(path)

    def count(self, pattern: str = "*") -> int:
        """Return the number of entries matching a glob, or 0 if the folder does not exist."""
        file_system, path = self._locate(pattern)
        return len(file_system.globStatus(path) or ())

    def fingerprint(self, name: str) -> str:
        """Return an entry's path, modification time, size and file count as a string."""
        file_system, path = self._locate(name)
        status = file_system.getFileStatus(path)
        summary = file_system.getContentSummary(path)
        return (
            f"{status.getPath().toString()} changed={status.getModificationTime()} "
            f"bytes={summary.getLength()} files={summary.getFileCount()}"
        )

    def read_text(self, name: str) -> str:
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> str:
        """Atomically create a small file and return its URI. Fails if the file already exists."""
        file_system, path = self._locate(name)
        _, temp_path = self._locate(f"_draft-{uuid4().hex}")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
        return file_system.makeQualified(path).toUri().toString()

    def claim(self, job: str) -> None:
        """Mark a new or empty folder as owned by a job; reject a non-empty one it does not own.

        Jobs overwrite their datasets, so this protects data that they did not write.
        """
        file_system, marker = self._locate(f"_ledgerclose-{job}")
        if file_system.exists(marker):
            return
        if self.count():
            raise ValueError(
                f"{self.path} is neither empty nor an output folder of {job}"
            )
        file_system.createNewFile(marker)

    def _locate(self, name: str = "") -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def resolve_output_folder(spark: SparkSession, path: str | None, job: str) -> Folder:
    """Claim and return a job's output folder: ``path`` if given, otherwise a new shared folder."""
    folder = Folder(spark, path) if path else _create_shared_folder(spark, job)
    folder.claim(job)
    return folder


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to a scratch table that is deleted on exit.

    The table survives executor loss and gives Spark accurate size statistics for join planning.
    """
    return create_scratch_folder(df.sparkSession).write("rows", df, partition_by)


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create a temporary folder that is accessible to all executors and deleted on exit."""
    scratch = _create_shared_folder(spark, "intermediate")
    file_system, path = scratch._locate()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch


def _create_shared_folder(spark: SparkSession, prefix: str) -> Folder:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Folder(spark, f"{root or _local_mode_root()}/{prefix}-{uuid4().hex}")


@cache
def _local_mode_root() -> str:
    """Return the temporary root folder used in local mode when no checkpoint directory is set."""
    return tempfile.mkdtemp(prefix="ledgerclose-")
