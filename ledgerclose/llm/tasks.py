"""Run vectorised text functions inside Spark tasks with bounded memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ledgerclose
from ledgerclose.llm.columns import text_or_empty
from ledgerclose.sources.folders import quoted, create_scratch_folder

# Intermediate arrays for a slice of this size use a few tens of megabytes.
SLICE_BYTES = 2 << 20

_ARCHIVE_NAME = "ledgerclose-task-code.zip"


def map_texts(
    docs: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    arguments: Sequence[Column] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns followed by the output of ``func(texts, *arguments)``.

    ``func`` receives Arrow arrays holding about ``slice_bytes`` of complete, non-null texts and
    must return one array per field of ``schema``. If ``keep`` is empty, the output length may
    differ from the input length.
    """
    ship_library(docs.sparkSession)
    passthrough_cols = [F.col(quoted(name)) for name in keep]
    func_schema = StructType.fromDDL(schema)
    output_schema = StructType([*docs.select(*passthrough_cols).schema, *func_schema])
    arrow_types = to_arrow_schema(func_schema).types
    output_names = output_schema.names
    text_index = len(passthrough_cols)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in _slices(batch, text_index, slice_bytes):
                results = map(_to_arrow, func(*columns[text_index:]), arrow_types)
                yield pa.record_batch([*columns[:text_index], *results], output_names)

    input_cols = [*passthrough_cols, text_or_empty(), *arguments]
    input_df = docs.select(
        *(column.alias(f"_{i}") for i, column in enumerate(input_cols))
    )
    return input_df.mapInArrow(process_batches, output_schema)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to all executors, including those added later."""
    if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(ledgerclose.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    spark.sparkContext.addPyFile(
        create_scratch_folder(spark).create_file(_ARCHIVE_NAME, buffer.getvalue())
    )


def _slices(
    batch: pa.RecordBatch, text_index: int, max_bytes: int
) -> Iterator[list[pa.Array]]:
    """Split a batch into slices of at most ``max_bytes`` of text; a larger text gets its own."""
    offsets = np.append(
        0, np.cumsum(pc.binary_length(batch.column(text_index)).to_numpy())
    )
    start = 0
    while start < batch.num_rows:
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield batch.slice(start, stop - start).columns
        start = stop


def _to_arrow(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
