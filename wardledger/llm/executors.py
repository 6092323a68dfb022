"""Apply Python functions to a text column on the executors, in slices of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wardledger.session import set_conf_if_unset
from wardledger.workspace import resolve_output_folder

# NumPy processing needs tens of bytes per word, so Spark's batches are sliced to these limits.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1024
# Several copies of each batch are held off-heap, so Spark's 64 MB default is too large.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_PACKAGE = Path(__file__).resolve().parents[1]
_SOURCES_ZIP = f"{_PACKAGE.name}-sources.zip"
_upload_lock = threading.Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Make this package importable on every executor and limit the Arrow batch size.

    The batch size is a session-level config. A user-provided value is not overridden.
    """
    set_conf_if_unset(spark, BATCH_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    with _upload_lock:
        # A package that is not a directory was loaded from an archive Spark already distributes.
        if (
            any(file.endswith(_SOURCES_ZIP) for file in sc.listFiles)
            or not _PACKAGE.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(_PACKAGE.rglob("*.py")):
                archive.write(source, source.relative_to(_PACKAGE.parent))
        folder = resolve_output_folder(spark, None, "code")
        folder.write_bytes(_SOURCES_ZIP, buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{_SOURCES_ZIP}")


def text_or_empty(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield bounded slices of `texts` in order. An oversized text gets its own slice, unsplit."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_offset = SLICE_BYTES + (end_offsets[start - 1] if start else 0)
        stop = int(
            np.clip(
                np.searchsorted(end_offsets, max_offset, "right"),
                start + 1,
                start + SLICE_ROWS,
            )
        )
        # Copy the slice, since some Arrow functions misread string arrays with a nonzero offset.
        yield pa.concat_arrays([texts[start:stop]])
        start = stop
    # Idle workers stay alive and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], pa.Array | list],
    return_type: str,
) -> Column:
    """Apply `func` to the texts in `df[column]` and return a column of SQL type `return_type`.

    `func` receives a slice of non-null texts and must return one value per text.
    """
    prepare_executors(df.sparkSession)
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def cast_result(values: pa.Array | list) -> pa.Array:
        return (
            pa.array(values, arrow_type)
            if isinstance(values, list)
            else values.cast(arrow_type)
        )

    @arrow_udf(sql_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [cast_result(func(batch)) for batch in iter_text_slices(texts)]
        )

    return map_slices(text_or_empty(column))


def with_text_fields(
    df: DataFrame, column: str, func: Callable[[pa.Array], pa.Array | list], schema: str
) -> DataFrame:
    """Add the `schema` fields that `func` returns per text, replacing columns of the same name."""
    result = map_texts(df, column, func, schema)
    return df.withColumns(
        {name: result[name] for name in DataType.fromDDL(schema).names}
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert `matrix` to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
