"""Apply a vectorised function to a column in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bunchwatch.llm.shipping import ship_library

# Peak memory is a small multiple of this size or of the largest value, whichever is greater.
SLICE_SIZE = 2 * 1024 * 1024

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[[pa.Array], Sequence]


def apply_arrow_udf(
    batch_fn: BatchFunction, schema: str, input_col: Column | str
) -> Column:
    """Run ``batch_fn`` as an Arrow UDF and return a struct column matching ``schema``.

    ``batch_fn`` must return one array per field.
    """
    ship_library()
    _limit_batch_bytes(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_slice in chain.from_iterable(map(_slices, batches)):
            columns = zip(batch_fn(batch_slice), fields, strict=True)
            arrays = [pa.array(column, field.type) for column, field in columns]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_memory()

    # The UDF is pure. Marking it nondeterministic stops Catalyst from inlining it in every filter.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(input_col)


def with_arrow_columns(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    input_col: Column | str = "text",
) -> DataFrame:
    """Add or replace one column for each output field of :func:`apply_arrow_udf`."""
    names = StructType.fromDDL(schema).names
    # Store the temporary struct under an output column name to avoid colliding with other columns.
    struct_df = df.withColumn(names[0], apply_arrow_udf(batch_fn, schema, input_col))
    return struct_df.withColumns({name: F.col(names[0])[name] for name in names})


def release_memory() -> None:
    """Release unused Arrow memory at the end of a task, since Spark keeps idle workers alive."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to one slice, unless the user has configured a batch size.

    Each batch is buffered several times off-heap, where Spark can neither track nor spill it.
    The setting is left on the session because it is read only when a DataFrame is evaluated.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        # Leave headroom: a batch includes the row that exceeds the limit but should fit one slice.
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_SIZE * 7 // 8))


def _slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split an array into slices of about ``SLICE_SIZE`` bytes.

    A row's size is estimated from its length, or from the length of the first field for structs.
    """
    sizing_col = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length if pa.types.is_list(sizing_col.type) else pc.binary_length
    )
    lengths = length_fn(sizing_col).fill_null(0).to_numpy().astype(np.int64) + 1
    slice_ids = (
        np.cumsum(lengths) * values.nbytes // max(lengths.sum(), 1) // SLICE_SIZE
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    return (values[start:end] for start, end in pairwise(boundaries))
