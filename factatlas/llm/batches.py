"""Running array code on Arrow batches of bounded size.

The functions of this subpackage travel with their tasks, so executors need not have it installed.
"""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factatlas.llm.arrays import find_runs, slice_by_budget

# Working arrays are some thirty times as large as the text that they describe.
CHUNK_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = dict[str, np.ndarray | pa.Array | list]

cloudpickle.register_pickle_by_value(sys.modules[__package__])


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Unless the session has chosen a size, have Spark send about one chunk at a time.

    A batch is held several times over, outside of the heap, and by default has up to 64 MB. Spark
    ends one with the row that passes the limit, hence the margin.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES * 7 // 8)


def map_batches(
    rows: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a task that yields its columns by name."""
    _configure_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    run.__name__ = task.__name__
    return rows.mapInArrow(run, spark_schema)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Slices of whole texts with about ``CHUNK_BYTES`` in all."""
    return slice_by_budget(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut by the size of their ``text``."""
    for batch in batches:
        for part in iter_text_slices(batch["text"]):
            yield batch[part]


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that hands texts to a kernel in chunks of bounded size.

    Bytes that are no UTF-8 arrive as replacement characters.
    """
    _configure_arrow_batch_size(SparkSession.active())

    def call(texts: pa.Array) -> pa.Array:
        parts = list(iter_text_slices(texts)) or [slice(0, 0)]
        return pa.concat_arrays([kernel(texts[part]) for part in parts])

    call.__name__ = kernel.__name__
    return lambda text: F.arrow_udf(call, returns)(F.make_valid_utf8(text))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by a key, so that the rows of a key lie in one batch.

    Unlike a grouped UDF, this hands over many small groups at once. Callers bound their groups.
    """
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if unfinished and unfinished[0][key][0] != batch[key][0]:
            yield pa.concat_batches(unfinished)
            unfinished = []
        starts, _ = find_runs(batch[key].to_numpy())
        if last_start := starts[-1]:
            yield pa.concat_batches([*unfinished, batch[:last_start]])
            unfinished = []
        unfinished.append(batch[last_start:])
    if unfinished:
        yield pa.concat_batches(unfinished)


def build_struct_lists(borders: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Lists of structs, from the structs' fields and the borders between the lists."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(borders.astype(np.int32), structs)
