"""Helpers for running NumPy code over a text column: per-row annotation and array aggregation."""

from collections.abc import Callable, Iterable, Iterator
from math import ceil
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema

from alertctl.llm.columns import unique_column_name, sanitize_text
from alertctl.operators.columns import with_column_no_pushdown

T = TypeVar("T")

SLICE_BYTES = 1 << 19

_RETAINED_MEMORY_BYTES = 31 << 20
_FAN_IN = 8


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter that lazily builds ``factory(*args)`` once per worker. Only the arguments are broadcast.

    A Python worker reuses a broadcast value across tasks, so the object cached in it has the same lifetime.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    offset_dtype = (
        np.int64
        if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
        else np.int32
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, about ``slice_bytes`` each. An oversized text gets its own slice."""
    # After freeing a block this large, glibc retains freed memory instead of page-faulting it in for every slice.
    np.empty(_RETAINED_MEMORY_BYTES, np.uint8)
    _, offsets = get_utf8_buffers(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def annotate_texts(
    df: DataFrame,
    text_column: str,
    schema: pa.Schema,
    annotate: Callable[[pa.Array], Iterable],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` by calling ``annotate`` on each slice of texts.

    Only the text column leaves the JVM, and there is no shuffle. Existing columns with the same names are replaced.
    """

    @arrow_udf(from_arrow_schema(schema))
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts, slice_bytes):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(annotate(texts[text_slice]), schema)
                ]
                yield pa.StructArray.from_arrays(columns, fields=list(schema))

    struct_column = unique_column_name(df, "annotation")
    output_columns = {name: col(struct_column)[name] for name in schema.names}
    return (
        with_column_no_pushdown(
            df, struct_column, annotate_batches(sanitize_text(text_column))
        )
        .withColumns(output_columns)
        .drop(struct_column)
    )


def aggregate_texts(
    df: DataFrame,
    text_column: str,
    shape: tuple,
    accumulate: Callable[[np.ndarray, pa.Array], None],
) -> np.ndarray:
    """Aggregate texts into a zero-initialized array of ``shape`` by calling ``accumulate`` on each slice.

    Each task computes a partial sum. These are serialized as float32 and merged by tree aggregation, so each task
    receives only a few and the driver only one.
    """

    def serialize_total(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        if total.any():
            yield pa.record_batch({"total": [total.astype(np.float32).tobytes()]})

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for text_slice in iter_text_slices(batch[0]):
                accumulate(total, batch[0][text_slice])
        return serialize_total(total)

    def merge_totals(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        partial_sums = (
            np.frombuffer(value.as_buffer(), np.float32).reshape(shape)
            for batch in batches
            for value in batch[0]
        )
        return sum(partial_sums, np.zeros(shape))

    texts_df = df.select(sanitize_text(text_column).alias("text"))
    totals_df = texts_df.mapInArrow(aggregate_partition, "total binary")
    n_partitions = texts_df.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = ceil(n_partitions / _FAN_IN)
        totals_df = totals_df.repartition(n_partitions).mapInArrow(
            lambda batches: serialize_total(merge_totals(batches)), "total binary"
        )
    return merge_totals(totals_df.toArrow().to_batches())
