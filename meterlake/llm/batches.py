"""Helpers for running NumPy code on Arrow batches of text, chunked to bound per-task memory usage."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from meterlake.llm.arrays import bounded_slices

MAX_CHUNK_BYTES = 2**19
MAX_CHUNK_ROWS = 2**12


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_text_chunks(
    texts: pa.Array, max_rows: int = MAX_CHUNK_ROWS, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and encoded texts of each chunk of about ``max_bytes``. A text is never split."""
    for row_slice in bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes, max_rows
    ):
        yield row_slice, to_utf8_bytes(texts[row_slice])


def iter_document_chunks(
    batches: Iterator[pa.RecordBatch],
    max_rows: int = MAX_CHUNK_ROWS,
    max_bytes: int = MAX_CHUNK_BYTES,
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Like :func:`iter_text_chunks`, but yield full rows from record batches with a ``text`` column."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"], max_rows, max_bytes):
            yield batch[row_slice], texts


def make_text_udf(
    process_chunk: Callable[[list[bytes]], dict],
    schema: str,
    max_rows: int = MAX_CHUNK_ROWS,
) -> Callable[[Column | str], Column]:
    """Build a text-to-struct Arrow UDF. ``process_chunk`` takes a chunk of texts and returns the fields by name."""
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for _, chunk in iter_text_chunks(texts, max_rows):
            results.append(
                pa.record_batch(
                    process_chunk(chunk), schema=pa.schema(arrow_type)
                ).to_struct_array()
            )
        return pa.concat_arrays(results)

    return F.arrow_udf(process_batch, return_type)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Like :func:`to_list_array`, but pack each row as raw bytes to avoid Spark's per-element list conversion."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Unpack all rows of a :func:`pack_binary_array` column into one flat array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
