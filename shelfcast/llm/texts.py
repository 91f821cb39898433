"""Utilities for applying Python functions to a DataFrame's text column in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A word is a run of characters other than ASCII whitespace, consistent with `bytes.split`.
WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 * 1024**2


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitized_text_column() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text", size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `size` bytes (default `CHUNK_BYTES`) in column `by`, excluding each slice's first row."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[by]).to_numpy(), dtype=np.int64)
        chunk_starts = np.flatnonzero(
            np.diff(end_offsets // (size or CHUNK_BYTES), prepend=-1)
        )
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_text_batches(
    docs: DataFrame,
    batch_fn: Callable[..., Iterable[Sequence]],
    columns: str,
    keep: Sequence[str],
    extra_inputs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per document: the `keep` columns, then the `columns` (a DDL schema) computed by `batch_fn`.

    `batch_fn` receives an Arrow array of texts, followed by one array for each of `extra_inputs`. An output
    column replaces a `keep` column of the same name.
    """
    result_schema = StructType.fromDDL(columns)
    passthrough_names = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    extra_cols = [*extra_inputs, *map(column, passthrough_names)]
    input_df = docs.select(
        sanitized_text_column(),
        *(col.alias(f"_{i}") for i, col in enumerate(extra_cols)),
    )
    n_args = 1 + len(extra_inputs)
    schema = StructType(input_df.schema.fields[n_args:] + result_schema.fields)
    names = schema.names
    result_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            results = batch_fn(*chunk.columns[:n_args])
            arrays = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(results, result_types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(chunk.columns[n_args:] + arrays, names)

    return input_df.mapInArrow(process_batches, schema).toDF(
        *passthrough_names, *result_schema.names
    )


def vectorize_text_fn(
    row_fn: Callable[..., tuple],
) -> Callable[..., Iterable[Sequence]]:
    """Wrap a function that maps one text to a tuple of values as a batch function for `map_text_batches`."""
    return lambda *arrays: zip(
        *map(row_fn, *(array.to_pylist() for array in arrays)), strict=True
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word, in order."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram in an array of word hashes."""
    n_ngrams = max(len(words) - ngram_size + 1, 0)
    hashes = words[:n_ngrams]
    for offset in range(1, ngram_size):
        hashes = splitmix64(hashes) + words[offset : offset + n_ngrams]
    return hashes
