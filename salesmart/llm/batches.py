"""Array helpers for operators that process Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input, so limit how much text a task processes at once.
SLICE_LENGTH = 4 * 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, in order."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace; a null text has no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective (collision-free) bit mixer to unsigned 64-bit values."""
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(32))


def window_hashes(symbols: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    """For each width, hash the sliding window starting at every position, zero-padding the end of the input."""
    padded = np.concatenate(
        [symbols.astype(np.uint64), np.zeros(max(widths), np.uint64)]
    )
    hashes = np.zeros(len(symbols), np.uint64)
    hashes_by_width = {}
    for shift in range(max(widths)):
        hashes = mix_bits(hashes + padded[shift : shift + len(symbols)])
        if shift + 1 in widths:
            hashes_by_width[shift + 1] = hashes
    return [hashes_by_width[width] for width in widths]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = SLICE_LENGTH
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about ``target_size`` bytes or elements in a string or list column."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        starts = lengths_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_offsets(starts // target_size)):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise retain memory that later stages need.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_arrow_columns(
    df: DataFrame,
    source_column: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    result_ddl: str,
    keep_source: bool,
) -> DataFrame:
    """Add the columns declared in ``result_ddl`` by applying ``compute`` to slices of a string or list column."""
    result_schema = StructType.fromDDL(result_ddl)
    dropped_columns = (
        result_schema.names if keep_source else [*result_schema.names, source_column]
    )
    passthrough_schema = StructType(
        [field for field in df.schema if field.name.lower() not in dropped_columns]
    )
    schema = StructType([*passthrough_schema, *result_schema])

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, source_column):
            yield pa.record_batch(
                [
                    *batch.select(passthrough_schema.names).columns,
                    *compute(batch[source_column]),
                ],
                schema.names,
            )

    # mapInArrow resolves input columns by name and would treat a dot in a name as nested field access.
    positional_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    column_names = df.columns
    return positional_df.mapInArrow(
        lambda batches: append_columns(
            batch.rename_columns(column_names) for batch in batches
        ),
        schema,
    )
