"""Executor-side helpers for ``substring_dedup``: encode suffixes as fingerprints and build suffix subtrees.

A suffix starts at a word and is truncated to ``depth`` words. Shuffling those words would multiply
the corpus size by ``depth``, so tree edges are labeled with hashes instead: one byte each for the
first 1, 2 and 4 words, then eight for all of them. Together these form the suffix's fingerprint.
``head`` holds its first eight bytes and ``foot`` the rest.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from salesmart.llm.batches import (
    run_start_mask,
    offsets_to_run_ids,
    run_offsets,
    mix_bits,
    slice_batches,
    split_words,
    window_hashes,
)

LABEL_WORDS = (1, 2, 4)
MAX_PREFIX_BYTES = 7

# Suffixes are shuffled as chunks of compressed arrays, since one row per suffix would be several times larger.
CHUNK_SCHEMA = "group long, count long, fields array<binary>"

_POSITION_TYPES = (np.int64, np.int32, np.int32)
_SUFFIX_TYPES = (np.uint64, np.uint32, *_POSITION_TYPES)


class Suffixes(NamedTuple):
    """Suffixes stored as parallel arrays of fingerprints, document keys and starting word offsets."""

    head: np.ndarray
    foot: np.ndarray
    id: np.ndarray
    variant: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, depth: int) -> Self:
        """Extract all suffixes of at least ``depth`` words from ``(id, variant, text)`` rows."""
        words = split_words(batch["text"])
        *labels, full_hash = window_hashes(
            words.hashes(), [*(min(count, depth) for count in LABEL_WORDS), depth]
        )
        head = full_hash
        for label in reversed(labels):
            head = (head >> np.uint64(8)) | (label << np.uint64(56))
        foot = full_hash.astype(np.uint32) % 2 ** (8 * len(labels))
        rows = offsets_to_run_ids(words.offsets)
        positions = np.flatnonzero(
            np.arange(len(rows)) + depth <= words.offsets[1:][rows]
        )
        rows = rows[positions]
        starts = (positions - words.offsets[rows]).astype(np.int32)
        return cls(
            head[positions],
            foot[positions],
            batch["id"].to_numpy()[rows],
            batch["variant"].to_numpy()[rows],
            starts,
        )

    @classmethod
    def joined(cls, parts: Iterable[Self]) -> Self:
        """Concatenate several sets of suffixes."""
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def take(self, indexer: np.ndarray) -> Self:
        """Select suffixes by index array or boolean mask."""
        return type(self)(*(field[indexer] for field in self))

    def places(self) -> tuple[np.ndarray, ...]:
        """Return the position arrays ``(id, variant, start)``, without the fingerprints."""
        return self.id, self.variant, self.start


def sample_paths(
    batches: Iterator[pa.RecordBatch], depth: int, one_in: int
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's count of ``suffixes`` and their ``heads``, sampled by fingerprint at rate ``1 / one_in``."""
    for batch in slice_batches(batches, "text"):
        suffixes = Suffixes.of(batch, depth)
        heads = suffixes.head[suffixes.foot % one_in == 0].view(np.int64)
        yield pa.record_batch({"suffixes": [len(suffixes.head)], "heads": [heads]})


def deal(
    batches: Iterator[pa.RecordBatch], depth: int, crowded: np.ndarray, groups: int
) -> Iterator[pa.RecordBatch]:
    """Partition the documents' suffixes into serialized chunks, one per group and slice.

    Each slice is deduplicated locally, so a frequent passage sends its group only one suffix per slice.
    The repeats found here are emitted in a chunk with a negative group ID.
    """
    for batch in slice_batches(batches, "text"):
        first_occurrences, repeats = split_first_and_repeats(
            Suffixes.of(batch, depth), depth
        )
        yield from _serialize_chunks(
            first_occurrences,
            assign_prefix_groups(first_occurrences.head, crowded, groups),
        )
        yield from _serialize_chunks(
            repeats,
            np.full(len(repeats.id), -1 - hash((batch["id"][0].as_py(),)) % groups),
        )


def assign_prefix_groups(
    heads: np.ndarray, crowded: np.ndarray, groups: int
) -> np.ndarray:
    """Assign each fingerprint to a group by hashing its shortest prefix that is not in ``crowded``.

    A prefix is encoded as a leading 1 followed by its bytes.
    """
    prefixes = np.zeros(len(heads), np.uint64)
    active_indices = np.arange(len(heads))
    for length in range(1, MAX_PREFIX_BYTES + 1):
        prefixes[active_indices] = (
            heads[active_indices] >> np.uint64(64 - 8 * length)
        ) | np.uint64(2 ** (8 * length))
        active_indices = active_indices[
            np.isin(
                prefixes[active_indices], crowded[crowded >> np.uint64(8 * length) == 1]
            )
        ]
    return _hash_partition(prefixes, groups)


def find_repeats_in_group(
    chunks: Iterator[pa.RecordBatch], depth: int, capacity: int, groups: int
) -> Iterator[pa.RecordBatch]:
    """Yield the positions of a group's suffixes that repeat an earlier one, in chunks partitioned by document.

    After every ``capacity`` new suffixes, the subtree is built and compacted to one suffix per fingerprint.
    """

    def partition_by_document(repeats: Suffixes) -> Iterator[pa.RecordBatch]:
        return _serialize_chunks(
            repeats.places(), _hash_partition(repeats.id.view(np.uint64), groups)
        )

    buffer, pending_count = [], 0
    for group, fields in _deserialize_chunks(chunks, _SUFFIX_TYPES):
        if group < 0:
            yield from partition_by_document(Suffixes(*fields))
            continue
        buffer.append(Suffixes(*fields))
        pending_count += len(fields[0])
        if pending_count >= capacity:
            first_occurrences, repeats = split_first_and_repeats(
                Suffixes.joined(buffer), depth
            )
            buffer, pending_count = [first_occurrences], 0
            yield from partition_by_document(repeats)
    if pending_count:
        yield from partition_by_document(
            split_first_and_repeats(Suffixes.joined(buffer), depth)[1]
        )


def merge_repeat_spans(chunks: pa.Table, depth: int) -> pa.Table:
    """Convert repeat positions to ``(id, variant, spans)`` rows, merging overlapping or adjacent spans."""
    parts = (
        fields
        for _, fields in _deserialize_chunks(chunks.to_batches(), _POSITION_TYPES)
    )
    positions = list(map(np.concatenate, zip(*parts, strict=True)))
    order = np.lexsort(positions[::-1])
    ids, variants, starts = (field[order] for field in positions)
    runs = run_offsets(ids, variants, np.cumsum(np.diff(starts, prepend=0) > depth))
    spans = pa.StructArray.from_arrays(
        [starts[runs[:-1]], starts[runs[1:] - 1] + depth], ["start", "end"]
    )
    document_offsets = run_offsets(ids[runs[:-1]], variants[runs[:-1]])
    first_indices = runs[document_offsets[:-1]]
    span_lists = pa.ListArray.from_arrays(document_offsets, spans)
    return pa.table(
        {
            "id": ids[first_indices],
            "variant": variants[first_indices],
            "spans": span_lists,
        }
    )


def build_subtree(suffixes: Suffixes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix subtree in array form: its leaves in sorted order and their longest common prefix (LCP) array.

    A leaf's LCP is the depth, in words, of the internal node where it branches from the previous leaf.
    The leaves below a node form a contiguous run whose inner LCP values are at least the node's depth.
    """
    leaves = np.argsort(suffixes.head)
    head = suffixes.head[leaves]
    foot = suffixes.foot[leaves]
    if (run_start_mask(foot) & ~run_start_mask(head)).any():
        leaves = np.lexsort((suffixes.foot, suffixes.head))
        foot = suffixes.foot[leaves]
    lcp = np.zeros(len(leaves), np.int32)
    for level, count in enumerate(LABEL_WORDS, 1):
        lcp[~run_start_mask(head >> np.uint64(64 - 8 * level))] = min(count, depth - 1)
    lcp[~run_start_mask(head, foot)] = depth
    return leaves, lcp


def split_first_and_repeats(
    suffixes: Suffixes, depth: int
) -> tuple[Suffixes, Suffixes]:
    """Split suffixes into the first occurrence of each ``depth``-word sequence and its later repeats."""
    leaves, lcp = build_subtree(suffixes, depth)
    is_node_start = lcp < depth
    has_duplicates = ~(is_node_start & np.roll(is_node_start, -1))
    leaves, is_node_start = leaves[has_duplicates], is_node_start[has_duplicates]
    positions = (suffixes.start, suffixes.variant, suffixes.id)
    leaves = leaves[
        np.lexsort((*(field[leaves] for field in positions), np.cumsum(is_node_start)))
    ]
    is_first = np.ones(len(lcp), bool)
    is_first[leaves[~is_node_start]] = False
    # A duplicate input row yields the same suffix position twice, which does not count as a repeat.
    is_repeat = ~is_node_start & run_start_mask(*(field[leaves] for field in positions))
    return suffixes.take(is_first), suffixes.take(np.sort(leaves[is_repeat]))


def _hash_partition(values: np.ndarray, groups: int) -> np.ndarray:
    return (mix_bits(values) % np.uint64(groups)).astype(np.min_scalar_type(groups))


def _serialize_chunks(
    fields: Sequence[np.ndarray], groups: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Serialize parallel arrays into one chunk per group, byte-shuffled and compressed with zstd."""

    def compress_field(field: np.ndarray) -> bytes:
        return pa.compress(
            field.view(np.uint8).reshape(-1, field.itemsize).T.tobytes(),
            "zstd",
            asbytes=True,
        )

    order = np.argsort(groups, kind="stable")
    if parts := [
        order[start:end] for start, end in pairwise(run_offsets(groups[order]))
    ]:
        yield pa.record_batch(
            {
                "group": [int(groups[part[0]]) for part in parts],
                "count": [len(part) for part in parts],
                "fields": [
                    [compress_field(field[part]) for field in fields] for part in parts
                ],
            }
        )


def _deserialize_chunks(
    chunks: Iterable[pa.RecordBatch], dtypes: Sequence[type]
) -> Iterator[tuple[int, list[np.ndarray]]]:
    def decompress_field(field: bytes, dtype: type, count: int) -> np.ndarray:
        byte_planes = np.frombuffer(
            pa.decompress(field, count * np.dtype(dtype).itemsize, "zstd"), np.uint8
        )
        return np.stack(byte_planes.reshape(-1, count), axis=1).view(dtype).ravel()

    for batch in chunks:
        for group, count, fields in zip(*batch.to_pydict().values(), strict=True):
            yield group, [
                decompress_field(field, dtype, count)
                for field, dtype in zip(fields, dtypes, strict=True)
            ]
