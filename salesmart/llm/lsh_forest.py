"""Executor-side logic for ``near_duplicates``: MinHash signatures, candidate generation and exact verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from salesmart.llm.batches import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_offsets,
    mix_bits,
    slice_batches,
    split_words,
    window_hashes,
)

# Candidates are dropped if their estimated similarity is more than this far below the threshold.
_SCREEN_MARGIN = 0.15
# Acceptable false negative rate: the probability that a pair at the threshold does not share
# a minimum-depth prefix in any tree.
_MISS_RATE = 1e-6
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest of ``trees`` sorted indexes, each keying a text by a path of ``depth`` one-byte MinHash labels."""

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 20
    depth: int = 16
    neighbours: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.trees, self.depth, self.neighbours) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and all counts must be positive"
            )

    @property
    def min_depth(self) -> int:
        """The longest prefix length that a pair at the threshold shares in some tree with high probability."""
        depths = range(1, self.depth + 1)
        return sum(
            (1 - self.threshold**depth) ** self.trees <= _MISS_RATE for depth in depths
        )

    @property
    def bar(self) -> Fraction:
        """The similarity threshold as a ratio of integers."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes.

        A non-empty text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        # Zero-pad each text so that a short text's shingle does not extend into the next text.
        padding = self.shingle_words
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        (shingles,) = window_hashes(padded, [self.shingle_words])
        sets = []
        for i, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            num_shingles = max(
                end - start - self.shingle_words + 1, min(end - start, 1)
            )
            sorted_shingles = np.sort(shingles[start + i * padding :][:num_shingles])
            sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
        return sets

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute MinHash signatures for ``(key, text)`` rows.

        Yields ``key``, ``n_shingles``, the shingle set's ``digest``, its MinHash ``labels``, and a
        ``sketch`` with one bit per label.
        """
        multipliers = (
            mix_bits(
                mix_bits(np.arange(1, self.trees * self.depth + 1, dtype=np.uint64))
            ).astype(np.uint32)
            | 1
        )
        for batch in slice_batches(batches, "text"):
            sets = self.shingle_sets(batch["text"])
            signatures = np.full((len(sets), len(multipliers)), 2**32 - 1, np.uint32)
            for signature, shingles in zip(signatures, sets, strict=True):
                for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                    permuted = (
                        shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(
                            np.uint32
                        )
                        * multipliers
                    )
                    np.minimum(signature, permuted.min(axis=0), out=signature)
            labels = (mix_bits(signatures.astype(np.uint64)) >> np.uint64(56)).astype(
                np.uint8
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "labels": list(map(bytes, labels)),
                    "sketch": list(map(bytes, np.packbits(labels & 1, axis=1))),
                }
            )

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode ``(node, text)`` into one ``(node, n_shingles, shingle)`` row per distinct shingle."""
        for batch in slice_batches(batches, "text"):
            sets = self.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in sets])
            yield pa.record_batch(
                {
                    "node": np.repeat(batch["node"].to_numpy(), sizes),
                    "n_shingles": np.repeat(sizes, sizes),
                    "shingle": np.concatenate(sets).view(np.int64),
                }
            )

    def walk(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan sorted ``(tree, path, sketch, node)`` rows for candidate pairs.

        Yields edges ``(a, b)`` that span the candidates' connected components, with the ``depth`` of ``a``.
        """
        overlap = []
        for batch in batches:
            entries = pa.concat_batches([*overlap, batch])
            overlap = [entries.slice(max(0, len(entries) - self.neighbours))]
            nodes = entries["node"].to_numpy()
            sketches = _to_byte_matrix(entries["sketch"])
            left, right, depths = self.candidates(
                entries["tree"].to_numpy(), _to_byte_matrix(entries["path"])
            )
            # Double the Hamming distance, since only half of the mismatched labels differ in their sketch bit.
            estimated_mismatches = 2 * np.unpackbits(
                sketches[left] ^ sketches[right], axis=1
            ).sum(axis=1)
            is_likely_match = (
                estimated_mismatches
                <= (1 - self.threshold + _SCREEN_MARGIN) * self.trees * self.depth
            )
            left = left[is_likely_match]
            right = right[is_likely_match]
            linked = np.union1d(left, right)
            roots = _label_components(nodes, left, right)
            yield pa.record_batch(
                {"a": nodes[linked], "b": roots[linked], "depth": depths[linked]}
            )

    def candidates(
        self, tree_ids: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair sorted entries by longest common prefix, returning left and right indices and each entry's bucket depth.

        An entry's bucket is the deepest subtree that still contains ``neighbours`` other entries: shallow
        where the tree is sparse, deep where many texts share a passage. Adjacent entries are also paired
        across buckets, which keeps large clusters connected.
        """
        lcp = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1)
        lcp_by_gap = [np.where(tree_ids[1:] == tree_ids[:-1], lcp, -1)]
        while len(lcp_by_gap) < self.neighbours:
            lcp_by_gap.append(np.minimum(lcp_by_gap[-1][:-1], lcp_by_gap[-1][1:]))
        depths = np.full(len(paths), self.min_depth, np.int64)
        for shift in range(self.neighbours + 1):
            depths_view = depths[shift:][: len(lcp_by_gap[-1])]
            np.maximum(depths_view, lcp_by_gap[-1], out=depths_view)
        left_indices = [np.flatnonzero(lcp_by_gap[0] >= self.min_depth)]
        for gap, prefix_lengths in enumerate(lcp_by_gap[1:], 2):
            left_indices.append(
                np.flatnonzero(
                    prefix_lengths >= np.minimum(depths[:-gap], depths[gap:])
                )
            )
        return (
            np.concatenate(left_indices),
            np.concatenate([left + gap for gap, left in enumerate(left_indices, 1)]),
            depths,
        )

    def link(self, block: pa.Table) -> pa.Table:
        """Cluster a block of ``(node, is_hub, text)`` rows by exact Jaccard similarity.

        Returns each node ``a``, the smallest node ``b`` in its connected component, and whether that
        component contains a hub (``with_hub``).
        """
        sets = self.shingle_sets(block["text"].combine_chunks())
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _intersection_sizes(
            np.concatenate(sets),
            offsets_to_run_ids(lengths_to_offsets(sizes)),
            len(sets),
        )
        is_match = (
            intersections * self.bar.denominator
            >= (sizes[:, None] + sizes - intersections) * self.bar.numerator
        )
        nodes = block["node"].to_numpy()
        roots = _label_components(nodes, *np.nonzero(np.triu(is_match, 1)))
        return pa.table(
            {
                "a": nodes,
                "b": roots,
                "with_hub": np.isin(roots, roots[block["is_hub"].to_numpy()]),
            }
        )


def _to_byte_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), np.uint8
    ).reshape(len(column), -1)


def _intersection_sizes(
    shingles: np.ndarray, set_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute pairwise intersection sizes as an incidence matrix product.

    Only shingles that occur in multiple sets are counted, so the diagonal does not give the set sizes.
    """
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = set_ids[order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    intersections = np.zeros((num_sets, num_sets), np.int64)
    for start, end in pairwise(run_offsets(columns // _COLUMN_BATCH_SIZE)):
        incidence = np.zeros(
            (num_sets, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _label_components(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its connected component. Edges are given as indices into ``nodes``."""
    unique_nodes, ranks = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    left = ranks[left]
    right = ranks[right]
    while not np.array_equal(roots[left], roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return unique_nodes[roots[ranks]]
