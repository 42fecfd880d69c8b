"""NumPy and Arrow kernels for ``correlation``. Each call processes a batch of series or two blocks of tiles."""

import hashlib
import sys
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

DECIMALS = 9
PROJECTION_DIMS = 8
NUM_Z_ORDER_CURVES = 8
_Z_ORDER_BITS = 7
# Larger than the rounding precision used for ties, so that pruning never drops a tied or borderline pair.
_TOLERANCE = 10.0 ** (1 - DECIMALS)


class _Tile(NamedTuple):
    """A group of series sorted by key.

    ``outlines`` holds their DCT projections. ``reaches`` holds each series' search radius: the
    distance to its best match within the tile.
    """

    keys: pa.Array
    vectors: np.ndarray
    outlines: np.ndarray
    reaches: np.ndarray

    @classmethod
    def in_row(cls, tiles: pa.Table | pa.RecordBatch, row_idx: int) -> Self:
        keys = tiles["keys"][row_idx].values
        return cls(
            keys,
            *(
                _decode_matrix([tiles[name][row_idx].as_py()], len(keys))
                for name in cls._fields[1:]
            ),
        )


def correlation_to_radius(correlation: float | np.ndarray) -> np.ndarray:
    """Return the maximum distance between normalised series that have at least this correlation."""
    return np.sqrt(2 * (1 + _TOLERANCE - correlation))


def standardise(calendar: np.ndarray, batches: Batches) -> Batches:
    """Compute each series' unit ``vector``, DCT projection (``outline``), Z-order values (``spots``) and ``digest``."""
    angles = (
        np.outer(np.arange(len(calendar)) + 0.5, np.arange(1, PROJECTION_DIMS + 1))
        * np.pi
        / len(calendar)
    )
    basis = np.sqrt(2 / len(calendar)) * np.cos(angles)
    basis[:, len(calendar) - 1 :] = 0
    shifts = np.random.default_rng(0).uniform(
        0, 2, (NUM_Z_ORDER_CURVES, 1, PROJECTION_DIMS)
    )
    for batch in batches:
        points = batch["points"].flatten()
        row_idx = pc.list_parent_indices(batch["points"]).to_numpy()
        values = np.full((len(batch), len(calendar)), np.nan)
        values[row_idx, np.searchsorted(calendar, points.field("day"))] = points.field(
            "value"
        )
        # Impute missing values with the mean, which is 0 after centring.
        vectors = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        projections = vectors @ basis
        yield pa.record_batch(
            {
                "key": batch["key"],
                "vector": [vector.tobytes() for vector in vectors],
                "outline": [projection.tobytes() for projection in projections],
                "spots": _to_list_array(
                    _compute_z_order((projections + 1 + shifts) / 4).T
                ),
                "digest": [
                    hashlib.sha256(quantised).digest()
                    for quantised in (vectors * 1e13).astype(np.int64)
                ],
            }
        )


def _compute_z_order(unit_coords: np.ndarray) -> np.ndarray:
    cells = (unit_coords * 2**_Z_ORDER_BITS).astype(np.int64)
    bit_offsets = np.arange(PROJECTION_DIMS)[::-1]
    return sum(
        (((cells >> bit) & 1) << (bit * PROJECTION_DIMS + bit_offsets)).sum(axis=-1)
        for bit in range(_Z_ORDER_BITS)
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _decode_matrix(buffers: list[bytes], num_rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(buffers)).reshape(num_rows, -1)


def pack_tile(batches: Batches) -> Batches:
    """Pack a partition's series into one row, with their projections' bounding box and maximum search radius."""
    if not (batches := list(batches)):
        return
    series = pa.Table.from_batches(batches)
    keys = series["key"].unique().sort()
    series = series.take(pc.index_in(keys, series["key"].combine_chunks()))
    vectors, projections = (
        _decode_matrix(series[name].to_pylist(), len(keys))
        for name in ("vector", "outline")
    )
    radii = correlation_to_radius(
        np.nan_to_num(_compute_correlations(vectors, vectors), nan=-1).max(axis=1)
    )
    yield pa.record_batch(
        {
            "tile": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "keys": pa.ListArray.from_arrays([0, len(keys)], keys),
            "vectors": [vectors.tobytes()],
            "outlines": [projections.tobytes()],
            "reaches": [radii.tobytes()],
            "low": [projections.min(axis=0)],
            "high": [projections.max(axis=0)],
            "reach": [radii.max()],
        }
    )


def _compute_correlations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise correlation matrix, with NaN for self-correlations."""
    correlations = np.clip(left @ right.T, -1, 1)
    if left is right:
        np.fill_diagonal(correlations, np.nan)
    return correlations


def _iter_tile_pairs(block: pa.Table) -> Iterator[tuple[_Tile, _Tile]]:
    tiles = {
        tile_id: _Tile.in_row(block, row_idx)
        for row_idx, tile_id in enumerate(block["tile"].to_pylist())
    }
    for query, target_ids in zip(
        tiles.values(), block["targets"].to_pylist(), strict=True
    ):
        yield from ((query, tiles[target_id]) for target_id in target_ids)


def _find_best_matches(query: _Tile, target: _Tile) -> pa.RecordBatch:
    """Find the best match in ``target`` for each query series whose search radius overlaps its bounding box.

    Keys are sorted, so ties resolve to the smallest key.
    """
    box_offsets = query.outlines - query.outlines.clip(
        target.outlines.min(axis=0), target.outlines.max(axis=0)
    )
    in_radius = np.linalg.norm(box_offsets, axis=1) <= query.reaches.ravel()
    correlations = _compute_correlations(
        query.vectors if query is target else query.vectors[in_radius], target.vectors
    )
    best_idx = np.nan_to_num(correlations.round(DECIMALS), copy=False, nan=-2).argmax(
        axis=1
    )
    best_correlations = correlations[np.arange(len(best_idx)), best_idx]
    matches = {
        "key": query.keys.filter(in_radius),
        "partner": target.keys.take(best_idx),
        "correlation": best_correlations,
    }
    return pa.record_batch(matches).filter(~np.isnan(best_correlations))


def best_tile_mates(batches: Batches) -> Batches:
    """Yield each series' best match within its own tile."""
    for batch in batches:
        for tile in (_Tile.in_row(batch, row_idx) for row_idx in range(len(batch))):
            yield _find_best_matches(tile, tile)


def best_matches(block: pa.Table) -> Batches:
    """Yield the best matches for each tile pair, searching in both directions."""
    for query, target in _iter_tile_pairs(block):
        yield _find_best_matches(query, target)
        if query is not target:
            yield _find_best_matches(target, query)


def strong_matches(threshold: float, block: pa.Table) -> Batches:
    """Yield pairs whose absolute correlation is at least ``threshold``. Pairs within one tile are emitted once."""
    for query, target in _iter_tile_pairs(block):
        correlations = _compute_correlations(query.vectors, target.vectors)
        meets_threshold = np.abs(correlations.round(DECIMALS)) >= threshold
        left, right = np.nonzero(
            np.triu(meets_threshold) if query is target else meets_threshold
        )
        pairs = {"key": query.keys.take(left), "partner": target.keys.take(right)}
        yield pa.record_batch(pairs | {"correlation": correlations[left, right]})


def spanning_links(threshold: float, block: pa.Table) -> Batches:
    """Run union-find per tile pair and yield an edge from each non-root series to its component's smallest key."""
    for query, target in _iter_tile_pairs(block):
        query_keys = query.keys
        target_keys = target.keys
        correlations = _compute_correlations(query.vectors, target.vectors)
        keys = pa.concat_arrays([query_keys, target_keys]).unique().sort()
        left, right = np.nonzero(correlations.round(DECIMALS) >= threshold)
        left = pc.index_in(query_keys, keys).to_numpy()[left]
        right = pc.index_in(target_keys, keys).to_numpy()[right]
        parent = np.arange(len(keys))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            unmerged = parent[left] != parent[right]
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
        non_roots = np.flatnonzero(parent != np.arange(len(keys)))
        yield pa.record_batch(
            {"a": keys.take(non_roots), "b": keys.take(parent[non_roots])}
        )
