"""Pearson correlations across many series, without materialising a row per pair.

For mean-centred, unit-length series, correlation equals ``1 - distance**2 / 2``. Each series is
projected onto its first few DCT coefficients (the ``outline`` column). The projection preserves most
of its shape, and the distance between projections is a lower bound on the distance between series.
Series are Z-ordered by projection and range-partitioned into *tiles* of bounded size, even when many
are similar. Two tiles are compared once, in a single matrix product, and only if the bounding boxes of
their projections are close enough to contain a match, so pruning causes no false negatives. Each task
compares one *block* of tiles with another, so a tile is shuffled once per block.
"""

import math
from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import correlation_kernels as kernels
from salesmart.operators.correlation_kernels import Batches
from salesmart.operators.graphs import connected_components
from salesmart.operators.joins import lookup_join
from salesmart.sinks.workspace import stash

TILE_ROWS = 1024
BLOCK_TILES = 16

_MATCH_SCHEMA = "key string, partner string, correlation double"
_LINK_SCHEMA = "a string, b string"
_SERIES_VECTOR_SCHEMA = (
    "key string, vector binary, outline binary, spots array<bigint>, digest binary"
)
_TILE_SCHEMA = """tile int, keys array<string>, vectors binary, outlines binary, reaches binary,
    low array<double>, high array<double>, reach double"""
_BANDS_PER_UNIT = 16


class SeriesSet:
    """A set of time series built from ``(key, day, value)`` rows, at most one per key and date.

    Missing values are imputed with the series mean. Series with fewer than two distinct
    values have undefined correlation and are excluded. Correlations that agree to nine
    decimal places are treated as equal, and ties are broken by the smallest key.
    """

    def __init__(self, points: DataFrame, tile_rows: int = TILE_ROWS):
        if tile_rows < 3:
            raise ValueError("a tile needs room for at least three series")
        series = stash(
            points.filter("value IS NOT NULL")
            .groupBy("key")
            .agg(F.expr("collect_list(struct(unix_date(day) AS day, value)) AS points"))
            .filter("array_min(points.value) < array_max(points.value)")
        )
        days, num_series = (
            series.selectExpr("posexplode(points.day)")
            .selectExpr("collect_set(col)", "count_if(pos = 0)")
            .first()
        )
        self._tiles = max(1, math.ceil(num_series / tile_rows))
        self._shapes = stash(
            series.mapInArrow(
                partial(kernels.standardise, np.sort(days or [0])),
                _SERIES_VECTOR_SCHEMA,
            )
        )

    def near_best_partners(
        self, num_curves: int = kernels.NUM_Z_ORDER_CURVES
    ) -> DataFrame:
        """Return each series' approximate best match as ``(key, partner, correlation)``.

        Runs in linear time by searching only the series' own tile on each Z-order curve.
        """
        tiles = self._cut(self._shapes, num_curves)
        return _get_best_match_per_key(
            tiles.mapInArrow(kernels.best_tile_mates, _MATCH_SCHEMA)
        )

    def best_partners(self) -> DataFrame:
        """Return each series' exact best match as ``(key, partner, correlation)``.

        The best match within a series' own tile bounds its search radius. Duplicate series share a single search.
        """
        tiles = self._tiles_without_copies
        matches = _get_best_match_per_key(
            _compare(
                _find_candidate_tile_pairs(tiles, tiles, self._tiles),
                tiles,
                kernels.best_matches,
            )
        )
        duplicate_matches = self._copies.selectExpr(
            "stack(2, key, original, original, key) AS (key, partner)", "1d"
        )
        inherited_matches = self._copies.join(
            matches.withColumnRenamed("key", "original"), "original"
        ).drop("original")
        return _get_best_match_per_key(
            matches.union(duplicate_matches).union(inherited_matches)
        )

    def strong_pairs(self, threshold: float) -> DataFrame:
        """Return ``(a, b, correlation)`` for pairs ``a < b`` whose absolute correlation is at least ``threshold``."""
        tiles = stash(self._cut(self._shapes))
        search_bounds = _get_tile_search_bounds(tiles, threshold)
        negated_bounds = search_bounds.selectExpr(
            "tile", "transform(high, x -> -x)", "transform(low, x -> -x)", "reach"
        )
        tile_pairs = _find_candidate_tile_pairs(
            search_bounds.union(negated_bounds), tiles, self._tiles
        )
        matches = _compare(
            tile_pairs, tiles, partial(kernels.strong_matches, threshold)
        )
        return matches.selectExpr(
            "least(key, partner) AS a", "greatest(key, partner) AS b", "correlation"
        )

    def groups(self, threshold: float) -> DataFrame:
        """Return ``(key, component)``, where ``component`` is the smallest key in the series' connected component.

        Two series share an edge if their correlation is at least ``threshold``.
        """
        tiles = self._tiles_without_copies
        tile_pairs = stash(
            _find_candidate_tile_pairs(
                _get_tile_search_bounds(tiles, threshold), tiles, self._tiles
            )
        )

        def compute_components(pairs: DataFrame, known_edges: DataFrame) -> DataFrame:
            edges = _compare(
                pairs, tiles, partial(kernels.spanning_links, threshold), _LINK_SCHEMA
            )
            return connected_components(edges.union(known_edges))

        # Comparing adjacent tiles first connects large clusters of similar series, so their other pairs can be skipped.
        components = compute_components(
            tile_pairs.filter("target - seeker <= 1"), self._copies
        )
        members = _with_component(
            tiles.selectExpr("tile", "explode(keys) AS key"), components
        )
        remaining_pairs = _filter_unconnected_tile_pairs(
            tile_pairs.filter("target - seeker > 1"), members
        )
        return _with_component(
            self._shapes.select("key"), compute_components(remaining_pairs, components)
        )

    @cached_property
    def _copies(self) -> DataFrame:
        """``(key, original)`` for each series whose normalised vector duplicates that of a smaller key."""
        originals = self._shapes.groupBy("digest").agg(
            F.min("key").alias("original"), F.count("*").alias("copies")
        )
        duplicates = lookup_join(
            self._shapes, originals.filter("copies > 1"), ["digest"], "inner"
        )
        return stash(duplicates.filter("key != original").select("key", "original"))

    @cached_property
    def _tiles_without_copies(self) -> DataFrame:
        return stash(self._cut(self._shapes.join(self._copies, "key", "left_anti")))

    def _cut(self, vectors: DataFrame, num_curves: int = 1) -> DataFrame:
        """Range-partition the series by Z-order into evenly sized tiles and return one row per tile."""
        z_value = F.posexplode(F.slice("spots", 1, num_curves)).alias("curve", "spot")
        exploded = vectors.select("key", "vector", "outline", z_value)
        partitioned = exploded.repartitionByRange(
            self._tiles * num_curves, "curve", "spot", "key"
        )
        return partitioned.mapInArrow(kernels.pack_tile, _TILE_SCHEMA)


def _compare(
    tile_pairs: DataFrame,
    tiles: DataFrame,
    kernel: Callable[[pa.Table], Batches],
    schema: str = _MATCH_SCHEMA,
) -> DataFrame:
    """Apply ``kernel`` to each pair of blocks, passing the required tiles and the ``targets`` to compare each with."""

    def apply_kernel(block: Batches) -> Batches:
        return kernel(pa.Table.from_batches(block))

    block_exprs = (
        f"seeker div {BLOCK_TILES} AS seeking",
        f"target div {BLOCK_TILES} AS sought",
    )
    tile_targets = (
        tile_pairs.selectExpr(
            *block_exprs, "stack(2, seeker, target, target, NULL) AS (tile, target)"
        )
        .groupBy("seeking", "sought", "tile")
        .agg(F.collect_list("target").alias("targets"))
    )
    return (
        tile_targets.join(tiles, "tile")
        .groupBy("seeking", "sought")
        .applyInArrow(apply_kernel, schema)
    )


def _get_tile_search_bounds(tiles: DataFrame, threshold: float) -> DataFrame:
    return tiles.select(
        "tile",
        "low",
        "high",
        F.lit(float(kernels.correlation_to_radius(threshold))).alias("reach"),
    )


def _find_candidate_tile_pairs(
    query_tiles: DataFrame, target_tiles: DataFrame, num_tiles: int
) -> DataFrame:
    """Return tile pairs ``seeker <= target`` where one bounding box is within the other's search radius.

    This is a band join on the first dimension. There are few bands, so the join key is salted for parallelism.
    """
    num_salts = math.isqrt(num_tiles)

    def explode_bands(
        boxes: DataFrame, alias: str, radius_expr: str, salts_expr: str
    ) -> DataFrame:
        first_band, last_band = (
            f"floor(({bound} {radius_expr}) * {_BANDS_PER_UNIT})"
            for bound in ("low[0] -", "high[0] +")
        )
        box_expr = (
            f"struct(tile, low, high, reach, {first_band} AS first_band) AS {alias}"
        )
        return boxes.selectExpr(
            box_expr,
            f"explode(sequence({first_band}, {last_band})) AS band",
            f"explode({salts_expr}) AS lane",
        )

    squared_distance = " + ".join(
        f"pow(greatest(s.low[{i}] - t.high[{i}], t.low[{i}] - s.high[{i}], 0), 2)"
        for i in range(kernels.PROJECTION_DIMS)
    )
    return (
        explode_bands(query_tiles, "s", "reach", f"array(tile % {num_salts})")
        .join(
            explode_bands(target_tiles, "t", "0", f"sequence(0, {num_salts - 1})"),
            ["band", "lane"],
        )
        .filter(
            f"band = greatest(s.first_band, t.first_band) AND {squared_distance} <= s.reach * s.reach"
        )
        .selectExpr(
            "least(s.tile, t.tile) AS seeker", "greatest(s.tile, t.tile) AS target"
        )
        .distinct()
    )


def _with_component(series: DataFrame, components: DataFrame) -> DataFrame:
    members = series.join(components.toDF("key", "component"), "key", "left")
    return members.withColumn("component", F.coalesce("component", "key"))


def _filter_unconnected_tile_pairs(
    tile_pairs: DataFrame, members: DataFrame
) -> DataFrame:
    """Drop tile pairs whose series all belong to the same component."""
    tile_components = members.groupBy("tile").agg(
        F.expr("if(min(component) = max(component), min(component), NULL)")
    )
    return (
        tile_pairs.join(tile_components.toDF("seeker", "own"), "seeker")
        .join(tile_components.toDF("target", "other"), "target")
        .filter("(own = other) IS NOT TRUE")
        .select("seeker", "target")
    )


def _get_best_match_per_key(matches: DataFrame) -> DataFrame:
    best_match = F.expr(
        f"min(struct(-round(correlation, {kernels.DECIMALS}) AS rank, partner, correlation)) AS best"
    )
    return (
        matches.groupBy("key")
        .agg(best_match)
        .select("key", "best.partner", "best.correlation")
    )
