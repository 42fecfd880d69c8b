"""Partition a corpus into shards of equal byte size and similar metadata using a k-d tree.

Each row is a point with its metadata as coordinates and its size as weight. Nodes are split at the
weighted median of their widest dimension until each leaf holds one shard. All medians in a level
are computed together by iteratively refining histograms that Spark aggregates over all rows, so no
documents are shuffled and nothing larger than the tree is collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from salesmart.llm.expressions import nested_literal
from salesmart.llm.rows import pack_rows, unpack_rows
from salesmart.operators.running import with_row_index
from salesmart.sinks.workspace import ScratchSpace

ROW_OVERHEAD_BYTES = 16

# Position layout: high bits hold the coordinate scaled to the corpus-wide range, low bits a tie-breaking id hash.
_COORDINATE_BITS = 29
_TIE_BITS = 32
_BINS = 1024
# Allowed deviation of a split from the median, as a fraction of the shard size.
_TOLERANCE = 0.001


@dataclass
class _Node:
    """A k-d tree node covering ``leaves`` shards starting at ``shard``. Until split, both children point to itself."""

    shard: int
    leaves: int
    left: int
    right: int
    dimension: int = 0
    cut: int = 0


class _SplitSearch(NamedTuple):
    """Search state for a split point that lies ``wanted`` bytes into the position range ``low`` to ``high``."""

    dimension: int
    low: int
    high: int
    wanted: int


def stored_size() -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus a fixed per-row overhead."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str] = ("source", "lang", "n_chars"),
    target_bytes: int = 512 * 2**20,
    shards: int | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``size`` and zero-based ``shard``. If set, ``shards`` overrides ``target_bytes``.

    Numeric and temporal dimensions are split by value and others by hash, with nulls first. Ties are
    broken by a hash of ``doc_id``, so a skewed source or a group of duplicates can span multiple shards;
    only rows with equal id and dimensions must stay together. Rows are never split, so some shards
    stay empty if rows are very few or very large. Empty input gives empty output.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive target or number of shards"
        )
    size = (stored_size() if size is None else size).alias("size")
    coordinates = F.array(*(_coordinate(documents, name) for name in dimensions)).alias(
        "coordinates"
    )
    tiebreaker = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _TIE_BITS).alias("tie")
    packed = pack_rows(documents, size, coordinates, tiebreaker)
    with ScratchSpace(documents.sparkSession) as scratch:
        points = scratch.stash(packed.drop("row"))
        root_box = points.agg(
            *_bounding_box_aggregates("coordinates", len(dimensions))
        ).first()
        positions = _normalize_positions(root_box.lows, root_box.highs)
        num_shards = shards or max(1, math.ceil(root_box.bytes / target_bytes))
        tolerance_bytes = _TOLERANCE * root_box.bytes / num_shards
        tree = _build_tree(
            points.withColumn("positions", positions),
            len(dimensions),
            num_shards,
            tolerance_bytes,
        )
    shard = _tree_literal(tree)[_find_leaf(tree)]["shard"]
    return unpack_rows(
        packed.withColumn("positions", positions), size=F.col("size"), shard=shard
    )


def assign_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``, a contiguous zero-based row index per shard ordered by ``doc_id``, for shards of any size."""
    indexed = with_row_index(
        pack_rows(sharded, "shard", "doc_id"), "slot", ["doc_id"], ["shard"]
    )
    return unpack_rows(indexed, slot=F.col("slot"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by ``shard`` and sorted by ``doc_id``. ``output_dir`` must not already exist."""
    sorted_df = sharded.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _coordinate(documents: DataFrame, name: str) -> Column:
    value = documents[name]
    data_type = documents.schema[name].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return F.when(value.isNotNull(), F.hash(value).cast("double"))


def _bounding_box_aggregates(column: str, num_dimensions: int) -> list[Column]:
    coordinates = [F.col(column)[dimension] for dimension in range(num_dimensions)]
    return [
        F.zeroifnull(F.sum("size")).alias("bytes"),
        F.array(*map(F.min, coordinates)).alias("lows"),
        F.array(*map(F.max, coordinates)).alias("highs"),
    ]


def _normalize_positions(
    lows: Sequence[float | None], highs: Sequence[float | None]
) -> Column:
    def encode_position(dimension: int) -> Column:
        low = lows[dimension] or 0.0
        high = highs[dimension] or 0.0
        normalized = (F.col("coordinates")[dimension] - low) / (high - low or 1.0)
        return F.shiftleft(
            F.zeroifnull(1 + F.floor(normalized * 2**_COORDINATE_BITS)), _TIE_BITS
        ) + F.col("tie")

    return F.array(*map(encode_position, range(len(lows))))


def _tree_literal(tree: list[_Node]) -> Column:
    fields = "shard int, left int, right int, dimension int, cut long"
    return nested_literal([asdict(node) for node in tree], f"array<struct<{fields}>>")


def _tree_depth(tree: list[_Node]) -> int:
    return (tree[0].leaves - 1).bit_length()


def _find_leaf(tree: list[_Node]) -> Column:
    """Return the index of the leaf node that contains ``positions``."""

    def descend(state: Column, _: Column) -> Column:
        node = _tree_literal(tree)[state["node"]]
        goes_left = state["positions"][node["dimension"]] <= node["cut"]
        return state.withField(
            "node", F.when(goes_left, node["left"]).otherwise(node["right"])
        )

    initial_state = F.struct(F.lit(0).alias("node"), "positions")
    return F.aggregate(
        F.array_repeat(F.lit(0), _tree_depth(tree)), initial_state, descend
    )["node"]


def _build_tree(
    points: DataFrame, num_dimensions: int, num_shards: int, tolerance_bytes: float
) -> list[_Node]:
    """Build the k-d tree level by level. Odd leaf counts split unevenly, with bytes divided proportionally."""
    tree = [_Node(shard=0, leaves=num_shards, left=0, right=0)]
    for _ in range(_tree_depth(tree)):
        # Use a generator so Spark does not repeat the tree traversal in every downstream filter.
        node_points = points.select(
            "size",
            "positions",
            F.explode_outer(F.array(_find_leaf(tree))).alias("node"),
        )
        searches = {}
        for box in (
            node_points.groupBy("node")
            .agg(*_bounding_box_aggregates("positions", num_dimensions))
            .collect()
        ):
            if (num_leaves := tree[box.node].leaves) > 1:
                widths = [
                    high - low for low, high in zip(box.lows, box.highs, strict=True)
                ]
                widest_dim = widths.index(max(widths))
                left_bytes = box.bytes * (num_leaves // 2) // num_leaves
                searches[box.node] = _SplitSearch(
                    widest_dim, box.lows[widest_dim], box.highs[widest_dim], left_bytes
                )
        for index, split_point in sorted(
            _weighted_medians(node_points, searches, tolerance_bytes).items()
        ):
            node = tree[index]
            left_leaves = tree[index].leaves // 2
            node.dimension, node.cut, node.left, node.right = (
                searches[index].dimension,
                split_point,
                len(tree),
                len(tree) + 1,
            )
            tree.append(_Node(node.shard, left_leaves, node.left, node.left))
            tree.append(
                _Node(
                    node.shard + left_leaves,
                    node.leaves - left_leaves,
                    node.right,
                    node.right,
                )
            )
    return tree


def _weighted_medians(
    node_points: DataFrame, searches: dict[int, _SplitSearch], tolerance_bytes: float
) -> dict[int, int]:
    """Return each node's split point (the last position on the left). Each pass narrows a search to one bin."""
    split_points = {}
    while searches:
        next_searches = {}
        for median_bin in _median_bins(node_points, searches).collect():
            if median_bin.low == median_bin.high or median_bin.bytes <= tolerance_bytes:
                split_points[median_bin.node] = (
                    median_bin.high
                    if 2 * median_bin.wanted >= median_bin.bytes
                    else median_bin.low - 1
                )
            else:
                next_searches[median_bin.node] = _SplitSearch(
                    searches[median_bin.node].dimension,
                    median_bin.low,
                    median_bin.high,
                    median_bin.wanted,
                )
        searches = next_searches
    return split_points


def _median_bins(
    node_points: DataFrame, searches: dict[int, _SplitSearch]
) -> DataFrame:
    searches_by_node = [
        searches[node]._asdict() if node in searches else None
        for node in range(max(searches) + 1)
    ]
    search = F.get(
        nested_literal(
            searches_by_node,
            "array<struct<dimension int, low long, high long, wanted long>>",
        ),
        "node",
    )
    bins = (
        node_points.withColumn("search", search)
        .withColumn("position", F.expr("positions[search.dimension]"))
        .filter("position BETWEEN search.low AND search.high")
        .withColumn(
            "bin",
            F.expr(
                f"(position - search.low) DIV ((search.high - search.low) DIV {_BINS} + 1)"
            ),
        )
        .groupBy("node", "search.wanted", "bin")
        .agg(
            F.sum("size").alias("bytes"),
            F.min("position").alias("low"),
            F.max("position").alias("high"),
        )
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("node").orderBy("bin")
    ) - F.col("bytes")
    return bins.withColumn("wanted", F.col("wanted") - preceding_bytes).filter(
        "wanted >= 0 AND wanted < bytes"
    )
