"""Candidate pair generation for an edit similarity join, with no false negatives.

The longer line is split into more segments than its maximum edit distance (Li et al., "Pass-Join", 2011).
Treating both lines as circular, some segment then matches exactly while the next k contain at most k edits
(Qin and Xiao, "Pigeonring", 2018). The shorter line therefore contains that segment at a nearby position,
followed by nearly identical text.

Searching for it generates several rows per character, which is too many to shuffle. Positions are
therefore partitioned into tiles by line length and relative offset, and each tile receives only the
text slices it needs. Several tasks read these slices, each generating and joining the rows of one
layer: a hash bucket of the rows' leading characters. Each position is thus probed once, regardless of line count.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise, starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from salesmart.llm.expressions import let
from salesmart.session import map_concurrently, default_settings
from salesmart.sinks.workspace import ScratchSpace, stash
from salesmart.sources.tables import create_literal_df

# Number of a tile's segments that one task holds in memory, at about 300 bytes each.
TILE_SEGMENTS = 2**19
# Minimum shuffle budget per pass. The budget is otherwise about half a byte per input character.
MIN_PASS_BYTES = 2**27

_SEGMENT_CHARS = 7
# Number of segments compared after the exact match. They fit in the 16-character chunk columns below.
_CHAIN_LENGTH = 7
_SEGMENT_TEXT_COLUMNS = ["own_0", "own_1", "own_2"]
_PROBE_TEXT_COLUMNS = ["seen_0", "seen_1", "seen_2"]
# Number of chunks that a chain and its preceding segment can span, from any offset in the first chunk.
_SPAN = 5
_WIDTH_COLUMNS = ["width", "width_2", "width_3", "chain_width"]
_MISMATCH_COLUMNS = [f"differ_{diagonal}" for diagonal in range(5)]
# Each layer adds a branch to the query plan; a zone that needs more layers is split into additional tiles.
_MAX_LAYERS = 8
# A segment can shift across about a tenth of its line, so narrower zones would all receive the same segments.
_MAX_ZONES = 8
_SHIFT_BEFORE = "abs(place - start)"
_SHIFT_AFTER = "abs(other_size - place - size + start)"
_SPARK_CONF = {
    # Allow the join on (tile, key) to reuse the existing partitioning by tile.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Allow layers and passes to share compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Tiling determines tasks and joins up front. AQE would only re-plan and re-describe every layer after each stage.
    "spark.sql.adaptive.enabled": "false",
    # Join keys are never null, so propagating constraints through every layer would infer no useful filters.
    "spark.sql.constraintPropagation.enabled": "false",
    # Set once for all passes; otherwise the first to finish would reset it while a concurrent pass still needs it.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class _Tile(NamedTuple):
    """The probe positions in one ``zone`` of lines of length ``shortest`` to ``longest``, or one ``part`` of them.

    They can match segments at relative offsets ``low`` to ``high`` in lines of length up to ``longest_partner``.
    The four widths are the minimum lengths of one, two, three and all segments of a chain in those lines.
    """

    shortest: int
    longest: int
    longest_partner: int
    width: int
    width_2: int
    width_3: int
    chain_width: int
    zone: int
    zones: int
    part: int
    parts: int
    low: float
    high: float


def allowed_edits(longer_length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance between two similar strings, given the length of the longer one."""
    return F.floor(longer_length * (1 - min_similarity) + 1e-9).cast("int")


def exceeds_edit_bound(left: Column, right: Column, max_edits: Column) -> Column:
    """Return true only if the edit distance exceeds ``max_edits``. Lengths must differ by at most ``max_edits``.

    Uses a lower bound: ``left`` is split into q-grams, and each one absent from its window in ``right`` costs an edit.
    """
    length_diff = F.length(right) - F.length(left)
    fields = {
        "left": _to_single_byte_chars(left),
        "right": _to_single_byte_chars(right),
        "back": F.shiftright(max_edits - length_diff, 1),
        "ahead": F.shiftright(max_edits + length_diff, 1),
        # In a wide search window, most trigrams match by chance.
        "step": F.when(max_edits <= 128, 3).otherwise(4),
    }

    def count_missing_qgrams(pair: Column) -> Column:
        def is_missing(pos: Column) -> Column:
            window_start = F.greatest(pos - pair["back"], F.lit(1))
            window = F.substring(
                pair["right"],
                window_start,
                pos + pair["ahead"] + pair["step"] - window_start,
            )
            return ~window.cast("string").contains(
                F.substring(pair["left"], pos, pair["step"]).cast("string")
            )

        return F.size(
            F.filter(
                F.sequence(F.lit(1), F.length(pair["left"]) + 1, pair["step"]),
                is_missing,
            )
        )

    return (
        let(
            F.struct(*(field.alias(name) for name, field in fields.items())),
            count_missing_qgrams,
        )
        > max_edits
    )


def find_candidate_pairs(
    lines: DataFrame,
    min_similarity: float,
    scratch: ScratchSpace | None = None,
    tile_segments: int = TILE_SEGMENTS,
    min_pass_bytes: int = MIN_PASS_BYTES,
) -> DataFrame:
    """Return the line numbers ``a < b`` of all cross-group candidate pairs among ``(number, group, line)`` rows.

    If ``scratch`` is given, each pass's results are materialized there and cleaned up with it. Tile and
    pass sizes affect performance only.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity must lie in (0, 1]")
    spark = lines.sparkSession
    materialize = scratch.stash if scratch else stash
    columns = "tile", "layers", *_Tile._fields
    schema = ", ".join(
        f"{name} {'double' if name in ('low', 'high') else 'int'}" for name in columns
    )

    def run_pass(num_layers: int, tiles: list[_Tile]) -> DataFrame:
        tiles_df = F.broadcast(
            create_literal_df(
                spark, [(i, num_layers, *tile) for i, tile in enumerate(tiles)], schema
            )
        )
        segment_slices, probe_slices = (
            side.repartitionById(len(tiles), "tile")
            for side in _pieces(packed, tiles_df)
        )
        return materialize(
            _select_chain_pairs(
                _matches(segment_slices, probe_slices, num_layers, min_similarity)
            ).distinct()
        )

    with ScratchSpace(spark) as local_scratch:
        packed = local_scratch.stash(_pack_lines(lines, min_similarity))
        passes = list(
            _plan_passes(
                _summarize_length_bands(packed, min_similarity),
                tile_segments,
                min_pass_bytes,
            )
        )
        with default_settings(spark, _SPARK_CONF):
            # Run two passes concurrently, so one keeps the cores busy while the other is planned or awaits a straggler.
            even, odd = map_concurrently(
                spark,
                lambda batch: list(starmap(run_pass, batch)),
                [passes[::2], passes[1::2]],
            )
    results = even + odd
    return (
        reduce(DataFrame.union, results).distinct()
        if results
        else create_literal_df(spark, [], "a long, b long")
    )


def _to_single_byte_chars(text: Column) -> Column:
    """Map each character to its last UTF-8 byte. Collisions can only make texts appear more similar."""
    leading_bytes = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"
    as_bytes = F.decode(text.cast("binary"), "ISO-8859-1")
    last_bytes = F.encode(F.regexp_replace(as_bytes, leading_bytes, ""), "ISO-8859-1")
    return F.when(
        F.length(text) == F.octet_length(text), text.cast("binary")
    ).otherwise(last_bytes)


def _segment_count(size: Column, min_similarity: float) -> Column:
    return allowed_edits(size, min(min_similarity, 1 - 1 / _SEGMENT_CHARS)) + 1


def _pack_lines(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Bit-pack each line, with wraparound, into ``chunks`` and add its ``size`` and number of ``segments``.

    A chunk stores 16 characters at four bits each, the first in the lowest bits. One segment of padding
    is prepended so that every position has preceding text.
    """
    byte_chars = F.decode(_to_single_byte_chars(F.col("line")), "ISO-8859-1")
    digits = F.translate(
        byte_chars, "".join(map(chr, range(256))), "0123456789ABCDEF" * 16
    ).cast("binary")
    ring_sql = f"concat(binary('{'0' * _SEGMENT_CHARS}'), rpad(digits, size + {16 * _SPAN}, digits))"
    chunk_sql = "bigint(conv(reverse(string(substring(ring, at, 16))), 16, -10))"
    return (
        lines.filter("line != ''")
        .select(
            "number", "group", F.length("line").alias("size"), digits.alias("digits")
        )
        .withColumns(
            {
                "segments": _segment_count(F.col("size"), min_similarity),
                "ring": F.expr(ring_sql),
            }
        )
        .withColumn(
            "chunks",
            F.expr(f"transform(sequence(1, length(ring) - 16, 16), at -> {chunk_sql})"),
        )
        .withColumn(
            "repetitive",
            F.expr(
                "2 * size(array_distinct(slice(chunks, 2, size DIV 16))) < size DIV 16"
            ),
        )
        .drop("digits", "ring")
    )


def _summarize_length_bands(packed: DataFrame, min_similarity: float) -> list[Row]:
    """Collect statistics for each line length band, with four bands per power of two."""
    min_partner_length = F.greatest(
        F.col("size") - allowed_edits(F.col("size"), min_similarity), F.lit(1)
    )
    widths = ", ".join(
        f"min({count}L * size DIV segments)" for count in (1, 2, 3, _CHAIN_LENGTH + 1)
    )
    agg_exprs = [
        "min(size) AS shortest",
        "max(size) AS longest",
        "min(partner) AS shortest_partner",
    ]
    agg_exprs += [
        f"array({widths}) AS widths",
        "max(segments / partner) AS drift",
        "min(segments) AS fewest",
    ]
    agg_exprs += [
        "sum(segments) AS segments",
        "sum(size) AS chars",
        "count(*) AS lines",
    ]
    bands = packed.withColumn("partner", min_partner_length).groupBy(
        F.floor(4 * F.log2("size"))
    )
    return sorted(bands.agg(*map(F.expr, agg_exprs)).collect())


def _plan_passes(
    bands: list[Row], tile_segments: int, min_pass_bytes: int
) -> Iterator[tuple[int, list[_Tile]]]:
    """Batch tiles into passes by shuffle budget, yielding each pass's maximum layer count and its tiles."""
    shuffle_budget = max(min_pass_bytes, sum(band.chars for band in bands) / 2)
    planned_tiles = sorted(
        (tile for band in bands for tile in _tiles(band, bands, tile_segments)),
        reverse=True,
    )
    max_layers, tiles, pass_bytes = 0, [], 0
    for num_layers, tile, tile_bytes in planned_tiles:
        if tiles and pass_bytes + tile_bytes > shuffle_budget:
            yield max_layers, tiles
            max_layers, tiles, pass_bytes = 0, [], 0
        max_layers = max(max_layers, num_layers)
        pass_bytes = pass_bytes + tile_bytes
        tiles.append(tile)
    if tiles:
        yield max_layers, tiles


def _tiles(
    band: Row, bands: list[Row], tile_segments: int
) -> Iterator[tuple[int, _Tile, float]]:
    """Partition a band's probe positions into tiles, yielding (layer count, tile, estimated shuffle bytes)."""
    partners = [
        other
        for other in bands
        if other.shortest >= band.shortest and other.shortest_partner <= band.longest
    ]
    num_segments, num_lines = (
        sum(other[name] for other in partners) for name in ("segments", "lines")
    )
    lengths = (
        band.shortest,
        band.longest,
        partners[-1].longest,
        *map(min, zip(*(other.widths for other in partners))),
    )
    drift = 2 * max(other.drift for other in partners)

    def min_segment_offset(fraction: float) -> float:
        # Per ``_can_start_chain``, a segment at relative offset x shifts by at most drift * x * (1 - x) plus a chain.
        fraction = max(0.0, fraction - (_CHAIN_LENGTH + 1) / band.shortest)
        return (
            2
            * fraction
            / (1 + drift + math.sqrt((1 + drift) ** 2 - 4 * drift * fraction))
        )

    def max_segment_offset(other: Row, fraction: float) -> float:
        # The bound from ``_pieces``, evaluated at the other band's mean line length.
        capacity = (
            fraction * min(band.longest * other.lines, other.chars)
            + (_CHAIN_LENGTH + 1) * other.lines
        )
        return capacity / max(1, other.chars - other.segments)

    # More zones replicate each segment to more tiles; fewer zones produce more spurious matches.
    num_zones = max(
        1,
        min(
            round(2 * math.sqrt(num_segments / tile_segments)),
            band.fewest // 4,
            _MAX_ZONES,
        ),
    )
    for zone in range(num_zones):
        low = min_segment_offset(zone / num_zones)
        high = 1 - min_segment_offset(1 - (zone + 1) / num_zones)
        shuffled_segments = shuffled_chars = 0.0
        for other in partners:
            fraction = min(
                high, max_segment_offset(other, (zone + 1) / num_zones)
            ) - max(low, 1 - max_segment_offset(other, 1 - zone / num_zones))
            shuffled_segments += other.segments * max(fraction, 1 / num_zones)
            shuffled_chars += other.chars * max(fraction, 1 / num_zones)
        num_tasks = math.ceil(shuffled_segments / tile_segments)
        num_parts = math.ceil(num_tasks / _MAX_LAYERS)
        tile_bytes = (shuffled_chars + band.chars / num_zones) / 2 + (
            8 * _SPAN + 30
        ) * (num_lines + band.lines)
        for part in range(num_parts):
            yield math.ceil(num_tasks / num_parts), _Tile(
                *lengths, zone, num_zones, part, num_parts, low, high
            ), tile_bytes


def _pieces(packed: DataFrame, tiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each tile's segment and probe slices: a ``first`` to ``last`` range per line, with the required chunks.

    For repetitive lines, ``chosen`` lists the indices deduplicated by text, to avoid a quadratic number of matches.
    """

    def slice_lines(
        max_length: str,
        first: str,
        last: str,
        start: Callable[[str], str],
        extra_columns: list[str],
    ) -> DataFrame:
        slices = packed.join(tiles, F.expr(f"size BETWEEN shortest AND {max_length}"))
        slices = slices.selectExpr(
            "*", f"int({first}) AS first", f"int({last}) AS last"
        ).filter("first <= last")
        slices = slices.withColumn(
            "skipped", F.expr(f"shiftright({start('first')}, 4)")
        )
        chunks_sql = f"slice(chunks, skipped + 1, shiftright({start('last')}, 4) - skipped + {_SPAN}) AS chunks"
        columns = [
            "tile",
            "layers",
            "part",
            "parts",
            "number",
            "group",
            "size",
            "first",
            "last",
            "skipped",
            *extra_columns,
        ]
        # Null checks on every shift would make the join's generated code too long for the JIT compiler.
        return slices.selectExpr(
            *(f"coalesce({name}, 0) AS {name}" for name in columns),
            chunks_sql,
            "repetitive",
        )

    def deduplicate_starts(
        slices: DataFrame, indices: str, start: Callable[[str], str]
    ) -> DataFrame:
        deltas = ", ".join(
            [
                "0",
                *(
                    f"width + {16 * chunk}"
                    for chunk in range(len(_SEGMENT_TEXT_COLUMNS))
                ),
            ]
        )
        offsets = f"transform(array({deltas}), ahead -> {_chunk_offset_sql(start('step'))} + ahead)"
        text = f"transform({offsets}, at -> {_text_chunks_sql('at', 1)[0]})"
        return slices.withColumn(
            "chosen",
            F.when(F.col("repetitive"), F.expr(_distinct_by_text_sql(indices, text))),
        )

    def max_segments_sql(num_zones: str, slack: int) -> str:
        # Per ``_can_start_chain``, the segments on either side shrink by at most one character each and must still fit.
        capacity = f"double(least(size, longest)) * ({num_zones}) / zones + {slack}"
        return (
            f"floor(try_divide(({capacity}) * segments, greatest(size - segments, 0)))"
        )

    segment_bounds = (
        f"greatest(floor(low * segments), segments - {max_segments_sql('zones - zone', 0)})",
        f"least(floor((high + 1 / size) * segments), segments - 1, {max_segments_sql('zone + 1', _CHAIN_LENGTH + 1)})",
    )
    probe_bounds = (
        "ceil(bigint(size) * zone / zones)",
        "ceil(size * (zone + 1L) / zones) - 1",
    )
    segment_slices = slice_lines(
        "least(longest_partner, longest + segments - 1)",
        *segment_bounds,
        _start,
        ["segments", *_WIDTH_COLUMNS],
    )
    probe_slices = slice_lines("longest", *probe_bounds, str, _WIDTH_COLUMNS)
    # Deduplicate whole chunks first, which is much cheaper than reading every position.
    distinct_chunks = _distinct_by_text_sql(
        "sequence(skipped, shiftright(last, 4))",
        f"slice(chunks, step - skipped + 1, {_SPAN})",
    )
    probe_positions = f"flatten(transform({distinct_chunks}, chunk -> sequence(16 * chunk, 16 * chunk + 15)))"
    return deduplicate_starts(
        segment_slices, "sequence(first, last)", _start
    ), deduplicate_starts(probe_slices, probe_positions, str)


def _distinct_by_text_sql(indices: str, text: str) -> str:
    """Build SQL that deduplicates ``indices`` by ``text``, keeping the first ``step`` for each value."""
    sorted_entries = f"sort_array(transform({indices}, step -> struct({text} AS text, step AS step)))"
    first_indices = "filter(ordered, (own, rank) -> NOT own.text <=> get(ordered, rank - 1).text).step"
    return f"transform(array({sorted_entries}), ordered -> {first_indices})[0]"


def _start(index: str) -> str:
    return f"int(coalesce(bigint({index}) * size DIV segments, 0))"


def _build_segment_index(slices: DataFrame) -> DataFrame:
    """Index each segment's ``start`` and surrounding text, with one join ``key`` per half of the next segment."""
    rows = _explode_starts(slices, _start, _SEGMENT_TEXT_COLUMNS)
    line_columns = "layer AS own_layer", "number", "group", "size"
    rows = rows.selectExpr(
        "tile",
        _join_keys_sql("head"),
        "past AS own_past",
        *reversed(_SEGMENT_TEXT_COLUMNS),
        *line_columns,
        "place AS start",
    )
    # Sort by key for memory locality. The filter is needed because a sort directly below a join is optimized away.
    return _filter_without_pushdown(
        rows.sortWithinPartitions("key"), F.expr("size > 0")
    )


def _build_probes(slices: DataFrame) -> DataFrame:
    """Return each probe position (``place``) and its surrounding text, once per join ``key`` it could match."""
    line_columns = "number AS other", "group AS other_group", "size AS other_size"
    join_keys = _join_keys_sql("head", "shiftleft(head, 4)", "shiftright(head, 4)")
    return _explode_starts(slices, str, _PROBE_TEXT_COLUMNS).selectExpr(
        "tile",
        join_keys,
        "layer",
        *line_columns,
        "place",
        "past",
        *_PROBE_TEXT_COLUMNS,
        *_WIDTH_COLUMNS,
    )


def _explode_starts(
    slices: DataFrame, start: Callable[[str], str], text_columns: list[str]
) -> DataFrame:
    """Explode slices into one row per start position, each assigned to a ``layer``.

    ``head`` is the text at the position, ``past`` the text before it, and ``text_columns`` the text after the segment.
    In a repetitive line, one row represents several positions, so its ``place`` is -1.
    """
    # Explode layers first, so that a layer filter prunes whole slices before their positions are exploded.
    rows = slices.selectExpr("*", "explode(sequence(0, layers - 1)) AS layer")
    rows = rows.selectExpr(
        "*", "explode_outer(coalesce(chosen, sequence(first, last))) AS step"
    )
    position = start("coalesce(step, 0)")
    rows = rows.selectExpr("*", f"{_chunk_offset_sql(position)} AS at").selectExpr(
        "*", f"{_text_chunks_sql('at', 1)[0]} AS head"
    )
    hash_bucket = f"shiftright((hash(head & {_mask_sql('width')}) & {2**32 - 1}) * parts * layers, 32)"
    rows = _filter_without_pushdown(
        rows, F.expr(f"{hash_bucket} = part * layers + layer")
    )
    preceding = f"{_text_chunks_sql(f'at - {_SEGMENT_CHARS}', 1)[0]} & {16**_SEGMENT_CHARS - 1} AS past"
    following = (
        f"{chunk} AS {name}"
        for name, chunk in zip(
            text_columns, _text_chunks_sql("at + width", len(text_columns))
        )
    )
    return rows.selectExpr(
        "*", f"if(repetitive, -1, {position}) AS place", preceding, *following
    )


def _filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows while preventing predicate pushdown, which would recompute a column for each reference to it."""
    return rows.withColumn(
        "kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("kept")


def _chunk_offset_sql(place: str) -> str:
    """Build SQL that converts a position in the line to a character offset in the slice's chunks."""
    return f"{place} + {_SEGMENT_CHARS} - shiftleft(skipped, 4)"


def _text_chunks_sql(offset: str, count: int) -> list[str]:
    """Build SQL expressions that read ``count`` chunks from a slice, starting at any character offset."""
    bit_offset = f"shiftleft({offset}, 2)"
    stored_chunks = [
        f"coalesce(get(chunks, shiftright({offset}, 4) + {i}), 0L)"
        for i in range(count + 1)
    ]
    # Shifts are modulo 64, so ``~bit_offset`` acts as 63 - bit_offset. Shift twice, as a single shift by 64 is a no-op.
    return [
        f"(shiftrightunsigned({chunk}, {bit_offset}) | shiftleft(shiftleft({next_chunk}, 1), ~{bit_offset}))"
        for chunk, next_chunk in pairwise(stored_chunks)
    ]


def _mask_sql(num_chars: str) -> str:
    return f"~shiftleft(-1L, shiftleft({num_chars}, 2))"


def _join_keys_sql(*shifted_heads: str) -> str:
    """Build the join key SQL. One edit preserves the second segment's front half or its possibly shifted back half."""
    front_mask = _mask_sql("shiftright(width + width_2 + 1, 1)")
    back_keys = (
        f"hash(head & {_mask_sql('width')} | {head} & ({_mask_sql('width_2')} ^ {front_mask}))"
        for head in shifted_heads
    )
    return (
        f"explode(array(hash(~(head & {front_mask})), {', '.join(back_keys)})) AS key"
    )


def _matches(
    segment_slices: DataFrame,
    probe_slices: DataFrame,
    num_layers: int,
    min_similarity: float,
) -> DataFrame:
    """Join segments to probe positions, keeping matches that can start a chain based on its first three segments.

    Only the join and a prefilter are repeated per layer. The few remaining rows share the rest of the plan.
    """
    # Repetitive lines have no positions, so fall back to the length difference.
    total_shift = F.expr(
        f"if(start < 0 OR place < 0, size - other_size, {_SHIFT_BEFORE} + {_SHIFT_AFTER})"
    )
    is_eligible_pair = F.expr(
        "group != other_group AND (size > other_size OR size = other_size AND number < other)"
    )
    is_candidate = F.when(
        total_shift <= allowed_edits(F.col("size"), min_similarity), is_eligible_pair
    )
    matches = _with_mismatch_masks(
        _build_probes(probe_slices)
        .join(
            _build_segment_index(segment_slices).hint("shuffle_hash"), ["tile", "key"]
        )
        .filter(is_candidate)
    )
    # A character that mismatches on every diagonal requires an edit.
    matches = _filter_without_pushdown(
        matches,
        F.expr(
            f"bit_count({' & '.join(_MISMATCH_COLUMNS)} & {_mask_sql('width_3 - width')}) <= 2"
        ),
    )
    # Unlike numeric literals, arrays are not inlined in generated code, so all layers can share the same code.
    layer_filter = (
        "array_contains(array({0}), layer) AND array_contains(array({0}), own_layer)"
    )
    matches = reduce(
        DataFrame.union,
        (matches.filter(layer_filter.format(layer)) for layer in range(num_layers)),
    )
    # A projection directly above the union would be pushed down and planned once per layer.
    return _filter_without_pushdown(
        _with_alignment_flags(
            _filter_without_pushdown(matches, _can_start_chain(min_similarity))
        ),
        F.expr("within_1 AND within_2"),
    )


def _with_mismatch_masks(matches: DataFrame) -> DataFrame:
    """Add ``differ_d``, a bitmask of mismatched characters on edit matrix diagonal ``d`` (2 is the main diagonal)."""
    shifted_probes = [
        "shiftleft(seen_0, 8)",
        "shiftleft(seen_0, 4)",
        "seen_0",
        "shiftright(seen_0, 4)",
        "shiftright(seen_0, 8)",
    ]
    projections = [
        {
            name: f"own_0 ^ {probe}"
            for name, probe in zip(_MISMATCH_COLUMNS, shifted_probes)
        }
    ]
    projections.append(
        {name: f"{name} | shiftright({name}, 2)" for name in _MISMATCH_COLUMNS}
    )
    projections.append(
        {
            name: f"({name} | shiftright({name}, 1)) & {0x1111111111111111}"
            for name in _MISMATCH_COLUMNS
        }
    )
    return reduce(_with_columns, projections, matches)


def _with_alignment_flags(matches: DataFrame) -> DataFrame:
    """Add ``within_1`` and ``within_2``: whether the k segments after the first can align with at most k edits.

    Traverses the diagonals of the edit matrix (Ukkonen, "Algorithms for Approximate String Matching", 1985).
    ``reach_d`` has all bits set up to the furthest position reachable on diagonal ``d`` with the edits so far.
    """
    projections, prev_diagonals = [], range(0)
    for edits in range(3):
        diagonals, reach_exprs = range(2 - edits, 3 + edits), {}
        for diagonal in diagonals:
            # Substitution and deletion consume the mismatched character; insertion does not.
            consumed_masks = [
                f"reach_{other}"
                for other in (diagonal, diagonal + 1)
                if other in prev_diagonals
            ]
            consumed_masks += (
                [f"shiftright(reach_{diagonal - 1}, 1)"]
                if diagonal - 1 in prev_diagonals
                else []
            )
            reach_exprs[f"reach_{diagonal}"] = " & ~".join(
                [f"differ_{diagonal}", *consumed_masks]
            )
        projections += [
            reach_exprs,
            {name: f"{name} ^ ({name} - 1)" for name in reach_exprs},
        ]
        if edits:
            projections.append(
                {
                    f"within_{edits}": f"shiftright({' | '.join(reach_exprs)}, 4 * ({_WIDTH_COLUMNS[edits]} - width)) != 0"
                }
            )
        prev_diagonals = diagonals
    return reduce(_with_columns, projections, matches)


def _with_columns(rows: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return rows.withColumns({name: F.expr(sql) for name, sql in exprs.items()})


def _can_start_chain(min_similarity: float) -> Column:
    """Check whether a segment's position allows it to start the chain that every similar pair must contain.

    Consider the running count of edits minus segments: it starts at 0, ends negative and drops by at most 1 per step.
    Take its maximum up to segment ``_CHAIN_LENGTH``, capped at ``_CHAIN_LENGTH``. A chain starts where the
    count last has that value, which bounds the edits before and after it, and therefore the shifts.

    If the preceding segment also matches exactly and is within these bounds, it starts a chain too. Only
    that earlier chain is checked, so that a common substring is not compared again from each of its segments.
    """
    num_segments = _segment_count(F.col("size"), min_similarity)
    index = F.ceil(F.col("start").cast("long") * num_segments / F.col("size"))
    shift_before = F.expr(_SHIFT_BEFORE)
    shift_after = F.expr(_SHIFT_AFTER)
    continues_chain = F.expr(
        f"own_past = past AND least(start, place) >= {_SEGMENT_CHARS}"
    ) & (shift_before < index + _CHAIN_LENGTH)
    return (
        F.expr("start < 0 OR place < 0")
        | (shift_before <= index + _CHAIN_LENGTH)
        & (shift_after < num_segments - index)
        & ~continues_chain
    )


def _select_chain_pairs(matches: DataFrame) -> DataFrame:
    """Return the line pairs ``a < b`` whose full chain may be within the edit bound.

    The threshold is doubled because truncating both texts to the same length can double their edit distance.
    """

    def to_hex_sql(chunks: list[str]) -> str:
        digits = ", ".join(f"lpad(hex({chunk}), 16, '0')" for chunk in reversed(chunks))
        return f"right(concat({digits}), chain_width - width)"

    within_threshold = f"levenshtein({to_hex_sql(_SEGMENT_TEXT_COLUMNS)}, {to_hex_sql(_PROBE_TEXT_COLUMNS)}, {2 * _CHAIN_LENGTH}) >= 0"
    candidates = _filter_without_pushdown(
        matches, F.expr(f"own_0 = seen_0 AND own_1 = seen_1 OR {within_threshold}")
    )
    return candidates.selectExpr(
        "least(number, other) AS a", "greatest(number, other) AS b"
    )
