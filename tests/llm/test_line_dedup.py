"""Tests for fuzzy line deduplication, with a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salesmart.llm import edit_candidates
from salesmart.sinks.workspace import ScratchSpace
from salesmart.sources.tables import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose


def find_similar_pairs(lines, threshold_pct=85):
    def is_similar(left, right):
        max_edits = (100 - threshold_pct) * max(len(left), len(right)) // 100
        return (
            abs(len(left) - len(right)) <= max_edits
            and brute_force.edit_distance(left, right) <= max_edits
        )

    return [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if is_similar(lines[a], lines[b])
    ]


@pytest.mark.parametrize("percent", [60, 85, 95, 100])
def test_candidates_include_all_pairs_within_edit_bound(spark, percent):
    # Random strings, each paired with a deliberately corrupted copy.
    rng, lines = random.Random(percent), []
    for length in [*range(1, 150), 400, 1000, 3000] * 4:
        line = rng.choices("abcdefghijklmnopqrstuvwxyz é語𠀀", k=length)
        lines.append("".join(line))
        edit_ops = rng.sample([(0, "0"), (1, "0"), (1, "")], rng.randint(1, 3))
        n_edits = length * (100 - percent) // 100
        evenly_spaced = [
            (2 * edit + 1) * length // (2 * n_edits + 2) for edit in range(n_edits + 1)
        ]
        for position in sorted(
            rng.sample(rng.choice([evenly_spaced, range(length)]), n_edits),
            reverse=True,
        ):
            n_removed, inserted = rng.choice(edit_ops)
            line[position : position + n_removed] = inserted
        lines.append("".join(line))
    df = create_literal_df(
        spark,
        [(n, n, line) for n, line in enumerate(lines)],
        "number long, group long, line string",
    )
    candidate_pairs = set(
        map(tuple, edit_candidates.find_candidate_pairs(df, percent / 100).collect())
    )
    assert not {(i, i + 1) for i in range(0, len(lines), 2)} - candidate_pairs


def candidates(spark, lines, **options):
    df = create_literal_df(
        spark,
        [(n, n, line) for n, line in enumerate(lines)],
        "number long, group long, line string",
    )
    return set(
        map(tuple, edit_candidates.find_candidate_pairs(df, 0.85, **options).collect())
    )


def test_ignores_common_suffix_and_avoids_per_character_shuffle(spark):
    plans = []

    class PlanRecordingScratchSpace(ScratchSpace):
        def stash(self, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().stash(df)

    # Random strings with a common suffix.
    rng = random.Random(6)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100)) + " and so forth"
        for _ in range(200)
    ]
    with PlanRecordingScratchSpace(spark) as scratch:
        assert candidates(spark, [*lines, lines[0][9:]], scratch=scratch) == {(0, 200)}
    assert [
        re.findall(r"Exchange hashpartitioning\((\w+)", plan) for plan in plans
    ] == [["a"]]


def test_finds_all_pairs_across_tiles_and_passes_and_in_repetitive_lines(spark):
    # Random and repetitive strings, deliberately corrupted with one edit in every segment but one.
    rng, lines = random.Random(7), []
    for i in range(600):
        length = rng.choice([rng.randrange(54, 64), rng.randrange(256, 300)])
        line = (
            rng.choices("abcdefghijklmnopqrstuvwxyz é語𠀀", k=length if i % 5 else 9)
            * length
        )[:length]
        lines.append("".join(line))
        n_segments = length * 15 // 100 + 1
        replacements = rng.choice([[""], ["0"], ["", "0"]])
        for index in sorted(rng.sample(range(n_segments), n_segments - 1)):
            line[index * length // n_segments + rng.randrange(5)] = rng.choice(
                replacements
            )
        lines.append("".join(line))
    candidate_pairs = candidates(spark, lines, tile_segments=700, min_pass_bytes=2**21)
    assert not {(i, i + 1) for i in range(0, len(lines), 2)} - candidate_pairs


def test_layers_are_planned_once_and_share_generated_code(spark, capsys):
    plans = []

    class PlanRecordingScratchSpace(ScratchSpace):
        def stash(self, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            df.explain("codegen")
            return super().stash(df)

    # Random strings of equal length.
    rng = random.Random(12)
    lines = ["".join(rng.choices("abcdefghijklmnop", k=40)) for _ in range(99)]
    with PlanRecordingScratchSpace(spark) as scratch:
        assert candidates(
            spark, [*lines, "z" + lines[0][1:]], scratch=scratch, tile_segments=90
        ) == {(0, 99)}
    (plan,) = plans
    assert (
        plan.count("ShuffledHashJoin"),
        plan.count("AS within_2"),
        plan.count("AdaptiveSparkPlan"),
    ) == (8, 1, 0)
    stages = [
        stage
        for stage in capsys.readouterr().out.split("== Subtree")
        if "HashedRelation" in stage
    ]
    assert (
        len(
            {
                re.sub("//.*", "", stage.partition("Generated code:")[2]).strip()
                for stage in stages
            }
        )
        == 1
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_tile_receives_only_segments_that_fit_its_lines(spark, monkeypatch):
    segment_counts = []
    original_pieces = edit_candidates._pieces

    def pieces_spy(packed_df, tiles_df):
        longer_df, shorter_df = original_pieces(packed_df, tiles_df)
        routed_df = longer_df.join(
            tiles_df.filter("longest = 600").select("tile"), "tile"
        ).filter("size = 700")
        segment_counts.extend(
            row.last - row.first + 1 for row in routed_df.filter("number = 0").collect()
        )
        return longer_df, shorter_df

    monkeypatch.setattr(edit_candidates, "_pieces", pieces_spy)
    # Random strings, each paired with a copy missing a block almost as long as the edit bound.
    rng, lines = random.Random(13), []
    for start in range(0, 601, 20):
        line = "".join(rng.choices("abcdefghijklmnop", k=700))
        lines += [line, line[:start] + line[start + 100 :]]
    assert candidates(spark, lines, tile_segments=800) == {
        (i, i + 1) for i in range(0, len(lines), 2)
    }
    n_segments = 700 * 15 // 100 + 1
    assert n_segments <= sum(segment_counts) < 1.25 * n_segments


def test_ignores_common_multiword_prefix(spark):
    # Random strings with a common prefix.
    rng = random.Random(8)
    lines = [
        "as has often been remarked " + "".join(rng.choices("abcdefghijklmnop", k=150))
        for _ in range(60)
    ]
    assert candidates(spark, [*lines, lines[0][:-20]]) == {(0, 60)}


def test_finds_all_pairs_with_edits_at_line_ends_or_in_one_block(spark):
    # Random strings, deliberately corrupted with block edits that shift the unchanged text as far as possible.
    rng, lines = random.Random(9), []
    for _ in range(600):
        line = "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyz é語𠀀", k=rng.randrange(200, 400))
        )
        lines.append(line)
        n_edits = len(line) * 15 // 100
        first_block_size = rng.randint(0, n_edits)
        for block_size in (first_block_size, n_edits - first_block_size):
            start = rng.choice(
                [0, len(line) - block_size, rng.randrange(len(line) - block_size)]
            )
            line = line[:start] + rng.choice(
                [line[start + block_size :], "0" * block_size + line[start:]]
            )
        lines.append(line)
    candidate_pairs = candidates(spark, lines, tile_segments=4000)
    assert not {(i, i + 1) for i in range(0, len(lines), 2)} - candidate_pairs


def test_exceeds_edit_bound_flags_only_dissimilar_strings(spark):
    # Random strings, each compared with a deliberately corrupted copy and an unrelated string.
    rng = random.Random(11)
    cases = [("", "", 0, False), ("a", "", 1, False), ("abcdef", "abcdef", 0, False)]
    for length in [*range(40, 140), 1000]:
        line, unrelated = (
            rng.choices("abcdefghijklmnopqrstuvwxyz é語𠀀", k=length) for _ in range(2)
        )
        original = "".join(line)
        n_edits = length * 15 // 100
        replacements = rng.choice([[""], ["0"], ["", "0"]])
        for position in rng.sample(range(1, length, 4), n_edits):
            line[position] = rng.choice(replacements)
        cases += [
            (original, "".join(line), n_edits, False),
            ("".join(line), original, n_edits, False),
        ]
        cases.append((original, "".join(unrelated), n_edits, True))
    df = create_literal_df(
        spark, cases, "a string, b string, allowed int, expected boolean"
    )
    assert df.filter(
        edit_candidates.exceeds_edit_bound(*map(F.col, ["a", "b", "allowed"]))
        != F.col("expected")
    ).isEmpty()


def test_empty_and_null_lines_have_no_candidates(spark):
    assert not candidates(spark, ["", "", None])
