"""Document fingerprinting with consistent weighted sampling (Ioffe, "Improved Consistent Sampling", 2010).

Each text is treated as a bag of lowercased words, weighted by term frequency. Each fingerprint
sample selects one word and one quantization level below its weight. Two texts produce the same sample
with probability equal to their generalized Jaccard similarity: the sum of the per-word minimum
weights divided by the sum of the per-word maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.expressions import let, words
from salesmart.llm.rows import unpack_rows

# Number of hex digits per sample, taken from a hash of its word and level.
SAMPLE_DIGITS = 4

_LABEL_BITS = 4 * SAMPLE_DIGITS
# Fractional bits of the fixed-point score. Scores stay below 64, so a score and a label fit in one long.
_SCORE_BITS = 63 - 6 - _LABEL_BITS
# The minimum score of an n-word text is exponentially distributed with rate n, so it is almost always below cutoff / n.
_SCORE_CUTOFF = 40.0


def fingerprint_documents(
    documents: DataFrame, keep: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return the ``keep`` columns and a ``fingerprint`` for each document.

    Text that is null or has no words gets an empty fingerprint. Rows with identical ``keep`` values
    and text are deduplicated. Only the aggregated samples are shuffled, never the words.
    """
    passthrough_columns = [
        documents[name].alias(f"kept_{index}") for index, name in enumerate(keep)
    ]
    texts = documents.select(
        *passthrough_columns, F.xxhash64("text").alias("variant"), "text"
    )
    *group_keys, _ = texts.columns
    min_samples = F.array(
        *(F.min(_scored_sample(sample_index)) for sample_index in range(samples))
    )
    sampled = (
        texts.select(*group_keys, F.inline_outer(_weighted_terms()))
        .groupBy(*group_keys)
        .agg(min_samples.alias("winners"))
    )
    labels = F.transform(
        "winners",
        lambda sample: F.lpad(F.hex(sample % 2**_LABEL_BITS), SAMPLE_DIGITS, "0"),
    )
    row = F.struct(
        *(F.col(f"kept_{index}").alias(name) for index, name in enumerate(keep))
    )
    return unpack_rows(
        sampled.withColumn("row", row), fingerprint=F.lower(F.concat_ws("", labels))
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples. An empty fingerprint scores 1 against itself and 0 against any other."""
    left, right = (
        F.regexp_extract_all(side, F.lit("." * SAMPLE_DIGITS), 0)
        for side in (left, right)
    )
    matches = F.zip_with(left, right, lambda x, y: x == y)
    match_ratio = F.try_divide(
        F.size(F.filter(matches, lambda is_match: is_match)), F.size(matches)
    )
    return F.when(left == right, 1.0).otherwise(match_ratio)


def _weighted_terms() -> Column:
    """Return each distinct word's hash (``term``), frequency (``weight``) and the text's score cutoff (``ceiling``)."""

    def run_length_encode(terms: Column) -> Column:
        end_positions = F.transform(
            terms,
            lambda term, pos: F.when(~term.eqNullSafe(F.get(terms, pos + 1)), pos),
        )

        def encode_runs(run_ends: Column) -> Column:
            def build_term_struct(end: Column, index: Column) -> Column:
                frequency = end - F.coalesce(F.get(run_ends, index - 1), F.lit(-1))
                score_cutoff = (_SCORE_CUTOFF / F.size(terms)).alias("ceiling")
                return F.struct(
                    terms[end].alias("term"),
                    frequency.cast("double").alias("weight"),
                    score_cutoff,
                )

            return F.transform(run_ends, build_term_struct)

        return let(F.array_compact(end_positions), encode_runs)

    return let(
        F.sort_array(
            F.transform(words(F.lower("text")), lambda word: F.xxhash64(word))
        ),
        run_length_encode,
    )


def _scored_sample(sample_index: int) -> Column:
    """Pack a term's score (high bits) and label (low bits) for one sample. The minimum score is selected.

    Given four uniform variates, r = -ln(u1 u2) and c = -ln(u3 u4) are Gamma(2, 1), and b = -ln(u1) / r
    is uniform and independent of r. The level is t = floor(ln(weight) / r + b), and the score
    c / exp(r (t - b + 1)) equals c u2 (u1 u2)^t. Most terms have level 0, and since c is at
    least 1 - u3 u4, most of those can be pruned without computing a logarithm.
    """
    term_hash = f"xxhash64({sample_index}, term)"

    def to_uniform_sql(hash_sql: str, shift: int) -> str:
        return (
            f"(((shiftright({hash_sql}, {shift}) & {2**21 - 1}) + 0.5d) * {2.0**-21}d)"
        )

    def pack_sample_sql(score: str, label: str) -> str:
        return f"shiftleft(bigint({score} * {2**_SCORE_BITS}d), {_LABEL_BITS}) | ({label} & {2**_LABEL_BITS - 1})"

    u1, u2, u3, u4 = to_uniform_sql(f"xxhash64({term_hash})", 0), *(
        to_uniform_sql(term_hash, shift) for shift in (42, 21, 0)
    )
    c = f"-ln({u3} * {u4})"
    level = f"floor(ln({u1} / weight) / ln({u1} * {u2}))"
    level_zero_sample = pack_sample_sql(f"{c} * {u2}", term_hash)
    higher_level_sample = pack_sample_sql(
        f"{c} * {u2} * pow({u1} * {u2}, {level})", f"xxhash64({term_hash}, {level})"
    )
    is_candidate = f"(1 - {u3} * {u4}) * {u2} < ceiling"
    return F.expr(
        f"CASE WHEN weight * {u2} >= 1 THEN {higher_level_sample} WHEN {is_candidate} THEN {level_zero_sample} END"
    )
