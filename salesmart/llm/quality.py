"""Document- and host-level quality filtering.

A host whose documents fail the rules too often is rejected entirely. Its failure rate is first
shrunk towards the mean across hosts using a fitted beta prior, so a small host is not rejected over
a couple of bad pages, while a large host's estimate stays close to its observed rate.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.expressions import WORD, let, words
from salesmart.llm.rows import document_key, pack_rows, unpack_rows
from salesmart.operators.joins import lookup_join
from salesmart.sinks.workspace import stash

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Bounds on the prior's effective sample size, in documents.
_MIN_PRIOR_STRENGTH = 2.0
_MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two (base rules) reject a document; the first four feed its host's failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.5
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return a predicate on the quality metrics that is true if a document is too short or too repetitive."""
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        """Return a predicate on the quality metrics that is true if a document fails any rule."""
        return (
            self.base_failed()
            | (F.col("n_symbols") > self.max_symbols_per_word * F.col("n_words"))
            | (F.col("n_dup_lines") > self.max_duplicate_line_share * F.col("n_lines"))
        )


def add_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules. All are 0 for null or blank text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words covered by 8-word
    windows that occur more than once in the text).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(tokenized: Column) -> Column:
        metrics = {
            "n_words": F.size(tokenized["words"]),
            "word_chars": F.length(F.concat_ws("", tokenized["words"])),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_lines": F.size(tokenized["lines"]),
            "n_dup_lines": F.size(tokenized["lines"])
            - F.size(F.array_distinct(tokenized["lines"])),
            "n_repeat_words": _count_repeated_words(tokenized["words"]),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    # Use a generator so Spark does not recompute the metrics in every downstream filter.
    tokenized = F.array(F.struct(words(text).alias("words"), lines.alias("lines")))
    metrics_df = pack_rows(documents, "text").select(
        "row", F.inline_outer(F.transform(tokenized, compute_metrics))
    )
    return unpack_rows(
        metrics_df, **{name: F.col(name) for name in metrics_df.columns[1:]}
    )


def evaluate_hosts(
    metrics_df: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``documents``, ``failures``, ``host_failure_rate`` and ``host_rejected`` per ``host``, including null."""
    outcomes = metrics_df.select(host, rules.any_failed()).toDF("host", "failed")
    host_stats = stash(
        outcomes.groupBy("host").agg(
            F.count("*").alias("documents"), F.count_if("failed").alias("failures")
        )
    )
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_stats.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": smoothed_rate > rules.max_host_failure_rate,
        }
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to host failure rates by the method of moments, correcting for sampling noise."""
    moments = host_stats.selectExpr(
        "avg(failures / documents)",
        "var_pop(failures / documents)",
        "avg(1 / documents)",
    )
    mean, variance, noise = (round(moment or 0.0, 12) for moment in moments.first())
    strength = _MIN_PRIOR_STRENGTH
    if 0 < mean < 1 and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        strength = max(
            _MIN_PRIOR_STRENGTH, 1 / max(correlation, 1 / (_MAX_PRIOR_STRENGTH + 1)) - 1
        )
    return mean * strength, (1 - mean) * strength


def apply_quality_rules(
    metrics_df: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add ``base_failed``, ``any_failed``, ``host_failure_rate``, ``host_rejected`` and ``kept``.

    A row is kept if it passes the base rules and its host is not rejected. Duplicate rows each count,
    and empty input gives empty output. The input is read twice; materialize it first if it is narrow.
    """
    flagged = pack_rows(metrics_df, host, rules.base_failed(), rules.any_failed()).toDF(
        "row", "host", "base_failed", "any_failed"
    )
    evaluated = lookup_join(flagged, evaluate_hosts(metrics_df, host, rules), ["host"])
    result_columns = {
        name: F.col(name)
        for name in ("base_failed", "any_failed", "host_failure_rate", "host_rejected")
    }
    return unpack_rows(
        evaluated,
        **result_columns,
        kept=F.expr("NOT base_failed AND NOT host_rejected")
    )


def drop_rejected(
    documents: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows kept by ``apply_quality_rules``, with their original columns. Metrics are computed only once."""
    keyed = pack_rows(documents, document_key(), host, "text").toDF(
        "row", "key", "host", "text"
    )
    evaluated = apply_quality_rules(
        stash(add_quality_metrics(keyed.drop("row")).drop("text")), "host", rules
    )
    return unpack_rows(
        lookup_join(
            keyed,
            evaluated.filter("NOT kept").select("key", "host"),
            ["key", "host"],
            "left_anti",
        )
    )


def _count_repeated_words(text_words: Column) -> Column:
    """Count words in repeated windows. Hashes are sorted first, so only windows sharing one are compared in full."""

    def get_window_words(start: Column, step: int = 1) -> list[Column]:
        return [text_words[start + offset] for offset in range(0, REPEAT_WINDOW, step)]

    def decode_window(encoded: Column) -> Column:
        start = encoded.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window_words(start)).alias("words"),
            start.alias("start"),
        )

    starts = F.sequence(F.lit(0), F.size(text_words) - REPEAT_WINDOW)
    encoded_windows = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*get_window_words(start, step=2)), 31)
        + start,
    )
    candidates = F.transform(
        _filter_shared_prefixes(
            encoded_windows, lambda encoded: F.shiftright(encoded, 31)
        ),
        decode_window,
    )
    repeated_starts = F.sort_array(
        _filter_shared_prefixes(candidates, lambda candidate: candidate["words"])[
            "start"
        ]
    )
    return F.when(
        F.size(text_words) > REPEAT_WINDOW, let(repeated_starts, _count_covered_words)
    ).otherwise(0)


def _filter_shared_prefixes(
    elements: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Keep the elements that share their prefix with another element."""

    def filter_sorted(sorted_elements: Column) -> Column:
        def matches_neighbour(element: Column, index: Column) -> Column:
            return get_prefix(element).isin(
                *(
                    get_prefix(F.get(sorted_elements, index + offset))
                    for offset in (-1, 1)
                )
            )

        return F.filter(sorted_elements, matches_neighbour)

    return let(F.sort_array(elements), filter_sorted)


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, increment: acc + increment)
