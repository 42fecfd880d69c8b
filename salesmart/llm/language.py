"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored slot by slot, one bit per language, so a few lookups and an AND give the
bitmask of all languages that contain an n-gram. A text is assigned the language with the highest hit
rate over its n-grams, after correcting for each filter's false positive rate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from salesmart.llm.batches import (
    lengths_to_offsets,
    offsets_to_run_ids,
    mix_bits,
    slice_batches,
    split_words,
    window_hashes,
    with_arrow_columns,
)
from salesmart.operators.joins import lookup_join
from salesmart.sinks.workspace import ScratchSpace

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
# Cap the model size because the filters are shipped to every task.
MAX_MODEL_BYTES = 256 * 2**20

_NUM_HASHES = 3


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters: bit ``i`` of each row of ``slots`` belongs to ``languages[i]``."""

    languages: list[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bitmask per n-gram of the languages whose filters contain it."""
        return np.bitwise_and.reduce(
            [
                self.slots.take(probe, axis=0)
                for probe in _probe_indices(ngrams, len(self.slots))
            ]
        )

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's predicted language and its n-gram hit rate, corrected for false positives."""
        words = split_words(texts)
        ngrams, ngram_word_ids = _hash_ngrams(words.vocabulary)

        def count_per_text(word_ids: np.ndarray) -> np.ndarray:
            counts_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
            return np.diff(
                lengths_to_offsets(counts_per_word[words.codes])[words.offsets]
            )

        totals = count_per_text(ngram_word_ids)
        masks = self.masks(ngrams)
        scores = [np.where(totals > 0, -np.inf, np.inf)]
        for bit, fp_rate in enumerate(self.false_positive_rates):
            hits = count_per_text(
                ngram_word_ids[masks[:, bit // 8] & (1 << bit % 8) > 0]
            )
            scores.append((hits / np.maximum(totals, 1) - fp_rate) / (1 - fp_rate))
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            np.argmax(scores, axis=0)
        )
        return [
            predictions,
            pa.array(np.where(totals > 0, np.max(scores, axis=0).clip(0, 1), 0.0)),
        ]


def train_language_filters(
    training_df: DataFrame,
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.25,
    bits_per_gram: float = 12,
) -> LanguageFilters:
    """Build the filters from the ``text`` of all rows with a non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    ``min_rate``, which bounds the filter size, and at least ``min_relative_rate`` times that in any
    other language, which excludes quotations and mislabelled text. If there are no usable rows, the
    model is empty.
    """
    labelled = training_df.select("lang", "text").dropna()
    with ScratchSpace(training_df.sparkSession) as scratch:
        partial_counts = labelled.mapInArrow(
            _count_ngrams, "lang string, gram long, seen long"
        )
        counts = scratch.stash(
            partial_counts.groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))
        )
        totals = counts.groupBy("lang").agg(F.sum("seen").alias("total"))
        rates = lookup_join(counts, scratch.stash(totals), ["lang"]).withColumn(
            "rate", F.expr("seen / total")
        )
        frequent = rates.filter(F.col("rate") >= min_rate)
        with_top_rate = frequent.join(
            frequent.groupBy("gram").agg(F.max("rate").alias("top_rate")), "gram"
        )
        selected = scratch.stash(
            with_top_rate.filter(F.col("rate") >= min_relative_rate * F.col("top_rate"))
        )

        num_languages, max_ngrams = (
            selected.groupBy("lang").count().agg(F.count("*"), F.max("count")).first()
        )
        num_bits = 2 ** max(6, int((max_ngrams or 0) * bits_per_gram).bit_length())
        if num_bits * num_languages > 8 * MAX_MODEL_BYTES:
            raise ValueError(
                f"the filters of {num_languages} languages would be too large; raise min_rate"
            )
        filters = selected.groupBy("lang").applyInArrow(
            lambda ngrams: _build_bloom_filter(ngrams, num_bits),
            "lang string, total long, bits binary",
        )
        return _bit_slice_filters(
            sorted(filters.collect(), key=lambda row: (-row.total, row.lang)), num_bits
        )


def identify_languages(
    documents: DataFrame, filters: LanguageFilters, keep_text: bool = True
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1] to every row, based only on its full text.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model is empty.
    Ties are broken by most training text, then by language name.
    """
    return with_arrow_columns(
        documents, "text", filters.predict, "lang_pred string, score double", keep_text
    )


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the vocabulary's n-grams and the index of the word each came from.

    N-grams are taken from lowercased runs of letters, padded with a space on either side.
    """
    lowered = pc.utf8_lower(vocabulary)
    padded = "".join(f" {word} " for word in lowered.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    char_word_ids = offsets_to_run_ids(
        lengths_to_offsets(pc.utf8_length(lowered).to_numpy() + 2)
    )
    is_letter = np.char.isalpha(code_points.view("<U1"))
    ngrams, word_ids = [], []
    for length, hashes in zip(
        NGRAM_LENGTHS,
        window_hashes(np.where(is_letter, code_points, 32), NGRAM_LENGTHS),
        strict=True,
    ):
        if length > 2:
            is_valid = np.logical_and.reduce(
                [np.roll(is_letter, -shift) for shift in range(1, length - 1)]
            )
        else:
            is_valid = is_letter | np.roll(is_letter, 1 - length)
        ngrams.append(hashes[is_valid])
        word_ids.append(char_word_ids[is_valid])
    return np.concatenate(ngrams), np.concatenate(word_ids)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for lang_batch in slice_batches(
                [batch.filter(pc.equal(batch["lang"], lang))], "text"
            ):
                words = split_words(lang_batch["text"])
                ngrams, ngram_word_ids = _hash_ngrams(words.vocabulary)
                encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
                counts = np.bincount(
                    encoded.indices, np.bincount(words.codes)[ngram_word_ids]
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "gram": encoded.dictionary,
                        "seen": counts,
                    }
                )


def _probe_indices(hashes: np.ndarray, num_bits: int) -> Iterator[np.ndarray]:
    for _ in range(_NUM_HASHES):
        hashes = mix_bits(hashes)
        yield (hashes & np.uint64(num_bits - 1)).view(np.int64)


def _build_bloom_filter(ngrams: pa.Table, num_bits: int) -> pa.Table:
    bits = np.zeros(num_bits, bool)
    for probe in _probe_indices(ngrams["gram"].to_numpy().view(np.uint64), num_bits):
        bits[probe] = True
    return (
        ngrams.select(["lang", "total"])
        .slice(0, 1)
        .append_column("bits", [[np.packbits(bits).tobytes()]])
    )


def _bit_slice_filters(filters: list[Row], num_bits: int) -> LanguageFilters:
    slots = np.zeros((num_bits, -(-len(filters) // 8)), np.uint8)
    fp_rates = []
    for bit, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        slots[:, bit // 8] |= bits << bit % 8
        fp_rates.append(bits.mean() ** _NUM_HASHES)
    return LanguageFilters([row.lang for row in filters], slots, np.array(fp_rates))
