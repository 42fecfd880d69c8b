"""Brute-force reference implementations of the corpus operators over ``{doc_id: text}``."""

import hashlib
import re
import struct
from collections import Counter, defaultdict
from itertools import combinations

from tokenizers import Tokenizer

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def shingles(text):
    lowered = words((text or "").translate(_ASCII_LOWER))
    return set(sliding_windows(lowered, min(5, len(lowered)))) if lowered else set()


def near_duplicate_groups(texts, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (left, right)
        for left, right in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[left] & shingle_sets[right]))
        and 100 * overlap
        >= threshold_pct
        * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
    ]
    component_ids = connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in component_ids.items()
    ]


def repeated_passages(texts, width=20):
    seen, rows = set(), []
    for doc_id in sorted(texts):
        doc_words, removed = words(texts[doc_id]), set()
        for start, window in enumerate(sliding_windows(doc_words, width)):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduped_text = " ".join(
            word for position, word in enumerate(doc_words) if position not in removed
        )
        rows.append((doc_id, len(doc_words), len(removed), sha256(deduped_text)))
    return rows


def token_digests(texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        rows.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(decoded),
            )
        )
    return rows


def quality_counts(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(doc_words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(sliding_windows(doc_words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def mix_targets(source_sizes, weights, total_share, max_epochs):
    targets, uncapped_sources, budget = (
        defaultdict(float),
        set(weights),
        total_share * sum(source_sizes.values()),
    )
    while uncapped_sources:
        budget_per_weight = budget / sum(weights[source] for source in uncapped_sources)
        targets.update(
            {source: budget_per_weight * weights[source] for source in uncapped_sources}
        )
        over_cap = {
            source
            for source in uncapped_sources
            if targets[source] > max_epochs * source_sizes[source]
        }
        targets.update(
            {source: float(max_epochs * source_sizes[source]) for source in over_cap}
        )
        budget -= sum(targets[source] for source in over_cap)
        uncapped_sources = uncapped_sources - over_cap if over_cap else set()
    return targets


def weighted_jaccard(left, right):
    left, right = (Counter(words((text or "").lower())) for text in (left, right))
    return (left & right).total() / (left | right).total() if left or right else 1.0


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for column, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[column] + (left_char != right_char),
                    prev_row[column + 1] + 1,
                    row[column] + 1,
                )
            )
    return row[-1]
