"""Brute-force reference implementations of the operators, written for clarity rather than scale."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated_spans(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """For each text, return the spans covered by duplicate `length`-byte substrings and the bytes outside them."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        content[i : i + length]
        for content in encoded_texts
        for i in range(len(content) - length + 1)
    )
    results = []
    for content in encoded_texts:
        duplicate_mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            ([run.span() for run in re.finditer(b"x+", duplicate_mask)], remaining)
        )
    return results


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_ASCII_LOWER))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def near_duplicate_groups(
    texts: Mapping[int, str | None], width: int, threshold: str
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) per document, comparing all pairs that share a shingle."""
    shingle_sets = {
        doc_id: shingle_set(text, width) for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, b), n_shared in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        jaccard = Fraction(
            n_shared, len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        )
        if groups[a] is not groups[b] and jaccard >= Fraction(threshold):
            union = groups[a] | groups[b]
            groups |= dict.fromkeys(union, union)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def generalised_jaccard(left: str, right: str) -> float:
    a, b = (Counter(words(text.lower())) for text in (left, right))
    return (a & b).total() / (a | b).total()


def target_word_counts(
    sizes: Mapping, weights: Mapping, budget_fraction: float, max_copies: int
) -> dict:
    """Return the target word count per source, capping one source at a time and redistributing its excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        remaining = budget_fraction * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source
            for source in uncapped_weights
            if targets[source] > max_copies * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped[over_cap[0]] = float(max_copies * sizes[over_cap[0]])
