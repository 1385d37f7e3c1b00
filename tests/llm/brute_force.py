"""Brute-force reference implementations of the operators in pure Python."""

import math
import re
import string
from collections import Counter
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_NON_SPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SECRET_ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def words_of(text: str | None, pattern: str = _NON_SPACE) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def sliding_windows(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def build_shingles(
    text: str | None, width: int, pattern: str = _NON_SPACE
) -> frozenset:
    words = words_of(text, pattern)
    return frozenset(sliding_windows(words, min(width, len(words))) if words else ())


def contamination(
    texts: list[str | None], items: list[tuple], ngram_size: int = 13
) -> list[tuple]:
    """Return each text's word count, matched word positions and matching benchmark item IDs."""
    ids_by_pattern = {}
    for item_id, item_text in items:
        for pattern in build_shingles(item_text, ngram_size, _ALPHANUMERIC):
            ids_by_pattern.setdefault(pattern, set()).add(item_id)
    widths = {len(pattern) for pattern in ids_by_pattern}
    results = []
    for text in texts:
        words = words_of(text, _ALPHANUMERIC)
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for start, ngram in enumerate(sliding_windows(words, width)):
                if ngram in ids_by_pattern:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= ids_by_pattern[ngram]
        results.append(
            (
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def quality_counts(text: str | None) -> tuple:
    """Return word, word character, symbol, duplicate line and repeated word counts, and the base reject flag."""
    text = text or ""
    words = re.findall(_NON_SPACE, text)
    lines = [line for line in text.split("\n") if re.search(_NON_SPACE, line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def find_base_secrets(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", re.compile(_SECRET_ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_similar_pairs(
    sets: list[frozenset], threshold_percent: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def find_connected_components(
    sets: list[frozenset], threshold_percent: int
) -> list[set[int]]:
    """Return, for each set, the indices of all sets in its connected component."""
    components = [{index} for index in range(len(sets))]
    for i, j in find_similar_pairs(sets, threshold_percent):
        merged = components[i] | components[j]
        for index in merged:
            components[index] = merged
    return components


def tokens_of(text: str | None) -> list[str | None]:
    return [*words_of(text), None]


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return token count, in-vocabulary count, training token total and add-one log probability per text."""
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    total = counts.total()
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for tokens in map(tokens_of, texts)
    ]
