"""Brute-force Python reference implementations used to verify the distributed corpus operators."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby, pairwise

WORD = re.compile(r"[^\x20\x09-\x0D]+")

Docs = Sequence[tuple[int | None, str | None]]


def remove_repeated_spans(docs: Docs, min_match_bytes: int = 50) -> list[tuple]:
    """Remove spans that occur in a lower-ID document; return each row's ID, size, removed spans and remaining bytes."""
    rows = [
        (doc_id, 2**63 - 1 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(rows, key=lambda row: -row[1]):
        min_rank_by_window.update(
            {
                data[i : i + min_match_bytes]: rank
                for i in range(len(data) - min_match_bytes + 1)
            }
        )
    results = []
    for doc_id, rank, data in rows:
        removed = [False] * len(data)
        for i in range(len(data) - min_match_bytes + 1):
            if min_rank_by_window[data[i : i + min_match_bytes]] < rank:
                removed[i : i + min_match_bytes] = [True] * min_match_bytes
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [(run[0], run[-1] + 1) for run in runs],
                remaining_bytes,
            )
        )
    return results


def build_shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_jaccard(
    docs: Docs, threshold: str = "0.8", width: int = 5
) -> list[tuple]:
    """Return each document's ID, shingle count, connected component ID and number of similar documents."""
    shingles = {doc_id: build_shingles(text, width) for doc_id, text in docs}
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = Counter()
    min_similarity = Fraction(threshold)
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= min_similarity * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees.update([left, right])
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def compute_quality_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag hard rule failures."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def find_known_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Return the kind, start and end offset of each secret that matches a known pattern."""
    assignment_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_regex, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    secrets = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def compute_template_coverage(
    item: Sequence[tuple[str, str]], document: Sequence[tuple[str, str]]
) -> set[int]:
    """Return the item positions that the document matches under a consistent slot substitution.

    Both inputs are sequences of (kind, value) tokens, where kind is a slot type or "word".
    """
    covered, width = set(), min(len(item), 8)
    for shift in range(-len(item), len(document)):
        positions, slot_pairs = set(), set()
        for masked in ((), ("number", "unit"), ("number", "unit", "name")):
            item_tokens, doc_tokens = (
                [kind if kind in masked else value for kind, value in text]
                for text in (item, document)
            )
            for start in range(max(-shift, 0), len(item) - width + 1):
                if (
                    item_tokens[start : start + width]
                    == doc_tokens[start + shift : start + shift + width]
                ):
                    window = range(start, start + width)
                    positions.update(window)
                    slot_pairs |= {
                        (item[i], document[i + shift])
                        for i in window
                        if item[i][0] in masked
                    }
        distinct_slots = {old for old, _ in slot_pairs}, {
            new if old[0] == "name" else old for old, new in slot_pairs
        }
        if min(map(len, distinct_slots)) >= 0.9 * len(slot_pairs):
            covered |= positions
    return covered


def compute_markov_log_ratio(
    samples: Sequence[tuple[str, bool]], token: str, n_states: int
) -> float:
    """Return the token's secret vs. non-secret log-likelihood ratio (first-order Markov models, add-0.5 smoothing)."""
    counts = Counter(
        (is_secret, *transition)
        for sample, is_secret in samples
        for transition in pairwise(f" {sample}")
    )
    totals = Counter(transition[:2] for transition in counts.elements())
    return sum(
        sign
        * math.log(
            (counts[is_secret, prev_char, char] + 0.5)
            / (totals[is_secret, prev_char] + 0.5 * n_states)
        )
        for prev_char, char in pairwise(f" {token}")
        for is_secret, sign in ((True, 1), (False, -1))
    )
