"""Brute-force reference implementations of the corpus operators."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeats(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    """Deduplicate substrings in corpus order; return (removed spans, remaining bytes) per text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            digit * (1 + index % 2)
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_LOWER))
    return (
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node], node = parent[parent[node]], parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_clusters(texts: dict[int, str | None]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if 100 * n >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    roots = components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in shingle_sets
    )


def mix_targets(sizes: dict, weight_cycle=(5, 2, 1), max_epochs: int = 3) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_cycle[n % len(weight_cycle)] for n, name in enumerate(names)
    }
    targets, remaining_budget = {}, Fraction(sum(sizes.values()))
    while weights:
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > max_epochs * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: float(share) for name, share in shares.items()}
        for name in capped_sources:
            targets[name] = max_epochs * sizes[name]
            remaining_budget -= targets[name]
            del weights[name]
    return targets


def base_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def similar_vector_pairs(rows: list[tuple], min_cosine: float) -> list[tuple[int, int]]:
    """Return id pairs of same-label (id, vector, label) rows with similarity >= ``min_cosine``."""
    normalized = [
        (vec_id, [x / math.hypot(*vector) for x in vector], (label, len(vector)))
        for vec_id, vector, label in sorted(rows, key=lambda row: row[0])
        if label is not None and vector and any(vector)
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    return [
        (id_a, id_b)
        for (id_a, vector_a, group_a), (id_b, vector_b, group_b) in combinations(
            normalized, 2
        )
        if group_a == group_b
        and sum(x * y for x, y in zip(vector_a, vector_b)) >= min_cosine
    ]


def vector_clusters(rows: list[tuple], min_cosine: float) -> list[tuple]:
    edges = similar_vector_pairs(rows, min_cosine)
    degrees = Counter(node for edge in edges for node in edge)
    roots = components([row[0] for row in rows], edges)
    return sorted(
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    )
