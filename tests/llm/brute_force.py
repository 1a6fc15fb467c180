"""Brute-force reference implementations that compute the operators' expected results."""

import re
import string
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text: str | None) -> frozenset:
    words = WORD_PATTERN.findall((text or "").translate(_LOWER))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def links(shingles: dict) -> list[tuple]:
    return [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2)
        if shingles_a
        and 100 * len(shingles_a & shingles_b) >= 80 * len(shingles_a | shingles_b)
    ]


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def jaccard_clusters(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    edges = links(shingles)
    endpoints = [node for edge in edges for node in edge]
    cluster_ids = connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), cluster_ids[doc_id], endpoints.count(doc_id))
        for doc_id in shingles
    ]


def find_repeated_word_positions(
    texts: list[str | None], length: int
) -> list[set[int]]:
    """Return each text's word positions covered by a previously seen n-gram of ``length`` words."""
    seen, repeated_positions = set(), []
    for text in texts:
        words = WORD_PATTERN.findall(text or "")
        positions = set()
        for start in range(len(words) - length + 1):
            ngram = tuple(words[start : start + length])
            positions.update(range(start, start + length) if ngram in seen else ())
            seen.add(ngram)
        repeated_positions.append(positions)
    return repeated_positions


def find_word_positions_in_spans(text: str | None, spans) -> set[int]:
    matches = enumerate(WORD_PATTERN.finditer(text or ""))
    return {
        i
        for i, word in matches
        if any(start <= word.start() < end for start, end in spans)
    }
