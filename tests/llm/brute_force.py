"""Brute-force reference implementations of the operators, for small inputs."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, cycle


def find_benchmark_overlap(text, items, window):
    """Return the number of words covered by benchmark n-grams and the IDs of the matching items.

    ``text`` must be plain whitespace-separated words, and ``items`` holds ``(item_id, text)`` pairs.
    """
    words = text.split()
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = item_text.split()
        width = min(window, len(item_words))
        ngrams = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        ]
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(matched_positions), sorted(matched_ids)


def find_repeated_spans(texts, window=200):
    """Return each text's maximal ``(start, end)`` byte spans covered by repeated windows."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + window]
        for text in encoded
        for start in range(len(text) - window + 1)
    )
    spans = []
    for text in encoded:
        mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                mask[start : start + window] = b"x" * window
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def remove_spans(text, spans):
    buffer = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del buffer[start:end]
    return bytes(buffer)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def connected_components(num_nodes, edges):
    """Label each node with the lowest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def near_duplicate_groups(texts, threshold_percent):
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return connected_components(len(texts), edges)


def mix_targets(sizes, weights=(5, 2, 1), output_ratio=Fraction(3, 2)):
    """Compute each source's weighted target size, capped at twice its input size."""
    uncapped = dict(
        zip(sorted(sizes, key=lambda src: (src is None, src)), cycle(weights))
    )
    targets, budget = {}, output_ratio * sum(sizes.values())
    while capped := [
        src
        for src, weight in uncapped.items()
        if budget * weight / sum(uncapped.values()) > 2 * sizes[src]
    ]:
        for src in capped:
            targets[src], budget = 2 * sizes[src], budget - 2 * sizes[src]
            del uncapped[src]
    return targets | {
        src: float(budget * weight / sum(uncapped.values()))
        for src, weight in uncapped.items()
    }
