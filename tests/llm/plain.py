"""Naive Python reference implementations of the operators, used to compute expected results."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_spans(texts, window):
    """Map each document ID to the words not covered by an n-gram that appears in an earlier document."""
    seen, retained_words = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        ngrams = [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]
        covered = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        retained_words[doc_id] = [
            word for position, word in enumerate(tokens) if position not in covered
        ]
        seen.update(ngrams)
    return retained_words


def shingles(text, size):
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return (
        {
            tuple(tokens[start : start + size])
            for start in range(max(len(tokens) - size + 1, 1))
        }
        if tokens
        else set()
    )


def find_connected_components(adjacency):
    roots = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack.extend(adjacency[node])
    return roots


def compute_jaccard_clusters(texts, shingle_size, threshold):
    """Map each document ID to its shingle count, the smallest ID in its connected component, and its degree."""
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()}
    index = defaultdict(list)
    edges = {}
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            index[shingle].append(doc_id)
    for doc_id, doc_shingles in sets.items():
        overlaps = Counter(
            other
            for shingle in doc_shingles
            for other in index[shingle]
            if other != doc_id
        )
        unions = {
            other: len(doc_shingles) + len(sets[other]) - count
            for other, count in overlaps.items()
        }
        edges[doc_id] = [
            other
            for other, count in overlaps.items()
            if count * denominator >= numerator * unions[other]
        ]
    roots = find_connected_components(edges)
    return {
        doc_id: (len(sets[doc_id]), roots[doc_id], len(edges[doc_id]))
        for doc_id in sets
    }


def top_inner_products(vectors, query_ids, k):
    """Map each query ID to its top ``k`` ``(id, score)`` pairs by inner product, excluding the query itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), dtype=np.float64)
    top_k = {}
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k[query_id] = [
            (ids[row], scores[row])
            for row in np.lexsort((ids, -scores))
            if ids[row] != query_id
        ][:k]
    return top_k


def shares_passage(text, item, window=13, max_substitutions=2, min_item_words=8):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    if len(item_words) < window:
        window, max_substitutions = max(len(item_words), min_item_words), 0
    return any(
        sum(
            doc_words[doc_start + i] != item_words[item_start + i]
            for i in range(window)
        )
        <= max_substitutions
        for doc_start in range(len(doc_words) - window + 1)
        for item_start in range(len(item_words) - window + 1)
    )


def compute_capped_targets(sizes, weights=(3, 1, 2), budget_ratio=1.5, max_copies=2):
    """Map each source to its share of the budget after redistributing the excess from capped sources."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    active_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sources)
    }
    targets = {}
    while True:
        remaining = budget_ratio * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        if not (
            over_cap := [
                source
                for source, share in shares.items()
                if share > max_copies * sizes[source]
            ]
        ):
            return targets | shares
        for source in over_cap:
            targets[source] = max_copies * sizes[source]
            del active_weights[source]
