"""Pure Python reference implementations of the operators, for small inputs. Documents are (id, text) pairs."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(_LOWER)


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def compute_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_contamination(documents, items, width=13):
    """Yield (id, word count, matched word count, sorted item ids, contaminated flag) for each document."""
    inverted_index = defaultdict(set)
    for item_id, text in items:
        tokens = alphanumeric_words(text)
        for window in windows(tokens, min(width, len(tokens))) if tokens else []:
            inverted_index[window].add(item_id)
    lengths = {len(window) for window in inverted_index}
    for doc_id, text in documents:
        tokens = alphanumeric_words(text)
        matched = set()
        item_ids = set()
        for length in lengths:
            for i, window in enumerate(windows(tokens, length)):
                if window in inverted_index:
                    matched.update(range(i, i + length))
                    item_ids.update(
                        str(item) for item in inverted_index[window] if item is not None
                    )
        yield doc_id, len(tokens), len(matched), sorted(item_ids), bool(
            matched
        ) and 20 * len(matched) >= len(tokens)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def shingles(text, width=5):
    tokens = words(lower(text))
    return frozenset(windows(tokens, min(width, len(tokens))) if tokens else [])


def near_duplicates(documents, threshold):
    """Yield (id, shingle count, component id, kept flag) for each document."""
    shingle_sets = [shingles(text) for _, text in documents]
    nodes = [
        (doc_id, row) for row, (doc_id, _) in enumerate(documents) if doc_id is not None
    ]
    inverted_index = defaultdict(list)
    for node in nodes:
        for shingle in shingle_sets[node[1]]:
            inverted_index[shingle].append(node)
    candidate_pairs = {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }
    overlaps = {
        (a, b): len(shingle_sets[a[1]] & shingle_sets[b[1]]) for a, b in candidate_pairs
    }
    min_jaccard = Fraction(str(threshold))
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n >= min_jaccard * (len(shingle_sets[a[1]]) + len(shingle_sets[b[1]]) - n)
    ]
    roots = find_connected_components(nodes, edges)
    for row, (doc_id, _) in enumerate(documents):
        component = None if doc_id is None else roots[doc_id, row][0]
        yield doc_id, len(shingle_sets[row]), component, component == doc_id


def repeated_windows(documents, width):
    """Yield (id, word count, removed word count, remaining words joined by spaces) for each document."""
    first_seen = {}
    for doc_id, text in documents:
        for i, window in enumerate(
            windows(words(text), width) if doc_id is not None else []
        ):
            first_seen[window] = min(first_seen.get(window, (doc_id, i)), (doc_id, i))
    for doc_id, text in documents:
        tokens, removed = words(text), set()
        for i, window in enumerate(
            windows(tokens, width) if doc_id is not None else []
        ):
            if first_seen[window] < (doc_id, i):
                removed.update(range(i, i + width))
        yield doc_id, len(tokens), len(removed), " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )


def repeated_bytes(documents, length):
    """Yield (id, remaining bytes, removed spans) for each document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    first_seen = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - length + 1):
            first_seen.setdefault(data[offset : offset + length], doc_id)
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_seen[data[offset : offset + length]] < doc_id:
                removal_mask[offset : offset + length] = b"x" * length
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        yield doc_id, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        ), spans


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def are_similar(first, second, threshold):
    max_edits = (1 - Fraction(str(threshold))) * max(len(first), len(second))
    # Each surplus character needs an edit, so character counts give a lower bound on the edit distance.
    counts_a = Counter(first)
    counts_b = Counter(second)
    return (
        max((counts_a - counts_b).total(), (counts_b - counts_a).total()) <= max_edits
        and edit_distance(first, second) <= max_edits
    )


def repeated_lines(documents, threshold):
    """Compare all pairs of lines and yield (id, removed line indices, remaining text) for each document."""
    first_seen = {}
    for doc_id, text in sorted({row for row in documents if None not in row}):
        for i, line in enumerate(text.split("\n")):
            if key := " ".join(alphanumeric_words(line)):
                first_seen.setdefault(key, (doc_id, i, key))
    edges = [
        (first_seen[a], first_seen[b])
        for a, b in combinations(first_seen, 2)
        if are_similar(a, b, threshold)
    ]
    representatives = set(
        find_connected_components(first_seen.values(), edges).values()
    )
    for doc_id, text in documents:
        if doc_id is None or text is None:
            yield doc_id, [], text
            continue
        lines = text.split("\n")
        normalized_lines = [" ".join(alphanumeric_words(line)) for line in lines]
        removed = [
            i
            for i, key in enumerate(normalized_lines)
            if key and (doc_id, i, key) not in representatives
        ]
        yield doc_id, removed, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


def compute_unigram_scores(documents, train_documents):
    """Yield (id, token count, in-vocabulary token count, training token count, base score) for each document."""

    def tokenize(text):
        return [*words(lower(text)), None]

    counts = Counter(token for _, text in train_documents for token in tokenize(text))
    total = counts.total()
    for doc_id, text in documents:
        frequencies = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in frequencies
        )
        yield doc_id, len(frequencies), sum(
            count > 0 for count in frequencies
        ), total, score


def dice(first, second):
    bigrams_a, bigrams_b = (
        Counter(windows(alphanumeric_words(text), 2)) for text in (first, second)
    )
    return (
        2
        * (bigrams_a & bigrams_b).total()
        / max(bigrams_a.total() + bigrams_b.total(), 1)
    )
