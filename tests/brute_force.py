"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np

from tests.made_up import WIDE_SPACE, read_rows

PADDING = "".join(map(chr, range(33)))


def strip(text: str) -> str:
    return "".join(char for char in text if char not in f"\t\n\x0b\x0c\r {WIDE_SPACE}")


def is_han(text: str) -> bool:
    return bool(text) and all(0x4E00 <= ord(char) <= 0x9FCC for char in text)


def is_trainable(text: str) -> bool:
    return is_han(text[:1]) and len(text) > 5


def read_word_frequencies(data_dir: str) -> dict[str, int]:
    frequencies = {}
    for _, _, line in sorted(read_rows(data_dir, "dictionary_lines")):
        word, _, freq, *_ = [field.strip(PADDING) for field in line.split("\t")] + [
            "",
            "",
        ]
        if word:
            frequencies[word] = int(freq) if re.fullmatch("[0-9]{1,9}", freq) else 10
    return frequencies


def contents(data_dir: str) -> dict[int, str]:
    return {
        key: content
        for key, _, content, _ in read_rows(data_dir, "news_articles")
        if content is not None
    }


def true_words(data_dir: str) -> dict[int, list[str]]:
    sentences = {
        key: [
            strip(term["word"])
            for term in terms or []
            if term and strip(term["word"] or "")
        ]
        for key, terms in read_rows(data_dir, "tagged_sentences")
    }
    return {key: words for key, words in sentences.items() if words}


class ReferenceSegmenter:
    """Dictionary-based word segmentation: forward and backward maximum matching, and minimum-cost path."""

    def __init__(self, freq: dict[str, int]):
        self.freq = freq
        self.total = 1 + sum(count + 1 for count in freq.values())
        self.lengths = sorted({1, *map(len, freq)}, reverse=True)

    def options(self, text: str, start: int) -> list[str]:
        """Return the candidate tokens at offset ``start``, longest first."""
        tokens = (
            text[start : start + length]
            for length in self.lengths
            if start + length <= len(text)
        )
        return [token for token in tokens if len(token) == 1 or token in self.freq]

    def forward(self, text: str) -> list[str]:
        text, tokens, start = strip(text), [], 0
        while start < len(text):
            tokens.append(self.options(text, start)[0])
            start += len(tokens[-1])
        return tokens

    def backward(self, text: str) -> list[str]:
        text, tokens = strip(text), []
        while text:
            tokens.append(
                next(
                    text[-length:]
                    for length in self.lengths
                    if length == 1 or text[-length:] in self.freq
                )
            )
            text = text[: -len(tokens[-1])]
        return tokens[::-1]

    def precise(self, text: str) -> list[str]:
        text = strip(text)
        best = {len(text): (0, "")}
        for start in reversed(range(len(text))):
            choices = [
                (self.cost(token) + best[start + len(token)][0], token)
                for token in self.options(text, start)
            ]
            best[start] = min(choices, key=lambda choice: choice[0])
        tokens, start = [], 0
        while start < len(text):
            tokens.append(best[start][1])
            start += len(tokens[-1])
        return tokens

    def cost(self, token: str) -> int:
        return round(1000 * math.log(self.total / (self.freq.get(token, 0) + 1)))


def segment_with_rules(text: str, segment, rules: dict[str, list[str]]) -> list[str]:
    tokens, unmatched = [], ""
    for chunk in ReferenceSegmenter(dict.fromkeys(rules, 0)).forward(text):
        if chunk in rules:
            tokens = tokens + segment(unmatched) + rules[chunk]
            unmatched = ""
        else:
            unmatched += chunk
    return tokens + segment(unmatched)


def spans(words: list[str]) -> list[tuple[int, int]]:
    ends = list(accumulate(map(len, words)))
    return list(zip([0, *ends], ends))


def score_segmentation(
    pairs: list[tuple[list[str], list[str]]],
) -> tuple[int, int, int, float]:
    """Return the gold, predicted and correct word counts and the F1 score for (gold, predicted) pairs."""
    n_gold, n_predicted = (sum(len(pair[side]) for pair in pairs) for side in (0, 1))
    n_correct = sum(
        len(set(spans(gold)) & set(spans(predicted))) for gold, predicted in pairs
    )
    return n_gold, n_predicted, n_correct, 2 * n_correct / (n_gold + n_predicted)


def find_new_words(
    texts: list[list[str]], known_words, can_join=is_han
) -> dict[tuple[str, ...], tuple[int, float, float]]:
    """Return the 2- to 4-grams that qualify as new words, with their count, cohesion (PMI) and branching entropy."""
    contexts = defaultdict(list)
    for tokens in texts:
        padded = [None, *tokens, None]
        for start in range(len(tokens)):
            for end in range(start + 1, min(start + 4, len(tokens)) + 1):
                if not can_join(tokens[end - 1]):
                    break
                contexts[tuple(tokens[start:end])].append(
                    (padded[start], padded[end + 1])
                )
    total = sum(
        len(occurrences) for ngram, occurrences in contexts.items() if len(ngram) == 1
    )
    new_words = {}
    for ngram, occurrences in contexts.items():
        if (
            len(ngram) > 1
            and len(occurrences) >= 5
            and "".join(ngram) not in known_words
        ):
            max_product = max(
                len(contexts[ngram[:i]]) * len(contexts[ngram[i:]])
                for i in range(1, len(ngram))
            )
            pmi = math.log(len(occurrences) * total / max_product)
            min_entropy = min(map(entropy, zip(*occurrences)))
            if pmi >= 4 and min_entropy >= 1:
                new_words[ngram] = len(occurrences), pmi, min_entropy
    return new_words


def entropy(symbols) -> float:
    return -sum(
        count / len(symbols) * math.log(count / len(symbols))
        for count in Counter(symbols).values()
    )


class CosineMatrix:
    """Pairwise cosine similarities between a model's word vectors."""

    def __init__(self, vectors):
        self.words, rows = zip(*sorted(map(tuple, vectors)))
        matrix = np.array(rows, np.float64)
        self.unit = matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
        )
        self.matrix = self.unit @ self.unit.T
        self.place = {word: index for index, word in enumerate(self.words)}

    def between(self, first: str, second: str) -> float:
        return float(self.matrix[self.place[first], self.place[second]])

    def nearest(self, word: str, k: int) -> list[str]:
        order = np.argsort(-self.matrix[self.place[word]].round(6), kind="stable")[
            : k + 1
        ]
        return [self.words[index] for index in order if self.words[index] != word][:k]

    def graph(
        self, seeds, first_k: int = 10, second_k: int = 5
    ) -> list[tuple[int, str, str, int]]:
        """Return the (layer, source, target, rank) edges of the two-layer nearest-neighbour graph."""
        edges = [
            (1, src, dst, rank)
            for src in seeds
            for rank, dst in enumerate(self.nearest(src, first_k), 1)
        ]
        targets = {edge[2] for edge in edges}
        return edges + [
            (2, src, dst, rank)
            for src in targets
            for rank, dst in enumerate(self.nearest(src, second_k), 1)
        ]


def count_seed_mentions(data_dir: str, words, day: str = "2018-07-15") -> Counter:
    rows = read_rows(data_dir, "news_topics")
    prefixes = (
        name.split("#")[0]
        for _, time, name in rows
        if name is not None and str(time).startswith(day)
    )
    return Counter(prefix for prefix in prefixes if prefix in words)


def detect_communities(
    edges, seeds, iterations: int = 10
) -> list[tuple[str, str, int]]:
    adjacency = defaultdict(set, {seed: {seed} for seed in seeds})
    for src, dst in edges:
        adjacency[src] |= {src, dst}
        adjacency[dst] |= {src, dst}
    labels = {word: word for word in adjacency}
    for _ in range(iterations):
        votes = {
            word: Counter(labels[other] for other in neighbours)
            for word, neighbours in adjacency.items()
        }
        labels = {
            word: min((-count, label) for label, count in counts.items())[1]
            for word, counts in votes.items()
        }
    sizes = Counter(labels.values())
    return [(word, label, sizes[label]) for word, label in labels.items()]


def page_rank(edges, seeds: dict[str, int], iterations: int = 20) -> dict[str, float]:
    edges = set(edges)
    out_degree = Counter(src for src, _ in edges)
    restart = {
        word: seeds.get(word, 0) / sum(seeds.values())
        for word in set(seeds).union(*edges)
    }
    scores = restart
    for _ in range(iterations):
        inflow = Counter()
        for src, dst in edges:
            inflow[dst] += scores[src] / out_degree[src]
        dangling_mass = sum(
            score for word, score in scores.items() if not out_degree[word]
        )
        scores = {
            word: 0.15 * prob + 0.85 * (inflow[word] + dangling_mass * prob)
            for word, prob in restart.items()
        }
    return scores


def compute_bfs_depths(adjacency, seeds) -> list[tuple[str, int, str]]:
    """Run a breadth-first search per seed and return (word, depth, nearest seed), breaking ties by smallest seed."""
    best = {}
    for seed in seeds:
        visited, frontier, depth = {seed}, {seed}, 0
        while frontier:
            for word in frontier:
                best[word] = min(best.get(word, (depth, seed)), (depth, seed))
            frontier = {
                target for word in frontier for target in adjacency.get(word, [])
            } - visited
            visited, depth = visited | frontier, depth + 1
    return [(word, *depth_and_seed) for word, depth_and_seed in best.items()]


def overlap_lift(vectors, texts: list[list[str]]) -> float:
    """Return the mean Jaccard similarity of nearest neighbours' document sets, divided by the all-pairs mean."""
    cosines = CosineMatrix(vectors)
    term_doc = np.zeros((len(cosines.words), len(texts)), np.float32)
    for column, words in enumerate(texts):
        term_doc[
            [cosines.place[word] for word in words if word in cosines.place], column
        ] = 1
    intersections = term_doc @ term_doc.T
    doc_freqs = term_doc.sum(axis=1)
    jaccard = intersections / (doc_freqs[:, None] + doc_freqs - intersections)
    np.fill_diagonal(cosines.matrix, -2)
    nearest = np.argpartition(-cosines.matrix, 10, axis=1)[:, :10]
    baseline = (jaccard.sum(dtype=np.float64) - len(doc_freqs)) / (
        len(doc_freqs) * (len(doc_freqs) - 1)
    )
    return float(np.take_along_axis(jaccard, nearest, axis=1).mean() / baseline)
