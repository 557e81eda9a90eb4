"""Brute-force reference implementations of the text operators."""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
END_SENTINEL = object()

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(LOWER_CASE) if lower else text or "",
    )


def shingles(text: str | None, lower: bool = True) -> frozenset:
    tokens = words(text, lower)
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def near_duplicate_components(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    pairs = combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    return components(
        sets,
        [
            (a, b)
            for a, b in pairs
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
        ],
    )


def repetition_metrics(text: str | None, ngram_sizes=(2, 3, 5, 7, 10)) -> dict:
    tokens = words(text)
    word_chars = sum(map(len, tokens))
    lines = [line for line in (text or "").split("\n") if words(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())
    metrics = {
        "n_words": len(tokens),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(duplicate_lines),
        "line_coverage": sum(
            len(word) for line in duplicate_lines for word in words(line)
        )
        / max(word_chars, 1),
    }
    for n in ngram_sizes:
        ngrams = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
        counts = Counter(ngrams)
        covered = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
        metrics[f"coverage_{n}"] = sum(len(tokens[i]) for i in covered) / max(
            word_chars, 1
        )
        if n == 3:
            metrics["n_repeat_words"] = len(covered)
    return metrics


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = []
    for pii_type, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                pii_type == "email"
                or (
                    pii_type == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (
                    pii_type == "card"
                    and 14 <= len(digits) <= 19
                    and passes_luhn(digits)
                )
                or (pii_type == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((pii_type, *match.span()))
    return sorted(spans, key=lambda span: span[1])


class SuffixTree:
    """Dictionary-backed probabilistic suffix tree that scores each token using its longest matching context."""

    def __init__(self, texts, max_depth=3, min_count=2, discount=0.75):
        self.max_depth = max_depth
        counts = Counter(ngram for text in texts for ngram in self._grams(text))
        self.words = {
            ngram[0]: count for ngram, count in counts.items() if len(ngram) == 1
        }
        self.n_tokens = sum(self.words.values())
        self.mass = self.n_tokens + 0.5 * (len(self.words) + 1)
        self.followers = defaultdict(dict)
        for ngram, count in counts.items():
            if len(ngram) > 1 and count >= min_count:
                self.followers[ngram[:-1]][ngram[-1]] = (count - discount) / counts[
                    ngram[:-1]
                ]
        self.back_off, self.nodes = {}, {()}
        for context, token_probs in list(self.followers.items()):
            lower_order_probs = {
                token: self.probability(context[1:], token) for token in token_probs
            }
            remaining_mass = 1 - sum(token_probs.values())
            self.back_off[context] = remaining_mass / (
                1 - sum(lower_order_probs.values())
            )
            divergence = sum(
                p * math.log(p / lower_order_probs[token])
                for token, p in token_probs.items()
            )
            divergence += remaining_mass * math.log(self.back_off[context])
            if (
                counts[context] * divergence
                > len(token_probs) * math.log(self.n_tokens) / 2
            ):
                self.nodes |= {
                    context[a:b] for a, b in combinations(range(len(context) + 1), 2)
                }

    def _grams(self, text):
        tokens = (END_SENTINEL, *words(text, lower=True), END_SENTINEL)
        for end in range(2, len(tokens) + 1):
            yield from (
                tokens[end - n : end]
                for n in range(1, min(self.max_depth + 1, end) + 1)
            )

    def probability(self, context: tuple, token) -> float:
        if not context:
            return (self.words.get(token, 0) + 0.5) / self.mass
        return self.followers[context].get(token) or self.back_off[
            context
        ] * self.probability(context[1:], token)

    def score(self, text: str | None) -> dict:
        tokens = (END_SENTINEL, *words(text, lower=True), END_SENTINEL)
        contexts = [
            next(
                tokens[i:end]
                for i in range(max(end - self.max_depth, 0), end + 1)
                if tokens[i:end] in self.nodes
            )
            for end in range(1, len(tokens))
        ]
        return {
            "n_tokens": len(contexts),
            "n_known": sum(token in self.words for token in tokens[1:]),
            "base_score": sum(
                math.log10(self.probability((), token)) for token in tokens[1:]
            ),
            "score": sum(
                math.log10(self.probability(*pair))
                for pair in zip(contexts, tokens[1:])
            ),
            "mean_depth": sum(map(len, contexts)) / len(contexts),
        }
