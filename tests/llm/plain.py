"""Naive reference implementations of the corpus operators, and synthetic text generators."""

import collections
import itertools
import math
import random
import re
import string

import numpy as np

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def generate_words(seed, count, alphabet="abcdefghijklmnop"):
    """Return a list of ``count`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def replace_words(words, *positions):
    """Return a copy of ``words`` with a different word at each of the given positions."""
    return [
        f"{word}x{pos}" if pos in positions else word for pos, word in enumerate(words)
    ]


def words_of(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def overlaps(text, item, window=13, substitutions=2, min_words=8):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (t or "").lower()) for t in (text, item)
    )
    if len(item_words) < window:
        window, substitutions = len(item_words), 0
    if len(item_words) < min_words or len(doc_words) < window:
        return False
    equal = np.array(doc_words)[:, None] == np.array(item_words)
    rows = len(doc_words) - window + 1
    columns = len(item_words) - window + 1
    matched = sum(
        equal[k : k + rows, k : k + columns].astype(np.int8) for k in range(window)
    )
    return bool((matched >= window - substitutions).any())


def unigram_scores(training, texts):
    """Return each text's token count, known token count and add-one smoothed log10 probability."""
    counts = collections.Counter(
        token for text in training for token in [*words_of(text), None]
    )
    total = counts.total() + len(counts) + 1
    freqs = ([counts[token] for token in [*words_of(text), None]] for text in texts)
    return [
        (len(c), sum(map(bool, c)), sum(math.log10((n + 1) / total) for n in c))
        for c in freqs
    ]


def remove_repeated_spans(texts, length):
    """Return the removed spans and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(b[i : i + length]) for i in range(len(b) - length + 1)] for b in encoded
    ]
    counts = collections.Counter(itertools.chain.from_iterable(windows))
    results = []
    for data, hashes in zip(encoded, windows):
        removed = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                removed[start : start + length] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        remaining = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append((list(map(tuple, spans.tolist())), remaining))
    return results


def count_repeated_words(texts, length):
    """Count the words in each text that are covered by a repeated n-gram of ``length`` words."""
    tokenized = map(words_of, texts)
    ngrams = [
        [tuple(w[i : i + length]) for i in range(len(w) - length + 1)]
        for w in tokenized
    ]
    counts = collections.Counter(itertools.chain.from_iterable(ngrams))
    starts = ([i for i, ngram in enumerate(doc) if counts[ngram] > 1] for doc in ngrams)
    return [
        len({start + offset for start in doc for offset in range(length)})
        for doc in starts
    ]


def shingles(text, size):
    words = words_of(text)
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_near_duplicate_groups(docs, shingle_size):
    """Return (id, shingle count, component id, keep flag) rows by all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in docs}
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in itertools.combinations(shingle_sets.items(), 2)
        if 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b), 1)
        and 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b))
    ]
    components = find_connected_components(shingle_sets, edges)
    return [
        (i, len(shingle_sets[i]), components[i], components[i] == i) for i, _ in docs
    ]


def find_pii_spans(text):
    """Return (kind, start, end) for each high-confidence PII match."""

    def is_valid(kind, value):
        digits = [int(digit) for digit in re.sub("[^0-9]", "", value)]
        if kind == "ip":
            return all(float(part) <= 255 for part in value.split("."))
        if kind == "card":
            checksum = sum(digits[::-2]) + sum(
                sum(divmod(2 * d, 10)) for d in digits[-2::-2]
            )
            return 16 <= len(digits) <= 19 and checksum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def find_nearest_neighbours(vectors, query_ids, k):
    """Return the top-k (id, inner product) pairs for each query, excluding the query itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours = {}
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], float)).cumsum(1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        neighbours[query_id] = [(int(ids[i]), float(scores[i])) for i in top_k]
    return neighbours
