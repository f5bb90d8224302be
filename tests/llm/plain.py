"""Brute-force reference implementations of the corpus operators, and small synthetic test corpora."""

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

DOCS_SCHEMA = "doc_id long, text string"

# Synthetic texts covering document edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "One",
    "one",
    "É é",
    "a b c",
    "😀 " * 150,
    "x" * 700,
    "\0" * 40,
]


def generate_words(
    seed, count, syllables=("ka", "lo", "mi", "né", "su", "Tor", "vex", "ul")
):
    """Return a list of ``count`` synthetic words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def replace_random_words(words, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words and return the joined text."""
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def build_duplicate_corpus():
    """Build a corpus of originals, exact and near duplicates, repeated passages and edge cases."""
    passage = " ".join(generate_words("passage", 60))
    texts = [" ".join(generate_words(seed, 30 + 7 * seed)) for seed in range(25)]
    texts += [
        replace_random_words(generate_words("large", 300), seed, seed % 6)
        for seed in range(60)
    ]
    texts += [
        replace_random_words(
            generate_words(seed % 10, 30 + 7 * (seed % 10)), seed, seed % 3
        )
        for seed in range(30)
    ]
    texts += [
        " ".join([*generate_words(-n, n), passage, *generate_words(-n - 99, n // 2)])
        for n in range(40)
    ]
    texts += [
        "echo " * 3000,
        passage + " " + passage,
        " ".join(generate_words("long", 20_000)),
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    return [(3 * index - 50, text) for index, text in enumerate(texts)]


def extract_words(text, pattern=rb"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").encode().lower())


def word_ngrams(words, width):
    if len(words) < width:
        return {tuple(words)} - {()}
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def classes(ids, are_linked):
    """Return, for each row, the minimum ID in its connected component and the row's degree."""
    components = [{row} for row in range(len(ids))]
    degrees = Counter()
    for left, right in combinations(range(len(ids)), 2):
        if are_linked(left, right):
            degrees.update((left, right))
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    min_ids = [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
    return [(min_ids[row], degrees[row]) for row in range(len(ids))]


def jaccard_join(docs, width, threshold):
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [word_ngrams(extract_words(text), width) for _, text in docs]

    def are_linked(left, right):
        intersection = len(shingle_sets[left] & shingle_sets[right])
        union = len(shingle_sets[left]) + len(shingle_sets[right]) - intersection
        return intersection and intersection >= Fraction(threshold) * union

    return [
        (doc_id, len(shingles), *link_info)
        for doc_id, shingles, link_info in zip(
            ids, shingle_sets, classes(ids, are_linked)
        )
    ]


def remove_repeats(docs, width):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    ngram_counts = Counter(
        data[i : i + width] for _, data in encoded for i in range(len(data) - width + 1)
    )
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if ngram_counts[data[start : start + width]] > 1:
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def unigram_scores(docs, is_held_out):
    tokenized_docs = [(doc_id, [*extract_words(text), None]) for doc_id, text in docs]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def benchmark_overlap(docs, items, width):
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    ngram_index = {}
    for item_id, text in items:
        for ngram in word_ngrams(extract_words(text, pattern), width):
            ngram_index.setdefault(ngram, set()).add(item_id)
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in docs:
        words, hit_positions, matched_ids = extract_words(text, pattern), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(words), len(hit_positions), sorted_ids, 20 * len(
            hit_positions
        ) >= len(words) and bool(hit_positions)


def sha256(data):
    return hashlib.sha256(data).hexdigest()
