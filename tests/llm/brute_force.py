"""Brute-force reference implementations of the operators, over (id, text) pairs."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

import tiktoken
from tokenizers import Tokenizer

from tallyhouse.llm.byte_bpe import Vocabulary
from tallyhouse.llm.corpus import RANK_FILE, TOKENIZER_FILE, tokenizer_path
from tallyhouse.llm.pre_tokens import PATTERN
from tests.llm.corpora import ascii_lower, min_id, split_words


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def copies(docs: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, min_id(ids), len(ids), i == ids.index(min_id(ids)), sha256(text))
        for text, ids in groups.items()
        for i, doc_id in enumerate(ids)
    ]


def jaccard_clusters(
    docs: list[tuple], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    def build_shingles(text: str | None) -> set[tuple]:
        words = split_words(ascii_lower(text or ""))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingles = [build_shingles(text) for _, text in docs]
    clusters = [{i} for i in range(len(docs))]
    degrees = Counter()
    numerator, denominator = threshold.as_integer_ratio()
    for i, j in combinations(range(len(docs)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and denominator * overlap >= numerator * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            degrees.update([i, j])
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    return [
        (
            doc_id,
            len(shingles[i]),
            min_id(docs[member][0] for member in clusters[i]),
            degrees[i],
        )
        for i, (doc_id, _) in enumerate(docs)
    ]


def remove_duplicate_lines(docs: list[tuple], indexed_docs: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owners = {
        k: min_id(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 10 and len(ids) >= 2
    }
    result = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        keep_mask = [owners.get(normalize(line), doc_id) == doc_id for line in lines]
        deduped_text = "\n".join(line for line, keep in zip(lines, keep_mask) if keep)
        result.append(
            (
                doc_id,
                deduped_text,
                len(lines),
                [i for i, keep in enumerate(keep_mask) if not keep],
            )
        )
    return result


def quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def water_filling(sizes: dict, weights: dict, budget: float, max_epochs: int) -> dict:
    targets, remaining = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source, 0) > 0}
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        capped = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not capped:
            break
        targets |= {source: float(max_epochs * sizes[source]) for source in capped}
        remaining, uncapped = (
            remaining - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


@cache
def rank_encoding(name: str = RANK_FILE) -> tiktoken.Encoding:
    ranks = Vocabulary.from_file(tokenizer_path(name)).ranks
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
