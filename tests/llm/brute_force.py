"""Brute-force reference implementations of the corpus operators."""

import base64
import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, cycle
from operator import le, sub

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from lakeferry.llm import recipe


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def sentencepiece():
    return SentencePieceProcessor(
        model_file=recipe.get_tokenizer_path(recipe.COUNTING_TOKENIZER)
    )


def token_count(text):
    return len(sentencepiece().encode(text or ""))


@cache
def tokenizer(name):
    return Tokenizer.from_file(recipe.get_tokenizer_path(name))


def token_ids(text, name=recipe.PACKING_TOKENIZER):
    return [
        *tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        recipe.EOS_TOKEN_ID,
    ]


def ids_crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def fingerprint(text, shingle_words=3):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - shingle_words + 1, 1)) if tokens else []
    hashes = [
        xxh64_intdigest(b" ".join(tokens[i : i + shingle_words]), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbors, roots = defaultdict(list), {}
    for left, right in edges:
        neighbors[left].append(right)
        neighbors[right].append(left)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return roots


def hamming_distance(left, right):
    return ((left ^ right) % (1 << 64)).bit_count()


def near_duplicate_components(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    edges = (
        pair
        for pair in pairs
        if hamming_distance(*map(fingerprints.get, pair)) <= radius
    )
    return components(fingerprints, edges)


def nearest_neighbors(rows, queries, k):
    return [
        (query_id, rank, row_id, distance)
        for query_id, query in set(queries)
        for rank, (distance, row_id) in enumerate(
            sorted(
                (hamming_distance(query, code), row_id) for row_id, code in set(rows)
            )[:k],
            1,
        )
    ]


def mix_targets(source_sizes, weight_pattern=(5, 2, 1), scale=1.5, max_rate=2):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle(weight_pattern)))
    targets = {}
    while weights:
        remaining = scale * sum(source_sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [
            name for name in shares if shares[name] > max_rate * source_sizes[name]
        ]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = max_rate * source_sizes[name]
            del weights[name]
    return targets


def copies(doc_id, rate, seed=0):
    seed_hash = xxh64_intdigest(struct.pack("<q", seed), 42)
    doc_hash = xxh64_intdigest(struct.pack("<q", doc_id), seed_hash)
    return int(rate) + ((doc_hash >> 11) / 2**53 < rate % 1)


def quality_rule_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_capitals": len(re.findall("[A-Z]", text or "")),
        "n_digits": len(re.findall("[0-9]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {i + offset for i in repeat_starts for offset in range(8)}
        ),
    }


def archived_pages(pages):
    """Return the expected archive rows for ``{page_id: html}``.

    Each row holds the page ID, payload size, payload digest, record type and referenced page ID.
    """
    first_id_by_payload, rows = {}, []
    for page_id, html in sorted(pages.items()):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append((page_id, len(payload), digest, *type_and_ref))
    return rows


def phrase_counts(pairs, max_words=5):
    """Count the occurrences of each ``(lang, phrase)`` in the given ``(lang, text)`` pairs."""
    counts = Counter()
    for lang, text in pairs:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            tokens = words(segment)
            counts.update(
                ("und" if lang is None else lang, " ".join(tokens[i : i + size]))
                for size in range(1, max_words + 1)
                for i in range(len(tokens) - size + 1)
            )
    return counts


def collocations(pairs, min_count, subsumption_percent, per_lang):
    counts, rows = phrase_counts(pairs), []
    for lang in {lang for lang, _ in counts}:
        lang_counts = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }
        total_words = sum(
            count for phrase, count in lang_counts.items() if " " not in phrase
        )
        candidates = {
            phrase: n
            for phrase, n in lang_counts.items()
            if " " in phrase and n >= min_count
        }
        max_superphrase_counts, scored = Counter(), []
        for phrase, count in candidates.items():
            tokens = phrase.split(" ")
            for start, end in combinations(range(len(tokens) + 1), 2):
                if (subphrase := " ".join(tokens[start:end])) != phrase:
                    max_superphrase_counts[subphrase] = max(
                        max_superphrase_counts[subphrase], count
                    )
        for phrase, count in candidates.items():
            split_points = [i for i, char in enumerate(phrase) if char == " "]
            split_counts = [
                (lang_counts[phrase[:i]], lang_counts[phrase[i + 1 :]])
                for i in split_points
            ]
            scores = [
                1000 * count * total_words // (first * rest)
                for first, rest in split_counts
            ]
            if 100 * max_superphrase_counts[phrase] < subsumption_percent * count:
                min_index = scores.index(min(scores))
                scored.append(
                    (
                        phrase,
                        count,
                        *split_counts[min_index],
                        total_words,
                        scores[min_index],
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:per_lang], 1)]
    return rows


def split_prefix_middle_suffix(text, draws, unit="token"):
    """Split the text using two random draws and return the unit count, prefix, middle and suffix."""
    patterns = {"character": "(?s).", "token": "[A-Za-z]+|[^A-Za-z]", "line": ".*\n|.+"}
    units = re.findall(patterns[unit], text)
    start, end = sorted(draw % (len(units) + 1) for draw in draws)
    return len(units), *map("".join, (units[:start], units[start:end], units[end:]))


def fill_in_middle_example(doc_id, text, unit="token"):
    """Return a document's unit count, FIM format, prefix length, middle length and output text."""
    text = text or ""
    hash_key = f"1:{'' if doc_id is None else doc_id}"
    draws = struct.unpack(">4I", hashlib.sha256(hash_key.encode()).digest()[:16])
    unit_count, prefix, middle, suffix = split_prefix_middle_suffix(
        text, draws[:2], unit
    )
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return unit_count, "plain", None, None, text
    if draws[3] % 100 < 20:
        return (
            unit_count,
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        unit_count,
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def dot_product_packing(demands, capacities):
    """Bin-pack demands with the dot-product heuristic and return their sequence and token offset.

    Ties are broken in favor of the demand that appears first.
    """
    pending, placements, sequence, remaining = (
        dict(enumerate(demands)),
        {},
        0,
        list(capacities),
    )

    def score_item(item):
        terms = zip(pending[item], remaining, capacities)
        dot_product = sum(
            Fraction(demand * free, capacity**2) for demand, free, capacity in terms
        )
        return dot_product, -demands.index(pending[item]), -item

    while pending:
        if candidates := [
            item for item in pending if all(map(le, pending[item], remaining))
        ]:
            best = max(candidates, key=score_item)
            placements[best] = sequence, capacities[0] - remaining[0]
            remaining = list(map(sub, remaining, pending.pop(best)))
        else:
            sequence, remaining = sequence + 1, list(capacities)
    return [placements[item] for item in range(len(demands))]
