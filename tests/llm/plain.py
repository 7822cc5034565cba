"""Simple pure-Python reference implementations of the corpus operators."""

import re
from collections import Counter

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
LICENCE_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def text_statistics(text):
    words = split_words(text)
    counts = Counter(sliding_windows(words, 3))
    repeated_positions = {
        i + j
        for i, trigram in enumerate(sliding_windows(words, 3))
        if counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def url_verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), verdict == "block", rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (host, path, *max(matching_rules, default=(None, "allow"))[-2:])


def find_phrase_positions(text, phrases):
    words = LICENCE_WORD_PATTERN.findall(ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in phrases.items()
        for start, window in enumerate(sliding_windows(words, len(phrase.split())))
        if list(window) == phrase.split()
    ]
    return len(words), sorted(matches)


def remove_duplicate_spans(docs, width):
    """Yield the words of each (doc_id, text), minus windows also found under a smaller id."""
    min_id_by_window = {}
    for doc_id, text in sorted(
        (doc for doc in docs if doc[0] is not None), key=lambda doc: doc[0]
    ):
        for window in sliding_windows(split_words(text), width):
            min_id_by_window.setdefault(window, doc_id)
    for doc_id, text in docs:
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if doc_id is not None and min_id_by_window[window] < doc_id:
                removed_positions.update(range(start, start + width))
        yield [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, symbol_a in enumerate(a, 1):
        diagonal, costs[0] = costs[0], i
        for j, symbol_b in enumerate(b, 1):
            min_cost = min(
                costs[j] + 1, costs[j - 1] + 1, diagonal + (symbol_a != symbol_b)
            )
            diagonal, costs[j] = costs[j], min_cost
    return costs[-1]


def shingles(text):
    return sliding_windows(split_words(text), 5) or [tuple(split_words(text))]


def find_duplicate_clusters(docs):
    """Map each id to its cluster's smallest id, linking all pairs with edit similarity >= 0.8."""
    sequences = {doc_id: shingles((text or "").lower()) for doc_id, text in docs}
    shingle_counts = {
        doc_id: Counter(sequence) for doc_id, sequence in sequences.items()
    }
    cluster_ids = {doc_id: doc_id for doc_id in sequences}
    for a in sequences:
        for b in sequences:
            max_length = max(len(sequences[a]), len(sequences[b]))
            if (
                a >= b
                or cluster_ids[a] == cluster_ids[b]
                or shingle_counts[a].keys().isdisjoint(shingle_counts[b])
            ):
                continue
            if 5 * (shingle_counts[a] & shingle_counts[b]).total() < 4 * max_length:
                continue
            if 5 * edit_distance(sequences[a], sequences[b]) <= max_length:
                low, high = sorted([cluster_ids[a], cluster_ids[b]])
                cluster_ids = {
                    doc_id: low if cluster_id == high else cluster_id
                    for doc_id, cluster_id in cluster_ids.items()
                }
    return cluster_ids
