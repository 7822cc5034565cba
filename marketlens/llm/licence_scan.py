"""Licence notice detection using a positional inverted index of each template's rarest words.

Template words are weighted by their inverse document frequency (IDF) in the corpus, and those with
the highest weights are indexed with their offsets. For each occurrence of an indexed word in a
document, each posting votes for the start position it implies for its template. Positions with
enough votes are verified against the template's required phrases. Only the sparse index hits are
shuffled, never the full texts.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.expressions import (
    ascii_lower,
    large_literal,
    token_pattern,
    total,
    extract_words,
)
from marketlens.llm.frames import with_columns_evaluated_once, with_join_hint
from marketlens.llm.licence_templates import BASE_PHRASES, NOTICES, Template
from marketlens.sources.scratch import materialise_to_parquet

# A word is a run of letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
WORD_PATTERN = token_pattern(
    char for char in map(chr, range(128)) if not char.isalnum()
)

_INDEX_TYPE = """array<struct<
    template: int, label: string, length: int, min_votes: int, key_phrases: array<string>,
    terms: array<struct<word: string, weight: bigint>>,
    postings: array<struct<word: string, offset: int>>
>>"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = BASE_PHRASES + NOTICES,
    max_indexed_words: int = 4,
    min_votes: int = 2,
    min_score: float = 0.5,
) -> DataFrame:
    """Scan each row's full `text` and return `doc_id`, `n_words` and `matches` sorted by position.

    Each match has a zero-based word offset `start`, the `template` index, its `label`, and a
    `score`: the fraction of the template's IDF weight found in the matched span. The rarer half of
    a template's words is indexed, up to `max_indexed_words`, with earlier words preferred on ties.
    A match requires `min_votes` indexed words at their exact offsets (or all of them, if there are
    fewer), every key phrase, and a score of at least `min_score`.

    Returns one row per input row, even for null or duplicate ids. A null text has no words and no
    matches. Other columns are ignored. Raises ValueError if a template has no words.
    """
    if not all(_split_words(template.wording) for template in templates):
        raise ValueError("every template needs at least one word")
    keyed = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key"), "text"
    )
    tokenized = with_columns_evaluated_once(
        keyed, words=extract_words(ascii_lower("text"), WORD_PATTERN)
    ).drop("text")
    vocabulary = sorted(
        {word for template in templates for word in _split_words(template.wording)}
    )
    weights = _compute_idf(tokenized, vocabulary)
    entries = [
        _build_index_entry(template_id, template, weights, max_indexed_words, min_votes)
        for template_id, template in enumerate(templates)
    ]
    n_words = F.size("words").cast("bigint").alias("n_words")
    scanned = materialise_to_parquet(
        tokenized.select(
            "key", n_words, _find_index_hits(F.col("words"), entries).alias("hits")
        )
    )
    index = docs.sparkSession.range(1).select(
        F.inline(large_literal(entries, _INDEX_TYPE))
    )
    postings = with_join_hint(index.select("*", F.inline("postings")).drop("postings"))
    candidates = _verify_candidate_positions(
        scanned.select("key", F.inline("hits")), postings
    )
    match = F.struct(
        F.greatest("start", F.lit(0)).alias("start"), "template", "label", "score"
    )
    matches = (
        candidates.filter(F.col("score") >= min_score)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
    return scanned.join(matches, "key", "left").select(
        "key.doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(tokenized: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Return the smoothed IDF of each vocabulary word over all documents, scaled by 1000."""
    doc_terms = F.array_distinct(F.filter("words", lambda word: word.isin(vocabulary)))
    # Append an empty-string sentinel to every document to get the document count in the same pass.
    exploded = tokenized.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
    doc_freqs = dict(exploded.groupBy("word").count().collect())
    return {
        word: round(
            1000
            * (1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0))))
        )
        for word in vocabulary
    }


def _build_index_entry(
    template_id: int,
    template: Template,
    weights: dict[str, int],
    max_indexed_words: int,
    min_votes: int,
) -> dict:
    words = _split_words(template.wording)
    by_rarity = sorted(enumerate(words), key=lambda item: -weights[item[1]])
    rarest = by_rarity[: max(1, min(max_indexed_words, len(words) // 2))]
    phrases = template.key_phrases or [template.wording]
    return {
        "template": template_id,
        "label": template.label,
        "length": len(words),
        "min_votes": min(min_votes, len(rarest)),
        "key_phrases": [f" {' '.join(_split_words(phrase))} " for phrase in phrases],
        "terms": [
            {"word": word, "weight": weights[word]} for word in dict.fromkeys(words)
        ],
        "postings": [{"word": word, "offset": offset} for offset, word in rarest],
    }


def _find_index_hits(words: Column, entries: list[dict]) -> Column:
    """Return each indexed `word` in a text, its position and the `context` a match could span."""
    radius_by_word = {
        posting["word"]: entry["length"] - 1
        for entry in sorted(entries, key=lambda entry: entry["length"])
        for posting in entry["postings"]
    }

    def build_hit(word: Column, position: Column) -> Column:
        radius = large_literal(radius_by_word, "map<string, int>")[word]
        context_start = F.greatest(position - radius, F.lit(0))
        context = F.slice(words, context_start + 1, 2 * radius + 1).alias("context")
        hit = F.struct(
            word.alias("word"),
            position.alias("place"),
            context_start.alias("first"),
            context,
        )
        return F.when(word.isin(list(radius_by_word)), hit)

    return F.array_compact(F.transform(words, build_hit))


def _verify_candidate_positions(hits: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the scored start positions that have enough votes and all required key phrases."""
    start = F.col("place") - F.col("offset")
    # A notice at the beginning of a text may be missing its first words, making `start` negative.
    num_truncated = F.greatest(-start, F.lit(0))
    span = F.slice(
        "context",
        start + num_truncated - F.col("first") + 1,
        F.col("length") - num_truncated,
    )
    votes = with_columns_evaluated_once(
        hits.join(postings, "word"), start=start.cast("bigint"), span=span
    )

    padded_span = F.concat(F.lit(" "), F.concat_ws(" ", "span"), F.lit(" "))
    matched_terms = F.filter(
        "terms", lambda term: F.array_contains("span", term["word"])
    )
    score = total(matched_terms["weight"]) / total(F.col("terms.weight"))
    return (
        votes.filter(
            F.forall("key_phrases", lambda phrase: padded_span.contains(phrase))
        )
        .groupBy("key", "start", "template", "label", "min_votes")
        .agg(
            F.size(F.collect_set("offset")).alias("votes"), F.max(score).alias("score")
        )
        .filter(F.col("votes") >= F.col("min_votes"))
    )
