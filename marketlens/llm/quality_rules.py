"""Quality rules based on text statistics and a likelihood ratio against a trusted corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. Their counts in a trusted target
corpus and in the raw corpus give two multinomials, and a document's score is its log-likelihood
ratio between the two per n-gram (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). Fitting shuffles only bucket counts, and scoring needs no shuffle.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.expressions import (
    WORD_PATTERN,
    large_literal,
    let,
    null_to_empty,
    total,
    extract_words,
)
from marketlens.llm.frames import (
    with_columns_evaluated_once,
    restore_columns,
    stash_columns,
)
from marketlens.sources.scratch import checkpoint_with_metrics

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 3

# Weights are stored as integer thousandths of a nat so that scores are identical across machines.
_UNITS_PER_NAT = 1000


class NgramRatio(NamedTuple):
    """Per-bucket log ratio of target corpus probability to raw corpus probability."""

    weights: list[int]

    def score(self, words: Column) -> Column:
        """Return the mean log ratio per n-gram in nats, or 0 if there are no words."""

        def sum_weights(weights: Column) -> Column:
            def score_word(word: Column, index: Column) -> Column:
                unigram, bigram = _ngram_buckets(
                    word, F.get(words, index + 1), len(self.weights)
                )
                return weights[unigram] + weights[bigram]

            return total(F.transform(words, score_word))

        n_ngrams = 2.0 * F.greatest(F.size(words), F.lit(1))
        return (
            let(large_literal(self.weights, "array<int>"), sum_weights)
            / n_ngrams
            / _UNITS_PER_NAT
        )


def fit_ngram_ratio(
    target: DataFrame, raw: DataFrame, buckets: int = 1 << 16, smoothing: float = 5.0
) -> NgramRatio:
    """Fit bucket weights from the n-gram counts of the `text` column in both corpora.

    Raw counts are scaled to the target's size and `smoothing` is added to both, so a bucket with
    too little target data gets a weight near 0. If either corpus has no words, all weights are 0.
    Null texts are ignored, and duplicate rows are counted each time.
    """
    corpora = target.select("text", F.lit(1).alias("trusted")).union(
        raw.select("text", F.lit(0))
    )
    tokenized = with_columns_evaluated_once(corpora, word=extract_words("text"))
    next_words = F.slice("word", 2, F.size("word")).alias("next")
    bigrams = tokenized.select("trusted", F.inline(F.arrays_zip("word", next_words)))
    bucket = F.explode(F.array(*_ngram_buckets(F.col("word"), F.col("next"), buckets)))
    counts = (
        bigrams.select("trusted", bucket.alias("bucket"))
        .groupBy("bucket")
        .agg(F.sum("trusted").alias("target"), F.sum(1 - F.col("trusted")).alias("raw"))
    )
    counts, totals = checkpoint_with_metrics(
        counts, target=F.sum("target"), raw=F.sum("raw")
    )
    if not (totals["target"] and totals["raw"]):
        return NgramRatio([0] * buckets)
    expected = F.col("raw") * (totals["target"] / totals["raw"])
    log_ratio = F.log((F.col("target") + smoothing) / (expected + smoothing))
    weights = dict(
        counts.select(
            "bucket", F.round(log_ratio * _UNITS_PER_NAT).cast("int")
        ).collect()
    )
    return NgramRatio([weights.get(bucket, 0) for bucket in range(buckets)])


def apply_quality_rules(
    docs: DataFrame,
    model: NgramRatio,
    min_log_ratio: float = -0.2,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add statistics over the full `text`, its `log_ratio` and pass/fail flags to each row.

    - `n_words`, `word_chars`: the number of words and their total length in code points.
    - `n_symbols`: characters among `#*$%&|<>`.
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: words in a three-word window that occurs twice or more in the text.
    - `base_failed`: fewer than `min_words` words, or more than `max_repeat_percent` repeated.
    - `kept`: not `base_failed`, and a `log_ratio` of at least `min_log_ratio`. The default is
      negative because an already clean corpus scores around 0, with some noise.

    Rows are scored independently, so null or duplicate ids have no effect. Null text is treated as
    empty and fails the word count check. Other columns are preserved unless an output column has
    the same name.
    """
    words = F.col("words")
    rows = with_columns_evaluated_once(
        stash_columns(docs, text=null_to_empty("text")), words=extract_words("text")
    )
    rows = with_columns_evaluated_once(rows, windows=_sorted_windows(words))
    with_stats = with_columns_evaluated_once(
        rows,
        n_words=F.size(words).cast("bigint"),
        word_chars=F.length(F.concat_ws("", words)).cast("bigint"),
        n_symbols=F.regexp_count("text", F.lit(_SYMBOL_PATTERN)).cast("bigint"),
        n_dup_lines=_count_duplicate_lines(F.col("text")).cast("bigint"),
        n_repeat_words=_count_words_in_repeats(F.col("windows")),
        log_ratio=model.score(words),
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    with_flags = with_stats.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= min_log_ratio)}
    )
    return restore_columns(with_flags, *STATISTICS, "base_failed", "kept", "log_ratio")


def _ngram_buckets(
    word: Column, next_word: Column, buckets: int
) -> tuple[Column, Column]:
    """Return a word's unigram and bigram buckets. A null `next_word` marks the end of the text."""
    return F.pmod(F.hash(word), buckets), F.pmod(
        F.hash(word, null_to_empty(next_word)), buckets
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _sorted_windows(words: Column) -> Column:
    """Return each window's `words` and `start`, sorted so that equal windows are adjacent."""
    n_windows = F.greatest(F.size(words) - (_REPEAT_WINDOW - 1), F.lit(0))
    windows = F.arrays_zip(
        *(F.slice(words, offset + 1, n_windows) for offset in range(_REPEAT_WINDOW))
    )
    starts = F.slice(F.sequence(F.lit(0), n_windows), 1, n_windows)
    return F.sort_array(F.arrays_zip(windows.alias("words"), starts.alias("start")))


def _count_words_in_repeats(windows: Column) -> Column:
    def find_repeat_starts(equals_next: Column) -> Column:
        return F.filter(
            windows["start"], lambda _, i: equals_next[i] | F.get(equals_next, i - 1)
        )

    def count_covered_words(starts: Column) -> Column:
        def count_words_until_next(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(_REPEAT_WINDOW))

        return total(F.transform(starts, count_words_until_next))

    equals_next = F.transform(
        windows, lambda window, i: window["words"] == F.get(windows, i + 1)["words"]
    )
    return let(F.sort_array(let(equals_next, find_repeat_starts)), count_covered_words)
