"""Queries that run the corpus operators with production settings on a folder of tables.

Where an operator outputs text or tokens, the report contains their digests instead.
"""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, tables, warc, warc_format
from marketlens.llm.expressions import WORD_PATTERN, extract_words
from marketlens.llm.fingerprints import OnePermutationMinHash
from marketlens.llm.frames import with_columns_evaluated_once, with_join_hint
from marketlens.llm.licence_scan import scan_licences
from marketlens.llm.licence_templates import BASE_PHRASES, NOTICES
from marketlens.llm.near_duplicates import near_duplicate_classes
from marketlens.llm.packing import pack_documents
from marketlens.llm.quality_classifier import classify, fit_classifier, is_held_out
from marketlens.llm.quality_rules import (
    STATISTICS,
    fit_ngram_ratio,
    apply_quality_rules,
)
from marketlens.llm.substring_dedup import remove_repeated_passages
from marketlens.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from marketlens.sources.scratch import create_scratch_folder
from marketlens.sources.tables import create_literal_table

# Production URL rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def score_with_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply the quality rules, using documents whose quality labels are all 1 as the target."""
    trusted = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("worst"))
        .filter("worst = 1")
    )
    texts = docs.select("doc_id", "text")
    target = texts.join(with_join_hint(trusted.select("doc_id")), "doc_id", "semi")
    return apply_quality_rules(docs, fit_ngram_ratio(target, texts))


def score_with_classifier(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality classifier without the held-out fold, then score all documents."""
    return classify(
        docs, fit_classifier(docs, labels.filter(~is_held_out(F.col("doc_id"))))
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and checksum each piece's token ids."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pack_documents(docs, tokenizer_file, END_OF_DOCUMENT_ID).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, log-likelihood ratio and pass/fail flags."""
    docs = tables.read_documents(spark, data_dir).select("doc_id", "text")
    scored = score_with_rules(docs, tables.labels(spark, data_dir))
    return scored.select("doc_id", *STATISTICS, "base_failed", "kept", "log_ratio")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and best matching rule from `URL_RULES`."""
    pages = tables.read_pages(spark, data_dir).select("page_id", "url")
    return apply_url_rules(
        pages, create_literal_table(spark, URL_RULES, RULE_SCHEMA)
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, '{ALLOW}') AS verdict
FROM located LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's classifier score and whether it was held out from training."""
    docs = tables.read_documents(spark, data_dir).select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    scored = score_with_classifier(docs, tables.labels(spark, data_dir))
    return scored.select("doc_id", held_out, "score", "predicted")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_with_checksums(
        tables.read_documents(spark, data_dir), tokenizer_dir
    ).drop("token_ids")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its smallest id."""
    return near_duplicate_classes(tables.read_documents(spark, data_dir))


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's base licence phrase matches and list all detected licences."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    scanned = scan_licences(
        tables.read_documents(spark, data_dir), BASE_PHRASES + NOTICES
    )
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of removed duplicate words and a digest of the remainder."""
    deduplicated = remove_repeated_passages(
        tables.read_documents(spark, data_dir).select("doc_id", "text")
    )
    return with_columns_evaluated_once(deduplicated, kept=extract_words("text")).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


PASSAGE_REMOVALS_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
    FROM documents
),
words AS (SELECT doc, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS ahead
    FROM words
),
judged AS (
    SELECT *, len(ahead) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats
    FROM windows
),
kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (
        SELECT * FROM judged WINDOW covering AS (PARTITION BY doc ORDER BY place ROWS 12 PRECEDING)
        QUALIFY bool_or(repeats) OVER covering IS NOT TRUE
    )
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
"""


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash fingerprint for estimating pairwise similarity."""
    docs = tables.read_documents(spark, data_dir).select("doc_id", "text")
    return OnePermutationMinHash().add_to(docs).drop("text")


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    ranks = byte_bpe.read_ranks(tokenizer_path(BYTE_RANKS, tokenizer_dir))
    ids = F.col("token_ids")
    return byte_bpe.encode(tables.read_documents(spark, data_dir), ranks).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(byte_bpe.to_little_endian(ids, ranks), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back the record metadata. Fail on corrupt records."""
    archive_path = f"{create_scratch_folder(spark)}/warc"
    warc.write_warc(tables.read_pages(spark, data_dir), archive_path)
    corruption_error = F.raise_error(
        F.format_string("%s at byte %d of %s", "status", "offset", "file")
    )
    headers = F.when(F.col("status") == warc_format.OK, F.col("headers")).otherwise(
        corruption_error
    )
    is_revisit = headers["warc-type"] == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("bigint")
    return warc.read_warc(spark, archive_path).select(
        headers[warc.PAGE_ID.lower()].cast("bigint").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        headers[warc.REFERS_TO_PAGE_ID.lower()].cast("bigint").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = f"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS content, unhex(sha1(content))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY content) AS original
    FROM pages
)
SELECT page_id, strlen(content) AS payload_bytes,
    array_to_string([
        '{string.ascii_uppercase}234567'[1 + ('0b' || substr(bits, place, 5))::INTEGER]
        FOR place IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM payloads
"""
