"""Test built-in corpus queries against reference implementations on sample, edge-case and empty tables."""

import base64
import hashlib
import re
import struct
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from marketlens.llm import byte_bpe, queries
from marketlens.llm.cli import main
from tests.llm import plain
from tests.llm.samples import normalise_rows
from tests.support.tables import assert_same_rows


def read_row_tuples(input_dir, table_name, *columns):
    table = pq.read_table(f"{input_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def pack_little_endian(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.fixture
def docs(corpus_dir):
    return read_row_tuples(corpus_dir, "documents", "doc_id", "text")


def test_quality_verdicts_match_reference_text_statistics(spark, corpus_dir, docs):
    rows = queries.quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (doc_id, *plain.text_statistics(text).values()) for doc_id, text in docs
    ]
    assert normalise_rows(row[:7] for row in rows) == normalise_rows(expected)
    assert all(
        row.kept == (not row.base_failed and row.log_ratio >= -0.2) for row in rows
    )


def test_url_verdicts_use_longest_matching_rule(spark, corpus_dir):
    pages = read_row_tuples(corpus_dir, "pages", "page_id", "url")
    expected = [
        (page_id, *plain.url_verdict(url, queries.URL_RULES)) for page_id, url in pages
    ]
    assert normalise_rows(
        queries.url_verdicts(spark, corpus_dir).collect()
    ) == normalise_rows(expected)


def test_every_document_gets_a_quality_score(spark, corpus_dir, docs):
    rows = queries.quality_scores(spark, corpus_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in docs)
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)


def test_packing_splits_documents_into_power_of_two_pieces(spark, corpus_dir, docs):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.PACKING_TOKENIZER))
    expected = []
    for doc_id, text in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(token_ids):
            length = min(2048, 1 << (len(token_ids) - start).bit_length() - 1)
            checksum = zlib.crc32(pack_little_endian(token_ids[start : start + length]))
            expected.append((doc_id, start, length, checksum, len(token_ids)))
            start += length
    rows = queries.packed_pieces(spark, corpus_dir).orderBy("sequence_id").collect()
    assert normalise_rows(row[:5] for row in rows) == normalise_rows(expected)
    assert [row[5:] for row in rows] == [
        (sequence_id, 0) for sequence_id in range(len(rows))
    ]
    assert [row.length for row in rows] == sorted(
        (row.length for row in rows), reverse=True
    )


def test_every_row_is_clustered_with_its_exact_duplicates(spark, corpus_dir, docs):
    rows = queries.duplicate_classes(spark, corpus_dir).collect()
    id_counts = Counter(doc_id for doc_id, _ in docs)
    assert Counter(row.doc_id for row in rows) == id_counts
    assert {row.class_id for row in rows} == {
        row[0] for row in rows if row[0] == row.class_id
    }
    cluster_ids = {
        doc_id: cluster_id for doc_id, cluster_id in rows if id_counts[doc_id] == 1
    }
    assert all(cluster_id <= doc_id for doc_id, cluster_id in cluster_ids.items())
    text_cluster_pairs = {
        (text, cluster_ids[doc_id]) for doc_id, text in docs if doc_id in cluster_ids
    }
    assert len(text_cluster_pairs) == len(dict(text_cluster_pairs))


def test_licence_findings_include_every_base_phrase_match(spark, corpus_dir, docs):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    expected = []
    for doc_id, text in docs:
        n_words, matches = plain.find_phrase_positions(text, phrases)
        position_range = (matches[0][0], matches[-1][0]) if matches else (None, None)
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append((doc_id, n_words, len(matches), *position_range, labels))
    rows = queries.licence_findings(spark, corpus_dir).collect()
    assert normalise_rows(row[:6] for row in rows) == normalise_rows(expected)
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_passage_removals_match_brute_force_reference(spark, corpus_dir, docs):
    expected = []
    for (doc_id, text), remaining_words in zip(
        docs, plain.remove_duplicate_spans(docs, 13)
    ):
        n_words = len(plain.split_words(text))
        expected.append(
            (
                doc_id,
                n_words,
                n_words - len(remaining_words),
                sha256(" ".join(remaining_words).encode()),
            )
        )
    rows = queries.passage_removals(spark, corpus_dir).collect()
    assert normalise_rows(rows) == normalise_rows(expected)


def test_tokens_match_tiktoken_and_round_trip(spark, corpus_dir, docs):
    ranks = byte_bpe.read_ranks(queries.tokenizer_path(queries.BYTE_RANKS))
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in docs:
        token_ids = reference_encoding.encode_ordinary(text or "")
        content = (text or "").encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(pack_little_endian(token_ids)),
                sha256(content),
            )
        )
    rows = queries.token_round_trips(spark, corpus_dir).collect()
    assert normalise_rows(rows) == normalise_rows(expected)


def test_archived_pages_round_trip_with_duplicates_as_revisit_records(
    spark, corpus_dir
):
    pages = [
        (page_id, (html or "").encode())
        for page_id, html in read_row_tuples(corpus_dir, "pages", 0, "html")
    ]
    expected = []
    for page_id, payload in pages:
        matching_ids = [
            other_id
            for other_id, content in pages
            if content == payload and other_id is not None
        ]
        canonical_id = max(matching_ids, default=None)
        record_fields = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *record_fields))
    rows = queries.archived_pages(spark, corpus_dir).collect()
    assert normalise_rows(rows) == normalise_rows(expected)


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (queries.url_verdicts, "pages", queries.URL_VERDICTS_SQL),
        (queries.passage_removals, "documents", queries.PASSAGE_REMOVALS_SQL),
        (queries.archived_pages, "pages", queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["urls", "passages", "archive"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, table, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{corpus_dir}/{table}.parquet'"
        )
        expected = pa.table(connection.sql(sql))
    actual = query(spark, corpus_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def test_cli_writes_query_result(spark, odd_dir, tmp_path):
    main(["url_verdicts", "--data", odd_dir, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(
        read_row_tuples(odd_dir, "pages", "url")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.url_verdicts,
        queries.licence_findings,
        queries.document_fingerprints,
    ],
)
def test_native_query_plan_has_no_python_udfs(spark, sample_dir, query):
    plan = query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|NestedLoop|from_json", plan)
