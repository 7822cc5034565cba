"""Fixtures for the sample, edge-case and empty corpus datasets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import CLASHING_NAMES, EDGE_CASE_TEXTS, make_edge_case_documents

SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# These URLs and licence lines are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "http://",
    "http://org",
    "http://org/",
    "HTTPS://WWW.Example.ORG/es/a?next=http://com/de/",
    "http://example.org/ES/",
    "http://badexample.org/es/",
    "http://example.org/en/19#top",
    "http://example.org:8080/es/",
    "ftp://É..com/de/\r\nPage-ID: 5",
    "http://x.com?/de/",
    "http://" + "a." * 5000 + "com/fr/" + "b/" * 5000,
]
LICENCE_LINES = [
    "CC-BY cc by\ncc  BY. General public licensed, general PUBLIC license",
    "rights reserved; all all rights reserved all rights",
    "é cc by é, écc by, ALL RIGHTS RESERVED",
]


def write_corpus(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, schema)
        for column in CLASHING_NAMES:
            table = table.append_column(column, pa.repeat(7, len(rows)))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def sample_dir(market_dir):
    """Return the directory of the realistic web crawl dataset."""
    return market_dir


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    pages = [
        (page_id, *page)
        for page_id, page in enumerate(
            zip(EDGE_CASE_URLS, EDGE_CASE_TEXTS, strict=True)
        )
    ]
    duplicate_page = ("http://example.org/es/", "<p>same</p>\r\n\r\nWARC/1.1\r\n\r\n")
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=[
            *make_edge_case_documents(),
            *enumerate(LICENCE_LINES, 200),
            *[(None, "cc by")] * 2,
        ],
        labels=[
            (0, 0),
            (6, 0),
            (100, 1),
            (100, 1),
            (102, 1),
            (102, 0),
            (7, None),
            (None, 1),
        ],
        pages=[
            *pages,
            *[(page_id, *duplicate_page) for page_id in (None, 20, 20, 22, 22)],
            (None, None, "alone"),
        ],
    )


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("blank"))


@pytest.fixture(scope="session", params=["sample", "odd", "blank"])
def corpus_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
