"""Test licence notice detection on synthetic texts."""

import pytest

from marketlens.llm.licence_scan import scan_licences
from marketlens.llm.licence_templates import NOTICES, Template
from tests.llm.samples import make_df, generate_prose


def scan_licence_labels(spark, texts, **options):
    rows = (
        scan_licences(make_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [{match.label for match in row.matches} for row in rows]


def test_finds_every_notice_at_correct_offset_in_long_text(spark, any_join):
    prefix = generate_prose(0, 2000)
    suffix = generate_prose(1, 30)
    texts = [f"{prefix}\n{notice.wording.upper()}\n{suffix}" for notice in NOTICES]
    for row in scan_licences(make_df(spark, enumerate(texts)), NOTICES).collect():
        assert (2000, row.doc_id, NOTICES[row.doc_id].label, 1.0) in row.matches


def test_fuzzy_match_requires_key_phrases_and_word_positions(spark):
    expected = {
        "Distributed under our Apache Licence (version 2.0).": {"apache-2.0"},
        "Apache License, Version 2.0": {"apache-2.0"},
        "Licensed under the Apache License, Version 1.1": set(),
        "Version 2.0 of the licensed server, under Apache": set(),
        "MIT License": {"mit"},
        "Kaffee mit Milch, under the license": set(),
        "Under the GNU General Public License, version 3.": {"gpl", "gpl-3.0"},
        "Under the GNU Lesser General Public License, version 3.": {"gpl", "lgpl"},
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
        generate_prose(2, 500): set(),
    }
    assert dict(zip(expected, scan_licence_labels(spark, expected))) == expected


def test_score_weights_rare_corpus_words_highest(spark):
    template = Template("own", "common usual rare scarce", ("usual",))
    texts = ["common usual x y", "x usual rare scarce", *["usual and common"] * 50]
    assert scan_licence_labels(spark, texts, templates=[template])[:3] == [
        set(),
        {"own"},
        set(),
    ]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="word"):
        scan_licences(make_df(spark, []), [Template("none", "...")])
