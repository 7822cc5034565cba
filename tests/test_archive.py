"""Tests for the raw archive jobs against pure-Python reference implementations."""

import json
import logging
import math
from collections import Counter
from pathlib import Path

import pytest

from marketlens.jobs import analyses
from marketlens.jobs.archive import Archive, load_table
from marketlens.plans import archive
from marketlens.schemas import CAP, FEATURES, QUOTE_SCHEMA, SIMILARITY_AXES, VOLUME
from marketlens.sources.tables import read_table
from marketlens.sources.versions import resolve_current_path
from tests.support import plain
from tests.support.tables import assert_same_rows, read_rows, collect_rows


def index_by_position(df):
    rows = collect_rows(df)
    rows_by_position = {(row["file_id"], row["pos"]): row for row in rows}
    assert len(rows_by_position) == len(rows)
    return rows_by_position


def expected_quotes(data_dir):
    return {
        key: plain.parse_quote(record)
        for key, record in plain.archive(data_dir).items()
    }


def expected_pairs(data_dir):
    points = {
        key: (quote[CAP], quote[VOLUME])
        for key, quote in expected_quotes(data_dir).items()
    }
    return plain.close_pairs(
        {key: point for key, point in points.items() if None not in point}
    )


@pytest.fixture
def awkward_files(spark, awkward_dir):
    return read_table(spark, awkward_dir, "archive_files")


def test_typed_table_preserves_positions_and_full_records(spark, data_dir):
    rows = collect_rows(archive.load_archive_table(spark, data_dir))
    expected = [
        {"file_id": file_id, "pos": pos, **plain.parse_quote(record), "record": record}
        for (file_id, pos), record in plain.archive(data_dir).items()
    ]
    assert_same_rows(
        [row | {"record": json.loads(row["record"])} for row in rows], expected
    )


def test_fields_match_for_file_and_record_sources(awkward_files, awkward_dir):
    file_archive = Archive.of_files(awkward_files)
    expected = [
        {"file_id": file_id, "pos": pos, **quote}
        for (file_id, pos), quote in expected_quotes(awkward_dir).items()
    ]
    for source in (file_archive, Archive.of_records(file_archive.records)):
        assert_same_rows(collect_rows(source.fields(*QUOTE_SCHEMA.names)), expected)


def test_load_is_idempotent_and_reports_invalid_input(spark, awkward_files, tmp_path):
    values = [plain.parse_json(row["body"]) for row in collect_rows(awkward_files)]
    elements = [
        element for value in values if isinstance(value, list) for element in value
    ]
    record_count = sum(isinstance(element, dict) for element in elements)
    for _ in range(2):
        result = load_table(awkward_files, str(tmp_path))
    assert (
        spark.read.parquet(resolve_current_path(spark, str(tmp_path))).count()
        == record_count
    )
    assert result.unreadable_files == sum(
        not isinstance(value, list) for value in values
    )
    assert result.stray_elements == len(elements) - record_count


def test_fault_report_lists_all_rejected_files_and_elements(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "archive_files"):
        if not isinstance(plain.parse_json(file["body"]), list):
            expected.append((file["file_id"], None, "unreadable_file", plain.NOT_JSON))
        for pos, element in enumerate(plain.parse_array_elements(file["body"])):
            if not isinstance(element, dict):
                expected.append(
                    (file["file_id"], pos, plain.JSON_TYPES[type(element)], element)
                )
    actual = sorted(archive.archive_fault_report(spark, data_dir).collect())
    assert [(*row[:3], plain.parse_json(row.element)) for row in actual] == sorted(
        expected
    )


def test_flags_all_duplicates_with_few_false_positives(spark, data_dir):
    flags = index_by_position(archive.archive_duplicate_report(spark, data_dir))
    expected = expected_quotes(data_dir)
    assert flags.keys() == expected.keys()
    seen_ids, false_positives = set(), 0
    for key, quote in expected.items():
        assert flags[key]["id"] == quote["id"]
        if quote["id"] is None or quote["id"] in seen_ids:
            assert flags[key]["flagged"] == (quote["id"] is not None)
        else:
            seen_ids.add(quote["id"])
            false_positives += flags[key]["flagged"]
    assert false_positives <= 0.01 * len(seen_ids) + 3


def test_duplicate_report_writes_flagged_id_counts(spark, awkward_files, tmp_path):
    flags_df = analyses.report_duplicates(
        Archive.of_files(awkward_files), str(tmp_path)
    ).table
    flagged_ids_df = spark.read.parquet(
        resolve_current_path(spark, f"{tmp_path}/flagged_ids")
    )
    assert dict(flagged_ids_df.collect()) == Counter(
        row.id for row in flags_df.collect() if row.flagged
    )


def test_lsh_finds_all_exact_matches_without_false_positives(spark, data_dir):
    rows = archive.archive_similar_pairs(spark, data_dir).collect()
    actual = {(row[0:2], row[2:4]): row.distance for row in rows}
    expected = expected_pairs(data_dir)
    assert len(actual) == len(rows)
    assert actual.items() <= expected.items()
    assert all((b, a) in actual for a, b in actual)
    assert all(pair in actual for pair, distance in expected.items() if distance == 0)
    near_matches = [pair for pair, distance in expected.items() if distance > 0]
    assert sum(pair in actual for pair in near_matches) >= 0.4 * len(near_matches)


def test_logs_preview_of_twenty_pairs(awkward_files, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "marketlens"):
        analyses.find_similar_pairs(Archive.of_files(awkward_files), str(tmp_path))
    assert caplog.text.count("'distance'") == 20


def test_noised_release_adds_independent_noise_to_each_market_cap(spark, data_dir):
    released = index_by_position(archive.archive_noised_release(spark, data_dir))
    expected = expected_quotes(data_dir)
    assert released.keys() == expected.keys()
    noise_samples = []
    for key, quote in expected.items():
        row = released[key]
        assert (row["id"], row[VOLUME]) == (quote["id"], quote[VOLUME])
        assert (row[CAP] is None) == (quote[CAP] is None)
        if quote[CAP] is not None:
            noise_samples.append(row[CAP] - quote[CAP])
    plain.assert_laplace(noise_samples)
    assert len(set(noise_samples)) >= 0.95 * len(noise_samples)


def test_noised_release_changes_only_market_cap(
    spark, awkward_files, awkward_dir, tmp_path
):
    for epsilon in (1.0, 0.01):
        config = analyses.Tuning(epsilon=epsilon)
        analyses.release_noised(Archive.of_files(awkward_files), str(tmp_path), config)
    files = Path(resolve_current_path(spark, str(tmp_path))).glob("part-*")
    rows = [
        plain.parse_json(line)
        for file in files
        for line in file.read_bytes().splitlines()
    ]
    originals = plain.archive(awkward_dir)
    noise_samples = []
    assert len(rows) == len(originals)
    for row in rows:
        noised = row["record"]
        original = originals[row["file_id"], row["pos"]]
        assert list(noised) == list(original)
        assert noised | {CAP: None} == original | {CAP: None}
        if (market_cap := plain.parse_metric(original.get(CAP))) is None:
            assert noised.get(CAP) is None
        else:
            noise_samples.append(noised[CAP] - market_cap)
    assert all(noise_samples)
    plain.assert_laplace(noise_samples, scale=100)


def test_repeated_release_reuses_noise_to_prevent_averaging_attack(
    spark, awkward_files, tmp_path
):
    def run_release(output_dir):
        result = analyses.release_noised(Archive.of_files(awkward_files), output_dir)
        return sorted(result.table.collect())

    assert (
        run_release(f"{tmp_path}/one")
        == run_release(f"{tmp_path}/one")
        != run_release(f"{tmp_path}/other")
    )
    assert not list((tmp_path / "one").rglob("seed"))


def test_json_lines_analytics_are_aggregated_by_coin(spark, data_dir):
    line_groups = (
        row["line"].encode().splitlines() for row in read_rows(data_dir, "record_lines")
    )
    values = [plain.parse_json(line) for lines in line_groups for line in lines]
    records = [plain.parse_quote(value) for value in values if isinstance(value, dict)]
    points = plain.filter_complete_rows(records, SIMILARITY_AXES)
    pairs = plain.close_pairs(
        {n: (point[CAP], point[VOLUME]) for n, point in enumerate(points)}
    )
    close_pair_counts = Counter(points[a]["id"] for a, _ in pairs)
    exact_match_counts = Counter(
        points[a]["id"] for (a, _), distance in pairs.items() if distance == 0
    )
    rows = archive.lines_analytics_run(spark, data_dir).collect()
    assert {row.id: row.records for row in rows} == Counter(
        record["id"] for record in records
    )
    assert sum(row.sampled for row in rows) == min(10, len(records))
    assert sum(row.explained for row in rows) == math.ceil(
        len(plain.filter_complete_rows(records)) / 5
    )
    assert sum(row.flagged == row.records for row in rows) <= 0.01 * len(rows) + 3
    for row in rows:
        assert row.flagged == 0 if row.id is None else row.flagged >= row.records - 1
        assert (
            exact_match_counts[row.id] <= row.close_pairs <= close_pair_counts[row.id]
        )


def test_sample_returns_ten_full_records(spark, data_dir):
    sample = index_by_position(archive.archive_sample(spark, data_dir))
    records = plain.archive(data_dir)
    assert len(sample) == min(10, len(records))
    for key, row in sample.items():
        assert json.loads(row["record"]) == records[key]
        assert row["id"] == plain.parse_quote(records[key])["id"]


def test_explanation_ranks_features_and_attributions_sum_to_prediction(spark, data_dir):
    rows = (
        archive.archive_explain_market_cap(spark, data_dir).orderBy("place").collect()
    )
    complete_quotes = plain.filter_complete_rows(expected_quotes(data_dir).values())
    if not complete_quotes:
        assert rows == []
        return
    test_size = math.ceil(len(complete_quotes) / 5)
    assert {(row.train_rows, row.test_rows) for row in rows} == {
        (len(complete_quotes) - test_size, test_size)
    }
    assert [row.place for row in rows] == [1, 2, 3]
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature))
    example = {row.feature: row.example_value for row in rows}
    assert example in [
        {feature: quote[feature] for feature in FEATURES} for quote in complete_quotes
    ]
    terms = [rows[0].base_value, *(row.example_attribution for row in rows)]
    plain.assert_sums_to(terms, rows[0].example_prediction)


def test_run_reports_input_and_output_counts_per_analysis(spark, data_dir):
    report = {
        row[0]: row[1:]
        for row in archive.archive_analytics_run(spark, data_dir).collect()
    }
    records = list(expected_quotes(data_dir).values())
    distances = list(expected_pairs(data_dir).values())
    record_count = len(records)
    complete_count = len(plain.filter_complete_rows(records))
    point_count, pair_count = report.pop("similarity")
    assert point_count == len(plain.filter_complete_rows(records, SIMILARITY_AXES))
    assert distances.count(0) <= pair_count <= len(distances)
    assert report == {
        "duplicates": (record_count, record_count),
        "noise": (record_count, record_count),
        "sample": (record_count, min(record_count, 10)),
        "distinct": (sum(record["id"] is not None for record in records), 1),
        "explain": (complete_count, 3 * math.ceil(complete_count / 5)),
    }


def test_membership_probe_finds_all_archived_ids_with_few_false_positives(
    spark, data_dir
):
    archived_ids = {quote["id"] for quote in expected_quotes(data_dir).values()}
    observed_counts = Counter(row["id"] for row in read_rows(data_dir, "observations"))
    del observed_counts[None]
    rows = archive.seen_before_probe(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(observed_counts.items())
    assert all(row.probably_archived for row in rows if row.id in archived_ids)
    false_positive_flags = [
        row.probably_archived for row in rows if row.id not in archived_ids
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3
