"""End-to-end tests that run the CLI commands in sequence, as a user would."""

import pytest

from marketlens.cli import main
from marketlens.sources.tables import table_path
from marketlens.sources.text import read_pairs
from marketlens.sources.versions import resolve_current_path
from tests.support import plain


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, **options):
        main([*args, *(f"--{name}={value}" for name, value in options.items())])
        return capsys.readouterr().out

    return run_command


def test_responses_are_published_archived_analysed_and_charted(
    spark, run, awkward_dir, tmp_path
):
    elements = plain.read_response_elements(awkward_dir).values()
    record_count = sum(
        isinstance(element, dict) and "id" in element for element in elements
    )
    responses = table_path(awkward_dir, "api_responses")
    topic = tmp_path / "topic"
    archive = tmp_path / "archive"
    results = tmp_path / "results"

    produce_output = run(
        "produce", "--once", responses=responses, topic=topic, folder=tmp_path / "p"
    )
    assert f"'published': {record_count}" in produce_output
    assert f"'records': {record_count}" in run("consume", topic=topic, folder=archive)
    assert "explain" in run("analyse", "--drained", archive=archive, output=results)
    assert (
        spark.read.json(resolve_current_path(spark, f"{results}/noise")).count()
        == record_count
    )
    assert "violin" in run("report", topic=topic, folder=tmp_path / "report")
    assert "estimate" in run(
        "follow", "distinct", "--once", topic=topic, folder=tmp_path / "f"
    )


def test_single_analysis_runs_on_json_array_file(run, tmp_path):
    archive = tmp_path / "raw.json"
    results = tmp_path / "results"
    archive.write_text('[\n  {"id": "coin-3"},\n  {"id": "coin-121"}\n]')
    assert "distinct" in run(
        "analyse", archive=archive, output=results, only="distinct"
    )
    assert [folder.name for folder in results.iterdir()] == ["distinct"]


def test_single_analysis_runs_on_json_lines_file(spark, run, tmp_path):
    lines = tmp_path / "raw.jsonl"
    results = tmp_path / "results"
    lines.write_text('{"id": "a"}\n\n[]\n{"id": "b"}\r\n{"id": "a"}')
    run("analyse", "--lines", archive=lines, output=results, only="duplicates")
    flags_df = spark.read.parquet(
        resolve_current_path(spark, f"{results}/duplicates/flags")
    )
    assert sorted(flags_df.select("pos", "flagged").collect()) == [
        (0, False),
        (3, False),
        (4, True),
    ]


def test_missing_archive_is_not_treated_as_empty(run, tmp_path):
    with pytest.raises(SystemExit, match="no consumer"):
        run(
            "analyse",
            "--drained",
            archive=tmp_path / "typo",
            output=tmp_path / "results",
        )


def test_export_is_loaded_sampled_and_summarised(spark, run, awkward_dir, tmp_path):
    def read_output(name):
        return spark.read.parquet(resolve_current_path(spark, f"{tmp_path}/{name}"))

    observations = table_path(awkward_dir, "observations")
    archive = tmp_path / "archive"
    run("export", "arrays", observations=observations, output=archive)
    run("load", archive=archive, output=tmp_path / "table")
    assert read_output("table").count() == 600
    run("analyse", "--sample-size=7", archive=archive, output=tmp_path, only="sample")
    assert read_output("sample").count() == 7
    run("summarise", archive=archive, summary=tmp_path / "ids")
    run(
        "probe",
        observations=observations,
        summary=tmp_path / "ids",
        output=tmp_path / "probed",
    )
    assert {row.probably_archived for row in read_output("probed").collect()} == {True}


def test_observations_are_replayed_and_watched(run, awkward_dir, tmp_path):
    observations = table_path(awkward_dir, "observations")
    topic = tmp_path / "topic"
    for _ in range(2):
        run("replay", observations=observations, topic=topic)
    consume_output = run(
        "consume", "--batch-bytes=1024", topic=topic, folder=tmp_path / "archive"
    )
    assert "'records': 600" in consume_output
    watch_output = run(
        "watch",
        "duplicates",
        "--once",
        observations=observations,
        folder=tmp_path / "w",
    )
    assert "flagged" in watch_output


def test_pair_lines_are_summed_by_key(spark, run, tmp_path):
    (tmp_path / "in.tsv").write_text("a\t1\na\t2\nno number\n")
    assert "1" in run(
        "total", "--pairs", lines=tmp_path / "in.tsv", output=tmp_path / "out"
    )
    assert read_pairs(spark, f"{tmp_path}/out", "name", "total").collect() == [
        ("a", 3.0)
    ]


def test_trained_forest_scores_topic_messages(run, awkward_dir, tmp_path):
    model = tmp_path / "model"
    topic = table_path(awkward_dir, "topic_messages")
    run("train", observations=table_path(awkward_dir, "observations"), model=model)
    assert "prediction" in run(
        "score", "--once", model=model, topic=topic, folder=tmp_path / "s"
    )


def test_query_writes_all_result_rows(spark, run, awkward_dir, tmp_path):
    run("query", "price_density", data=awkward_dir, output=tmp_path)
    assert spark.read.parquet(resolve_current_path(spark, str(tmp_path))).count() == 200
