"""Test file I/O: round trips, output replacement and protection against accidental deletion."""

import json
import math
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketlens.jobs import totals
from marketlens.jobs.archive import load_table
from marketlens.operators.records import extract_archive_records
from marketlens.plans.inputs import observations
from marketlens.schemas import CAP
from marketlens.sources import scratch
from marketlens.sources.json_arrays import (
    read_array_files,
    read_json_arrays,
    write_json_arrays,
)
from marketlens.sources.json_lines import read_json_lines
from marketlens.sources.tables import read_table, create_literal_table
from marketlens.sources.text import read_lines, read_numbered_lines, read_pairs
from marketlens.sources.topics import SENDER_PARTITIONS, from_kafka, to_kafka
from marketlens.sources.versions import (
    VersionedFolder,
    resolve_current_path,
    replace_table,
)
from tests.support import plain
from tests.support.tables import assert_same_rows, read_rows, collect_rows


def read_current_files(spark, path):
    return [
        file.read_bytes().decode()
        for file in Path(resolve_current_path(spark, path)).glob("part-*")
    ]


def test_json_arrays_are_strict_indented_and_complete(spark, awkward_dir, tmp_path):
    df = observations(spark, awkward_dir)
    path = str(tmp_path)
    assert write_json_arrays(df, path, file_records=25) == 600
    bodies = read_current_files(spark, path)
    assert len(bodies) == 24
    assert sum(len(plain.parse_json(body)) for body in bodies) == 600
    assert all(body.startswith('[\n  {\n    "seq"') for body in bodies)
    assert all(body.endswith("\n  }\n]\n") for body in bodies)
    expected = map(plain.without_non_finite, read_rows(awkward_dir, "observations"))
    assert_same_rows(
        collect_rows(read_json_arrays(spark, path, df.schema)), list(expected)
    )
    assert extract_archive_records(read_array_files(spark, path)).count() == 600


def test_only_non_empty_export_replaces_previous_output(spark, tmp_path):
    for df in (spark.range(50), spark.range(3), spark.range(0)):
        write_json_arrays(df, str(tmp_path), ["id"])
    current_df = read_json_arrays(spark, str(tmp_path), df.schema)
    assert sorted(current_df.collect()) == [(0,), (1,), (2,)]


def test_unversioned_file_in_versioned_folder_raises(spark, tmp_path):
    write_json_arrays(spark.range(3), str(tmp_path), ["id"])
    (tmp_path / "landed.json").write_text('[{"id": -1}]')
    with pytest.raises(FileExistsError, match="landed.json"):
        write_json_arrays(spark.range(5), str(tmp_path), ["id"])
    with pytest.raises(FileExistsError, match="landed.json"):
        read_array_files(spark, str(tmp_path))
    assert (tmp_path / "landed.json").exists()


def test_empty_files_are_reported_as_unreadable(spark, tmp_path):
    (folder := tmp_path / "raw 100%").mkdir()
    # The second file is truncated on purpose.
    for name, body in {
        "an empty one": "",
        "cut": '[{"id":',
        "a good one": '[{"id":1}]',
    }.items():
        (folder / name).write_text(body)
    result = load_table(read_array_files(spark, str(folder)), f"{tmp_path}/table")
    assert (result.table.count(), result.unreadable_files) == (1, 2)


def test_line_numbers_are_contiguous_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "300")
    lines = [f"line {number}" for number in range(200)]
    for mtime, (name, line_break) in enumerate(
        {"z": "\n", "a": "\r\n"}.items(), start=1
    ):
        (tmp_path / name).write_bytes(line_break.join(lines).encode())
        os.utime(tmp_path / name, (mtime, mtime))
    numbered_lines = sorted(read_numbered_lines(spark, str(tmp_path)).collect())
    assert [row[1:] for row in numbered_lines] == 2 * list(enumerate(lines))


def test_archive_files_sort_by_modification_time(spark, tmp_path):
    # The last file contains invalid UTF-8 on purpose.
    bodies = {"z": b"[1]", "a": b"[2]", "m": b'["\xff"]'}
    for mtime, (name, body) in enumerate(bodies.items(), start=1):
        (tmp_path / name).write_bytes(body)
        os.utime(tmp_path / name, (mtime, mtime))
    files = sorted(read_array_files(spark, str(tmp_path)).collect())
    assert [file.body for file in files] == ["[1]", "[2]", None]


def test_records_from_files_match_archive_table(spark, awkward_dir, tmp_path):
    files = sorted(
        read_rows(awkward_dir, "archive_files"), key=lambda file: file["file_id"]
    )
    for mtime, file in enumerate(files, start=1):
        path = tmp_path / f"{len(files) - mtime}.json"
        path.write_bytes(file["body"].encode())
        os.utime(path, (mtime, mtime))
    records = sorted(
        extract_archive_records(read_array_files(spark, str(tmp_path))).collect()
    )
    assert [plain.parse_json(row.record) for row in records] == list(
        plain.archive(awkward_dir).values()
    )


def test_failed_write_preserves_previous_output(spark, tmp_path):
    replace_table(spark.range(3), str(tmp_path))
    failing_df = spark.range(3).select(F.raise_error("made-up failure").cast("int"))
    with pytest.raises(Exception, match="made-up failure"):
        replace_table(failing_df, str(tmp_path))
    assert spark.read.parquet(resolve_current_path(spark, str(tmp_path))).count() == 3


def test_cleanup_deletes_only_versions_from_current_run(spark, tmp_path):
    replace_table(spark.range(1), str(tmp_path))
    folder = VersionedFolder(spark, str(tmp_path))
    for _ in range(2):
        with folder.new_version() as path:
            spark.range(1).write.parquet(path)
    (tmp_path / "notes.txt").write_text("mine")
    folder.retire(keep={2})
    assert folder.numbers() == [0, 2]
    assert sorted(map(str, tmp_path.glob("v*"))) == folder.paths()
    assert (tmp_path / "notes.txt").exists()


def test_second_concurrent_commit_of_same_version_fails(spark, tmp_path):
    with pytest.raises(FileExistsError), VersionedFolder(
        spark, str(tmp_path)
    ).new_version():
        replace_table(spark.range(3), str(tmp_path))
    assert spark.read.parquet(resolve_current_path(spark, str(tmp_path))).count() == 3


def test_json_lines_are_aggregated_into_unescaped_tsv(spark, tmp_path):
    records = [
        (' say "hi"\\ ', 1),
        ('say "hi"\\ ', " 2.5"),
        ("none", "n/a"),
        (7, 1),
        ("a\tb", 1),
    ]
    lines = [json.dumps({"name": name, CAP: cap}) for name, cap in records]
    (tmp_path / "in.jsonl").write_text("\r\n".join([*lines, "", "[]"]))
    result = totals.total_json_lines(
        read_lines(spark, f"{tmp_path}/in.jsonl"), f"{tmp_path}/out"
    )
    assert result.rejected == 4
    output_text = "".join(read_current_files(spark, f"{tmp_path}/out"))
    assert sorted(output_text.splitlines()) == ["none\t", 'say "hi"\\ \t3.5']


def test_reducer_sums_mapper_output(spark, tmp_path):
    rows = [
        ("a", 0.1),
        ("a", 1e22),
        ("b,", -1e-8),
        ("", 1.0),
        (None, 1.0),
        ("c", math.inf),
    ]
    df = create_literal_table(spark, rows, f"name string, {CAP} double")
    export = totals.export_pairs(df, f"{tmp_path}/m")
    assert export.rejected == 3
    totals.total_pair_lines(read_lines(spark, f"{tmp_path}/m"), f"{tmp_path}/r")
    totals_df = read_pairs(spark, f"{tmp_path}/r", "name", "total")
    assert sorted(totals_df.collect()) == [("a", 1e22), ("b,", -1e-8)]


@pytest.mark.parametrize("files", [1, 3])
def test_name_with_leading_bom_is_preserved_at_start_of_file(spark, tmp_path, files):
    rows = [("\ufeffmark", 1.0), ("\ufeff", 2.0), ("\ufeff\ufeff", 3.0)]
    df = create_literal_table(spark, rows, f"name string, {CAP} double")
    export = totals.export_pairs(df.coalesce(1) if files == 1 else df, str(tmp_path))
    assert sorted(export.written.collect()) == sorted(rows)
    assert sorted(read_pairs(spark, str(tmp_path), "name", CAP).collect()) == sorted(
        rows
    )


def test_schema_is_inferred_when_not_provided(spark, tmp_path):
    (tmp_path / "in.jsonl").write_text(
        '{"id": "a", "cap": 1}\n{"cap": 2.5, "tags": ["x"]}\n'
    )
    inferred_schema = read_json_lines(spark, str(tmp_path)).schema
    assert (
        inferred_schema.simpleString()
        == "struct<cap:double,id:string,tags:array<string>>"
    )


def test_messages_map_to_and_from_kafka_columns(spark, awkward_dir):
    messages_df = read_table(spark, awkward_dir, "topic_messages")
    broker_columns = {
        "offset": F.lit(2**40),
        "partition": F.lit(3),
        "timestamp": F.current_timestamp(),
    }
    kafka_df = to_kafka(messages_df).withColumns(broker_columns)
    expected_df = messages_df.withColumn(
        "partition_no", F.col("partition_no") + SENDER_PARTITIONS
    )
    assert from_kafka(kafka_df).dtypes == messages_df.dtypes
    assert from_kafka(kafka_df).collect() == expected_df.collect()
    no_headers_df = from_kafka(kafka_df.withColumn("headers", F.slice("headers", 1, 0)))
    assert no_headers_df.select("partition_no", "msg_offset").distinct().collect() == [
        (3, 2**40)
    ]


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = scratch.checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert all(
        str(checkpoint_dir) in file
        for file in scratch.materialise_to_parquet(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
