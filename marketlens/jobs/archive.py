"""Read the raw archive, load it into a typed table, and build a Bloom filter of its ids."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.functions import json_text
from marketlens.operators.bloom import BloomFilter
from marketlens.operators.records import (
    archive_fields,
    extract_archive_records,
    explode_json_arrays,
    filter_object_elements,
    get_position_columns,
    typed,
    parse_records_with_text,
    with_parsed_fields,
)
from marketlens.operators.sampling import SAMPLE_ROWS, sample
from marketlens.schemas import build_record_schema
from marketlens.sources.scratch import observe_metrics, materialise_to_parquet
from marketlens.sources.versions import (
    VersionedFolder,
    resolve_current_path,
    replace_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Archive:
    """Raw records (position columns and `record` text) with a reader for schema-defined fields."""

    records: DataFrame
    read_fields: Callable[[StructType], DataFrame]
    prepared_fields: tuple[str, ...] = ()

    @classmethod
    def of_files(cls, files_df: DataFrame) -> "Archive":
        """Create an archive from JSON-array files, given as `file_id` and `body` columns."""
        return cls(extract_archive_records(files_df), partial(archive_fields, files_df))

    @classmethod
    def of_records(cls, records_df: DataFrame) -> "Archive":
        """Create an archive from records written by the consumer or the noise job."""
        return cls(records_df, partial(typed, records_df))

    @classmethod
    def of_lines(cls, lines_df: DataFrame) -> "Archive":
        """Create an archive from JSON lines (`line` and position columns), skipping non-objects."""
        objects_df = (
            with_parsed_fields(lines_df, build_record_schema(), "line")
            .filter("is_object")
            .drop("is_object")
        )
        return cls.of_records(objects_df.withColumnRenamed("line", "record"))

    @property
    def place(self) -> list[str]:
        return get_position_columns(self.records)

    def fields(self, *field_names: str) -> DataFrame:
        """Return each record's position columns and the named fields."""
        return self.read_fields(build_record_schema(*field_names))

    def sample(self, size: int = SAMPLE_ROWS) -> DataFrame:
        """Return a uniform random sample of records with their positions, ids and full JSON text."""
        return parse_records_with_text(
            sample(self.records, self.place, size), build_record_schema("id")
        )

    def prepared(self, *field_names: str) -> "Archive":
        """Return an archive with only these fields, materialised once for multi-pass analyses."""
        if set(field_names) <= set(self.prepared_fields):
            return self
        fields_df = materialise_to_parquet(self.fields(*field_names))
        return Archive(
            self.records,
            lambda schema: fields_df.select(*self.place, *schema.names),
            field_names,
        )


class LoadResult(NamedTuple):
    """The typed table read back from the output, and counts of skipped files and elements."""

    table: DataFrame
    unreadable_files: int
    stray_elements: int


def load_table(files_df: DataFrame, output: str) -> LoadResult:
    """Write the files' records to a typed table, including their positions and full JSON text."""
    elements_df, error_metrics = observe_metrics(
        explode_json_arrays(files_df.select("file_id", "body")),
        unreadable_files=F.count_if(~F.col("is_array")),
        stray_elements=F.count_if(~json_text.is_object("record")),
    )
    result = replace_table(
        parse_records_with_text(filter_object_elements(elements_df)), output
    )
    log.info("loaded %d records; left out %s", result.rows, error_metrics.get)
    return LoadResult(result.table, **error_metrics.get)


def save_id_bloom_filter(
    archive: Archive, output: str, empty_filter: BloomFilter = BloomFilter()
) -> None:
    """Save a Bloom filter of the archive's ids, so membership checks don't need the archive."""
    spark = archive.records.sparkSession
    ids_df = archive.fields("id").select("id").dropna().distinct()
    with VersionedFolder(spark, output).new_version() as path:
        empty_filter.add(ids_df).save(spark, path)


def probe_ids(observations_df: DataFrame, filter_path: str) -> DataFrame:
    """Count `records` per observed id and flag ids that are probably in the saved Bloom filter."""
    spark = observations_df.sparkSession
    counts_df = (
        observations_df.dropna(subset=["id"])
        .groupBy("id")
        .agg(F.count("*").alias("records"))
    )
    return BloomFilter.load(spark, resolve_current_path(spark, filter_path)).probe(
        counts_df, "probably_archived"
    )
