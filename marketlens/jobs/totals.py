"""Market cap totals over text files: map-only, reduce-only and combined jobs."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import is_finite
from marketlens.operators.totals import (
    TOTAL,
    parse_json_pairs,
    parse_tsv_pairs,
    sum_caps_by_name,
)
from marketlens.schemas import CAP
from marketlens.sources.scratch import checkpoint_with_metrics, observe_metrics
from marketlens.sources.text import is_tsv_safe, write_pairs

log = logging.getLogger(__name__)


class TotalsResult(NamedTuple):
    """The totals with their `records` counts, the output read back, and the rejected line count."""

    table: DataFrame
    written: DataFrame
    rejected: int


class ExportResult(NamedTuple):
    """The pairs read back from the output, and the number of rows that couldn't be exported."""

    written: DataFrame
    rejected: int


def total_json_lines(lines: DataFrame, output: str) -> TotalsResult:
    """Sum market caps from JSON lines by name and write the totals as TSV."""
    return _write_totals(parse_json_pairs(lines), output)


def total_pair_lines(lines: DataFrame, output: str) -> TotalsResult:
    """Sum market caps from TSV lines by name and write the totals as TSV."""
    return _write_totals(parse_tsv_pairs(lines), output)


def _write_totals(pairs: DataFrame, output: str) -> TotalsResult:
    # Rejected lines have a null name, so they can be counted in the same aggregation.
    rejected_count = F.zeroifnull(
        F.sum(F.when(F.col("name").isNull(), F.col("records")))
    )
    totals, metrics = checkpoint_with_metrics(
        sum_caps_by_name(pairs), rejected=rejected_count
    )
    log.info("rejected %d lines", metrics["rejected"])
    valid_totals = totals.filter(F.col("name").isNotNull())
    return TotalsResult(
        valid_totals,
        write_pairs(valid_totals, "name", TOTAL, output),
        metrics["rejected"],
    )


def export_pairs(observations: DataFrame, output: str) -> ExportResult:
    """Write (name, market cap) pairs as TSV, rejecting TSV-unsafe names and non-finite caps."""
    is_exportable = F.coalesce(is_tsv_safe("name") & is_finite(CAP), F.lit(False))
    pairs, metrics = observe_metrics(
        observations.select("name", CAP), rejected=F.count_if(~is_exportable)
    )
    written_df = write_pairs(pairs.filter(is_exportable), "name", CAP, output)
    log.info("could not export %d rows", metrics.get["rejected"])
    return ExportResult(written_df, metrics.get["rejected"])
