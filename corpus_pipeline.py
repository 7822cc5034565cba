"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes a session, the previous stage's output and the table directory. All but the last
preserve their input columns, regardless of column names. Empty input produces empty output. Rows
with null or duplicate ids are evaluated on their text like any other row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import cli, queries, tables
from marketlens.llm.frames import restore_columns, stash_columns
from marketlens.llm.near_duplicates import drop_near_duplicates
from marketlens.llm.packing import write_buckets
from marketlens.llm.substring_dedup import remove_repeated_passages
from marketlens.sources.scratch import materialise_to_parquet


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the quality labels.

    All documents are kept if there are no training labels.
    """
    scored_df = queries.score_with_classifier(
        _wrap_input_rows(docs), tables.labels(spark, sf_dir)
    )
    return restore_columns(scored_df.filter(F.col("predicted") == 1))


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or dissimilar to the trusted documents."""
    scored_df = queries.score_with_rules(
        _wrap_input_rows(docs), tables.labels(spark, sf_dir)
    )
    return restore_columns(scored_df.filter("kept"))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster, plus all rows with null ids."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that this leaves empty.

    `n_chars` is updated to the length of the remaining text.
    """
    deduped_df = remove_repeated_passages(_wrap_input_rows(docs))
    has_removals = F.col("n_removed") > 0
    remaining_df = deduped_df.filter(~has_removals | (F.col("text") != ""))
    if "n_chars" not in docs.columns:
        return restore_columns(remaining_df, "text")
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return restore_columns(
        remaining_df.withColumn("n_chars", n_chars), "text", "n_chars"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_by_classifier),
    ("quality_rules", keep_by_rules),
    ("near_duplicates", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result to Parquet."""
    docs = tables.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select the operators' inputs and stash the original row to avoid column name collisions."""
    return stash_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))


if __name__ == "__main__":
    args = cli.build_job_parser("corpus_pipeline.py", description=__doc__).parse_args()
    write_buckets(
        run(cli.create_spark_session("corpus pipeline", args.conf), args.data),
        args.output,
    )
