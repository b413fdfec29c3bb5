"""Export and ingestion of journal extracts as CSV or JSON files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclose.functions.money import or_zero, total
from ledgerclose.operators.generic.joins import union_tables
from ledgerclose.session import clone_session, run_concurrently
from ledgerclose.sources.books import Books
from ledgerclose.sources.extracts import get_valid_lines, read_extract, write_extract
from ledgerclose.sources.folders import Folder, materialize, resolve_output_folder

# A task falls back to sorting once this many files are open, so two partitions need no sort.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def export_journal(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Write the journal lines as a ``csv`` or ``json`` extract, then read it back and return it."""
    folder = resolve_output_folder(spark, output, "export_journal")
    write_extract(Books(spark, data_dir)["journal_lines"], folder, file_format)
    return read_extract(folder, file_format)


def load_journal_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Load the extract in ``<data_dir>/<file_format>`` without changing any value.

    Writes valid lines to the typed table ``journal_lines``, and incomplete or malformed records to
    ``quarantine`` with a reason. Returns control totals per company and year so that the sender
    can verify that no data was lost or altered.
    """
    folder = resolve_output_folder(spark, output, "load_journal_extract")
    # Parse all columns once and materialize, because text readers validate only selected columns.
    # Partition by rejection status so that each output table scans only its own records.
    parsed_df = read_extract(
        Folder(clone_session(spark, _CONCURRENT_WRITER_SETTINGS), data_dir), file_format
    )
    records = materialize(
        parsed_df.withColumn("rejected", F.isnotnull("reason")), ["rejected"]
    )
    valid_df, invalid_df = (
        records.filter(condition).drop("rejected")
        for condition in ("not rejected", "rejected")
    )
    loaded_df, rejected_df = run_concurrently(
        spark,
        partial(folder.write, "journal_lines", get_valid_lines(valid_df)),
        partial(folder.write, "quarantine", invalid_df),
    )
    return (
        union_tables(loaded_df, rejected_df.select("company", "fiscal_year", "reason"))
        .groupBy(F.lit(file_format).alias("file_format"), "company", "fiscal_year")
        .agg(
            F.count_if(F.isnull("reason")).alias("loaded_rows"),
            F.count("reason").alias("rejected_rows"),
            total("local_amount").alias("amount_total"),
            or_zero(F.sum(F.length("line_text"))).alias("text_chars"),
            F.count_if(F.col("partner") == "").alias("empty_partners"),
            F.min("service_start").alias("first_service_start"),
        )
    )
