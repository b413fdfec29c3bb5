"""CSV and JSON extracts of journal lines for exchange between systems.

An extract is a subfolder named after its format. It stores ``service_start`` as ``yyyyMMdd``, with
``00000000`` representing null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerclose.functions.money import SIDES
from ledgerclose.functions.rules import first_failed_rule
from ledgerclose.sources.folders import Folder
from ledgerclose.sources.formats import check_format, read_options
from ledgerclose.sources.schemas import LINE_KEY, SCHEMAS

EXTRACT_FORMATS = ("csv", "json")
EXTRACT_DATE_FORMAT = "yyyyMMdd"
NULL_DATE_SENTINEL = "00000000"


def write_extract(lines: DataFrame, folder: Folder, file_format: str) -> None:
    """Write journal lines to an extract without deduplicating them."""
    check_format(file_format, EXTRACT_FORMATS)
    formatted_date = F.coalesce(
        F.date_format("service_start", EXTRACT_DATE_FORMAT), F.lit(NULL_DATE_SENTINEL)
    )
    records = lines.withColumn("service_start", formatted_date).select(
        _record_schema().names
    )
    folder.write(file_format, records, file_format=file_format)


def read_extract(folder: Folder, file_format: str) -> DataFrame:
    """Read all records of an extract and add a rejection ``reason``, which is null if valid.

    Records that do not match the schema keep their original text in ``raw_record``.
    """
    check_format(file_format, EXTRACT_FORMATS)
    records = folder.spark.read.load(
        f"{folder.path}/{file_format}",
        file_format,
        _record_schema().add("raw_record", StringType()),
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="raw_record",
        **read_options(file_format),
    )
    rejection_rules = {
        "unreadable_record": "raw_record is not null",
        "unreadable_date": (F.col("service_start") != NULL_DATE_SENTINEL)
        & _parse_service_start().isNull(),
        "missing_key": " or ".join(f"{name} is null" for name in LINE_KEY),
        "missing_account": "account is null",
        "missing_amount": "local_amount is null",
        "bad_side": f"side is null or side not in {SIDES}",
    }
    return records.withColumn("reason", first_failed_rule(rejection_rules))


def get_valid_lines(records: DataFrame) -> DataFrame:
    """Return the valid records from :func:`read_extract`, converted to the journal line schema."""
    valid_records = records.filter("reason is null").drop("raw_record", "reason")
    return valid_records.withColumn("service_start", _parse_service_start())


def _record_schema() -> StructType:
    string_field = StructField("service_start", StringType())
    line_schema = StructType.fromDDL(SCHEMAS["journal_lines"])
    return StructType(
        [
            string_field if field.name == string_field.name else field
            for field in line_schema
        ]
    )


def _parse_service_start() -> Column:
    text = F.col("service_start")
    return F.when(
        (text != NULL_DATE_SENTINEL) & (F.length(text) == 8),
        F.try_to_date(text, EXTRACT_DATE_FORMAT),
    )
