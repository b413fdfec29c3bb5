"""Reader and writer options for lossless round trips in every supported file format."""

from uuid import uuid4

FILE_FORMATS = ("parquet", "orc", "csv", "json")

# Values may contain line breaks, so CSV files are not splittable; this limit keeps them small.
CSV_ROWS_PER_FILE = 500_000

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def check_format(file_format: str, supported: tuple[str, ...] = FILE_FORMATS) -> None:
    if file_format not in supported:
        raise ValueError(
            f"Unknown format {file_format!r}; choose from {', '.join(supported)}"
        )


def write_options(file_format: str) -> dict[str, str]:
    """Return writer options. CSV encodes null as an empty field and the empty string as ``""``."""
    check_format(file_format)
    if file_format != "csv":
        return {}
    return {**_CSV_DIALECT, "maxRecordsPerFile": str(CSV_ROWS_PER_FILE)}


def read_options(file_format: str) -> dict[str, str]:
    check_format(file_format)
    if file_format != "csv":
        return {}
    return {
        **_CSV_DIALECT,
        "multiLine": "true",
        # Fail if the header does not match the schema instead of reading columns by position.
        "enforceSchema": "false",
        # An unquoted empty field is always null. A random null marker that matches no real value
        # stops the reader from also converting quoted empty strings to null.
        "nullValue": uuid4().hex,
    }
