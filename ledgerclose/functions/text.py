"""Normalise and parse manually entered identifiers and dates."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY_DATE_FORMAT = "dd-MMM-yyyy"


def ascii_upper(text: Column | str) -> Column:
    """Convert only ASCII letters to upper case, regardless of locale."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def clean_identifier(text: Column | str) -> Column:
    """Normalise an identifier to upper-case ASCII alphanumerics; null becomes an empty string."""
    return F.coalesce(
        ascii_upper(F.regexp_replace(text, "[^A-Za-z0-9]+", "")), F.lit("")
    )


def parse_display_date(text: Column | str) -> Column:
    """Parse a date like ``31-Mar-2026``, ignoring case and surrounding spaces; null if invalid."""
    trimmed = F.trim(text)
    is_well_formed = trimmed.rlike(r"\A[0-9]{2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z")
    return F.when(is_well_formed, F.try_to_date(trimmed, DISPLAY_DATE_FORMAT))
