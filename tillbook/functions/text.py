"""Normalisation of free-form text, and strict parsing of numbers and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_ALREADY_TITLE_CASE = r"\A[A-Z][a-z]*+(?:[ -][A-Z][a-z]*+){0,7}\z"


def strip(text: Column) -> Column:
    """Remove surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, rf"\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z", "")


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: ``4k men's t-shirts`` becomes ``4K Men'S T-Shirts``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    spaced = F.regexp_replace(text, f"{_CASED}+", " $0")
    return F.regexp_replace(F.initcap(spaced), f" (?={_CASED})", "")


def tidy_label(text: Column) -> Column:
    """Strip and title-case a label. Most labels are already normalised and take a fast path."""
    return F.when(text.rlike(_ALREADY_TITLE_CASE), text).otherwise(
        title_case(strip(text))
    )


def empty_as_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def match_key(text: Column) -> Column:
    """Strip and lowercase text for matching; null if the result is empty."""
    return empty_as_null(F.lower(strip(text)))


def parse_strictly(text: Column, data_type: str) -> Column:
    """Parse an int, a decimal of up to two places or a ``yyyy-MM-dd`` date.

    The result is null for any other format and for values the type cannot represent. A plain cast
    would accept surrounding whitespace, exponents and partial dates.
    """
    pattern = {
        "int": r"-?[0-9]+",
        "decimal": r"-?[0-9]+(\.[0-9]{1,2})?",
        "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    }[data_type.partition("(")[0]]
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
