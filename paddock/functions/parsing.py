"""Lenient parsing of export-shaped text columns.

Exports spell a missing value in several ways. A text equal (exactly:
case-sensitive and untrimmed) to one of NULL_TOKENS is NULL. Text that does
not parse as the declared type is NULL too, instead of failing the job, so
every parser here is built on ``try_*`` expressions and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing value in the raw exports.
NULL_TOKENS = ["\\N", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", ""]

INTEGRAL = ("tinyint", "smallint", "int", "bigint")

DATE_PATTERN = "yyyy-MM-dd"


def clean_text(text: Column, tokens: list[str] = NULL_TOKENS) -> Column:
    """NULL when the text is exactly one of the tokens, else the text unchanged."""
    return F.when(text.isin(tokens), F.lit(None).cast("string")).otherwise(text)


def parse_integer(text: Column, dtype: str = "int") -> Column:
    """Text holding an integer (optional sign, surrounding blanks allowed).

    ``'44.0'`` or ``'1:5'`` are not integers and give NULL.
    """
    return clean_text(text).try_cast(dtype)


def parse_truncated(text: Column, dtype: str = "bigint") -> Column:
    """Text holding any number, truncated toward zero: ``'5490740.0'`` gives 5490740.

    Parsed through a wide decimal, so long digit strings keep every digit.
    """
    return clean_text(text).try_cast("decimal(38,6)").try_cast(dtype)


def parse_double(text: Column) -> Column:
    return clean_text(text).try_cast("double")


def parse_date(text: Column) -> Column:
    """A valid ``yyyy-mm-dd`` calendar date, else NULL (``31/06/2020``, ``2023-02-30``)."""
    return F.try_to_date(clean_text(text), DATE_PATTERN)


def parse_as(text: Column, dtype: str, truncate: bool = False) -> Column:
    """Parse a text column as the declared Spark SQL type."""
    if dtype == "string":
        return clean_text(text)
    if dtype == "date":
        return parse_date(text)
    if dtype in INTEGRAL:
        return parse_truncated(text, dtype) if truncate else parse_integer(text, dtype)
    if dtype in ("double", "float"):
        return parse_double(text).try_cast(dtype)
    return clean_text(text).try_cast(dtype)


def coerce(col: Column, source_type: str, dtype: str, truncate: bool = False) -> Column:
    """Bring a source column of any type to the declared type without failing."""
    if source_type == "string":
        return parse_as(col, dtype, truncate)
    if source_type == dtype:
        return col
    if dtype == "string":
        return col.cast("string")
    return col.try_cast(dtype)
