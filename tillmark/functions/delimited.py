"""Strict parsing and type casting of CSV records stored in a column.

`from_csv` requires one schema for all rows and silently repairs stray quotes. Point-of-sale export
schemas vary by file, and malformed records must be quarantined rather than parsed permissively.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillmark.functions.dates import parse_iso_date

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_QUOTED_NAME = r'(?<![^,])"([^",]++)"(?![^,])'
_INTEGER = r"\A-?[0-9]++\z"
_AMOUNT = r"\A-?[0-9]++(?:\.[0-9]{1,4})?\z"


def split_record(line: Column) -> Column:
    """Split a record into fields, preserving quotes; null if a quote is unclosed or misplaced."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def split_header(line: Column) -> Column:
    """Split a header into column names, unquoting simple names and preserving stray quotes."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_NAME, "$1")
    ).otherwise(line)
    return F.coalesce(split_record(unquoted), F.split(unquoted, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a `split_record` field and unescape doubled quotes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def parse_value(text: Column, data_type: str) -> Column:
    """Cast `text` to a date, decimal or integer type; null if malformed or out of range.

    A date may be followed by a space and a time of day, which is ignored.
    """
    if data_type == "date":
        return parse_iso_date(F.substring_index(text, " ", 1))
    pattern = _AMOUNT if data_type.startswith("decimal") else _INTEGER
    return F.when(text.rlike(pattern), text.try_cast(data_type))
