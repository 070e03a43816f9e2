"""Strict parsing of CSV text into typed values.

Spark's CSV reader and casts are permissive: they accept unclosed quotes, trim whitespace and allow
partial dates. Ingestion must reject such values, so their format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shoptrail.schemas import LONG, PRICE, TEXT, TIME

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Accepted input format for each data type.
_TYPE_PATTERNS = {
    TIME: r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?: UTC)?\z",
    LONG: r"\A[+-]?\d+\z",
    PRICE: r"\A[+-]?(?:\d++\.?\d*|\.\d+)\z",
}
_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def is_blank(line: Column) -> Column:
    """Match lines with only spaces and ASCII control characters, exactly those Spark's CSV source skips."""
    return line.rlike(r"\A[\x00-\x20]*+\z")


def strip_line_ending(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending. Any others are part of the record."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_record(line: Column) -> Column:
    """Split a CSV record into fields, unescaping doubled quotes; return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_typed_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``; return null if it is malformed or out of range."""
    if data_type == TEXT:
        return text
    cast_input = F.substring(text, 1, _TIME_LENGTH) if data_type == TIME else text
    return F.when(text.rlike(_TYPE_PATTERNS[data_type]), cast_input.try_cast(data_type))
