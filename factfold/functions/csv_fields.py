"""Strict parsing of CSV records and field values.

Spark's CSV reader repairs malformed quoting and parses numbers leniently, so it cannot tell a
loader which lines to reject.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from factfold.functions.dates import parse_timestamp

# A quoted or unquoted RFC 4180 field. Possessive quantifiers ensure linear-time matching.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# An integer that always fits in a bigint.
_INTEGER_PATTERN = r"-?\d{1,18}"


def split_record(line: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def field_text(field: Column) -> Column:
    """Unquote a field from ``split_record`` without trimming it. Empty fields become null."""
    unquoted = field.substr(lit(2), length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )


def parse_bigint(text: Column) -> Column:
    """Parse an optional minus sign followed by 1 to 18 digits. Return null for any other input."""
    return when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a double using the ``parse_bigint`` format plus an optional fractional part."""
    return when(
        text.rlike(rf"\A{_INTEGER_PATTERN}(?:\.\d+)?\z"), text.try_cast("double")
    )


PARSERS = {
    "string": lambda text: text,
    "bigint": parse_bigint,
    "double": parse_double,
    "timestamp_ntz": parse_timestamp,
}
