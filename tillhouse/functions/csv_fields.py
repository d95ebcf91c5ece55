"""Strict line-by-line CSV parsing, so a malformed record cannot corrupt the next one."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
)

# A field is either fully quoted, with embedded quotes doubled, or has no quotes or commas.
# Possessive quantifiers prevent backtracking, keeping matching linear on long free-text fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def is_valid_record(record: Column, width: int) -> Column:
    """Check whether the record consists of exactly ``width`` well-formed fields."""
    return record.rlike(_record_pattern(width))


def extract_field(record: Column, width: int, position: int) -> Column:
    """Extract the field at a 1-based position, unquoted and trimmed, or null if empty."""
    raw = regexp_extract(record, _record_pattern(width), position)
    unquoted = replace(regexp_replace(raw, r'\A"|"\z', ""), lit('""'), lit('"'))
    return nullif(trim(unquoted), lit(""))


def _record_pattern(width: int) -> str:
    return r"\A" + ",".join([_FIELD_PATTERN] * width) + r"\z"
