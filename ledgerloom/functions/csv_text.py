"""Strict CSV line parsing and predicates for type inference.

Spark's CSV reader silently repairs malformed quoting and infers doubles for integers that a double
cannot represent exactly. Uploads need such lines reported and such values preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep long fields from exhausting the regex engine's stack.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_DATE = r"\d{4}-\d\d-\d\d"

# Candidate column types, narrowest first, with patterns for the strings that each can represent losslessly.
TYPE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "bigint": r"-?(0|[1-9]\d{0,18})",
    "decimal(38,0)": r"-?(0|[1-9]\d{0,37})",
    "double": r"-?(?=(\.?\d){1,15}([eE]|\z))(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d\d?)?",
    "decimal(38,18)": r"-?(0|[1-9]\d{0,19})(\.\d{1,18})?",
    "date": _DATE,
    "timestamp_ntz": _DATE + r"([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?",
}


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_csv_fields(line: Column) -> Column:
    """Split a line into untrimmed fields, with nulls for empty ones. Return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})")), unquote
    )
    is_well_formed = is_full_match(line, f"{_FIELD}(?:,{_FIELD})*+")
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, parsed_fields
    )
    return F.transform(fields, lambda field: F.when(field != "", field))


def holds(column_type: str, text: Column) -> Column:
    """Check whether `text` can be cast losslessly to `column_type`."""
    return (
        is_full_match(text, TYPE_PATTERNS[column_type])
        & text.try_cast(column_type).isNotNull()
    )
