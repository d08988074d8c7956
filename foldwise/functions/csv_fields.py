"""Strict field parsing for single-line CSV records.

Spark's CSV reader silently repairs malformed quoting and accepts numbers such as ``1d``, but such lines must be
rejected in uploads. The quantifiers are possessive so that a long field cannot overflow the regex stack.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from foldwise.functions.numeric import is_finite

# RFC 4180: a field is quoted, with inner quotes doubled, or has neither quotes nor commas.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
RECORD = rf"\A{FIELD}(?:,{FIELD})*+\z"
INTEGER = r"\A[+-]?[0-9]++\z"
DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
NON_FINITE = r"(?i)\A[+-]?(?:nan|inf)\z"
# Tables exported by other tools, and by Spark itself, also use these spellings.
ANY_NON_FINITE = r"(?i)\A[+-]?(?:nan|inf(?:inity)?)\z"
BOOLEAN = r"(?i)\A(?:true|false)\z"


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(RECORD), transform(raw_fields, _unquote)
    )


def parse_bigint(text: Column) -> Column:
    return when(text.rlike(INTEGER), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    value = text.try_cast("double")
    return when(text.rlike(DECIMAL) & is_finite(value), value)


def parse_boolean(text: Column) -> Column:
    return when(text.isin("0", "1") | text.rlike(BOOLEAN), text.try_cast("boolean"))


def parse_feature(text: Column) -> Column:
    """Parse a numeric or boolean feature as a double, mapping true to 1 and false to 0."""
    return coalesce(parse_double(text), parse_boolean(text).cast("double"))


def parse_optional_feature(text: Column) -> Column:
    """Parse like ``parse_feature``, but return NaN for empty or non-finite values."""
    return when((text == "") | text.rlike(ANY_NON_FINITE), math.nan).otherwise(
        parse_feature(text)
    )


# Each parser returns null if the text is not valid for its type.
PARSERS = {
    "bigint": parse_bigint,
    "double": parse_double,
    "boolean": parse_boolean,
    "feature": parse_feature,
    "optional feature": parse_optional_feature,
}


def infer_column_type(text: Column, non_finite_pattern: str = NON_FINITE) -> Column:
    """Build an aggregate that picks the first of boolean, bigint, double and string to match all non-empty fields."""
    type_rank = (
        when(parse_bigint(text).isNotNull(), 1)
        .when(text.rlike(DECIMAL) | text.rlike(non_finite_pattern), 2)
        .when(text.rlike(BOOLEAN), 3)
        .when(text != "", 4)
    )
    max_rank = F.max(type_rank)
    all_boolean = (F.min(type_rank) == 3) & (max_rank == 3)
    numeric_type = when(max_rank == 1, "bigint").when(max_rank == 2, "double")
    return numeric_type.when(all_boolean, "boolean").otherwise("string")
