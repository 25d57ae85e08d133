"""Field parsing rules for landed text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when a line or field is stripped: Unicode
# White_Space plus the ASCII file, group, record and unit separators (U+001C-U+001F),
# the same set Python's str.strip() removes.
WHITE_SPACE = (
    r"\t\n\x0B\f\r \x1C-\x1F\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}"
)

# An integer field: optional sign and decimal digits, white space around them allowed.
INTEGER_FIELD = rf"^[{WHITE_SPACE}]*([+-]?[0-9]+)[{WHITE_SPACE}]*$"

# The comment delimiter, a literal with no quoting.
COMMENT_DELIMITER = "##*##"


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF line endings."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_white_space(text: Column) -> Column:
    """Remove white space from both ends (the full Unicode set, not only spaces)."""
    return F.regexp_replace(text, rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")


def is_blank(text: Column) -> Column:
    """True when the text consists of white space only."""
    return text.rlike(rf"^[{WHITE_SPACE}]*$")


def split_commas(line: Column) -> Column:
    """Split at every comma, keeping empty fields (also trailing ones)."""
    return F.split(line, ",", -1)


def split_comment_fields(line: Column) -> Column:
    """Split at every literal ``##*##``, keeping empty fields."""
    return F.split(line, r"\Q" + COMMENT_DELIMITER + r"\E", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(fields, index)


def parse_integer(text: Column, spark_type: str = "bigint") -> Column:
    """Parse an integer field; NULL when it is not one or does not fit ``spark_type``."""
    return F.regexp_extract(text, INTEGER_FIELD, 1).try_cast(spark_type)
