"""Parsing of delimited text that may be malformed.

These functions never raise on bad input, regardless of ``spark.sql.ansi.enabled``: non-numeric text
parses to null. Numbers are validated by regex because Spark's casts are both too lenient (accepting
``1d``, ``0x1p3``, ``inf``) and too strict (rejecting ``42.9`` as an integer).
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemeter.defaults import FIELD_SEPARATOR

# Possessive quantifiers keep matching linear on long runs of digits or spaces.
_PADDING_PATTERN = r"[\x00-\x20]*+"
_OUTER_PADDING_PATTERN = r"^[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z"
_INTEGER_PART_PATTERN = (
    rf"^{_PADDING_PATTERN}[+-]?\d++(?=(?:\.\d*+)?{_PADDING_PATTERN}\z)"
)
_DECIMAL_PATTERN = r"(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_DOUBLE_PATTERN = (
    rf"^{_PADDING_PATTERN}[+-]?(?:{_DECIMAL_PATTERN}|NaN|Infinity){_PADDING_PATTERN}\z"
)


def decode_payload(payload: Column) -> Column:
    """Cast bytes to a string. Invalid UTF-8 is preserved, so equality stays bytewise."""
    return payload.cast("string")


def decode_bytewise(text: Column) -> Column:
    """Decode one character per byte, so string functions keep invalid UTF-8 values distinct."""
    return F.decode(text.cast("binary"), "ISO-8859-1")


def split_fields(text: Column, sep: str = FIELD_SEPARATOR, limit: int = -1) -> Column:
    """Split on every separator, keeping empty fields. Quoting is not supported.

    With a positive ``limit``, the last element holds the unsplit remainder.
    """
    return F.split(text, re.escape(sep), limit)


def get_field(fields: Column, index: int = 0) -> Column:
    """Return the field at a 0-based index, or null if out of bounds."""
    return F.get(fields, index)


def first_field(text: Column, sep: str = FIELD_SEPARATOR) -> Column:
    """Return the text before the first separator, without scanning any long note after it."""
    return F.substring_index(text, sep, 1)


def field_count(text: Column, sep: str = FIELD_SEPARATOR) -> Column:
    """Count the fields without splitting the text."""
    separator_bytes = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(sep)))
    return (separator_bytes / len(sep.encode())).cast("int") + 1


def trim_padding(text: Column) -> Column:
    """Trim U+0000 to U+0020 from both ends. Byte-order marks and no-break spaces are preserved."""
    return F.regexp_replace(text, _OUTER_PADDING_PATTERN, "")


def to_int(text: Column, data_type: str = "int") -> Column:
    """Parse a padded, signed decimal, truncating toward zero; null if malformed or out of range."""
    return F.regexp_substr(text, F.lit(_INTEGER_PART_PATTERN)).try_cast(data_type)


def to_double(text: Column) -> Column:
    """Parse padded decimal or scientific notation, ``NaN`` or ``Infinity``; null otherwise."""
    return F.when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))


def to_text(text: Column) -> Column:
    """Return the text, or null if it is invalid UTF-8 or has U+FFFD from an earlier bad decode."""
    return F.when(F.is_valid_utf8(text) & ~text.contains("\ufffd"), text)


def is_finite(value: Column) -> Column:
    """Return false for the infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < float("inf")


def fingerprint(payload: Column) -> Column:
    """Return a deduplication key of at most 32 bytes for the payload.

    Short payloads are used as is and longer ones are replaced by their SHA-256 digest, which keeps
    long notes out of shuffles and state stores.
    """
    return F.when(F.length(payload) < 32, payload).otherwise(
        F.unhex(F.sha2(payload, 256))
    )
