"""String normalization and formatting for names, notes, ids and recording URLs."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pledgeline.functions.columns import ColumnOrName, column, or_blank

# The characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The ASCII file, group, record and unit separators, which also appear as padding.
ASCII_SEPARATORS = "\x1c\x1d\x1e\x1f"

_TRIM_CHARS = {"spaces": " ", "whitespace": WHITE_SPACE + ASCII_SEPARATORS}


def trim_text(
    text: ColumnOrName, mode: Literal["spaces", "whitespace"] = "spaces"
) -> Column:
    """Trim leading and trailing spaces (U+0020) or all whitespace, depending on ``mode``."""
    return F.btrim(column(text), F.lit(_TRIM_CHARS[mode]))


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def full_name(first: ColumnOrName, infix: ColumnOrName, last: ColumnOrName) -> Column:
    """Concatenate trimmed name parts, omitting the infix (such as "van der") if it is blank.

    A null part means unknown rather than blank and keeps its separator, so an all-null name
    becomes two spaces. Previously populated sheets store names in that format.
    """
    middle = F.when(F.trim(column(infix)) == "", None).otherwise(
        or_blank(F.trim(column(infix)))
    )
    return F.concat_ws(
        " ", or_blank(F.trim(column(first))), middle, or_blank(F.trim(column(last)))
    )


def extract_recording_date(name: ColumnOrName) -> Column:
    """Extract the date prefix of a recording name, expected to be ``yyyyMMdd``."""
    return F.substring_index(column(name), "-", 1)


def recording_url(name: ColumnOrName, base_url: str) -> Column:
    """Build the playback URL of a recording, or ``''`` if its name is null or empty.

    The archive organizes recordings by the date prefix of their name. The date is not validated
    here; ``recording_link_audit`` finds the names that will not resolve.
    """
    name = column(name)
    date_prefix = extract_recording_date(name)
    folder = F.concat_ws(
        "-",
        date_prefix.substr(1, 4),
        date_prefix.substr(5, 2),
        date_prefix.substr(7, 2),
    )
    url = F.concat(F.lit(base_url), folder, F.lit("/"), name, F.lit(".mp3"))
    return F.when(name != "", url).otherwise("")


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name, returning null if the result is empty."""
    trimmed = F.trim(column(name))
    return F.when(trimmed != "", F.lower(trimmed))


def normalize_note(note: ColumnOrName) -> Column:
    """Lowercase and trim a note and collapse its whitespace, returning null if it is blank."""
    # Single spaces are already normalized, and skipping them avoids most replacements.
    collapsed = F.regexp_replace(F.lower(column(note)), r"(?U)\s(?:\s+|(?<! ))", " ")
    return F.when(column(note).rlike(r"(?U)\S"), F.trim(collapsed))


def normalize_id(result_id: ColumnOrName) -> Column:
    """Trim an id and strip its leading zeros, returning null if the result is empty."""
    return empty_to_null(F.regexp_replace(F.trim(column(result_id)), r"\A0+", ""))


def value_format_pattern(text: ColumnOrName) -> Column:
    """Return a value's format mask: each digit becomes ``9`` and each run of letters ``a``."""
    return F.regexp_replace(
        F.translate(column(text), "012345678", "9" * 9), "[A-Za-z]+", "a"
    )
