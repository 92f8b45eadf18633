"""Column expressions for splitting, trimming and normalising text.

All helpers return Catalyst expressions, so tokenising runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title delimiters: space, tab and the punctuation , ; . ? ! - : @ [ ] ( ) { } _ * /
TITLE_DELIMITERS = " \t,;.?!-:@[](){}_*/"
# Rows may hold several lines, so line breaks always separate tokens as well.
LINE_BREAKS = "\r\n"

# Words dropped by the case-keeping word count, compared after lower-casing.
CASED_STOP_WORDS = ("the", "a", "an", "and", "of", "to", "in", "am", "is", "are", "at", "not")

# Java's String.trim strips every code point from U+0000 to U+0020 at both ends.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Stream words break at ASCII whitespace, digits and ASCII punctuation except '-' and '|'.
_STREAM_SEPARATORS = r"[\t\n\x0B\f\r 0-9!" + r'"' + r"#$%&'()*+,./:;<=>?@\[\\\]^_`{}~]+"

# Line breaks inside a row: CR LF, LF or CR.
LINE_BREAK_PATTERN = r"\r\n|\n|\r"

_ESCAPES = {"\t": r"\t", "\r": r"\r", "\n": r"\n"}


def char_class(chars: str, negate: bool = False) -> str:
    """A Java regex character class matching exactly ``chars``."""
    body = "".join(_ESCAPES.get(c, c if c.isalnum() else "\\" + c) for c in chars)
    return f"[{'^' if negate else ''}{body}]"


def token_pattern(delimiters: str = TITLE_DELIMITERS + LINE_BREAKS) -> str:
    """Regex for one maximal run of non-delimiter characters."""
    return char_class(delimiters, negate=True) + "+"


def split_tokens(text: Column | str, delimiters: str = TITLE_DELIMITERS + LINE_BREAKS) -> Column:
    """Array of the maximal runs of non-delimiters in ``text``; null text gives null."""
    return F.regexp_extract_all(_col(text), F.lit(token_pattern(delimiters)), 0)


def strip_control(token: Column | str) -> Column:
    """Strip code points U+0000 to U+0020 from both ends, as Java's trim does."""
    return F.regexp_replace(_col(token), _CONTROL_EDGES, "")


def normalize_term(token: Column | str) -> Column:
    """Trim control characters, then lower-case with Unicode full case mapping."""
    return F.lower(strip_control(token))


def split_lines(text: Column | str) -> Column:
    """Lines of ``text`` split at CR LF, LF or CR; every piece is kept, empty ones too."""
    return F.split(_col(text), LINE_BREAK_PATTERN, -1)


def stream_words(text: Column | str) -> Column:
    """Words of a streamed sentence with Java ``String.split`` rules for empty pieces.

    Non-empty pieces are kept; an empty first piece is kept when some piece is
    non-empty (the text starts with a separator); the empty text gives one empty
    word; a separator-only text gives none; null gives null.
    """
    t = _col(text)
    pieces = F.split(t, _STREAM_SEPARATORS, -1)
    kept = F.filter(
        pieces,
        lambda x, i: (x != F.lit("")) | ((i == 0) & F.exists(pieces, lambda y: y != F.lit(""))),
    )
    return F.when(t == F.lit(""), F.array(F.lit(""))).otherwise(kept)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
