"""Column expressions for labeled post text: cleaning and tokenizing.

The tokenizer is two regular expressions evaluated by the JVM: one detaches English
contraction endings (``don't`` -> ``do n't``), the other extracts word tokens left to right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contraction endings to detach, when followed by a non-letter/digit or the end of text.
CONTRACTION_PATTERN = r"(?i)(n't|'ll|'re|'ve|'s|'m|'d)([^\p{L}\p{N}]|$)"
# Replacement: a space, then the ending and the character after it.
CONTRACTION_REPLACEMENT = " $1$2"
# Tokens, alternatives tried in order: an ellipsis, a detached 'll/'re/'ve, or a run of
# letters, digits, '_' and '/', optionally joined by single '-', '.' or "'".
TOKEN_PATTERN = r"\.\.\.|'(?i:ll|re|ve)|[\p{L}\p{N}_/]+(?:[-.'][\p{L}\p{N}_/]+)*"

# The character an export writes where it met undecodable bytes.
REPLACEMENT_CHAR = "\ufffd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str) -> Column:
    """Text as a valid UTF-8 string with every U+FFFD removed."""
    valid = F.make_valid_utf8(_col(text).cast("string"))
    return F.replace(valid, F.lit(REPLACEMENT_CHAR), F.lit(""))


def tokenize(text: Column | str) -> Column:
    """Array of word tokens of ``text`` in order (null for null text)."""
    detached = F.regexp_replace(clean_text(text), CONTRACTION_PATTERN, CONTRACTION_REPLACEMENT)
    return F.regexp_extract_all(detached, F.lit(TOKEN_PATTERN), 0)


def sql_literal(value: str) -> str:
    """Quote ``value`` as a SQL string literal."""
    return "'" + value.replace("'", "''") + "'"
