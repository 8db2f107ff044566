"""String normalisation shared by tags, roster ids and the lexicon."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode whitespace, tabs and line breaks included. Spark's trim only
# removes the space character.
WS_RUN = r"(?U)\s+"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_tag(c: Column) -> Column:
    """Stripped, then lower-cased by Unicode rules; inner spaces stay."""
    return F.lower(strip_ws(c))


def words(text: Column) -> Column:
    """Pieces of ``text`` split on Unicode whitespace, empty pieces dropped."""
    return F.filter(F.split(text, WS_RUN), lambda w: w != "")


def word_token(word: Column) -> Column:
    """Lexicon form of a word: lower-cased, trailing ``! ? . ,`` removed."""
    return F.regexp_replace(F.lower(word), r"[!?.,]+$", "")
