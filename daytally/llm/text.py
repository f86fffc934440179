"""Column helpers shared by the text operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that count as white space: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def filled(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    ``lower`` also changes letters outside ASCII, so it serves only texts without any.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def words(text: Column) -> Column:
    """The text's words in order: runs of characters that are not white space."""
    return F.filter(F.split(text, WHITE_SPACE_RUN), lambda word: word != "")
