"""Whitespace tokenization shared by all operators. Words are delimited by space, tab, LF, VT, FF and CR.

This is consistent with ``\\S+`` on the JVM and ``bytes.split()`` in Python. Null text has no words.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    size,
    transform,
    translate,
)

from spendloom.functions.common import ColumnOrName


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into an array of words, preserving order."""
    return regexp_extract_all(null_to_empty(text), lit(r"\S+"), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in ``text``."""
    return size(words(text)).cast("long")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return transform(array(value), lambda x: body(x))[0]
