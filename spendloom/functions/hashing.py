"""Hashing for surrogate keys and change detection, and PII masking."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    encode,
    lit,
    md5,
    regexp_replace,
    sha2,
)

from spendloom.functions.common import ColumnOrName, as_column

NULL_MARKER = "_surrogate_key_null_"


def surrogate_key(
    fields: Sequence[ColumnOrName], null_marker: str = NULL_MARKER
) -> Column:
    """Build a deterministic key: the hex MD5 of the fields cast to strings and joined by ``-``.

    Nulls are replaced with ``null_marker``. If the marker is ``''``, nulls and empty strings produce the same key.
    """
    if isinstance(fields, (str, Column)) or not fields:
        raise ValueError("expected a list of at least one column")
    string_columns = [
        coalesce(as_column(field).cast("string"), lit(null_marker)) for field in fields
    ]
    return md5(concat_ws("-", *string_columns))


def change_hash(
    string_columns: Sequence[ColumnOrName], encoding: str = "UTF-16LE"
) -> Column:
    """Return the hex SHA-256 of the columns joined by ``|``. Nulls and their separators are skipped.

    UTF-16LE matches the hashes a database computes over wide-character columns, so an existing history
    table can be migrated without every row being detected as changed.
    """
    return sha2(encode(concat_ws("|", *string_columns), encoding), 256)


def redact(text: ColumnOrName) -> Column:
    """Mask text while preserving its format: replace everything except spaces and ``@ . -`` with ``*``."""
    return coalesce(regexp_replace(text, "[^ @.-]", "*"), lit(""))


def pseudonymise(text: ColumnOrName, secret: str) -> Column:
    """Return a keyed hash that still supports joins and counts but can't be guessed without the secret."""
    if not secret:
        raise ValueError("a pseudonym needs a secret")
    inner_hash = sha2(concat_ws("|", lit(secret), as_column(text)), 256)
    return sha2(concat(lit(secret), inner_hash), 256)
