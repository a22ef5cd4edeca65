"""Ids in a short form for shuffles.

Ids are UUIDs in text: 36 characters that hold 16 bytes and that fast codecs leave at
full length.  Most bytes of an order line are ids, so models shorten them first, join and
group by the short form, and give them back as they were at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# Stands before text that is no UUID, so that its short form is never 16 bytes long.
_MARK = " " * 17


def short_id(text: Column) -> Column:
    """A lower-case UUID as its 16 bytes, any other text as its own bytes behind a mark; one to one."""
    return F.when(text.rlike(_UUID), F.unhex(F.replace(text, F.lit("-"), F.lit("")))).otherwise(F.concat(F.lit(_MARK), text).cast("binary"))


def full_id(short: Column) -> Column:
    """The text that ``short_id`` was given."""
    parts = [F.hex(F.substring(short, at, size)) for at, size in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))]
    return F.when(F.length(short) == 16, F.lower(F.concat_ws("-", *parts))).otherwise(
        F.substring(short, len(_MARK) + 1, 2**31 - 1).cast("string"))


def id_columns(df: DataFrame, kind: type[T.DataType] = T.StringType) -> list[str]:
    """Columns named ``..._id`` that hold text, or another kind."""
    return [f.name for f in df.schema.fields if f.name.endswith("_id") and isinstance(f.dataType, kind)]


def short_ids(df: DataFrame) -> DataFrame:
    """The table with all ids in text in their short form."""
    return df.withColumns({c: short_id(F.col(c)) for c in id_columns(df)})


def full_ids(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The table with short ids as text again; by default all binary columns named ``..._id``."""
    return df.withColumns({c: full_id(F.col(c)) for c in (id_columns(df, T.BinaryType) if columns is None else columns)})


def with_short_ids(df: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The result of a step that shuffles the table, with ids short during the step only."""
    return full_ids(step(short_ids(df)), id_columns(df))
