"""Column expressions shared by the loading, curating and exploring jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A delivered company id is an integer when, trimmed of spaces, it is an optional sign
# followed by decimal digits: '007' and ' 7 ' name company 7; '', 'n/a' and NULL name none.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def text_to_id(text: Column) -> Column:
    """Parse a delivered text id into a BIGINT, or NULL when it is not an integer.

    ``try_cast`` keeps an out-of-range number from failing the job under ANSI mode.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))


def full_name(forename: Column, surname: Column) -> Column:
    """Forename, one space, surname, as delivered; NULL when either part is NULL."""
    return F.concat(forename, F.lit(" "), surname)


def name_piece(name: Column, index: int) -> Column:
    """The zero-based ``index``-th piece of ``name`` cut at every single space.

    Empty pieces from repeated, leading or trailing spaces count; a missing piece is
    NULL rather than an error.
    """
    return F.get(F.split(name, " ", -1), index)


def labelled_date(text: Column, date: Column) -> Column:
    """``text - yyyy-MM-dd``; NULL when either part is NULL (no partial label)."""
    return F.concat(text, F.lit(" - "), F.date_format(date, "yyyy-MM-dd"))


def _values(schema: T.StructType, parent: str = "") -> Iterator[str]:
    """The names of all columns and of the fields inside them."""
    for field in schema:
        name = f"{parent}`{field.name}`"
        yield name
        if isinstance(field.dataType, T.StructType):
            yield from _values(field.dataType, f"{name}.")


def row_fingerprint(schema: T.StructType) -> list[Column]:
    """Two independent hashes (96 bits) of a whole row, NULL positions included.

    Grouping on the fingerprint instead of the row keeps long text columns out of the
    shuffle; the NULL flag of each column and nested field is hashed too, so rows that
    differ only in which value is NULL get different fingerprints.
    """
    columns = list(_values(schema))
    parts = [F.col(c).isNull() for c in columns] + [F.col(c) for c in columns]
    return [F.xxhash64(*parts).alias("_h1"), F.hash(*parts).alias("_h2")]
