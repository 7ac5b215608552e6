"""A versioned film table kept by merges, deletes, expiry and restores.

The table holds one delivery's films (``movieId, title, yearReleaseDate, releaseDate,
durationTime``) plus ``createdDate`` and ``updatedDate``. Films are merged in by year
ranges; a merge updates a matched film's values and stamps ``updatedDate``, and
inserts an unmatched film with ``createdDate`` set and ``updatedDate`` NULL.

:func:`run_history` plays the full sequence: create (v0); merge films before 2000
(v1); merge 1998-2005 with upper-cased titles (v2); merge 1983-1998 and 2006-2010,
upper-cased (v3); expire all history; delete 2004 (v4); restore the deleted films from
version 3 (v5), which brings the table back to version 3's rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.merge import insert_missing, src
from reelhouse.tables.history import VersionedTable
from reelhouse.workspace import Lakehouse

FILM_COLUMNS = ["movieId", "title", "yearReleaseDate", "releaseDate", "durationTime"]
VERSIONED_FILMS = T.StructType(
    [
        T.StructField("movieId", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("yearReleaseDate", T.IntegerType()),
        T.StructField("releaseDate", T.DateType()),
        T.StructField("durationTime", T.IntegerType()),
        T.StructField("createdDate", T.DateType()),
        T.StructField("updatedDate", T.DateType()),
    ]
)
def _year() -> Column:
    return F.col("yearReleaseDate")


def films_of(raw_movie: DataFrame, years: Column, delivery: str, *, upper: bool = False) -> DataFrame:
    """Distinct films of one delivery whose year satisfies ``years`` (NULL never does)."""
    rows = (
        raw_movie.where((F.col("file_date") == delivery) & F.coalesce(years, F.lit(False)))
        .select(*FILM_COLUMNS)
        .distinct()
    )
    if upper:
        rows = rows.withColumn("title", F.upper("title"))
    return rows


def before(year: int) -> Column:
    """Release year before ``year``."""
    return _year() < year


def between(lo: int, hi: int) -> Column:
    """Release year in the inclusive range."""
    return _year().between(lo, hi)


def merge_films(table: VersionedTable, films: DataFrame, today: Column) -> int:
    """Merge films into the versioned table: update values and ``updatedDate``, insert new films."""
    values = ["title", "yearReleaseDate", "releaseDate", "durationTime"]
    return table.merge(
        films,
        ["movieId"],
        update={**{c: src(c) for c in values}, "updatedDate": today},
        insert={
            **{c: src(c) for c in FILM_COLUMNS},
            "createdDate": today,
            "updatedDate": F.lit(None).cast("date"),
        },
    )


STEPS: list[tuple[str, Callable]] = [
    ("create", lambda t, films, today: t.create()),
    ("merge before 2000", lambda t, films, today: merge_films(t, films(before(2000)), today)),
    (
        "merge 1998-2005 upper-cased",
        lambda t, films, today: merge_films(t, films(between(1998, 2005), upper=True), today),
    ),
    (
        "merge 1983-1998 and 2006-2010 upper-cased",
        lambda t, films, today: merge_films(
            t, films(between(1983, 1998) | between(2006, 2010), upper=True), today
        ),
    ),
    ("expire all history", lambda t, films, today: t.expire(0, force=True)),
    ("delete 2004", lambda t, films, today: t.delete(_year() == 2004)),
    ("restore from version 3", lambda t, films, today: t.restore_missing(3, ["movieId"])),
]


def run_history(
    lake: Lakehouse, raw_movie: DataFrame, steps: int | None, delivery: str
) -> VersionedTable:
    """Play the first ``steps`` steps (all for ``None``) over one delivery's films."""
    table = VersionedTable(
        lake.spark, lake.path("history", "movies"), VERSIONED_FILMS, partition_by="yearReleaseDate"
    )

    def films(years: Column, upper: bool = False) -> DataFrame:
        return films_of(raw_movie, years, delivery, upper=upper)

    for _, step in STEPS[: steps if steps is not None else len(STEPS)]:
        step(table, films, lake.today())
    return table


UP_TO_VERSION_3 = 4
UP_TO_EXPIRY = 5


def insert_only(raw_movie: DataFrame, delivery: str) -> DataFrame:
    """Films before 2000, plus the 1998-2005 films (upper-cased) whose id is missing."""
    target = films_of(raw_movie, before(2000), delivery)
    source = films_of(raw_movie, between(1998, 2005), delivery, upper=True)
    return insert_missing(target, source, ["movieId"])


def append_by_position(spark: SparkSession, path: str, schema: T.StructType, batches: list[DataFrame]) -> DataFrame:
    """Create an empty catalog table at ``path`` and append each batch by column position.

    ``insertInto`` binds columns by position, not by name, and keeps duplicate rows.
    """
    name = f"reelhouse_append_{uuid.uuid4().hex[:12]}"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE `{name}` ({ddl}) USING parquet LOCATION '{location}'")
    try:
        for batch in batches:
            batch.write.insertInto(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    return spark.read.schema(schema).parquet(path)
