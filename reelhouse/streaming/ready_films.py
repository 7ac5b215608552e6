"""Films announced once all that belongs to them has arrived, from six feeds read as streams.

For every film the state keeps the first delivery of its own row and of a valid link in each of
the five link feeds. When the last one comes in, the film is announced, and never again. The
state lies in the checkpoint folder, so a restarted query goes on where it stopped. It is an
ordinary aggregate: rows are combined before they are shuffled, and none passes through Python.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.columns import text_to_id

#: Each link feed's other id.
LINKS = {
    "movies_genres": "genreId",
    "movies_languages": "languageId",
    "productions_countries": "countryId",
    "movies_companies": "companyId",
    "movies_casts": "personId",
}
PARTS = ["movies", *LINKS]


def ready_films(streams: Mapping[str, DataFrame]) -> DataFrame:
    """``(movie_id, title, ready_date)`` of each film that is ready, anew when more of its rows arrive.

    ``streams`` holds the raw rows of the feeds in ``PARTS``. A link is valid if its other id isn't
    NULL, and a whole number if it is delivered as text. ``ready_date`` is the delivery that
    completed the film; the title is that of the film's first delivery. To be written in update
    mode, as :func:`announce` does, which leaves out the films that it has announced before.
    """
    parts = []
    for part, name in enumerate(PARTS):
        rows = streams[name].where("movieId is not null")
        if name in LINKS:
            other = F.col(LINKS[name])
            rows = rows.where((text_to_id(other) if name == "movies_companies" else other).isNotNull())
        title = F.col("title") if name == "movies" else F.lit(None).cast("string")
        parts.append(rows.select(F.col("movieId").alias("movie_id"), F.lit(part).alias("part"), "file_date", title.alias("title")))
    since = [f"since_{part}" for part in range(len(PARTS))]
    firsts = [F.min(F.when(F.col("part") == part, F.col("file_date"))).alias(c) for part, c in enumerate(since)]
    named = F.when(F.col("part") == 0, F.struct("file_date", F.col("title").isNull().alias("untitled"), "title"))
    films = reduce(DataFrame.unionByName, parts).groupBy("movie_id").agg(*firsts, F.min(named)["title"].alias("title"))
    return films.dropna(subset=since).select("movie_id", "title", F.greatest(*since).alias("ready_date"))


def _add_new(films: DataFrame, path: str) -> None:
    """Append the films that ``path`` doesn't hold yet; adding them again changes nothing."""
    try:
        announced = films.sparkSession.read.schema("movie_id bigint").parquet(path)
        films = films.join(announced, "movie_id", "left_anti")
    except AnalysisException:  # none yet
        pass
    films.write.mode("append").parquet(path)


def announce(streams: Mapping[str, DataFrame], path: str, checkpoint: str) -> StreamingQuery:
    """Starts writing announcements to Parquet files at ``path``; ends once all present rows are read."""
    writer = ready_films(streams).writeStream.queryName("ready_films").outputMode("update")
    writer = writer.foreachBatch(lambda films, _batch_id: _add_new(films, path))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
