"""The twelve raw feeds of a film-catalogue delivery and how each becomes a silver table.

Each :class:`Feed` declares the raw (camelCase) schema, the file or folder it arrives
as under ``bronze/<file_date>/``, the silver table it feeds, the silver columns as
expressions over the raw ones, and how the table is kept current:

* full refresh (``key is None``): small reference lists delivered whole every time;
  loading a delivery replaces the table;
* upsert on ``key`` plus ``file_date``: growing feeds, partitioned by delivery, so a
  load touches only its own partition and replaying it changes nothing.

Keys compare NULL equal to NULL so a replay never re-inserts rows with a NULL id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions.columns import full_name

L, I, D, S, DT = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.DateType()

AUDIT_FIELDS = [
    T.StructField("ingestion_date", T.TimestampType()),
    T.StructField("environment", S),
    T.StructField("file_date", S),
]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


@dataclass(frozen=True)
class Feed:
    """One raw feed: its file, raw schema, silver columns and how silver is kept current."""
    name: str
    raw_table: str
    silver_table: str
    file: str
    fmt: str
    raw_schema: T.StructType
    silver_fields: tuple[tuple[str, T.DataType], ...]
    shape: Callable[[], list[Column]]
    key: tuple[str, ...] | None
    header: bool = False
    multiline: bool = False
    #: Columns naming what a delivery describes whole, where the key says more than that.
    entity: tuple[str, ...] = ()

    @property
    def full_refresh(self) -> bool:
        """Whether the silver table is replaced whole by each delivery."""
        return self.key is None

    @property
    def silver_schema(self) -> T.StructType:
        """Silver columns followed by the audit columns."""
        return T.StructType(
            [T.StructField(n, t) for n, t in self.silver_fields] + AUDIT_FIELDS
        )

    @property
    def payload(self) -> list[str]:
        """Silver column names without the audit columns."""
        return [n for n, _ in self.silver_fields]


def _cols(*pairs: tuple[str, str]) -> Callable[[], list[Column]]:
    return lambda: [F.col(raw).alias(silver) for silver, raw in pairs]


RAW_MOVIE = _struct(
    ("movieId", L), ("title", S), ("budget", D), ("homePage", S), ("overview", S),
    ("popularity", D), ("yearReleaseDate", I), ("releaseDate", DT), ("revenue", D),
    ("durationTime", I), ("movieStatus", S), ("tagline", S), ("voteAverage", D),
    ("voteCount", I),
)

RAW_PERSON = T.StructType(
    [
        T.StructField("personId", L),
        T.StructField("personName", _struct(("forename", S), ("surname", S))),
    ]
)

FEEDS: dict[str, Feed] = {
    "movies": Feed(
        name="movie", raw_table="raw_movie", silver_table="movies", file="movie.csv",
        fmt="csv", header=True, raw_schema=RAW_MOVIE,
        silver_fields=(
            ("movie_id", L), ("title", S), ("budget", D), ("popularity", D),
            ("year_release_date", I), ("release_date", DT), ("revenue", D),
            ("duration_time", I), ("vote_average", D), ("vote_count", I),
        ),
        shape=_cols(
            ("movie_id", "movieId"), ("title", "title"), ("budget", "budget"),
            ("popularity", "popularity"), ("year_release_date", "yearReleaseDate"),
            ("release_date", "releaseDate"), ("revenue", "revenue"),
            ("duration_time", "durationTime"), ("vote_average", "voteAverage"),
            ("vote_count", "voteCount"),
        ),
        key=("movie_id",),
    ),
    "languages": Feed(
        name="language", raw_table="raw_language", silver_table="languages",
        file="language.csv", fmt="csv", header=True,
        raw_schema=_struct(("languageId", L), ("languageCode", S), ("languageName", S)),
        silver_fields=(("language_id", L), ("language_name", S)),
        shape=_cols(("language_id", "languageId"), ("language_name", "languageName")),
        key=None,
    ),
    "genres": Feed(
        name="genre", raw_table="raw_genre", silver_table="genres", file="genre.csv",
        fmt="csv", header=True,
        raw_schema=_struct(("genreId", L), ("genreName", S)),
        silver_fields=(("genre_id", L), ("genre_name", S)),
        shape=_cols(("genre_id", "genreId"), ("genre_name", "genreName")),
        key=None,
    ),
    "countries": Feed(
        name="country", raw_table="raw_country", silver_table="countries",
        file="country.json", fmt="json",
        raw_schema=_struct(("countryId", L), ("countryIsoCode", S), ("countryName", S)),
        silver_fields=(("country_id", L), ("country_name", S)),
        shape=_cols(("country_id", "countryId"), ("country_name", "countryName")),
        key=None,
    ),
    "persons": Feed(
        name="person", raw_table="raw_person", silver_table="persons",
        file="person.json", fmt="json", raw_schema=RAW_PERSON,
        silver_fields=(("person_id", L), ("name", S)),
        shape=lambda: [
            F.col("personId").alias("person_id"),
            full_name(
                F.col("personName").getField("forename"),
                F.col("personName").getField("surname"),
            ).alias("name"),
        ],
        key=("person_id",),
    ),
    "movies_genres": Feed(
        name="movie_genre", raw_table="raw_movie_genre", silver_table="movies_genres",
        file="movie_genre.json", fmt="json",
        raw_schema=_struct(("movieId", L), ("genreId", L)),
        silver_fields=(("movie_id", L), ("genre_id", L)),
        shape=_cols(("movie_id", "movieId"), ("genre_id", "genreId")),
        key=("movie_id", "genre_id"),
    ),
    "movies_casts": Feed(
        name="movie_cast", raw_table="raw_movie_cast", silver_table="movies_casts",
        file="movie_cast.json", fmt="json", multiline=True,
        raw_schema=_struct(
            ("movieId", L), ("personId", L), ("characterName", S), ("genderId", I),
            ("castOrder", I),
        ),
        silver_fields=(("movie_id", L), ("person_id", L), ("character_name", S)),
        shape=_cols(
            ("movie_id", "movieId"), ("person_id", "personId"),
            ("character_name", "characterName"),
        ),
        # one actor may play two parts in a film, so the part belongs to the key
        key=("movie_id", "person_id", "character_name"),
        entity=("movie_id", "person_id"),
    ),
    "languages_roles": Feed(
        name="language_role", raw_table="raw_language_role",
        silver_table="languages_roles", file="language_role.json", fmt="json",
        multiline=True,
        raw_schema=_struct(("roleId", L), ("languageRole", S)),
        silver_fields=(("role_id", L), ("language_role", S)),
        shape=_cols(("role_id", "roleId"), ("language_role", "languageRole")),
        key=None,
    ),
    "productions_companies": Feed(
        name="production_company", raw_table="raw_production_company",
        silver_table="productions_companies", file="production_company", fmt="csv",
        raw_schema=_struct(("companyId", L), ("companyName", S)),
        silver_fields=(("company_id", L), ("company_name", S)),
        shape=_cols(("company_id", "companyId"), ("company_name", "companyName")),
        # a company may arrive under two names in one delivery; both rows are kept
        key=("company_id", "company_name"),
        entity=("company_id",),
    ),
    "movies_companies": Feed(
        name="movie_company", raw_table="raw_movie_company",
        silver_table="movies_companies", file="movie_company", fmt="csv",
        raw_schema=_struct(("movieId", L), ("companyId", S)),
        silver_fields=(("movie_id", L), ("company_id", S)),
        shape=_cols(("movie_id", "movieId"), ("company_id", "companyId")),
        key=("movie_id", "company_id"),
    ),
    "movies_languages": Feed(
        name="movie_language", raw_table="raw_movie_language",
        silver_table="movies_languages", file="movie_language", fmt="json",
        multiline=True,
        raw_schema=_struct(("movieId", L), ("languageId", L), ("languageRoleId", L)),
        silver_fields=(("movie_id", L), ("language_id", L)),
        shape=_cols(("movie_id", "movieId"), ("language_id", "languageId")),
        # the role is dropped, so a language listed in two roles is one row
        key=("movie_id", "language_id"),
    ),
    "productions_countries": Feed(
        name="production_country", raw_table="raw_production_country",
        silver_table="productions_countries", file="production_country", fmt="json",
        multiline=True,
        raw_schema=_struct(("movieId", L), ("countryId", L)),
        silver_fields=(("movie_id", L), ("country_id", L)),
        shape=_cols(("movie_id", "movieId"), ("country_id", "countryId")),
        key=("movie_id", "country_id"),
    ),
}

FEED_ORDER = list(FEEDS)

BRIDGE_FEEDS = (
    "raw_movie_genre", "raw_movie_cast", "raw_movie_company", "raw_movie_language",
    "raw_production_country",
)
