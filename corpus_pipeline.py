"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)`` and returns a
DataFrame; all but the last return the columns of ``docs``. :func:`run` applies them to the
documents of a folder and writes each result to shared storage before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import language, mixing, packing, passages, simhash
from reelhouse.llm.samples import held_out
from reelhouse.workspace import stored


NEAR_CHANCE = 1.02  # a text whose best language is hardly likelier than chance is in none of them


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name in docs.columns:
        name += "_"
    return name


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that tells all rows apart, and its name.

    That is ``doc_id``, if no row lacks or shares it. Otherwise rows are numbered in the order of
    ``doc_id``, null last, and written, so that each keeps its number.
    """
    name = unused(docs, "row_key")
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(name, F.col("doc_id")), name
    numbered = docs.orderBy(F.asc_nulls_last("doc_id")).withColumn(name, F.monotonically_increasing_id())
    return stored(numbered, "numbered"), name


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents with letters, unless no language that the labels name is likelier than chance.

    Short texts give little evidence but stay. Without any label, every document with letters stays. Rows are judged one by one, so null and
    repeated ids don't matter.
    """
    model = language.train(docs.where(~held_out("doc_id", language.FOLDS)))
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = model.column(F.col("text"))
    least = min(1.0, NEAR_CHANCE / len(model.labels))
    return docs.where((found["label"] != language.UNKNOWN) & (found["score"] >= least))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest id.

    Rows with a null or repeated id are grouped like any other.
    """
    rows, key = keyed(docs)
    groups = simhash.near_duplicates(rows, key=key)
    kept = groups.where(F.col(key) == F.col("group")).select(key)
    return rows.join(kept, key, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 100 bytes or more that occur earlier; ``n_chars`` follows the text.

    Earlier means under a smaller id; rows with a null id come last. Every row gets its own text back.
    """
    rows, key = keyed(docs)
    cut = passages.without_repeats(rows, key=key).where("n_removed > 0").select(F.col(key).alias("cut_key"), "kept")
    text = F.when(cut["cut_key"].isNull(), rows["text"]).otherwise(passages.readable(cut["kept"]))
    new = unused(rows, "new_text")
    joined = rows.join(cut, rows[key] == cut["cut_key"], "left").withColumn(new, text)
    changed = {"text": F.col(new), "n_chars": F.char_length(new).cast("bigint")}
    return joined.select(*(changed[c].alias(c) if c in changed else rows[c] for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents until each source has its share; some are taken twice. Each row is decided on its own."""
    rows, key = keyed(docs)
    return mixing.take(rows, mixing.mix(rows, key=key), key).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 2048; one row per piece. Each row is packed on its own."""
    return packing.pack(docs, packing.tokenizer_file())


STAGES = [
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
