"""Language identification by logistic regression on character n-grams.

A text's n-grams of one to three characters are hashed to slots. Each slot's share of the
text, weighted by how rare the slot is among documents, feeds a sparse multinomial
logistic regression. It is trained with follow-the-regularised-leader steps under an
elastic-net penalty; a temperature then makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.frames import each
from reelhouse.llm.samples import bounded_sample, held_out

SLOTS = 1 << 16
BLOCK = 1 << 17  # characters looked at together
UNKNOWN = "und"
FOLDS = 5


def slots(text: str) -> Iterator[np.ndarray]:
    """The slots of all n-grams of a lower-cased text, in blocks."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    for at in range(0, max(1, len(codes)), BLOCK):
        one = codes[at : at + BLOCK + 2]
        first = one[:BLOCK] * np.uint32(0x9E3779B1)
        two = (one[:-1] * np.uint32(0x85EBCA6B) ^ one[1:] * np.uint32(0xC2B2AE35))[:BLOCK]
        three = (two[: max(0, len(one) - 2)] * np.uint32(5) ^ one[2:] * np.uint32(0x27D4EB2F))[:BLOCK]
        mixed = np.concatenate([first, two, three * np.uint32(0x165667B1)])
        yield (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


@dataclass
class LanguageModel:
    """Labels with the weights of each slot (times its rarity), and a temperature."""

    labels: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        total, seen = np.zeros(len(self.labels)), 0
        for block in slots(text):
            total += np.take(self.weights, block, axis=0).sum(axis=0, dtype=np.float64)
            seen += len(block)
        return total / max(seen, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Label and probability; :data:`UNKNOWN` and 0 without letters or labels."""
        if not self.labels or not _has_letter(text):
            return UNKNOWN, 0.0
        chances = _softmax(self.logits(text) / self.temperature)
        best = int(chances.argmax())
        return self.labels[best], float(chances[best])

    def column(self, text: Column) -> Column:
        """``struct(label, score)`` of a text column."""

        @F.arrow_udf("label string, score double")
        def predicted(texts: pa.Array) -> pa.Array:
            found = [self.predict(x) for x in each(texts)]
            return pa.StructArray.from_arrays(
                [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=["label", "score"],
            )

        return predicted(text)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def rarity(texts: DataFrame) -> np.ndarray:
    """How rare each slot is among all rows of ``texts(text)``: 1 + log(rows / rows with it)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS + 1, np.int64)  # the last one counts the texts
        for batch in batches:
            for text in each(batch.column(0)):
                marks = np.zeros(SLOTS, bool)
                for block in slots(text or ""):
                    marks[block] = True
                counts[:-1] += marks
                counts[-1] += 1
        slot = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(counts[slot])], names=["slot", "n"])

    sums = texts.mapInArrow(counted, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n")).toPandas()
    counts = np.zeros(SLOTS + 1)
    counts[sums.iloc[:, 0].to_numpy(np.int64)] = sums.iloc[:, 1].to_numpy(float)
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def learn(
    examples: list[tuple[np.ndarray, np.ndarray]],
    truth: np.ndarray,
    classes: int,
    rate: float = 0.5,
    l1: float = 1e-4,
    l2: float = 1e-4,
    passes: int = 4,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by follow-the-regularised-leader steps with an elastic net.

    ``examples`` are ``(slots, values)``. A weight whose sum of gradients stays within
    ``l1`` is exactly 0.
    """
    sums, squares = np.zeros((SLOTS + 1, classes)), np.zeros((SLOTS + 1, classes))

    def weights(at: np.ndarray) -> np.ndarray:
        z = sums[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / rate + l2)

    rng = np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(examples)):
            at, values = examples[i]
            at, values = np.append(at, SLOTS), np.append(values, 1.0)
            now = weights(at)
            error = _softmax(values @ now)
            error[truth[i]] -= 1
            slope = values[:, None] * error
            grown = squares[at] + slope**2
            sums[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
    found = weights(np.arange(SLOTS + 1))
    return found[:-1], found[-1]


def _temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The temperature under which the true labels are likeliest."""
    grid = np.geomspace(0.05, 20, 80)
    rows = np.arange(len(truth))
    losses = [-np.log(_softmax(logits / t)[rows, truth] + 1e-12).sum() for t in grid]
    return float(grid[int(np.argmin(losses))])


def train(
    documents: DataFrame, label: str = "lang", key: str = "doc_id", text: str = "text", most: int = 1500
) -> LanguageModel:
    """A model of the labels in ``documents``.

    Rows without a label or text teach nothing. The rarity of n-grams comes from all rows;
    the weights come from about ``most`` rows of each label, a fifth of which set the
    temperature. Without any labelled row the model predicts :data:`UNKNOWN`.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label"))
    rows = rows.where("label is not null and text is not null")
    rare = rarity(rows.select("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = [], []
            for x in each(batch.column(1)):
                counts = sum(np.bincount(block, minlength=SLOTS) for block in slots(x))
                own = np.flatnonzero(counts)
                at.append(own.astype(np.int32))
                values.append((counts[own] / max(1, counts.sum())).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), pa.array(at, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
                names=["label", "slots", "shares"],
            )

    sample = bounded_sample(rows, "label", "key", most).orderBy(F.xxhash64("key"), "key")
    found = sample.mapInArrow(counted, "label string, slots array<int>, shares array<float>").toArrow()
    if not found.num_rows:
        return LanguageModel([], np.zeros((SLOTS, 0)), np.zeros(0))
    names, truth = np.unique(np.array(found.column(0).to_pylist()), return_inverse=True)
    scale = 100.0  # shares are small; this brings them to the size of the bias
    examples = [
        (at.values.to_numpy(), v.values.to_numpy() * rare[at.values.to_numpy()] * scale)
        for at, v in zip(found.column(1), found.column(2), strict=True)
    ]
    tuning = np.arange(len(examples)) % 5 == 4
    taught = np.flatnonzero(~tuning)
    weights, bias = learn([examples[i] for i in taught], truth[taught], len(names))
    temperature = 1.0
    if tuning.any():
        logits = np.array([v @ weights[at] + bias for (at, v), t in zip(examples, tuning, strict=True) if t])
        temperature = _temperature(logits, truth[tuning])
    return LanguageModel(list(map(str, names)), (weights * rare[:, None] * scale).astype(np.float32), bias, temperature)


def identify(documents: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang") -> DataFrame:
    """``(key, held_out, label, score)`` per row, by a model of the rows that aren't held out.

    A fifth of the keys is held out. A text that is null or has no letter is
    :data:`UNKNOWN` with score 0, as is every text if no row has a label. Labels serve
    training only. Repeated rows get the same result each; rows with a null key teach like
    others. Other columns are ignored. An empty table gives an empty result.
    """
    model = train(documents.where(~held_out(key, FOLDS)), label, key, text)
    found = documents.select(key, held_out(key, FOLDS).alias("held_out"), model.column(F.col(text)).alias("found"))
    return found.select(key, "held_out", F.col("found.label").alias("label"), F.col("found.score").alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``."""
    found = identify(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumnRenamed("label", "lang_pred")
