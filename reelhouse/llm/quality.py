"""Text quality by a small convolutional network over bytes.

The text is cut into overlapping chunks that cover it whole. Learned filters slide over the
bytes of a chunk, each keeps its strongest response, and the responses of all chunks
(their mean and their maximum) are combined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.frames import as_bytes
from reelhouse.llm.samples import bounded_sample, held_out

CHUNK = 256
WIDTH = 8  # bytes under a filter
STRIDE = 2
CODE = 6  # numbers that stand for a byte
FILTERS = 24
TOGETHER = 512  # chunks convolved at a time
FOLDS = 5


def chunks(text: bytes) -> np.ndarray:
    """Overlapping chunks covering a text; the end is filled up with zero bytes."""
    step = CHUNK - WIDTH
    count = max(1, -(-(len(text) - WIDTH) // step))
    padded = np.zeros(step * count + WIDTH, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


@dataclass
class QualityModel:
    """Byte codes, filters and the weights that combine their responses."""

    codes: np.ndarray  # 256 x CODE
    filters: np.ndarray  # WIDTH * CODE x FILTERS
    shift: np.ndarray  # FILTERS
    final: np.ndarray  # 2 * FILTERS + 1, the last is the bias

    @classmethod
    def new(cls, rng: np.random.Generator) -> QualityModel:
        return cls(
            rng.normal(0, 0.5, (256, CODE)).astype(np.float32),
            rng.normal(0, (WIDTH * CODE) ** -0.5, (WIDTH * CODE, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            np.append(rng.normal(0, 0.1, 2 * FILTERS), 0).astype(np.float32),
        )

    def patches(self, block: np.ndarray) -> np.ndarray:
        """The codes under each position of the filters: chunks x positions x numbers."""
        coded = self.codes[block].reshape(len(block), -1)
        return np.lib.stride_tricks.sliding_window_view(coded, WIDTH * CODE, axis=1)[:, :: STRIDE * CODE]

    def responses(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, and where."""
        patches = self.patches(block)
        flat = np.ascontiguousarray(patches).reshape(-1, WIDTH * CODE)
        out = (flat @ self.filters).reshape(len(block), -1, FILTERS)
        where = out.argmax(axis=1)
        return np.take_along_axis(out, where[:, None], 1)[:, 0] + self.shift, where

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        pooled = np.zeros((len(texts), 2 * FILTERS), np.float32)
        held: list[tuple[int, np.ndarray]] = []
        count = np.zeros(len(texts))

        def flush() -> None:
            owner = np.concatenate([np.full(len(c), i) for i, c in held])
            best = np.maximum(self._strongest(np.concatenate([c for _, c in held])), 0)
            cuts = np.flatnonzero(np.diff(owner, prepend=-1))
            own = owner[cuts]
            pooled[own, :FILTERS] += np.add.reduceat(best, cuts)
            pooled[own, FILTERS:] = np.maximum(pooled[own, FILTERS:], np.maximum.reduceat(best, cuts))
            count[own] += np.diff(cuts, append=len(owner))
            held.clear()

        waiting = 0
        for i, text in enumerate(texts):
            own = chunks(text)
            for at in range(0, len(own), TOGETHER):
                held.append((i, own[at : at + TOGETHER]))
                waiting += len(held[-1][1])
                if waiting >= TOGETHER:
                    flush()
                    waiting = 0
        if held:
            flush()
        pooled[:, :FILTERS] /= np.maximum(count, 1)[:, None]
        return 1 / (1 + np.exp(-(pooled @ self.final[:-1] + self.final[-1]).astype(float)))

    def _strongest(self, block: np.ndarray) -> np.ndarray:
        flat = np.ascontiguousarray(self.patches(block)).reshape(-1, WIDTH * CODE)
        return (flat @ self.filters).reshape(len(block), -1, FILTERS).max(axis=1) + self.shift

    def column(self, text: Column) -> Column:
        """The probability of a text column's values; null counts as empty."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            parts = [self.scores(as_bytes(texts.slice(at, 1000))) for at in range(0, len(texts), 1000)]
            return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

        return scored(text)


def _slopes(model: QualityModel, lesson: list[np.ndarray], truth: np.ndarray) -> list[np.ndarray]:
    """The loss's gradients over a few documents, each given by all its chunks."""
    block = np.concatenate(lesson)
    owner = np.repeat(np.arange(len(lesson)), [len(c) for c in lesson])
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    count = np.bincount(owner)
    parts = [slice(at, at + TOGETHER) for at in range(0, len(block), TOGETHER)]
    raw, where = (np.concatenate(x) for x in zip(*(model.responses(block[p]) for p in parts), strict=True))
    best = np.maximum(raw, 0)
    mean, top = np.add.reduceat(best, cuts) / count[:, None], np.maximum.reduceat(best, cuts)
    pooled = np.hstack([mean, top, np.ones((len(lesson), 1), np.float32)])
    error = (1 / (1 + np.exp(-pooled @ model.final)) - truth) / len(lesson)
    final = pooled.T @ error
    back = error[:, None] * model.final[None, :-1]
    slope = back[owner, :FILTERS] / count[owner, None]
    slope = (slope + back[owner, FILTERS:] * (best == top[owner])) * (raw > 0)
    filters, codes = np.zeros_like(model.filters, float), np.zeros_like(model.codes, float)
    for p in parts:
        own, at = block[p], np.arange(len(block[p]))[:, None]
        patches = model.patches(own)[at, where[p]]  # chunk, filter, number
        filters += np.einsum("cf,cfn->nf", slope[p], patches)
        under = where[p][:, :, None] * STRIDE + np.arange(WIDTH)
        seen = own[at[:, :, None], under]  # the bytes under each best response
        onto = (slope[p][:, :, None] * model.filters.T[None]).reshape(-1, CODE)
        codes += np.column_stack([np.bincount(seen.ravel(), onto[:, i], 256) for i in range(CODE)])
    return [codes, filters, slope.sum(0), final]


def learn(texts: list[bytes], truth: np.ndarray, steps: int = 900, size: int = 24, rate: float = 0.01) -> QualityModel:
    """A model fitted by Adam steps over small groups of labelled texts."""
    rng = np.random.default_rng(0)
    model = QualityModel.new(rng)
    parts = [model.codes, model.filters, model.shift, model.final]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(texts), size)
        lesson = [chunks(texts[i]) for i in chosen]
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, m, v, g in zip(parts, first, second, _slopes(model, lesson, truth[chosen]), strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def train(texts: DataFrame, labels: DataFrame, most: int = 2000) -> QualityModel | None:
    """A model of ``texts(key, text)`` by ``labels(key, label)``, 0 or 1; ``None`` without rows.

    Learns from the whole texts of about ``most`` rows of each label. Their keys are few enough to be sent to the texts, which stay where they
    are. A label's share among all labels is restored in the final bias.
    """
    shares = {r[0]: r[1] for r in labels.groupBy("label").count().collect()}
    if not shares:
        return None
    sample = F.broadcast(bounded_sample(labels, "label", "key", most))
    sample = texts.join(sample, "key").select("label", "text", "key")
    rows = sample.orderBy(F.xxhash64("key"), "key").select("label", "text").toArrow()
    if not rows.num_rows:
        return None
    truth = rows.column(0).to_numpy().astype(float)
    model = learn(as_bytes(rows.column(1).combine_chunks()), truth)
    good, bad = truth.sum(), len(truth) - truth.sum()
    if good and bad:
        model.final[-1] += np.log(shares[1] / shares[0]) - np.log(good / bad)
    return model


def rate(
    documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, held_out, score)`` per row of ``documents``: the probability of label 1.

    ``labels(key, label)`` covers some keys; a fifth of all keys is held out of training.
    Null and empty texts are scored like any other. Without usable labels every score is
    0.5. Repeated rows get the same score each; rows with a null key teach nothing. Other
    columns are ignored. An empty table gives an empty result.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    known = known.where("label in (0, 1)").where(~held_out("key", FOLDS))
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    model = train(texts, known)
    score = model.column(F.col(text)) if model else F.lit(0.5)
    return documents.select(key, held_out(key, FOLDS).alias("held_out"), score.alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    ``predicted`` is 1 from a score of 0.3 on.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = rate(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
