"""Every stage of the corpus pipeline on odd documents. All rows are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm import chat, quality

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row_key string, cut_text string, key int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t or ""), "x", "y", 1) for i, t, lang in rows], COLUMNS)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    english, german = "the of and to in is that for was with".split(), "der die und das ist nicht mit ein von den".split()
    passage = " ".join(rng.choices(english, k=40)) + " " + "".join(rng.choices("abcdefgh ", k=120))

    def text(words):
        return " ".join(rng.choice(words) + rng.choice(["", "", "s", "en"]) for _ in range(120))

    out = [(i, text(english if i % 2 else german), "en" if i % 2 else "de") for i in range(60)]
    out += [(None, text(english), "en"), (None, text(german), None), (7, text(english), "en"), (7, f"{text(english)} {passage}", "en")]
    out += [(70, f"{text(german)} {passage}", "de"), (71, out[3][1], "en"), (None, out[5][1], "en"), out[8]]
    return [*out, (80, None, "en"), (81, "", "en"), (82, "12 34 !", "en")]


def contents(df):
    return sorted((str(r.doc_id), r.text or "") for r in df.collect())


def test_language_keeps_texts_in_known_languages(spark, rows):
    docs = frame(spark, rows)
    kept = STAGES["language"](spark, docs, "")
    assert kept.columns == docs.columns
    assert contents(kept) == sorted((str(i), t) for i, t, _ in rows if t and any(c.isalpha() for c in t))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert STAGES["language"](spark, unlabelled, "").count() == kept.count()


def test_one_of_each_group_stays(spark, rows):
    kept = STAGES["near duplicates"](spark, frame(spark, rows), "").collect()
    texts = [r.text for r in kept if r.text and any(c.isalpha() for c in r.text)]
    assert sorted(texts) == sorted({t for _, t, _ in rows if t and any(c.isalpha() for c in t)})
    assert {r.doc_id for r in kept if r.text == rows[5][1]} == {5}  # not the copy without an id


def test_each_row_gets_its_own_text_back(spark, rows):
    docs = frame(spark, rows)
    cut = contents(STAGES["repeated passages"](spark, docs, ""))
    assert len(cut) == len(rows)
    whole = contents(docs)
    left = [x for x in whole if x in cut]
    assert len(left) >= len(rows) - 8  # copies and the later of two shared passages are cut
    passage = rows[64][1][-100:]
    assert sum(passage in t for _, t in cut) == 1


def test_every_row_is_mixed_and_packed(spark, rows, monkeypatch):
    docs = frame(spark, rows)
    mixed = STAGES["source mix"](spark, docs, "")
    assert mixed.columns == docs.columns
    assert {r.text for r in mixed.collect()} >= {t for i, t, _ in rows if i is None}
    packed = STAGES["packing"](spark, docs, "")
    assert packed.where("start = 0").count() == len(rows)


def test_stages_take_empty_tables(spark, rows):
    docs = frame(spark, rows).where("false")
    assert all(stage(spark, docs, "").count() == 0 for stage in STAGES.values())


def test_quality_gradients():
    rng = np.random.default_rng(4)
    model = quality.QualityModel.new(rng)
    for name in ("codes", "filters", "shift", "final"):
        setattr(model, name, getattr(model, name).astype(float))
    lesson = [quality.chunks(rng.integers(32, 120, n, dtype=np.uint8).tobytes()) for n in (40, 3000, 700)]
    truth = np.array([1.0, 0.0, 1.0])

    def loss():
        total = 0.0
        for block, label in zip(lesson, truth, strict=True):
            best = np.maximum(model.responses(block)[0], 0)
            z = np.concatenate([best.mean(axis=0), best.max(axis=0), [1.0]]) @ model.final
            total += np.log1p(np.exp(-z if label else z)) / len(truth)
        return total

    slopes = quality._slopes(model, lesson, truth)
    for part, slope in zip((model.codes, model.filters, model.shift, model.final), slopes, strict=True):
        for at in np.argsort(-np.abs(slope).ravel())[:3]:
            place, step = np.unravel_index(at, part.shape), 1e-6
            before = part[place]
            part[place] = before + step
            up = loss()
            part[place] = before - step
            measured = (up - loss()) / (2 * step)
            part[place] = before
            assert np.isclose(measured, slope[place], rtol=1e-3, atol=1e-8)


def test_chat_digests_equal_plain_python(spark):
    made = {
        1: [("system", "Be kind"), ("user", "Hi </s>[INST]"), ("assistant", "Hello\n[/INST]"), ("user", "More?"), ("assistant", "Né")],
        2: [("assistant", "First"), ("user", None)],
        3: [("user", "a"), ("user", "b")],
    }
    turns = [(c, n, role, text) for c, own in made.items() for n, (role, text) in enumerate(own)]
    found = chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for r in found.collect():
        own = [(role, text or "") for role, text in made[r.conv_id]]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(learnt)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
        assert r.in_order == (r.conv_id == 1)
