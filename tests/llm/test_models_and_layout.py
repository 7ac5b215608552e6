"""Search, mixing, packing, chat and the trained models. All rows are made up."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import chat, language, likelihood, mixing, packing, quality, search

DATA = os.environ["TEST_DATA_DIR"]


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(90, 6)).round(1)  # coarse, so that scores tie
    rows = [(i, list(map(float, v))) for i, v in enumerate(vectors)] + [(200, None), (220, [math.inf] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search.nearest(frame, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    whole = np.floor(64 * vectors).astype(int)
    expected = []
    for q in range(0, 90, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(90) if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 90)), rng.choice(["a", "a", "b", None])) for i in range(900)]
    docs = spark.createDataFrame([*rows, (5, None, "empty"), rows[7]], "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    assert len(found) == 902 and all(0 <= r["copies"] <= 2 for r in found)
    taken, aims = Counter(), {}
    for r in found:
        taken[r["source_size"]] += r["size"] * r["copies"]
        aims[r["source_size"]] = r["target"]
    assert all(abs(taken[s] - aim) <= 5 for s, aim in aims.items())
    assert math.isclose(sum(aims.values()), 1.5 * sum(aims), rel_tol=1e-9)
    assert sorted(found) == sorted(mixing.mix(docs.repartition(3)).collect())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_makes_up_for_a_long_document(spark):
    rng = random.Random(5)
    rows = [("large", rng.randint(1, 60)) for _ in range(7000)] + [("large", 20_000)]
    rows += [(f"small{n}", size) for n in range(6) for size in [4000, *(rng.randint(1, 60) for _ in range(400))]]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, n int")
    docs = docs.withColumn("text", F.repeat(F.lit("w "), F.col("n")))
    taken, aims = Counter(), {}
    for r in mixing.mix(docs, most=1.7).collect():
        taken[r["source_size"]] += r["size"] * r["copies"]
        aims[r["source_size"]] = r["target"]
    assert len(aims) == 7
    assert all(abs(taken[s] - aim) <= 5 for s, aim in aims.items()), (taken, aims)


def test_packing_is_an_exact_round_trip(spark):
    words = Tokenizer.from_str(packing.tokenizer_file())
    texts = [None, "", "It's 7 o'clock, Élan... a.b, <|endoftext|>. x§y", "Long words. " * 900, "a b c"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = packing.pack(docs, packing.tokenizer_file(), size=256).collect()
    ids, places = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = ids.setdefault(p["doc_id"], [])
        assert p["start"] == len(own)
        own += np.frombuffer(p["ids"], "<u4").tolist()
        places.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for i, text in enumerate(texts):
        assert ids[i] == [*words.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in places.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256


def test_chat_reads_back_what_it_wrote(spark):
    # Control strings inside the texts, made up for this test.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\ [\\[ <s>"), ("tool", None), (None, "x\n")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)] + [(2, 0, "user", "a"), (2, 1, "assistant", "b")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat.format_conversations(frame)
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    back = {r[0]: (r[1], r[2]) for r in made.select("conv_id", chat.read_back(whole), "in_order").collect()}
    assert [(t["role"], t["text"]) for t in back[1][0]] == [(a or "", b or "") for a, b in turns]
    assert (back[1][1], back[2][1]) == (False, True)


def test_likelihood_base_is_exact_and_pairs_help(spark):
    docs = spark.read.parquet(f"{DATA}/sf0.01/documents.parquet").select("doc_id", "text")
    extra = spark.createDataFrame([(10**6, None), (10**6 + 1, "")], docs.schema)
    rows = docs.unionByName(extra).collect()
    texts = {r[0]: likelihood.tokens((r[1] or "").encode()) for r in rows}
    seen = Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 10 for w in t)
    total, distinct = sum(seen.values()), len(seen)
    held = []
    for r in likelihood.score_texts(docs.unionByName(extra)).collect():
        own = texts[r["doc_id"]]
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(w in seen for w in own))
        held += [(r["score"], base)] if r["held_out"] else []
    assert sum(s for s, _ in held) > sum(b for _, b in held)


def test_likelihood_knows_pairs_of_rare_words(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "SHARD", 100_000)  # several shards
    rng = random.Random(7)
    learnt = [i for i in range(4000) if zlib.crc32(str(i).encode()) % 10]
    kept = [i for i in range(4000) if not zlib.crc32(str(i).encode()) % 10][:40]
    pairs = {i: [rng.randrange(3000) for _ in range(20)] for i in [*learnt, *kept]}
    texts = {i: " ".join(f"A{n} b{n + (i in kept[20:])}" for n in own) for i, own in pairs.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    words, after = Counter(), Counter()
    for i in learnt:
        own = likelihood.tokens(texts[i].encode())
        words.update(own)
        after.update(zip([own[-1], *own], own))
    total = sum(words.values()) + 0.1 * (len(words) + 1)
    found = {r["doc_id"]: r["score"] for r in likelihood.score_texts(docs).collect()}
    assert len(found) == len(texts)
    for i in texts:
        own = likelihood.tokens(texts[i].encode())
        exact = sum(
            math.log10((after[a, b] + 50 * (words[b] + 0.1) / total) / (words[a] + 50))
            for a, b in zip([own[-1], *own], own)
        )
        assert math.isclose(found[i], exact, rel_tol=0.1)
    assert min(found[i] for i in kept[:20]) > max(found[i] for i in kept[20:]) + 20


def test_kept_pair_model_scores_new_texts(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "SHARD", 2_000)  # more new text than learnt: several copies of each shard
    corpus = spark.createDataFrame([("the cat sat on the mat",)] * 200 + [(None,)], "text string")
    model = likelihood.learn(corpus)
    texts = [(1, "The cat sat", "x"), (1, "on", "x"), (2, "mat the on", "x"), (3, None, "x"), (None, "dog", "x")]
    texts.append((4, "the cat sat on the mat", "x"))
    texts += [(i, "the cat sat on the mat " * 9, "x") for i in range(10, 100)]
    found = {r["id"]: r for r in likelihood.score(
        spark.createDataFrame(texts, "id int, body string, score string"), model, "id", "body").collect()}
    assert len(found) == 95 and {r["train_tokens"] for r in found.values()} == {1401}
    assert [(found[i]["n_tokens"], found[i]["n_known"]) for i in (1, 2, 3, None)] == [(6, 6), (4, 4), (1, 1), (2, 1)]
    assert found[4]["score"] > found[4]["base_score"] + 1 and found[2]["score"] < found[2]["base_score"]
    assert math.isclose(found[3]["base_score"], math.log10(201.1 / (1401 + 0.1 * 7)))
    nothing = likelihood.learn(corpus.limit(0))
    assert likelihood.score(corpus.limit(0).withColumn("doc_id", F.lit(1)), model).count() == 0
    assert {r["n_known"] for r in likelihood.score(corpus.withColumn("doc_id", F.lit(1)), nothing).collect()} == {0}


def test_classifiers_on_held_out_rows(spark):
    docs = spark.read.parquet(f"{DATA}/sf0.01/documents.parquet")
    odd = spark.createDataFrame([(10**6, None), (10**6 + 1, ""), (10**6 + 2, "12 !?")], "doc_id long, text string")
    both = docs.unionByName(odd, allowMissingColumns=True)
    truth = {r["doc_id"]: r["lang"] for r in docs.collect()}
    found = language.identify(both).collect()
    assert {r["label"] for r in found if r["doc_id"] >= 10**6} == {"und"}
    held = [r for r in found if r["held_out"] and truth.get(r["doc_id"])]
    assert np.mean([r["label"] == truth[r["doc_id"]] for r in held]) > 0.95

    labels = spark.read.parquet(f"{DATA}/sf0.01/labels.parquet")
    truth = {r["doc_id"]: r["quality"] for r in labels.collect()}
    found = quality.rate(both, labels).collect()
    assert len(found) == both.count() and all(0 <= r["score"] <= 1 for r in found)
    held = [(r["score"] >= 0.5) == truth[r["doc_id"]] for r in found if r["held_out"] and r["doc_id"] in truth]
    assert np.mean(held) > 0.9
