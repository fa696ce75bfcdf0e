"""Corpus operators against brute force, round trips and laws, on rows built here.

All texts, addresses and numbers are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import (bpe_automaton, class_ngrams, curve_search, disclosure, mixing,
                          near_duplicates, preferences, quality_rules, sharding, toxicity)
from starloom.llm.components import connected_components

LONG = " ".join(f"word{i % 700} thing{i}" for i in range(3000))
ODD = [(1, "the cat sat on the mat and " * 3, "a"), (2, None, None), (3, "", "a"), (4, " \n\t ", "b"),
       (5, LONG, "b"), (5, LONG, "b"), (None, "one two", None), (7, "x", "a"), (8, LONG + " end", "b")]
COLUMNS = "doc_id long, text string, source string, size int, row string, n_chars long"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty, short and very long texts, repeated rows and columns with clashing names,
    stored as a table."""
    folder = spark.sparkContext.getCheckpointDir() + "/odd-documents"
    spark.createDataFrame([(i, t, s, 0, "r", len(t or "")) for i, t, s in ODD], COLUMNS).coalesce(
        1).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def test_quality_measures_equal_brute_force(odd):
    for r in quality_rules.judge(odd).collect():
        words = (r["text"] or "").encode().split()
        seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (r["measures"]["n_words"], r["measures"]["n_repeat_words"]) == (len(words), len(inside))
        assert r["kept"] is (r["doc_id"] in (5, 8) and not r["broken"])
    assert quality_rules.judge(odd.limit(0)).count() == 0


def test_stop_words_are_asked_only_of_scripts_that_have_a_list(spark):
    texts = [" ".join(f"{word}{chr(ord(first) + i % 20)}{chr(ord(first) + i // 20)}" for i in range(80))
             for word, first in (("слово", "а"), ("λόγος", "α"), ("كلمة", "ا"), ("blurb", "a"))]
    folder = spark.sparkContext.getCheckpointDir() + "/scripts"
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.mode("overwrite").parquet(folder)
    broken = {r["doc_id"]: r["broken"] for r in quality_rules.judge(spark.read.parquet(folder)).collect()}
    assert broken == {0: [], 1: [], 2: [], 3: ["stop_word_share"]}


def test_components_join_chains_and_stars(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_near_duplicates_group_copies_only(odd):
    rows = near_duplicates.find_near_duplicates(odd).collect()
    assert [r["class_id"] for r in sorted(rows, key=lambda r: r["row"])] == [1, 2, 3, 4, 5, 5, None, 7, 5]
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.count() == len(ODD) - 2


def test_shards_are_gapless_and_only_grow_into_the_new_one(odd):
    rows = sharding.shard_documents(odd, [1.0, 2.0, 0.0]).collect()
    assert len(rows) == len(ODD) and all(r["grown_shard"] in (r["shard"], 3) for r in rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert shard != 2 and slots == list(range(len(slots)))


def test_mixture_meets_its_targets(odd):
    def weights(names):
        return [1.0 + i for i in range(len(names))]

    sizes, pieces = mixing.plan_mixture(odd, weights, 1.5)
    taken = Counter()
    for r in pieces.collect():
        taken[r["row"]] += r["to_word"] - r["from_word"]
    by_source, target = Counter(), {}
    for r in sizes.collect():
        by_source[r["source"]] += taken[r["row"]]
        target[r["source"]] = r["target"]
        assert taken[r["row"]] <= 2 * r["size"]
    assert all(abs(by_source[s] - t) <= 1 for s, t in target.items())
    mixed = mixing.mix_documents(odd, weights, 1.5)
    assert mixed.columns == odd.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix_documents(odd.limit(0), weights, 1.5).count() == 0


def test_class_scores_cover_every_text(odd):
    rows = class_ngrams.score_documents(odd, F.lit(True)).collect()
    assert sorted(r["n_tokens"] for r in rows) == sorted(len((t or "").split()) + 1 for _, t, _ in ODD)
    assert all(r["n_known"] == r["n_tokens"] and r["score"] < 0 for r in rows)
    assert class_ngrams.score_documents(odd, F.lit(False)).count() == len(ODD)


def test_rare_words_take_the_class_of_their_neighbours_not_of_their_ending(spark):
    line = "sun x{0}end moon dog y{0}end cat sun warm moon dog cold cat"
    rows = [(i, " ".join(line.format(k) for k in range(i % 7, 3000, 7))) for i in range(14)]
    rows += [(100, "sun x5end moon"), (101, "sun y5end moon")]
    folder = spark.sparkContext.getCheckpointDir() + "/neighbours"
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.mode("overwrite").parquet(folder)
    docs = spark.read.parquet(folder)
    fits, clashes = [r["score"] for r in class_ngrams.score_documents(docs, F.col("doc_id") < 100).orderBy("row").collect()][-2:]
    assert fits > clashes + 1


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((6, 6))
    pairs[:3, 3:] = pairs[3:, :3] = 10
    group = class_ngrams.exchange_classes(pairs, classes=2)
    assert len(set(group[:3])) == len(set(group[3:])) == 1 and group[0] != group[3]


def test_tokens_decode_to_the_text_and_equal_the_library(spark, odd):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        automaton = bpe_automaton.Automaton(file.read())
    for text in ["", "  a \n b   ", "<|endoftext|>don't", "aaaaaaaaaa", "Größe 日本 3.14!!", LONG]:
        ids = automaton.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert automaton.decode(ids).decode() == text
    assert bpe_automaton.encode_documents(odd, path).count() == len(ODD)


def test_personal_data_is_found_and_replaced(spark, odd):
    text = "mail ann@mail.example.com or 10.0.0.1, +1 (202) 555-0100, card 4111 1111 1111 1111."
    kinds = [k for k, _, _ in disclosure.find_entities(text)]
    assert kinds == ["email", "ip", "card", "phone"]
    assert disclosure.find_entities("1" * 100_000 + "@" * 1000 + "a" * 100_000) == []
    folder = spark.sparkContext.getCheckpointDir() + "/private-documents"
    rows = [(i, f"{text} Agent Zebra. {'filler ' * i}", None) for i in range(3)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.mode("overwrite").parquet(folder)
    clean = [r["text"] for r in disclosure.sanitise(spark.read.parquet(folder)).collect()]
    assert all("@" not in t and "4111" not in t and "[EMAIL]" in t for t in clean)
    assert disclosure.sanitise(odd).count() == len(ODD)


@pytest.fixture(scope="module")
def clues(spark):
    """Made-up texts in which names go with addresses; all else is filler that differs by text."""
    def filler(i):
        return " ".join(f"w{(i * 7 + k * k) % 97}" for k in range(40))

    texts = [filler(i) for i in range(400)]
    for i in range(12):  # every address differs
        texts[i] = f"ann{i}@mail.example.com {texts[i]}"
    for i in range(8):
        texts[i] = texts[i].replace(" ", " Zebulon, ", 1)
    for i in range(20, 25):  # one address, the name far from it
        texts[i] = f"10.0.0.1 {texts[i]} \u00e9t\u00e9 (Quillon) said quillon"
    texts[30] += " Quillon"
    texts += [texts[20]] * 300
    folder = spark.sparkContext.getCheckpointDir() + "/clues"
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.mode("overwrite").parquet(folder)
    clean = disclosure.sanitise(spark.read.parquet(folder)).collect()
    return texts, {r["doc_id"]: r["text"] for r in clean}


def test_a_name_beside_addresses_that_occur_once_is_replaced(clues):
    texts, clean = clues
    assert all(clean[i] == f"[EMAIL] [TERM], {texts[i].split(' ', 2)[2]}" for i in range(8))
    assert all(clean[i] == texts[i] for i in range(40, 400))


def test_a_revealing_name_is_replaced_wherever_it_stands(clues):
    texts, clean = clues
    assert all(clean[i].startswith("[IP] w") and "([TERM])" in clean[i] and clean[i].endswith(" [TERM]") for i in range(20, 25))
    assert clean[30] == texts[30].replace("Quillon", "[TERM]")


def test_copies_do_not_hide_a_revealing_name(clues):
    assert not any("quillon" in text.lower() for text in clues[1].values())


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 8))
    x[10:40] = x[10]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8)]
    folder = spark.sparkContext.getCheckpointDir() + "/vectors"
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.mode("overwrite").parquet(folder)
    found = curve_search.nearest_neighbours(spark.read.parquet(folder), F.col("vec_id") % 20 == 0, k=5)
    got = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in range(0, 300, 20):
        score = (x[q] * x).sum(1)
        assert got[q] == sorted((i for i in range(300) if i != q), key=lambda i: (-score[i], i))[:5]


def test_toxicity_learns_insults_and_scores_every_text(spark, odd):
    rng = np.random.default_rng(0)
    plain = [f"w{i}" for i in range(50)]
    rows = [(i, " ".join([*rng.choice(plain, 60), *["insult"] * (i % 4 == 0)]), int(i % 4 == 0)) for i in range(400)]
    folder = spark.sparkContext.getCheckpointDir() + "/labelled"
    spark.createDataFrame(rows, "doc_id long, text string, toxic int").write.mode("overwrite").parquet(folder)
    docs = spark.read.parquet(folder)
    scored = toxicity.score_toxicity(docs.drop("toxic"), docs.drop("text"), F.col("doc_id") < 300).collect()
    held_out = [(r["score"] >= 0.3) == (r["doc_id"] % 4 == 0) for r in scored if r["doc_id"] >= 300]
    assert np.mean(held_out) > 0.95
    assert toxicity.score_toxicity(odd, docs.drop("text").limit(0), F.lit(True)).count() == len(ODD)


def test_preferences_share_their_beginning(spark):
    turn = "array<struct<role:string,text:string>>"
    ask, yes, no = ("user", "Why?"), ("assistant", "Because."), ("assistant", None)
    rows = [(1, [ask, yes], [ask, no]), (2, [ask], [ask]), (3, None, [ask]), (4, [ask, yes], [ask])]
    out = preferences.format_preferences(
        spark.createDataFrame(rows, f"id int, chosen {turn}, rejected {turn}")).orderBy("id").collect()
    assert [r["shared_turns"] for r in out] == [1, 1, 0, 1]
    assert out[0]["prompt"] == "<|user|>\nWhy?\n"
    assert [tuple(s) for s in out[0]["chosen"]] == [("<|assistant|>\n", False), ("Because.\n", True)]
    assert out[1]["chosen"] == out[1]["rejected"] == out[3]["rejected"] == []
