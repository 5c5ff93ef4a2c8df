"""Language, quality, language-model and URL models on small made-up corpora."""

import collections
import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from sheetfold.llm import languages
from sheetfold.llm.contexttree import ContextTree, sequences
from sheetfold.llm.grades import fit_grades, grade_documents
from sheetfold.llm.languages import fit_languages, predict_languages
from sheetfold.llm.scoring import score_texts
from sheetfold.llm.stages import keep_identified
from sheetfold.llm.textbytes import blocks
from sheetfold.llm.urls import ALLOW, BLOCK, Rule, Segmenter, judge_urls, page_words
from tests.llm.conftest import by_key


def test_context_tree_probabilities_add_up_to_one():
    draw = random.Random(1)
    [block] = blocks(pa.array(["".join(draw.choice("abcA \n") for _ in range(draw.randint(0, 30))) for _ in range(200)]))
    codes, counts = [], []
    for depth in range(3):
        code, count = np.unique(sequences(block, 2)[1] & np.uint64((1 << 8 * (depth + 1)) - 1), return_counts=True)
        kept = count >= (4 if depth else 1)
        codes.append(code[kept])
        counts.append(count[kept])
    tree = ContextTree(codes, counts)
    for context in (0, 97, 98 * 256 + 97, 200):
        every = np.uint64(context * 256) + np.arange(256, dtype=np.uint64)
        assert np.exp(tree.log_chances(every)).sum() == pytest.approx(1, abs=1e-5)


def test_base_scores_follow_word_counts_with_and_without_the_table(texts):
    train, docs = [(1, "The cat the dog"), (2, "a cat"), (3, None)], [(7, "the CAT zebra zebra"), (8, None), (9, ""), (None, "dog")]
    tokens = lambda text: [*(text or "").lower().split(), None]
    counts = collections.Counter(t for _, text in train for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    for max_words in (1 << 20, 1):
        found = by_key(score_texts(texts(docs), texts(train), max_words=max_words))
        for key, text in docs:
            expected = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens(text))
            assert found[key]["base_score"] == pytest.approx(expected)
            assert (found[key]["n_tokens"], found[key]["n_known"]) == (len(tokens(text)), sum(t in counts for t in tokens(text)))
            assert found[key]["train_tokens"] == n and found[key]["score"] < 0
    assert score_texts(texts(docs), texts([])).count() == 4


def test_tree_scores_use_all_sequences_whatever_tasks_hold(texts):
    draw = random.Random(4)
    make = lambda n: ["".join(draw.choice(["the ", "cat", "é", "\n", "Sat "]) for _ in range(draw.randint(0, 30))) for _ in range(n)]
    train, docs = make(60), [*make(20), "never seen: xyz", None]
    [block] = blocks(pa.array(train))
    codes, counts = zip(*(np.unique(sequences(block)[1] & np.uint64((1 << 8 * (d + 1)) - 1), return_counts=True) for d in range(6)), strict=True)
    tree = ContextTree(list(codes), list(counts))
    for most in (1 << 20, 50, 0):
        found = by_key(score_texts(texts(list(enumerate(docs))), texts(list(enumerate(train))), max_sequences=most))
        for key, text in enumerate(docs):
            [block] = blocks(pa.array([text], pa.string()))
            expected = tree.log_chances(sequences(block)[1]).sum()
            assert found[key]["score"] == pytest.approx(expected / math.log(10), rel=1e-5)
            assert found[key]["bits_per_byte"] == pytest.approx(-expected / math.log(2) / (len((text or "").encode()) + 1), rel=1e-5)


def test_languages_are_told_apart_on_new_texts(spark, texts):
    draw = random.Random(2)
    words = {"en": ["the", "house", "with", "water"], "de": ["das", "haus", "mit", "wasser"]}
    rows = [(lang, " ".join(draw.choice(words[lang]) for _ in range(12))) for lang in words for _ in range(60)]
    model = fit_languages(spark.createDataFrame([*rows, (None, "x"), ("en", None)], "lang string, text string"))
    found = by_key(predict_languages(texts([(1, "THE water house"), (2, "mit das wasser"), (3, None), (4, "12 !"), (5, "")]), model))
    assert [found[i]["lang_pred"] for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert found[3]["rejected"] and not found[1]["rejected"]
    assert by_key(predict_languages(texts([(1, "a")]), None))[1]["lang_pred"] == "und"


def test_documents_stay_when_none_names_its_language(spark):
    docs = spark.createDataFrame([(1, "a house", None), (2, "12 !", None), (3, None, "en")], "doc_id long, text string, lang string")
    assert [row["doc_id"] for row in keep_identified(spark, docs, "").collect()] == [1]


def test_grades_order_new_texts(spark, texts):
    draw = random.Random(3)
    # Made-up ratings: "vile" marks the worst grade, shouting the middle one.
    make = lambda grade: " ".join([draw.choice(["sun", "moon", "tree", "lake"]) + ("!!" if grade == 1 else "") for _ in range(15)] + ["vile"] * (grade == 0))
    docs = [(i, make(i % 3)) for i in range(300)]
    ratings = spark.createDataFrame([(i, i % 3) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, grade int")
    model = fit_grades(texts(docs), ratings)
    found = by_key(grade_documents(texts([(1000 + g, make(g)) for g in range(3)] + [(1, None), (2, " ")]), model))
    assert found[1000]["expected_grade"] < found[1001]["expected_grade"] < found[1002]["expected_grade"]
    assert [found[k]["kept"] for k in (1000, 1001, 1002, 1, 2)] == [False, False, True, False, False]


def test_names_are_split_at_the_likeliest_words():
    assert Segmenter({"the": 50, "rapist": 1, "therapist": 20, "blue": 9, "sky": 9}).split("theblueskytherapist") == ["the", "blue", "sky", "therapist"]


def test_longest_url_rule_wins_and_words_judge_the_rest(spark):
    rules = (Rule(ALLOW, "org/"), Rule(BLOCK, "bad.org/x/"), Rule(BLOCK, "spam.com/"))
    urls = ["http://A.org/p?q", "https://s.BAD.org/x/1#f", "http://notbad.org/x/", "http://spam.com/pills", "http://other.net/pills", "plain", None, "http://org"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, {"pills": 5}).collect()
    found = {r["page_id"]: r for r in rows}
    assert [found[i]["rule"] for i in range(8)] == ["org/", "bad.org/x/", "org/", "spam.com/", None, None, None, None]
    assert [found[i]["verdict"] for i in range(5)] == [ALLOW, BLOCK, ALLOW, BLOCK, BLOCK]
    assert (found[0]["host"], found[0]["path"], found[5]["host"], found[6]["path"]) == ("a.org", "/p", "", "")


def test_rare_words_split_hosts_and_judge_urls(spark):
    names = ["".join(x) for x in itertools.islice(itertools.product("bcdfghjk", repeat=6), 50_000)]
    pages = spark.createDataFrame([(" ".join([*names, *names, "<b>zebra</b> quagga"]),)], "html string")
    rules = (Rule(ALLOW, "fine.org/"), Rule(BLOCK, "quagga.org/"))
    urls = spark.createDataFrame(list(enumerate(["http://fine.org/", "http://quagga.org/", "http://zebraquagga.org/", "http://zebra.org/"])), "page_id long, url string")
    for most in (50_000, 1):
        found = {r["page_id"]: r for r in judge_urls(urls, rules, page_words(pages), max_words=most).collect()}
        assert [found[i]["verdict"] for i in range(4)] == [ALLOW, BLOCK, BLOCK, ALLOW]
        assert found[2]["score"] == pytest.approx(math.log(1 / 2))


def test_long_texts_are_scored_in_steps_with_the_same_result(monkeypatch):
    draw = np.random.default_rng(5)
    model = languages.LanguageModel(["a", "b"], draw.normal(size=((1 << languages.BUCKET_BITS) + 1, 2)).astype(np.float32), np.zeros(2))
    model.scores[-1] = 0
    [block] = blocks(pa.array(["", "some words " * 40, "x", None, "é", "other text", ""]))
    whole = model.probabilities(block)
    for step in (1, 7, 440):
        monkeypatch.setattr(languages, "_STEP", step)
        assert model.probabilities(block) == pytest.approx(whole, abs=1e-5)
