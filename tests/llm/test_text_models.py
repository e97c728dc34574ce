"""Line quality, language identification and the Markov language model."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staysense.llm import language_id, line_quality, markov_lm
from staysense.llm.common import in_fold

#: Made-up words of three languages, and of their endings.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["schu", "ber", "gen", "dorf"], "cc": ["ção", "nho", "lha", "que"]}


def invented(rng, language, n):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(3)
    rows = [(i, invented(rng, lang, rng.randint(3, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    rows += [(900, None, "aa"), (901, "", "aa"), (902, "12 34 !", None), (903, invented(rng, "bb", 30_000), None), (904, "漢字", None)]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, lang string, word string").repartition(4)


def test_languages_of_held_out_texts(texts):
    held_out = in_fold("doc_id", 3, 1)
    model = language_id.train(texts.where(~held_out))
    found = language_id.with_language(texts, model, keep=("doc_id", "lang", held_out.alias("held_out"))).select("row.*", "lang_pred", "score")
    rows = {r.doc_id: r for r in found.collect()}
    tested = [r for r in rows.values() if r.doc_id < 900 and r.held_out]
    assert len(tested) > 20 and all(r.lang_pred == r.lang for r in tested)
    assert [rows[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]
    assert rows[904].lang_pred in SYLLABLES and rows[904].score == pytest.approx(1 / 3)
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_unseen_words_fall_back_to_shorter_grams(texts):
    model = language_id.train(texts)
    assert "schuberxx" not in model.words
    assert model.languages[int(model.unseen(["schuberxx"]).argmax())] == "bb"
    assert model.languages[int(model.unseen(["çç"]).argmax())] == "cc"
    assert not model.unseen(["漢"]).any()


def test_words_that_tasks_do_not_hold_count_as_learnt(spark, texts, monkeypatch):
    """Scores do not depend on how many words are held, and a small language has its share of them."""
    small = spark.createDataFrame([(1000 + i, f"zu{'xyz'[i]} zuq", "zz", "x") for i in range(3)], texts.schema)
    rows = texts.union(small)

    def scores():
        model = language_id.train(rows)
        return model, {r.row.doc_id: (r.lang_pred, r.score) for r in language_id.with_language(rows, model).collect()}

    model, want = scores()
    assert model.rest is None
    monkeypatch.setattr(language_id, "MODEL_WORDS", 12)
    model, got = scores()
    assert "zuq" in model.words and len(model.words) <= 12 and model.rest.count() > 100
    assert {i: x for i, (x, _) in got.items()} == {i: x for i, (x, _) in want.items()} and all(got[1000 + i][0] == "zz" for i in range(3))
    assert [got[i][1] for i in want] == pytest.approx([x for _, x in want.values()])


def test_texts_stay_by_what_is_recognised(spark):
    """Texts of languages that are alike stay; a text of no known language goes, though there are only two."""
    rng = random.Random(5)
    alike = [(i, invented(rng, "aa", 40), f"a{i % 3}") for i in range(30)]
    two = [(i, invented(rng, lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 10)]
    strange = [(100, "ξένο κείμενο χωρίς γνωστή λέξη", None), (101, "xqzv wjpf vvkq", None), (102, None, "aa"), (103, "12 !", None), (104, invented(rng, "bb", 40), None)]
    for rows, want in ((alike, set(range(30))), (two + strange, {*range(20), 104})):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
        kept = corpus_pipeline.known_language(spark, docs, "")
        assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == want


def plain_language(training, text):
    """The language of a text and its posterior, from counts held in plain dictionaries."""
    words, grams = {}, {}
    for own, lang in training:
        for word in re.findall(r"[^\W\d_]+", own.lower()):
            words.setdefault(lang, Counter())[word] += 1
            for n in range(1, 6):
                framed = f"<{word}>" if n > 1 else word
                grams.setdefault(lang, Counter()).update((n, framed[i : i + n]) for i in range(len(framed) - n + 1))

    def logs(counts, item):
        distinct = len(set().union(*counts.values()))
        return np.array([math.log((counts[x][item] + 0.5) / (counts[x].total() + 0.5 * (distinct + 1))) for x in sorted(counts)])

    def word_logs(word):
        if any(word in own for own in words.values()):
            return logs(words, word)
        for n in range(5, 0, -1):
            framed = f"<{word}>" if n > 1 else word
            known = [g for i in range(len(framed) - n + 1) if any((g := (n, framed[i : i + n])) in own for own in grams.values())]
            if known:
                return np.mean([logs(grams, g) for g in known], axis=0)
        return np.zeros(len(words))

    means = np.mean([word_logs(word) for word in re.findall(r"[^\W\d_]+", text.lower())], axis=0)
    return sorted(words)[means.argmax()], 1 / np.exp(means - means.max()).sum()


@pytest.mark.parametrize("held", [5, 200_000])
def test_languages_equal_a_plain_version(spark, monkeypatch, held):
    """Also where most words are joined, rows repeat and words stand beside digits and marks."""
    monkeypatch.setattr(language_id, "MODEL_WORDS", held)
    rng = random.Random(11)
    training = [(invented(rng, lang, 12), lang) for lang in list(SYLLABLES) * 4]
    training += [("Kalo-schuber 7dorf_nho, KALO", "aa")] * 3
    asked = [training[0][0]] * 2 + ["kalo kalo-schuber dorfschu x", "lhaque.ção mi9ta"] + [invented(rng, lang, 9) for lang in SYLLABLES]
    model = language_id.train(spark.createDataFrame(training, "text string, lang string"))
    assert (model.rest is None) == (held > 5)
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id int, text string")
    found = {r.row.doc_id: r for r in language_id.with_language(rows, model).collect()}
    for i, text in enumerate(asked):
        language, score = plain_language(training, text)
        assert found[i].lang_pred == language and found[i].score == pytest.approx(score)


def test_recognised_rows_do_not_depend_on_the_words_held(spark, texts, monkeypatch):
    strange = [(2000 + i, "xqzv wjpf " + "vvkq " * i + "kalo", None, "x") for i in range(5)]
    rows = texts.union(spark.createDataFrame(strange * 2, texts.schema))
    for held in (12, 200_000):
        monkeypatch.setattr(language_id, "MODEL_WORDS", held)
        model = language_id.train(texts)
        for least in (0.3, 0.5, 1.0):
            want = language_id.with_language(rows, model).where(F.col("recognised") >= least).select("row.*")
            got = language_id.recognised_rows(rows, model, least)
            assert sorted(r.doc_id for r in got.collect()) == sorted(r.doc_id for r in want.collect())
    assert language_id.recognised_rows(texts.limit(0), model, 0.5).count() == 0


def test_without_labels_everything_is_undetermined(texts):
    model = language_id.train(texts.limit(0))
    assert {r.lang_pred for r in language_id.with_language(texts, model).collect()} == {"und"}


@pytest.mark.parametrize(
    "line, fault",
    [
        (b"a plain sentence, with one mark.", None),
        (b"", None),
        (b"buy!! now!! here!! today!!", "punctuation"),
        (b"home | news | contact | about", "navigation"),
        (b"please accept cookies to go on", "boilerplate"),
        (b"he said that one had to " + b"accept cookies " * 15, None),
    ],
)
def test_line_faults(line, fault):
    assert line_quality.line_fault(line) == fault


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(4)
    clean = invented(rng, "aa", 80) + "\n" + invented(rng, "cc", 40)
    menu = "\n".join(["home | news | contact | about"] * 40)
    texts = {0: clean, 1: clean + "\n" + menu, 2: "one two three " * 40, 3: None, 4: "# $x\n# $x\n \n \n", 5: "word " * 49 + "é", 6: clean + "\nhome | news"}
    got = {r.doc_id: r for r in line_quality.line_quality(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    for i, text in texts.items():
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), (text or "").split("\n")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) for k in range(3) if windows[tuple(words[j : j + 3])] > 1}
        repeated = sum(bool(x.split()) and x in lines[:j] for j, x in enumerate(lines))
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert tuple(got[i])[1:7] == (len(words), sum(map(len, words)), symbols, repeated, len(covered), len(words) < 50 or 2 * len(covered) > len(words))
    assert [got[i].kept for i in range(7)] == [True, False, False, False, False, False, True]
    assert got[6].clean_text == clean and got[0].clean_text == clean


def test_menus_with_one_label_per_line():
    labels = ["Home", "World news", "Sport", "", "Weather", "About us", "Contact", "Jobs and careers", "Help"]
    assert not line_quality.quality("\n".join(f"{x} {i}" if x else x for i in range(8) for x in labels).encode())["kept"]
    prose = "The river rose in the night and nobody in the town had seen it coming."
    headed = "\n".join(f"Chapter {x}\n\n{prose}" for x in ("one", "two", "three", "four", "five", "six", "seven"))
    bullets = "\n".join(["What to bring:", *(f"- {x}" for x in "rope tent stove lamp map knife".split()), *(f"{i}. pack {i}" for i in range(8))])
    verse = "The wind is low,\nthe light is long\nand every bird\nhas lost its song;\nthe road goes on\nbeyond the hill\nwhere all the water in the mill\nstands still."
    wrapped = "\n".join(["河水在夜里上涨而镇上没有人看见它的到来直到第二天早晨人们才知道"] * 8)
    for text in (headed, bullets, verse, wrapped):
        assert line_quality.quality(text.encode())["n_failed_lines"] == 0
    mixed = line_quality.quality(f"{prose}\n{chr(10).join(labels)}\n{prose}".encode())
    assert mixed["clean_text"].decode() == f"{prose}\n\n{prose}"


def all_paths(model, symbols):
    """Probability of a sequence as the sum over every path of states."""
    total = 0.0
    for path in product(range(markov_lm.STATES), repeat=len(symbols)):
        p = model.start[path[0]] * model.emits[symbols[0], path[0]]
        for a, b, s in zip(path, path[1:], symbols[1:]):
            p *= model.moves[a, b] * model.emits[s, b]
        total += p
    return math.log10(total)


@pytest.fixture()
def small_model():
    rng = np.random.default_rng(2)
    k = markov_lm.STATES
    return markov_lm.HiddenMarkov.from_counts(rng.random(k), rng.random((k, k)), rng.random((5, k)))


def test_forward_recursion_sums_over_all_paths(small_model):
    sequences = [[0, 3, 1], [4], [2, 2, 0, 1], [1, 4]]
    got = markov_lm.log_likelihood(small_model, np.array(sum(sequences, [])), np.array([len(s) for s in sequences]))
    assert got == pytest.approx([all_paths(small_model, s) for s in sequences], rel=1e-5)


def test_training_steps_never_lose_likelihood(small_model):
    rng = np.random.default_rng(6)
    lengths = rng.integers(1, 1500, 12)
    symbols = np.concatenate([(np.arange(n) // 3 + rng.integers(0, 2, n)) % 5 for n in lengths])
    # Segments are trained on, so they are what the likelihood is measured on.
    cut = np.concatenate([np.append(np.full(n // markov_lm.SEGMENT, markov_lm.SEGMENT), n % markov_lm.SEGMENT) for n in lengths])
    cut = cut[cut > 0]
    before = -np.inf
    for _ in range(8):
        now = markov_lm.log_likelihood(small_model, symbols, cut).sum()
        assert now > before - 0.5  # smoothing may cost a little near the optimum
        before = now
        start, moves, emits = markov_lm.expected_counts(small_model, symbols, lengths)
        assert emits.sum() == pytest.approx(len(symbols), rel=1e-3) and start.sum() == pytest.approx(len(cut), rel=1e-3)
        small_model = markov_lm.HiddenMarkov.from_counts(start, moves, emits)


def test_document_scores(texts, monkeypatch):
    """Base scores equal the formula, also when most words are too rare for the vocabulary."""
    monkeypatch.setattr(markov_lm, "SENT_WORDS", 20)
    got = markov_lm.score_documents(texts, in_fold("doc_id", 7, 2), iterations=3).collect()
    rows = {r.doc_id: r for r in texts.collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") + [None] for i, r in rows.items()}
    counts = Counter(t for r in got if not r.held_out for t in tokens[r.doc_id])
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(rows) and any(r.held_out for r in got)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_scores_without_training_rows(texts):
    got = markov_lm.score_documents(texts.where("doc_id < 5"), F.lit(True), iterations=1).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in got} == {(0, 0, 0.0)}
    assert markov_lm.score_documents(texts.limit(0), F.lit(False), iterations=1).count() == 0


def test_common_grams_are_kept_however_many(spark):
    """A small language keeps its n-grams beside a large one, and only those that are rare in every language go."""
    large = spark.range(150_000).selectExpr("'aa' AS language", "id AS item", "if(id = 0, 1000000000L, 9000L) AS n")
    small = spark.createDataFrame([("bb", -1, 3), ("bb", -2, 1), ("aa", -2, 5), ("aa", -3, 5)], "language string, item bigint, n bigint")
    kept, distinct = language_id.frequent_enough(large.union(small), language_id.LEAST_GRAM_SHARE)
    assert distinct == 150_003
    assert kept.count() == 150_000 + 3 and {r.item for r in kept.where("item < 0").collect()} == {-1, -2}
