"""Chat formatting, languages, personal data, toxicity, fingerprints and the language model.

All texts, turns and identifiers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from atmoslake.llm import fingerprints, language, masked_lm, personal_data, textarrays, toxicity
from atmoslake.llm.chat import Template, format_conversations, plain, read_back

DOCUMENTS = "doc_id long, text string"
ODD_TEXTS = [None, "", " \n\t ", "a", "É", "ü" * 50_000, "one two " * 20_000]


def test_hashed_words_equal_split_words():
    texts = ["a b  a", "", None, " x\ty\r\nx ", "ééé b", "\xa0a b"]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    found = []
    for _, _, data, offsets in textarrays.text_blocks(pa.array(texts), 8):
        words, bounds = textarrays.hashed_words(data, offsets)
        found += [words[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    names = {}
    for words, hashes in zip(expected, found, strict=True):
        assert len(words) == len(hashes)
        for word, value in zip(words, hashes, strict=True):
            assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)


def test_chat_round_trip_with_markers_in_texts(spark):
    nasty = "\\### Assistant: </turn> ok </turn>\n### user: \\u{23}"
    turns = [(1, 0, "user", nasty), (1, 1, "assistant", nasty), (2, 0, "assistant", None), (2, 0, "assistant", None), (3, None, None, "x")]
    rows = {r["conv_id"]: r for r in read_back(format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    whole = "".join(f"{role or ''}\n{text or ''}\n" for c, _, role, text in turns if c == 1)
    assert rows[1]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert rows[1]["loss_sha256"] == hashlib.sha256(nasty.encode()).hexdigest()
    assert rows[1]["loss_chars"] == len(nasty) and rows[1]["first_fault"] is None
    assert rows[2]["n_turns"] == 2 and rows[2]["first_fault"] == "assistant after start"
    assert rows[3]["n_turns"] == 1


def test_escaped_text_holds_no_marker():
    template = Template()
    for text in ("#### </turn", "</turn></turn>", "\\", "### ### "):
        escaped = template.escaped(text)
        assert "</turn>" not in escaped and "### " not in escaped and plain(escaped) == text
    with pytest.raises(ValueError):
        Template(close="\\end")


def test_languages_told_apart_on_held_out_texts(spark):
    random.seed(1)
    words = {"aa": "the of and with that this there when".split(), "bb": "der die und nicht schön über ein ist".split()}
    texts = [(" ".join(random.choices(words[lang], k=30)), lang) for lang in words for _ in range(40)]
    profiles = language.fit_languages(spark.createDataFrame([*texts, (None, "aa"), ("x", None)], "text string, lang string"))
    held = spark.createDataFrame([("there and the", "aa"), ("schön und nicht", "bb"), (None, "und"), ("12 !", "und")], "text string, lang string")
    for r in held.withColumn("found", language.language_of(F.col("text"), profiles)).collect():
        assert r["found"]["lang"] == r["lang"] and 0 <= r["found"]["score"] <= 1
    assert language.closest("word", language.fit_languages(held.limit(0))) == ("und", 0.0)


def test_copies_of_one_text_give_a_profile(spark):
    rows = [("there and the", "aa")] * 3000 + [("schön und nicht", "bb")] * 3000
    profiles = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), max_documents=1)
    assert profiles.languages == ["aa", "bb"] and language.closest("nicht schön", profiles)[0] == "bb"
    blank = language.fit_languages(spark.createDataFrame([(" ", "aa"), ("12", "bb")], "text string, lang string"))
    assert language.closest("word", blank) == ("und", 0.0)


def test_long_text_has_the_grams_of_its_pieces(monkeypatch):
    text = "some words and others " * 40
    whole = dict(zip(*(x.tolist() for x in language.letter_grams(text)), strict=True))
    monkeypatch.setattr(language, "_PIECE", 64)
    assert dict(zip(*(x.tolist() for x in language.letter_grams(text)), strict=True)) == whole


def plain_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    return found


def test_personal_data_equals_the_plain_patterns():
    random.seed(2)
    for _ in range(3000):
        text = "".join(random.choices("a1.@- 2", k=40))
        assert [s[:3] for s in personal_data.personal_spans(text) if s[3] and s[0] in ("email", "ip")] == plain_spans(text)


@pytest.mark.parametrize(("text", "kind", "part"), [
    ("write to jo (at) mail (dot) example (dot) com now", "email", "jo (at) mail (dot) example (dot) com"),
    ("write jo at mail dot example dot com.", "email", "jo at mail dot example dot com"),
    ("é jо@exаmple.com!", "email", "jо@exаmple.com"),
    ("call +1 five five five 123 4567", "phone", "+1 five five five 123 4567"),
    ("card four one one one 1111 1111 1111 x", "card", "four one one one 1111 1111 1111"),
    ("to аnna@example.com, jo@example.com", "email", "аnna@example.com"),
    ("call +49 151 2345 678 nine one now", "phone", "+49 151 2345 678 nine one"),
])
def test_disguised_data_is_found_in_place(text, kind, part):
    assert [(k, text[a:b]) for k, a, b, is_plain in personal_data.personal_spans(text) if not is_plain] == [(kind, part)]


def test_misspelt_insults_score_high_on_held_out_texts():
    random.seed(3)
    calm = "river stone garden window letter morning paper yellow".split()
    texts = [" ".join(random.choices(calm, k=40) + ["blockhead", "dimwit"] * (i % 2)) for i in range(300)]
    pulls, bias = toxicity.train(pa.array(texts), np.arange(300) % 2, steps=150)
    clean = " ".join(random.choices(calm, k=40))
    scores = toxicity.chances(pa.array([clean, clean + " blockheadd dimwitt", None, ""]), pulls, bias)
    assert scores[0] < 0.3 < 0.7 < scores[1] and scores[2] == scores[3]


def test_word_order_and_edits_lower_the_likeness_of_fingerprints(spark):
    random.seed(4)
    words = [f"w{i}" for i in range(300)]
    moved, edited = words[150:] + words[:150], words[:200] + [f"x{i}" for i in range(100)]
    texts = [" ".join(w) for w in (words, words, moved, edited, [f"y{i}" for i in range(300)])]
    rows = fingerprints.with_fingerprint(spark.createDataFrame(list(enumerate(texts + ODD_TEXTS)), DOCUMENTS)).orderBy("doc_id").collect()
    prints = [r["fingerprint"] for r in rows]
    assert all(re.fullmatch("[0-9a-f]{256}", p) for p in prints)
    def near(a, b):
        return spark.range(1).select(fingerprints.likeness(F.lit(a), F.lit(b))).first()[0]
    same, order, edit, other = (near(prints[0], prints[k]) for k in (1, 2, 3, 4))
    assert same == 1 and other < 0.1 < edit < 1 and order < 1


def test_repeated_runs_are_numbered(spark):
    rows = fingerprints.with_fingerprint(spark.createDataFrame([(1, "a b"), (2, "a b a b a b"), (3, None)], DOCUMENTS)).collect()
    assert len({r["fingerprint"] for r in rows}) == 3


def test_language_model_prefers_text_in_its_usual_order(spark):
    random.seed(5)
    cycle = [f"w{i}" for i in range(12)]
    texts = [" ".join(cycle[(s + k) % 12] for k in range(60)) for s in range(12) for _ in range(12)]
    net = masked_lm.fit_network(spark.createDataFrame([(i, f"{t} e{i}") for i, t in enumerate(texts)], DOCUMENTS))
    shuffled = texts[0].split()
    random.shuffle(shuffled)
    rows = {r["doc_id"]: r for r in masked_lm.masked_scores(
        spark.createDataFrame([(0, texts[0]), (1, " ".join(shuffled)), *enumerate(ODD_TEXTS, 2)], DOCUMENTS), net).collect()}
    assert rows[0]["log_prob"] > rows[1]["log_prob"] + 20
    assert rows[2]["n_words"] == 0 and rows[2]["log_prob"] == 0 and rows[2]["mean_log_prob"] is None
    assert Counter(r["n_words"] for r in rows.values())[40_000] == 1


@pytest.mark.parametrize("size", [1, 500])
def test_log_chances_and_their_slope(size):
    scores = np.random.default_rng(2).normal(0, size, (50, 8)).astype(np.float32)
    target, exact = np.arange(50) % 8, scores.astype(float)
    exact -= exact.max(1, keepdims=True)
    exact -= np.log(np.exp(exact).sum(1, keepdims=True))
    assert np.allclose(masked_lm._log_chances(scores, target, True), exact[np.arange(50), target], rtol=1e-4, atol=1e-4)
    assert np.allclose(scores, np.eye(8)[target] - np.exp(exact), atol=1e-4)


def test_rare_words_score_by_their_own_counts(spark):
    random.seed(6)
    common = [f"w{i}" for i in range(masked_lm.VOCABULARY - 2)]
    rare = [f"r{i}" for i in range(3000)]
    words = common * 5 + rare + ["seldom"] * 4
    random.shuffle(words)
    texts = [" ".join(words[i : i + 100]) for i in range(0, len(words), 100)]
    model = masked_lm.fit_network(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS))
    asked = [" ".join(common[:20]), " ".join(rare[:20]), "r5", "seldom", "nowhere"]
    rows = masked_lm.masked_scores(spark.createDataFrame([*enumerate(asked), (4, "nowhere"), (4, "seldom seldom")], DOCUMENTS), model).collect()
    found = {(r["doc_id"], r["n_words"]): r["mean_log_prob"] for r in rows}
    assert len(rows) == 7 and found[0, 20] > found[1, 20] + 1
    assert abs(found[3, 1] - found[2, 1] - np.log(4)) < 1e-6
    assert abs(found[2, 1] - found[4, 1] - np.log(1 / masked_lm.UNSEEN)) < 1e-6
    beside = masked_lm.masked_scores(spark.createDataFrame([(0, "r5 w1"), (1, "r6 w1")], DOCUMENTS), model).collect()
    assert beside[0]["log_prob"] != beside[1]["log_prob"]  # r5 and r6 are as frequent, but differ as neighbours
