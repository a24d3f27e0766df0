"""Ranked search and whitening against brute force, token ids against the SentencePiece library itself.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from atmoslake.llm import lexical_search, pieces, queries, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = ["the", "River", "stone", "Éclair", "été", "x1", "blue", "night", "wind", "λόγος", "über", "sea"]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_ranking(documents, items, best=10):
    counts = {d: Counter(terms(t)) for d, t in documents}
    sizes = {d: sum(c.values()) for d, c in counts.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    holders = Counter(t for c in counts.values() for t in c)
    ranked = []
    for item, text in items:
        scores = []
        for d, c in counts.items():
            m = 10 + 90 * sizes[d] * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, d))
        ranked += [(item, k, d, -s) for k, (s, d) in enumerate(heapq.nsmallest(best, scores), 1)]
    return ranked


@pytest.fixture()
def corpus():
    rng = random.Random(3)
    rare = [f"w{i}" for i in range(300)]
    documents = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(1, 40)) + rng.choices(rare, k=8))) for i in range(700)]
    documents += [(1000 + i, documents[5][1]) for i in range(15)]  # copies tie
    documents += [(2000, None), (2001, ""), (2002, "!?"), (2003, "the " * 30_000), (2004, "THE\x00river")]
    items = [(i, " ".join(rng.sample(rare, 5) + rng.choices(WORDS, k=4))) for i in range(60)]
    return documents, items + [(100, documents[5][1]), (101, None), (102, " - "), (103, "unheardof"), (104, "the")]


def test_best_documents_equal_brute_force(spark, corpus, monkeypatch):
    documents, items = corpus
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("item_id", F.lit(1)).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("score", F.lit("x"))
    for chars, width in ((10**6, 4096), (900, 40)):  # the second cuts the items into many blocks and groups
        monkeypatch.setattr(lexical_search, "BLOCK_CHARS", chars)
        monkeypatch.setattr(lexical_search, "GROUP_TERMS", width)
        if chars < 10**6:
            items = items[:12]
            asked = asked.where("item_id < 12")
        got = sorted(tuple(r) for r in lexical_search.best_documents(table, asked).collect())
        assert got == sorted(brute_ranking(documents, items))


def test_search_leaves_out_most_pairs(corpus):
    documents, _ = corpus
    group = lexical_search.item_groups([[0], [1]])[0]
    top = lexical_search.BestDocuments(group, 2)
    weights = np.zeros((256, 2))
    weights[:8, 0] = 5
    top.search(np.arange(256), weights)
    assert top.document.tolist() == [0, 1] and top.weakest.tolist() == [5, 1]


def test_search_of_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical_search.best_documents(nothing, items).isEmpty()
    assert lexical_search.best_documents(nothing, items.limit(0)).isEmpty()
    assert lexical_search.best_documents(spark.createDataFrame([(None, "the"), (None, "the")], nothing.schema), items).isEmpty()


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3
    rows = [(i, v.tolist()) for i, v in enumerate(mixed)]
    rows += [(500 + i, rows[0][1]) for i in range(100)]  # copies count once in the fit
    odd = [(900, None), (901, [1.0, None] + [0.0] * 4), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, []), (905, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("steps", F.lit(1)).withColumn("n", F.lit(2))
    got = {(r["vec_id"], r["component"]): r for r in whitening.whitened(table).collect()}
    x = np.array([[math.floor(256 * c) for c in v] for _, v in rows], object)
    fit = np.array(sorted({tuple(v) for v in x}), object)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.astype(float).T, bias=True))
    assert len(got) == 4 * len(rows)
    for k in range(1, 5):
        axis, value = vectors[:, -k], values[-k]
        want = (x - sums / n).astype(float) @ axis / math.sqrt(value)
        mine = np.array([got[i, k]["whitened"] for i, _ in rows])
        assert min(abs(want - mine).max(), abs(want + mine).max()) < 1e-9
        assert abs(got[0, k]["explained"] / (value / values.sum()) - 1) < 1e-9
    for (i, _), v in zip(rows, x, strict=True):
        assert got[i, 1]["deviation"] == ((n * v - sums) ** 2).sum()
    assert got[0, 1]["n"] == n and got[0, 1]["identity_error"] < 1e-9


def test_whitening_is_exact_for_large_entries(spark):
    rows = [(i, [float(2**40 + i), 1.0]) for i in range(3)]
    model = whitening.fit_whitening(whitening.whole_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "v"))
    assert model.eigenvalues.tolist() == [256**2 * 2 / 3, 0.0] and model.explained[0] == 1


def test_whitening_without_variance_or_vectors(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0])] * 2, "vec_id long, embedding array<float>")
    assert [(r["whitened"], r["deviation"], r["explained"]) for r in whitening.whitened(one).collect()] == [(None, 0, 0)] * 4
    assert whitening.whitened(one.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.mark.parametrize("table_words", [3, 1000])
def test_ids_and_decoded_text_equal_the_library(spark, model_file, table_words):
    library = SentencePieceProcessor(model_file=model_file)
    rng = random.Random(5)
    alphabet = ["a", "b", "the", " ", " ", "  ", "\n", "\t", "▁", "é", "①", "　", "日本", "<s>", "</s>", "😀", "\x00", "\xa0", "é", "12", ".", "\r\n"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(1, 60))) for _ in range(400)]
    texts += [None, "", " ", "   ", "▁", "▁▁", "a ", " a", "x" * 20_000, "word " * 20_000, "same text", "same text"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("x"))
    fitted = pieces.fit_pieces(table, model_file, table_words)
    assert len(fitted.words.value) <= table_words
    ids = table.select("doc_id", pieces.encoded(F.col("text"), fitted).alias("found"))
    got = {r["doc_id"]: r for r in ids.select("*", pieces.decoded(F.col("found"), fitted).alias("back")).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert got[i]["found"] == want, text
        assert got[i]["back"] == library.decode(want)


def test_pieces_of_an_empty_table(spark, model_file):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert table.select(pieces.encoded(F.col("text"), pieces.fit_pieces(table, model_file))).isEmpty()


def test_digests_of_ids_and_texts_take_one_encoding(spark, model_file, tmp_path):
    library = SentencePieceProcessor(model_file=model_file)
    texts = ["the river", None, "", "  a ▁b\n", "日本 x"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.encoded_documents(spark, str(tmp_path), model_file)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("(text#") == 1
    for row in found.collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        digests = [hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), library.decode(ids).encode())]
        assert [row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]] == [len(ids), *digests]
