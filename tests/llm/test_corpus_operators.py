"""Near duplicates, repeated lines, contamination and mixing, against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from atmoslake.llm import near_duplicates as nd
from atmoslake.llm.contamination import contaminated, end_distances
from atmoslake.llm.graph import components
from atmoslake.llm.mixture import mix_sources, source_targets
from atmoslake.llm.repeated_lines import without_repeated_lines
from atmoslake.llm.textarrays import random_words

DOCUMENTS = "doc_id long, text string, source string"


def brute_components(n, links):
    group = list(range(n))
    for a, b in links:
        group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return group


def test_components_of_chains_and_stars(spark):
    random.seed(1)
    links = [(i, i + 1) for i in range(40)] + [(50, k) for k in range(60, 90)] + [(95, 95), (99, 97)]
    random.shuffle(links)
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    expected = brute_components(100, links)
    assert all(found.get(i, i) == expected[i] for i in range(100))
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "UNIT_SHINGLES", 3_000)  # the large group is compared in several units
    random.seed(2)
    base = [f"w{random.randrange(400)}" for _ in range(80)]
    texts = [None, "", "one", "ONE", "one two"]
    for _ in range(120):
        copy = base[:]
        for _ in range(random.randrange(9)):
            copy[random.randrange(80)] = f"x{random.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [" ".join(f"y{random.randrange(10**6)}" for _ in range(50)) for _ in range(20)] + texts[5:8]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    expected = brute_components(len(sets), links)
    documents = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCUMENTS).withColumn("component_id", F.lit("extra"))
    rows = nd.near_duplicates(documents, shingle_words=2).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows} == {(i, len(s), expected[i]) for i, s in enumerate(sets)}
    assert nd.near_duplicates(documents.limit(0)).count() == 0


def test_later_passages_go_and_first_ones_stay(spark):
    passage = "\n".join(f"shared line {i}" for i in range(5))
    texts = [f"own a\n{passage}", f"own b\n{passage}\n\nown c", "\n".join(["same"] * 6), "two\nlines", None, "", passage]
    documents = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCUMENTS).withColumn("lines_removed", F.lit("extra"))
    rows = {r["doc_id"]: r for r in without_repeated_lines(documents).collect()}
    assert [rows[i]["text"] for i in range(7)] == [texts[0], "own b\n\nown c", "same\nsame\nsame", "two\nlines", None, "", ""]
    assert rows[1]["lines_removed"] == "extra" and rows[1]["lines_removed_"] == 5


def test_known_passage_goes_from_a_document_that_is_copied_later(spark):
    for length in (3, 4, 7):
        passage = "\n".join(f"shared line {i}" for i in range(length))
        around = f"own a\nown b\nown c\n{passage}\nown d\nown e\nown f"
        documents = spark.createDataFrame([(1, passage, None), (2, around, None), (3, around, None)], DOCUMENTS)
        rows = {r["doc_id"]: r["text"] for r in without_repeated_lines(documents).collect()}
        assert rows == {1: passage, 2: "own a\nown b\nown c\nown d\nown e\nown f", 3: ""}


def test_long_texts_share_a_band_only_if_alike():
    ring, half = nd.Ring(), 150_000
    values = random_words(12 * half, 9)

    def bands(found):
        return {tuple(band) for band in ring.signature(np.unique(found)).reshape(nd.BANDS, nd.ROWS).tolist()}

    unrelated = [bands(values[i * 2 * half : (i + 1) * 2 * half]) for i in range(6)]
    assert not any(unrelated[i] & unrelated[j] for i in range(6) for j in range(i))
    for first in range(0, 8 * half, half):
        own = values[first : first + 2 * half]  # nine tenths of the two sets are shared: a similarity of 0.82
        assert bands(own) & bands(np.concatenate((own[: 18 * half // 10], values[-2 * half // 10 :])))


def brute_repeated_lines(texts):
    """By the rule's own words: what is left of texts whose ids rise."""
    windows, first, times = [], {}, Counter()
    for doc, text in enumerate(texts):
        at = [i for i, line in enumerate(text.split("\n")) if line.strip()]
        for places in zip(at, at[1:], at[2:]):
            key = tuple(text.split("\n")[i] for i in places)
            windows.append((doc, places, key))
            first.setdefault(key, (doc, places))
            times[key] += 1
    left = []
    for doc, text in enumerate(texts):
        own = [(places, first[key]) for d, places, key in windows if d == doc and times[key] > 1]
        known = {i for places, (d, _) in own if d != doc for i in places}
        kept = {i for places, begin in own if begin == (doc, places) for i in places}
        again = {i for places, begin in own if begin != (doc, places) for i in places}
        left.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in known | (again - kept)))
    return left


def test_repeated_lines_equal_brute_force(spark):
    random.seed(6)
    texts = ["\n".join(random.choices(["a", "b", "c", "", "d e"], k=random.randrange(12))) for _ in range(60)]
    documents = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCUMENTS)
    found = {r["doc_id"]: r["text"] for r in without_repeated_lines(documents).collect()}
    assert [found[i] for i in range(60)] == brute_repeated_lines(texts)


def test_a_repeated_text_of_many_lines_takes_no_square_of_its_length(spark):
    text = "\n".join(f"line {i}" for i in range(100_000))
    begun = time.monotonic()
    rows = without_repeated_lines(spark.createDataFrame([(1, text, None), (2, f"{text}\nown", None)], DOCUMENTS)).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {1: text, 2: "own"} and time.monotonic() - begun < 60


def slow_distance(item, text, whole=False):
    row = [j * whole for j in range(len(text) + 1)]
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return row


def test_bit_parallel_distance_equals_the_table():
    random.seed(3)
    for _ in range(400):
        item, text = ("".join(random.choices("abc", k=random.randrange(1, n))) for n in (12, 30))
        for whole in (False, True):
            assert list(end_distances(item, text, whole)) == slow_distance(item, text, whole)


def test_contamination_equals_brute_force(spark):
    random.seed(7)
    texts, items = ([" ".join("".join(random.choices("ab", k=random.randrange(1, 5))) for _ in range(n)) for _ in range(40)] for n in (9, 4))
    expected = set()
    for d, text in enumerate(texts):
        starts, ends = ([m.start() for m in re.finditer(p, text)] for p in (r"\b|\s|$",) * 2)
        for k, item in enumerate(items):
            edits = min(slow_distance(item, text[a:], True)[b - a] for a in starts for b in ends if a <= b)
            if edits <= int(len(item) * 0.25):
                expected.add((d, k, edits, len(item)))
    found = contaminated(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCUMENTS),
                         spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), error_rate=0.25)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 20


def test_edited_benchmark_items_are_found(spark):
    random.seed(4)
    items = [" ".join("".join(random.choices("abcdefgh", k=5)) for _ in range(20)) for _ in range(4)]
    edited = items[1][:30] + "zz" + items[1][33:70] + items[1][71:]
    texts = [f"before {items[0].upper()}\nafter", f"x {edited} y", "nothing here", None, "", items[2][:60], "tiny", "a tiny text"]
    found = contaminated(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCUMENTS),
                         spark.createDataFrame([*enumerate([*items, "tiny"]), (9, None), (10, " ")], "item_id long, text string"))
    rows = {(r["doc_id"], r["item_id"]): r["edits"] for r in found.collect()}
    assert set(rows) == {(0, 0), (1, 1), (6, 4), (7, 4)} and rows[0, 0] == 0 < rows[1, 1]


def test_short_items_are_found_as_whole_words_with_their_share_of_edits(spark):
    items = ["who wrote it?", "name the longest river of this land", "river"]
    texts = [f"He asked: Who  wrote it? Then {items[1]}.", "somewho wrote it? rename the longest river of this land",
             "name the longest rivers of this land, who wrote this?"]
    found = contaminated(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCUMENTS),
                         spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(0, 0, 0, 13), (0, 1, 0, 35), (0, 2, 0, 5), (1, 2, 0, 5), (2, 1, 1, 35)]


def test_source_targets_share_out_what_capped_sources_leave(spark):
    words = {"a": 10, "b": 1000, "c": 500, None: 100}
    rows = source_targets(spark.createDataFrame(list(words.items()), "source string, words long")).collect()
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5], strict=True))
    capped: dict = {}
    while True:
        free = [s for s in words if s not in capped]
        level = (sum(words.values()) - sum(capped.values())) / sum(weights[s] for s in free)
        above = {s: 3 * words[s] for s in free if weights[s] * level > 3 * words[s]}
        if not above:
            break
        capped |= above
    for r in rows:
        assert abs(r["target"] - capped.get(r["source"], weights[r["source"]] * level)) < 1e-6


def test_mixture_meets_its_targets(spark):
    random.seed(5)
    documents = spark.createDataFrame(
        [(i, "w " * random.choice([1, 5, 40, 300]), random.choice(["a", "b", "c", None])) for i in range(3000)] + [(3000, None, "a")], DOCUMENTS)
    rows = mix_sources(documents.withColumn("size", F.lit("extra"))).collect()
    again = mix_sources(documents.repartition(3)).collect()
    assert {r["document"]["doc_id"]: r["copies"] for r in rows} == {r["document"]["doc_id"]: r["copies"] for r in again}
    assert len(rows) == 3001 and all(0 <= r["copies"] <= 3 for r in rows)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r["document"]["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 300
    assert mix_sources(documents.limit(0)).count() == 0
