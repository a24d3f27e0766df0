"""The stages from documents to a training mix, each on odd rows, and all of them in a row.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from atmoslake.llm import language, personal_data, toxicity

SCHEMA = "doc_id long, text string, source string, copy string, steps int, score double, kept boolean, component_id long"
PASSAGE = "a first line that several pages share\nfollowed by a second line of the same kind\nand a third one that ends the passage"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of tables: clean, insulting, copied and odd documents, benchmark items and labels."""
    rng = random.Random(4)
    words = [a + b for a in ("ka", "mo", "ri", "su", "te", "lo") for b in ("na", "ve", "di", "po", "sha", "gu")]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    texts = {i: prose(60) for i in range(120)}
    texts |= {200 + i: f"{prose(20)} you vile wretched scumbag {prose(5)} scumbags" for i in range(60)}
    copied, item = prose(80), prose(30)
    texts |= {300: copied, 301: copied, 302: f"{copied} more", 310: f"{prose(9)}\n{PASSAGE}\n{prose(9)}", 311: f"{prose(9)}\n{PASSAGE}\n{prose(9)}"}
    texts |= {320: f"{prose(20)} {item} {prose(20)}", 330: None, 331: "", 332: " \n\t"}
    rows = [(i, t, ("a", "b", None)[i % 3], "x", 1, 0.5, True, 9) for i, t in texts.items()]
    rows += [(None, prose(40), "a", None, None, None, None, None)] * 2
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i >= 200)) for i in texts if i < 260] + [(None, 1), (330, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def kept(df):
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def test_each_stage_takes_out_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = kept(docs)
    results = {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES}
    assert all(df.columns == docs.columns for name, df in results.items() if name != "source mixing")
    assert everything - kept(results["toxicity"]) == set(range(200, 260))
    cut = results["line dedup"]
    assert kept(cut) == everything
    assert [PASSAGE in r["text"] for r in cut.where("doc_id in (310, 311)").orderBy("doc_id").collect()] == [True, False]
    assert everything - kept(results["near-duplicate removal"]) == {301, 302}
    assert everything - kept(results["benchmark decontamination"]) == {320}
    mix = results["source mixing"]
    assert mix.columns == [*docs.columns, "copy_"] and kept(mix) <= everything


def test_all_stages_and_a_rerun_agree(spark, folder):
    first, second = (sorted(map(str, corpus_pipeline.run(spark, folder).collect())) for _ in range(2))
    assert first == second and first


def test_empty_documents_give_an_empty_mix(spark, folder, scratch):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()


def test_packed_counts_keep_every_gram():
    text = "aaa " * 3 + "b" * 100_000
    (bag,) = toxicity._bags(pa.array([text]))
    buckets, shares = toxicity._opened(bag)
    grams = sum(len(b) for _, _, data, offsets in toxicity.text_blocks(pa.array([text])) for b, _ in toxicity.gram_buckets(data, offsets))
    assert int((bag & ((1 << toxicity.COUNT_BITS) - 1)).sum()) == grams and abs(shares.sum() - 100) < 1e-3
    assert len(buckets) > len(set(buckets.tolist()))


def test_letters_that_only_look_like_ascii_in_any_case(spark):
    assert personal_data.personal_spans("call two fıve nine, ſix ſeven") == []
    assert not len(language.letter_grams("½ ① 12")[0])


def test_many_look_alikes_and_identifiers_in_one_text():
    text = "аnna@example.com и о " * 4_000
    spans = personal_data.personal_spans(text)
    assert sum(kind == "email" and not plain for kind, _, _, plain in spans) == 4_000
