"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words.  Among all ways to weight its
documents that meet the target, the one closest in entropy to taking each
document once gives a document of n words the rate exp(lambda * n), up to a
cap; lambda is found for all sources at once by Newton's method on the convex
dual.  Each step is one grouped sum over the counts of documents by source and
size, kept inside a bracket around the solution.

Rates then become whole copies.  A document always gets the whole part of its
rate; the documents whose hashed lot comes first get one more, until the
source's target is met, so a source misses it by less than one document.

Defined cases: a null text has no words, counts in no target and is taken as
many times as its rate says; a null source is a source of its own, last in
order; repeated rows of one doc_id get the same number of copies; if there are
no words at all, every target is 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atmoslake.llm.staging import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
TOLERANCE = 1e-7
MAX_STEPS = 60
_LOT_BINS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: float = MAX_COPIES) -> DataFrame:
    """totals (source, words) with `rank` and `target`.

    Sources take the weights in turn, in code-point order with null last.  They
    share all words by weight, none above cap times its own words; what the
    capped ones leave is shared by the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int") + 1)
    ranked = (totals.withColumn("rank", F.row_number().over(by_name)).withColumn("weight", turn)
              .withColumn("limit", F.lit(float(cap)) * F.col("words")))
    # In the order in which sources reach their limit, each row's level is what a unit
    # of weight gets if all before it are capped; the first level that fits holds.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("words").over(Window.partitionBy()) - before) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    fits = F.when(level * F.col("weight") <= F.col("limit"), level)
    first = F.min(F.struct("place", "fits")).over(Window.partitionBy())["fits"]
    levels = ranked.withColumn("place", F.row_number().over(order)).withColumn("fits", fits)
    levels = levels.withColumn("place", F.when(F.col("fits").isNotNull(), F.col("place")).otherwise(F.lit(1 << 30)))
    return levels.select("source", "words", "rank", F.least("limit", F.coalesce(first * F.col("weight"), F.col("limit"))).alias("target"))


def _rate(size: Column, tilt: Column, cap: float) -> Column:
    return F.exp(F.least(tilt * size, F.lit(math.log(cap))))


def balance(counts: DataFrame, targets: DataFrame, cap: float = MAX_COPIES) -> DataFrame:
    """targets with `tilt`, the lambda of each source.  counts: (rank, size, n), sizes above 0."""
    # With sizes of at least 1 the solution lies between these ends.
    whole = F.col("target") >= F.col("words") * (cap * (1 - 1e-12))
    state = stored(targets.where("words > 0 and target > 0").select(
        "rank", F.col("target").alias("goal"),
        F.least(F.lit(0.0), F.log(F.col("target") / F.col("words"))).alias("low"), F.lit(math.log(cap)).alias("high"),
        F.when(whole, F.lit(math.log(cap))).otherwise(F.lit(0.0)).alias("tilt"), F.lit(1.0).alias("error")), "tilts")
    rate, words = _rate(F.col("size"), F.col("tilt"), cap), F.col("n") * F.col("size")
    free = F.col("tilt") * F.col("size") < math.log(cap)
    for _ in range(MAX_STEPS):
        sums = counts.join(state, "rank").groupBy("rank", "goal", "low", "high", "tilt").agg(
            F.sum(words * rate).alias("taken"), F.sum(F.when(free, words * F.col("size") * rate).otherwise(0.0)).alias("slope"))
        off = F.log(F.col("taken") / F.col("goal"))
        low, high = (F.when(F.col("taken") < F.col("goal"), F.col("tilt")).otherwise(F.col("low")),
                     F.when(F.col("taken") > F.col("goal"), F.col("tilt")).otherwise(F.col("high")))
        newton = F.when(F.col("slope") > 0, F.col("tilt") - off * F.col("taken") / F.col("slope"))
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = stored(sums.select("rank", "goal", low.alias("low"), high.alias("high"),
                                   F.when(F.abs(off) < TOLERANCE, F.col("tilt")).otherwise(step).alias("tilt"),
                                   F.abs(off).alias("error")), "tilts")
        if (state.agg(F.max("error")).first()[0] or 0.0) < TOLERANCE:
            break
    return targets.join(state.select("rank", "tilt"), "rank", "left").withColumn("tilt", F.coalesce("tilt", F.lit(0.0)))


def _shares(size: Column, tilt: Column, doc_id: Column, cap: float) -> tuple[Column, Column]:
    """The whole copies of a document, and its lot for one more (null where it has no claim)."""
    rate = _rate(size, tilt, cap)
    whole = F.floor(rate + 1e-9)
    part = rate - whole
    chance = F.shiftrightunsigned(F.xxhash64(doc_id), 11) / F.lit(float(1 << 53))
    return whole, F.when(part > 1e-9, 1 - part - chance)


def fit_mixture(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: int = MAX_COPIES) -> DataFrame:
    """One row per source: source, words, target, tilt and `last_lot`, the last lot that still gets a copy.

    sizes: (doc_id, source, size), best a stored table, since several passes read it.
    """
    targets = stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("words")), weights, cap), "targets")
    ranked = sizes.where("size > 0").join(targets.select(F.col("source").alias("named"), "rank"), F.col("source").eqNullSafe(F.col("named")))
    counts = stored(ranked.groupBy("rank", "size").agg(F.count("*").alias("n")), "sizes")
    tilts = stored(balance(counts, targets, cap), "balance")

    whole, lot = _shares(F.col("size"), F.col("tilt"), F.col("doc_id"), cap)
    lots = ranked.join(tilts.select("rank", "tilt", "target"), "rank").select("rank", "target", "size", whole.alias("whole"), lot.alias("lot"))
    bin_ = F.floor((F.coalesce("lot", F.lit(-1.0)) + 1) * (_LOT_BINS / 2))
    binned = stored(lots.groupBy("rank", "target", bin_.alias("bin")).agg(
        F.sum(F.col("whole") * F.col("size")).alias("sure"), F.sum(F.when(F.col("lot").isNotNull(), F.col("size")).otherwise(0)).alias("more")), "lots")
    source = Window.partitionBy("rank")
    before = F.coalesce(F.sum("more").over(source.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    missing = F.col("target") - F.sum("sure").over(source) - before
    # The bin in which a source meets its target; only its documents have to be put in order.
    edge = (binned.withColumn("missing", missing).where("missing > 0 and more > 0")
            .groupBy("rank").agg(F.max(F.struct("bin", "missing")).alias("edge")).select("rank", "edge.*"))
    inside = lots.where("lot is not null").withColumn("bin", bin_).join(edge, ["rank", "bin"])
    so_far = F.sum("size").over(Window.partitionBy("rank").orderBy("lot").rowsBetween(Window.unboundedPreceding, 0))
    last = (inside.withColumn("so_far", so_far).where(F.col("so_far") - F.col("size") / 2 <= F.col("missing"))
            .groupBy("rank").agg(F.max("lot").alias("last_in")))
    bound = edge.join(last, "rank", "left").select(
        "rank", F.coalesce("last_in", F.col("bin") / (_LOT_BINS / 2) - 1 - 1e-12).alias("last_lot"))
    return stored(tilts.join(bound, "rank", "left").select("source", "words", "target", "tilt", "last_lot"), "mixture")


def with_copies(documents: DataFrame, mixture: DataFrame, cap: int = MAX_COPIES) -> DataFrame:
    """`document` (all columns of a row), size, source_size, target and copies, in one pass over the documents."""
    rows = documents.select(F.struct("*").alias("document"), word_count(F.col("text")).alias("size"))
    whole, lot = _shares(F.col("size"), F.col("tilt"), F.col("document.doc_id"), cap)
    return (rows.join(mixture, F.col("document.source").eqNullSafe(F.col("source")))
            .select("document", "size", F.col("words").alias("source_size"), "target",
                    (whole + F.when(lot <= F.col("last_lot"), 1).otherwise(0)).cast("long").alias("copies")))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: int = MAX_COPIES) -> DataFrame:
    """How often to take each document so that every source meets its target; see `with_copies`."""
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "word-counts")
    return with_copies(documents, fit_mixture(sizes, weights, cap), cap)
