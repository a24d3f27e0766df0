"""Removal of passages that repeat across documents, by windows of three lines.

Every run of three consecutive lines is hashed.  A run met before (by doc_id,
then position) marks its lines; marks of overlapping runs merge, so a long
shared passage goes as a whole while its first occurrence stays.  Lines of a
run that an earlier document has always go.  Against repeats within one document,
the lines of a first occurrence are kept, even where a repeat overlaps them.

Blank lines are skipped when windows are formed and stay in the text.

Defined cases: a null text stays null; a text with fewer than three lines that
are not blank has no window and stays as it is; of repeated rows with one
doc_id, all keep or lose the same lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atmoslake.llm.staging import stored, unused_name


def _windows(documents: DataFrame) -> DataFrame:
    """One row per window: doc_id, the positions of its lines, and two hashes of them."""
    lines = F.split(F.col("text").cast("string"), "\n", -1)
    numbered = F.transform(lines, lambda line, i: F.struct(
        i.alias("at"), F.xxhash64(line).alias("wide"), F.hash(line).alias("narrow"), line.rlike(r"\S").alias("filled")))
    filled = documents.select("doc_id", F.filter(numbered, lambda x: x["filled"]).alias("lines"))

    def window(x, i):
        second, third = (F.get("lines", i + k) for k in (1, 2))
        return F.struct(F.array(x["at"], second["at"], third["at"]).alias("covers"),
                        F.xxhash64(x["wide"], second["wide"], third["wide"]).alias("wide"),
                        F.hash(x["narrow"], second["narrow"], third["narrow"]).alias("narrow"))

    starts = F.slice("lines", F.lit(1), F.greatest(F.size("lines") - 2, F.lit(0)))
    return filled.select("doc_id", F.inline(F.transform(starts, window)))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, removed): positions, from 0, of the lines to remove, for documents that have any."""
    windows = stored(_windows(documents), "windows")
    place = F.struct("doc_id", F.col("covers")[0].alias("at"))
    firsts = (windows.groupBy("wide", "narrow").agg(F.min(place).alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    marks = (windows.join(firsts, ["wide", "narrow"])
             .select("doc_id", F.explode("covers").alias("at"), (place == F.col("first")).alias("is_first"),
                     (~F.col("first.doc_id").eqNullSafe(F.col("doc_id"))).alias("is_known"))
             .groupBy("doc_id", "at").agg(F.max("is_first").alias("is_first"), F.max("is_known").alias("is_known")))
    return marks.where("is_known or not is_first").groupBy("doc_id").agg(F.array_sort(F.collect_list("at")).alias("removed"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with later occurrences of shared passages cut from `text`.

    All columns stay; `lines_removed` (renamed where taken) counts the lines cut.
    """
    key = unused_name(documents.columns, "repeated_in")
    removed, count = unused_name(documents.columns, "removed"), unused_name(documents.columns, "lines_removed")
    cuts = repeated_lines(documents).select(F.col("doc_id").alias(key), F.col("removed").alias(removed))
    lines, gaps = (unused_name([*documents.columns, key, removed, count], c) for c in ("lines", "gaps"))

    def stretch(at, i):
        """The lines between one removed line and the next."""
        return F.slice(lines, at + 2, F.coalesce(F.get(gaps, i + 1), F.size(lines)) - at - 1)

    return (documents.join(cuts, documents["doc_id"] == F.col(key), "left")
            .withColumn(lines, F.when(F.col(removed).isNotNull(), F.split("text", "\n", -1)))
            .withColumn(gaps, F.concat(F.array(F.lit(-1)), removed))
            .withColumn("text", F.when(F.col(removed).isNull(), F.col("text"))
                        .otherwise(F.array_join(F.flatten(F.transform(gaps, stretch)), "\n")))
            .withColumn(count, F.coalesce(F.size(removed), F.lit(0)))
            .select(*documents.columns, count))
