"""Encode texts with a SentencePiece model, and decode them again.

A model whose pieces hold white space only at their start never joins a word
to the next one, so a text's ids are those of its words in a row.  Spark
collects the distinct words of the corpus, with their white space, and
segments each once; tasks then take a text's ids from that table by position.
The table holds the most frequent words, which bounds its size.  Every other
word is segmented by the task that meets it, once for all its places there.
Ids are the same either way, and the same as the library's for the whole text.

Defined cases: null counts as empty, and an empty text has no ids but those
that begin and end it; a text without white space is one word of any length;
characters that the model lacks become byte pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Words in the shared table, and about as many others that a task keeps.
TABLE_WORDS = 200_000
#: Longer words don't enter the table, so that their number bounds its size.
WORD_CHARS = 64
#: Bytes of text whose words are looked up together, each distinct one once.
GROUP_BYTES = 1 << 22
#: Bytes of text whose words are counted together.
COUNT_BYTES = 1 << 24
#: Texts decoded together.
GROUP_ROWS = 64
#: White space as the model writes it.
MARK = "▁"
#: Characters that a model might rewrite: signs, accents, ligatures, wide and odd forms, kinds of white space.
CHANGEABLE = "a A\t\x01~\x7f\xa0\xad²½Éé e\u0301ﬁ①Ａ\u2003\u200b\u3000\ufeff가 "
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


@dataclass
class PieceTable:
    """A model file's bytes, and the ids of frequent words as little-endian 32-bit integers."""

    model: bytes
    words: Broadcast


def load_model(model: bytes) -> SentencePieceProcessor:
    """The model, if it takes characters as they are and its pieces keep words apart."""
    processor = SentencePieceProcessor(model_proto=model)
    across = next((p for p in map(processor.id_to_piece, range(processor.get_piece_size())) if re.search(f"[^{MARK}]{MARK}", p)), None)
    if across is not None:
        raise ValueError(f"this model doesn't encode word by word: it has the piece {across!r}")
    if processor.normalize(CHANGEABLE) != MARK + CHANGEABLE.replace(" ", MARK):
        raise ValueError("this model changes characters before it encodes them")
    return processor


def words_of(text: str) -> list[str]:
    """The text's words as the model sees them: with the white space before each, less one mark.

    The library puts a mark before any text, so each word has at least one.
    """
    if MARK in text or "  " in text or text[:1] == " ":
        return [word[1:] for word in WORD.findall(MARK + text.replace(" ", MARK))]
    return text.split(" ") if text else []


def split_words(texts: pa.Array) -> pa.Array:
    """The words of each text, as lists of strings."""
    plain = pc.split_pattern(texts, " ")
    # Splitting at single spaces is right for all but these.
    odd = np.flatnonzero(pc.match_substring_regex(texts, f"^$|^ |  |{MARK}"))
    if not len(odd):
        return plain
    order = np.arange(len(texts))
    order[odd] = len(texts) + np.arange(len(odd))
    return pa.concat_arrays([plain, pa.array(map(words_of, texts.take(pa.array(odd)).to_pylist()), plain.type)]).take(pa.array(order))


def packed(rows: list[list[int]]) -> list[bytes]:
    """Each row of ids as little-endian 32-bit integers."""
    data = np.fromiter(chain.from_iterable(rows), "<u4").tobytes()
    ends = list(accumulate(map(len, rows), initial=0))
    return [data[4 * a : 4 * b] for a, b in pairwise(ends)]


class WordIds:
    """Ids of words: those of a table, and others as they are met."""

    def __init__(self, processor: SentencePieceProcessor, table: dict[str, bytes]):
        self.processor, self.table, self.known = processor, table, dict(table)

    def learn(self, words: Iterable[str]) -> None:
        """Segment words that have no ids yet, each once."""
        new = list(dict.fromkeys(words))
        if len(self.known) + len(new) > len(self.table) + TABLE_WORDS:
            self.known = dict(self.table)
        self.known.update(zip(new, packed(self.processor.encode(new, num_threads=1)), strict=True))
        # A word of white space alone is its one mark.
        self.known[""], = packed([[self.processor.piece_to_id(MARK)]])

    def encoded(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as lists of integers."""
        lists = split_words(texts)
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, distinct))
        missing = [word for word, known in zip(distinct, ids, strict=True) if known is None]
        if missing:
            self.learn(missing)
            ids = [self.known[word] if known is None else known for word, known in zip(distinct, ids, strict=True)]
        in_order = pa.array(ids, pa.large_binary()).take(words.indices)
        ends = np.frombuffer(in_order.buffers()[1], np.int64)[: len(in_order) + 1] // 4
        values = np.frombuffer(in_order.buffers()[2] or b"", "<i4")[: ends[-1]]
        bounds = ends[np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))]
        begin, end = self.processor.bos_id(), self.processor.eos_id()
        values = np.insert(values, np.repeat(bounds, 2)[1:-1], np.tile([begin, end], len(texts)))
        return pa.ListArray.from_arrays(pa.array(bounds + 2 * np.arange(len(bounds)), pa.int32()), pa.array(values, pa.int32()))


def text_groups(texts: pa.Array, group_bytes: int) -> Iterator[pa.Array]:
    """The texts in order, null as empty, in groups of about group_bytes."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(texts):
        begin = ends[first - 1] if first else 0
        after = max(first + 1, int(np.searchsorted(ends, begin + group_bytes, "right")))
        yield texts.slice(first, after - first)
        first = after


def fit_pieces(documents: DataFrame, model_file: str, table_words: int = TABLE_WORDS) -> PieceTable:
    """Segment the most frequent words of the documents' texts, each once."""
    with open(model_file, "rb") as file:
        model = file.read()
    load_model(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_groups(batch.column(0), COUNT_BYTES):
                words, counts = split_words(texts).flatten().value_counts().flatten()
                # A word met once here isn't frequent.
                often = pc.and_(pc.greater(counts, 1), pc.less_equal(pc.utf8_length(words), WORD_CHARS))
                yield pa.RecordBatch.from_arrays([words.filter(often).cast(pa.string()), counts.filter(often)], ["word", "n"])

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(load_model(model), {})
        for batch in batches:
            words = batch.column(0).to_pylist()
            ids.learn(words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([ids.known[w] for w in words], pa.binary())], ["word", "ids"])

    counts = documents.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = counts.orderBy(F.desc("n"), "word").limit(table_words).select("word")
    known = {r["word"]: bytes(r["ids"]) for r in frequent.mapInArrow(segment, "word string, ids binary").toLocalIterator()}
    return PieceTable(model, documents.sparkSession.sparkContext.broadcast(known))


def texts_of(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    """The text that each list of ids stands for; null for null."""
    texts = []
    for first in range(0, len(ids), GROUP_ROWS):
        group = [r.values.to_numpy().tolist() if r.is_valid else [] for r in ids.slice(first, GROUP_ROWS)]
        texts += processor.decode(group, num_threads=1)
    return pa.array(texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))


def encoded(text: Column, table: PieceTable) -> Column:
    """The ids of a text column, with those that begin and end a text, as an array of integers."""
    state = {}

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        if not state:
            state["ids"] = WordIds(load_model(table.model), table.words.value)
        groups = [state["ids"].encoded(group) for group in text_groups(texts, GROUP_BYTES)]
        return pa.concat_arrays(groups) if groups else pa.array([], pa.list_(pa.int32()))

    return encode(text.cast("string"))


def decoded(ids: Column, table: PieceTable) -> Column:
    """The text that an array of ids stands for; null ids give null."""
    state = {}

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        if not state:
            state["processor"] = load_model(table.model)
        return texts_of(state["processor"], rows)

    return decode(ids)


def encoded_and_decoded(text: Column, table: PieceTable) -> Column:
    """A text column's ids, as little-endian unsigned 32-bit integers, and the text that they stand for.

    The same as `encoded` and then `decoded`, but each text is encoded only once,
    and its ids are not moved between the two.
    """
    kind, state = pa.struct([("ids", pa.binary()), ("text", pa.string())]), {}

    @F.arrow_udf("ids binary, text string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        if not state:
            state["ids"] = WordIds(load_model(table.model), table.words.value)
        groups = [pa.array([], kind)]
        for group in text_groups(texts, GROUP_BYTES):
            ids = state["ids"].encoded(group)
            packed_ids = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(4 * ids.offsets.to_numpy()), ids.values.buffers()[1]])
            groups.append(pa.StructArray.from_arrays([packed_ids, texts_of(state["ids"].processor, ids)], fields=list(kind)))
        return pa.concat_arrays(groups)

    return encode_and_decode(text.cast("string"))
