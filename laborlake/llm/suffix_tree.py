"""Text scores of a probabilistic suffix tree over bytes, beside a word-frequency baseline.

The tree is a table with a row for each gram (a context and the byte after it) of the
texts, so it grows with them and no machine holds it whole. Texts are scored in pieces,
each joined to the rows of its own grams and words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborlake.llm.shingles import spaced_words
from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet
from laborlake.sources.tables import read_table

# Longest context in bytes; with the byte after it, it must fit a long.
DEPTH = 5
# A context stays if it makes the bytes seen after it likelier than its suffix does, by so many nats in all.
LEAST_GAIN = 4.0

# Bytes that UTF-8 never has mark a text's start and end.
_START, _END = b"\xfe" * DEPTH, b"\xff"
# Bytes of text that share one look-up in the tree; a longer text is a piece of its own.
_PIECE = 1 << 25
# Bytes of text whose grams a task holds at once: counting merges them into its totals, scoring needs several arrays of them.
_COUNTED_RUN = 1 << 22
_SCORED_RUN = 1 << 20


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _grams(texts: list[bytes]) -> np.ndarray:
    """For each byte of each text and its end: the context before it and itself, as one number."""
    symbols = np.frombuffer(b"".join(_START + text + _END for text in texts), np.uint8).astype(np.int64)
    grams = symbols[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        grams |= symbols[DEPTH - back : -back] << (8 * back)
    return grams[grams & 255 != _START[0]]


def _runs(texts: Iterable[bytes], most: int) -> Iterator[list[bytes]]:
    """``texts`` in runs of about ``most`` bytes."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with each text's piece: about _PIECE bytes of neighbouring texts of one partition."""
    first, size = TaskContext.get().partitionId(), 0
    for batch in batches:
        ends = size + np.cumsum([len(text.as_buffer() or b"") + 1 if text.is_valid else 1 for text in batch.column("text")], dtype=np.int64)
        size = int(ends[-1]) if len(ends) else size
        yield batch.append_column("piece", pa.array(first + (ends // _PIECE << 32), pa.int64()))


def _piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The grams and words of each piece, and how often its texts to learn from have them; the empty word is a text's end."""

    def result() -> Iterator[pa.RecordBatch]:
        words = [*learned, *(others - learned.keys())]
        seen = np.array([*learned.values(), *[0] * (len(words) - len(learned))], np.int64)
        names = ["piece", "gram", "word", "n"]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), piece)), pa.array(grams), pa.nulls(len(grams), pa.binary()), pa.array(counts)], names)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), piece)), pa.nulls(len(words), pa.int64()), pa.array(words, pa.binary()), pa.array(seen)], names)

    piece, grams, counts, learned, others = -1, np.empty(0, np.int64), np.empty(0, np.int64), Counter(), set()
    for batch in _pieces(batches):
        pieces = np.asarray(batch.column("piece"))
        learn = np.asarray(batch.column("learn").cast(pa.int8())) == 1
        for own in np.unique(pieces):
            if own != piece and len(grams):
                yield from result()
                grams, counts, learned, others = np.empty(0, np.int64), np.empty(0, np.int64), Counter(), set()
            piece = own
            for weight in (0, 1):
                chosen = batch.column("text").filter(pa.array((pieces == own) & (learn == weight))).to_pylist()
                for text in chosen:
                    (learned if weight else others).update(spaced_words(text))
                if chosen:
                    (learned if weight else others).update([b""] * len(chosen))
                for run in _runs(map(_encoded, chosen), _COUNTED_RUN):
                    new, n = np.unique(_grams(run), return_counts=True)
                    both, at = np.unique(np.concatenate([grams, new]), return_inverse=True)
                    grams, counts = both, np.bincount(at, np.concatenate([counts, n * weight])).astype(np.int64)
    if len(grams):
        yield from result()


def gram_probabilities(counts: DataFrame, folder: str) -> DataFrame:
    """(gram, p): each gram's last byte, given the longest retained suffix of its context.

    ``counts`` has every gram to be scored and how often it was seen (gram, n), which may
    be 0. A context's distribution is smoothed by its next shorter one, with as much weight
    as it has different next bytes. At the root all 256 bytes are equally likely.
    """
    levels = [counts]
    for depth in range(DEPTH - 1, -1, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << (8 * depth + 8)) - 1))
        level = levels[-1].groupBy(shorter.alias("gram")).agg(F.sum("n").alias("n"))
        levels.append(write_parquet(level, f"{folder}/contexts_{depth}"))
    known = None
    for depth, level in enumerate(reversed(levels)):
        if known is None:
            level = level.withColumn("shorter", F.lit(1 / 256))
        else:
            suffix = F.col("gram").bitwiseAND(F.lit((1 << (8 * depth)) - 1))
            level = level.withColumn("suffix", suffix).join(known.select(F.col("gram").alias("suffix"), F.col("p").alias("shorter")), "suffix")
        # At most 256 bytes follow a context.
        context = Window.partitionBy(F.shiftright("gram", 8))
        level = level.withColumn("seen", F.sum("n").over(context)).withColumn("kinds", F.count_if(F.col("n") > 0).over(context))
        gain = F.when(F.col("n") > 0, F.col("n") * F.log(F.col("n") / F.col("seen") / F.col("shorter")))
        smoothed = (F.col("n") + F.col("kinds") * F.col("shorter")) / (F.col("seen") + F.col("kinds"))
        level = level.withColumn("gain", F.sum(gain).over(context))
        known = level.select("gram", F.when(F.col("gain") >= LEAST_GAIN, smoothed).otherwise(F.col("shorter")).alias("p"))
    return known


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """``docs`` scored by models of its ``training`` rows, in log10.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score. Tokens are
    words between ASCII white space, A-Z in lower case, and one end. base_score adds up
    each token's smoothed frequency: log10((c + 0.5) / (N + 0.5 (V + 1))) for a count of
    c among N training tokens, V of them distinct; n_known counts tokens with c > 0.
    score is the suffix tree's probability of the text, byte by byte. Each row gives
    one row, repeated ones too; null texts are empty and consist of their end.

    ``docs`` is read twice and must come in the same order, as a table does.
    """
    folder = new_run_dir(docs.sparkSession, "score_texts")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    held = texts.select("text", "learn").mapInArrow(_piece_counts, "piece long, gram long, word binary, n long")
    # A gram or word has a row for each 64 pieces, with a bit for each that holds it: far fewer rows than one for each piece.
    held = held.repartition("gram", "word").groupBy("gram", "word", F.shiftright("piece", 6).alias("block"))
    held = held.agg(F.sum("n").alias("n"), F.expr("bit_or(shiftleft(1L, CAST(piece & 63 AS INT)))").alias("pieces"))
    blocks = Window.partitionBy("gram", "word")
    held = held.select("gram", "word", "block", "pieces", F.sum("n").over(blocks).alias("n"), (F.min("block").over(blocks) == F.col("block")).alias("first"))
    held = write_parquet(held, f"{folder}/held")
    grams, words = held.where("gram IS NOT NULL"), held.where("word IS NOT NULL")
    tokens, distinct = words.where("first").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    bottom = tokens + 0.5 * (distinct + 1)

    known = gram_probabilities(grams.where("first").select("gram", "n"), folder).join(grams.select("gram", "block", "pieces"), "gram")
    known = known.select("block", "pieces", "gram", F.lit(None).cast("binary").alias("word"), F.log10("p").alias("value"))
    counted = words.where("n > 0").select("block", "pieces", F.lit(None).cast("long").alias("gram"), "word", F.col("n").cast("double").alias("value"))
    known = known.unionByName(counted).select("*", F.explode(F.array(*map(F.lit, range(64)))).alias("bit")).where("getbit(pieces, bit) = 1")
    known = known.select((F.col("block") * 64 + F.col("bit")).alias("piece"), "gram", "word", "value")

    def score(piece: pa.Table, found: pa.Table) -> pa.Table:
        """The scores of a piece's texts, from the rows of its grams and words."""
        grams, logs = np.asarray(found["gram"].drop_null()), np.asarray(found["value"].filter(found["gram"].is_valid()))
        order = np.argsort(grams)
        grams, logs = grams[order], logs[order]
        words = found["word"].drop_null().combine_chunks()
        # What follows the last word is for words that no text to learn from has.
        counts = np.append(np.asarray(found["value"].filter(found["word"].is_valid())), 0)
        results = []
        for run in _runs((_encoded(text.as_py()) for text in piece["text"]), _SCORED_RUN):
            own, at = np.unique(_grams(run), return_inverse=True)
            places = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            if not np.array_equal(grams[places], own):
                raise ValueError("the texts came in another order when they were read again; score a written table")
            starts = np.cumsum([0, *[len(text) + 1 for text in run[:-1]]])
            tokens_of = [[*text.lower().split(), b""] for text in run]
            sizes = np.array([len(own_tokens) for own_tokens in tokens_of])
            tokens_run = pa.array([token for own_tokens in tokens_of for token in own_tokens], pa.binary())
            seen = counts[np.asarray(pc.index_in(tokens_run, value_set=words).fill_null(len(words)))]
            firsts = np.cumsum(sizes) - sizes
            base = np.add.reduceat(np.log10((seen + 0.5) / bottom), firsts)
            results.append((sizes, np.add.reduceat((seen > 0).astype(np.int64), firsts), base, np.add.reduceat(logs[places][at], starts)))
        columns = [piece["doc_id"], *(pa.array(np.concatenate(column)) for column in zip(*results, strict=True))]
        return pa.table(columns, names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = texts.select("doc_id", "text").mapInArrow(_pieces, f"doc_id {kind}, text string, piece long")
    scored = dealt.groupBy("piece").cogroup(known.groupBy("piece"))
    scored = scored.applyInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(read_table(spark, base, "documents"), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *scored.columns[1:])
