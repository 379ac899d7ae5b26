"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Two tokenizers cut one text at different places. Where both cut, a group ends, and every
token of the first one in a group is linked with every token of the second. How many
documents link a pair of ids tells good translations of a token from accidents.

Neither tokenizer has tokens that go on from a word into the space after it. So a run's
texts are cut there, and each distinct word is encoded and aligned once.

The counting keeps no table of all pairs in memory. Documents are read in runs of a few
megabytes. Each run's records (first id, second id, document) are sorted and dealt out by
the first id to ``RADICES`` partitions, as Zstandard blocks. Merging a partition's sorted
runs counts its pairs. Since all pairs of a first id are neighbours there, the best count
of each comes from the same pass, and the runs are then read again to add up what each
document's links are worth.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain, count

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from laborlake.session import new_run_dir
from laborlake.sources.output import write_parquet
from laborlake.sources.tables import read_table

# Partitions of the pair counts. One holds the pairs of every 256th first id, so its size is
# bound by the vocabularies and doesn't grow with the documents.
RADICES = 256
# Bytes of text in a run; a longer text is a run of its own.
RUN_BYTES = 2 << 20
# Runs that one task merges, or reads again, at a time.
RUNS_PER_SHARE = 500

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

# How byte-level BPE cuts a text into words before it merges bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder can't take longer runs of white space; the general one can.
_LONG_SPACE = re.compile(r"\s{5000}")
# A space after a word, if more text follows.
_WORD_END = re.compile(r"(?<=\S) (?!\Z)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# Bits of an id, and of a document's place in its run, in a sorted record.
_ID_BITS, _PLACE_BITS = 20, 23


class _Vocabulary:
    """The bytes of each token, their number, and the token's id as digits before each separator."""

    def __init__(self, tokens: list[bytes], separators: str):
        self.tokens = tokens
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.digits = [f"{i}{s}" for i in range(len(tokens)) for s in separators]


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes for 256 and on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Byte-level BPE of a tokenizer file. Texts get a space in front; special tokens are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["id"] for token in content["added_tokens"]}
        letters = _byte_alphabet()
        vocabulary = {i: t for t, i in content["model"]["vocab"].items() if i not in special}
        tokens = [bytes(letters[c] for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)]
        self.vocabulary = _Vocabulary(tokens, ",|")
        ranks = {tokens[i]: i for i in vocabulary}
        self._fast = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self._general = Tokenizer.from_file(path)
        self._general.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        if _LONG_SPACE.search(text):
            return self._general.encode(f" {text}", add_special_tokens=False).ids
        return self._fast.encode_ordinary(f" {text}")


class PieceTokenizer:
    """BPE of a piece model with bytes for unknown characters. The model puts a space in front."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        self.vocabulary = _Vocabulary([self._bytes(p) for p in pieces], ",;\n")
        self._joins_words = any(re.search(rb"[^ ] ", token) for token in self.vocabulary.tokens)

    @staticmethod
    def _bytes(piece: str) -> bytes:
        byte = _BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def words(self, text: str) -> list[str]:
        """The parts of a text that are encoded alike alone, without the space before each."""
        return [text] if self._joins_words else _WORD_END.split(text)


@cache
def _tokenizers(folder: str) -> tuple[ByteTokenizer, PieceTokenizer]:
    return ByteTokenizer(os.path.join(folder, BYTE_BPE)), PieceTokenizer(os.path.join(folder, PIECE_BPE))


class Alignment:
    """Ids of both tokenizers for some words, and the group of each token, numbered from 0 through all words.

    ``kept`` tells which words both tokenizers give back byte by byte; the others have no tokens.
    """

    def __init__(self, words: list[str], first: ByteTokenizer, second: PieceTokenizer):
        found = list(zip(map(first.encode, words), second.encode_all(words))) if words else []
        (a_bytes, a_sizes), (b_bytes, b_sizes) = ((t.vocabulary.tokens.__getitem__, t.vocabulary.sizes) for t in (first, second))
        whole = [f" {word}".encode() for word in words]
        self.kept = [b"".join(map(a_bytes, a)) == w == b"".join(map(b_bytes, b)) for (a, b), w in zip(found, whole)]
        found = [ids if kept else ([], []) for ids, kept in zip(found, self.kept)]
        self.n_a, self.n_b = (np.fromiter((len(ids[side]) for ids in found), np.int64, len(found)) for side in (0, 1))
        self.a, self.b = (np.fromiter(chain.from_iterable(ids[side] for ids in found), np.int64) for side in (0, 1))
        a_ends, b_ends = a_sizes[self.a].cumsum(), b_sizes[self.b].cumsum()
        cuts = np.intersect1d(a_ends, b_ends)
        self.a_group, self.b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        # The number of groups up to the end of each word.
        self.group_ends = np.append(0, self.b_group + 1)[self.n_b.cumsum()]
        self.n_groups = np.diff(self.group_ends, prepend=0)

    def listed(self, first: _Vocabulary, second: _Vocabulary) -> list[str]:
        """Each word's groups as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        a = 2 * self.a + np.append(self.a_group[1:] != self.a_group[:-1], True)[: len(self.a)]
        b = 3 * self.b + np.append(self.b_group[1:] != self.b_group[:-1], True)[: len(self.b)]
        b[self.n_b.cumsum()[self.n_b > 0] - 1] += 1
        order = np.argsort(np.concatenate([2 * self.a_group, 2 * self.b_group + 1]), kind="stable")
        digits = [*map(first.digits.__getitem__, a.tolist()), *map(second.digits.__getitem__, b.tolist())]
        lines = iter("".join(map(digits.__getitem__, order.tolist())).split("\n"))
        return [next(lines) if kept else "" for kept in self.kept]


def _repeats(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group with their number: (group, id, number), by group."""
    keys, number = np.unique((groups << _ID_BITS) | ids, return_counts=True)
    return keys >> _ID_BITS, keys & ((1 << _ID_BITS) - 1), number


def _matches(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of all pairs of equal values; ``right`` is sorted."""
    start, end = np.searchsorted(right, left), np.searchsorted(right, left, "right")
    partners = end - start
    at = np.repeat(np.arange(len(left)), partners)
    return at, np.arange(len(at)) + np.repeat(start - partners.cumsum() + partners, partners)


def _links(a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(group, a, b, number of links) of every pair of ids in a group."""
    a_group, a, a_number = _repeats(a_group, a)
    b_group, b, b_number = _repeats(b_group, b)
    at, other = _matches(a_group, b_group)
    return a_group[at], a[at], b[other], a_number[at] * b_number[other]


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns), 1)


def _unpacked(block: bytes, *types: type) -> list[np.ndarray]:
    """The columns of a packed block; all have as many values."""
    data = zstandard.decompress(block)
    length = len(data) // sum(np.dtype(t).itemsize for t in types)
    found, at = [], 0
    for t in types:
        found.append(np.frombuffer(data, t, length, at))
        at += length * np.dtype(t).itemsize
    return found


_TALLIES = ["place", "n_a", "n_b", "n_groups", "n_links"]
_RUN_SCHEMA = pa.schema(
    [("run", pa.int64()), ("radix", pa.int32()), ("pairs", pa.binary()), ("records", pa.binary())]
    + [(c, pa.int64()) for c in _TALLIES]
    + [("groups_sha256", pa.string())]
)


def _run_rows(run: int, texts: list[str | None], folder: str) -> tuple[list[pa.RecordBatch], list[pa.RecordBatch]]:
    """A run's documents, and its sorted records by radix."""
    first, second = _tokenizers(folder)
    numbers = defaultdict(count().__next__)
    found = [list(map(numbers.__getitem__, second.words(text))) if text else [] for text in texts]
    aligned = Alignment(list(numbers), first, second)
    lost = {number for number, kept in enumerate(aligned.kept) if not kept}
    if lost:
        found = [[] if lost.intersection(words) else words for words in found]
    listed = aligned.listed(first.vocabulary, second.vocabulary)
    digests = [sha256(";".join(map(listed.__getitem__, words)).encode()).hexdigest() if words else "" for words in found]

    # All distinct words are linked at once, and each text gets the links of its words.
    group, a, b, number = _links(aligned.a_group, aligned.a, aligned.b_group, aligned.b)
    linked = np.searchsorted(aligned.group_ends, group, "right")
    n_links = np.zeros(len(numbers), np.int64)
    np.add.at(n_links, linked, number)
    words, ends = np.fromiter(chain.from_iterable(found), np.int64), np.cumsum([0, *map(len, found)])
    tallies = [np.diff(np.append(0, n[words].cumsum())[ends]) for n in (aligned.n_a, aligned.n_b, aligned.n_groups, n_links)]
    documents = _rows(len(found), run=[run] * len(found), groups_sha256=digests, **dict(zip(_TALLIES, [range(len(found)), *tallies])))
    held, times = np.unique((np.repeat(np.arange(len(found)), np.diff(ends)) << 32) | words, return_counts=True)
    at, link = _matches(held & 0xFFFFFFFF, linked)
    place, a, b, number = held[at] >> 32, a[link], b[link], times[at] * number[link]

    keys = (a << (_ID_BITS + _PLACE_BITS)) | (b << _PLACE_BITS) | place
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    number, keys = np.add.reduceat(number[order], starts) if len(starts) else number, keys[starts]
    pair, radix = keys >> _PLACE_BITS, (keys >> (_ID_BITS + _PLACE_BITS)) % RADICES
    places = (keys & ((1 << _PLACE_BITS) - 1)).astype(np.int32)
    by_radix = np.argsort(radix, kind="stable")
    bounds = np.searchsorted(radix[by_radix], np.arange(RADICES + 1))
    radices, pairs, records = [], [], []
    for r in np.flatnonzero(np.diff(bounds)).tolist():
        part = by_radix[bounds[r] : bounds[r + 1]]
        ids, documents_of = np.unique(pair[part], return_counts=True)
        radices.append(r)
        pairs.append(_packed(ids, documents_of))
        records.append(_packed(np.repeat(np.arange(len(ids), dtype=np.int32), documents_of), places[part], number[part]))
    return documents, _rows(len(radices), run=[run] * len(radices), radix=radices, pairs=pairs, records=records)


def _rows(length: int, **columns: list) -> pa.RecordBatch:
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(length, f.type) for f in _RUN_SCHEMA]
    return pa.RecordBatch.from_arrays(arrays, schema=_RUN_SCHEMA)


def _runs(batches: Iterator[pa.RecordBatch], folder: str, run_bytes: int) -> Iterator[pa.RecordBatch]:
    """Aligned runs of a task's texts: a row for each document with its row number, then the run's records by radix."""
    task = TaskContext.get().partitionId()
    number = 0

    def run(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        nonlocal number
        documents, records = _run_rows((task << 32) | number, [text for _, text in rows], folder)
        number += 1
        ids = pa.array([row for row, _ in rows], pa.int64())
        yield documents.append_column("doc_id", ids)
        yield records.append_column("doc_id", pa.nulls(len(records), pa.int64()))

    waiting, size = [], 0
    for batch in batches:
        for row, text in zip(batch.column("doc_id"), batch.column("text")):
            text = text.as_py()
            if waiting and (size + len(text or "") > run_bytes or len(waiting) >> _PLACE_BITS):
                yield from run(waiting)
                waiting, size = [], 0
            waiting.append((row.as_py(), text))
            size += len(text or "")
    if waiting:
        yield from run(waiting)


def _merge(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two sorted lists of pairs with counts as one."""
    pairs, at = np.unique(np.concatenate([left[0], right[0]]), return_inverse=True)
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, at, np.concatenate([left[1], right[1]]))
    return pairs, counts


class _Merger:
    """Sorted runs in a heap by length. The two shortest are merged once they are of like length, so few are held."""

    def __init__(self):
        self.heap: list = []
        self.added = 0

    def add(self, run: tuple[np.ndarray, np.ndarray]) -> None:
        while self.heap and self.heap[0][0] <= 2 * len(run[0]):
            run = _merge(heapq.heappop(self.heap)[2], run)
        self.added += 1
        heapq.heappush(self.heap, (len(run[0]), self.added, run))

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        run = heapq.heappop(self.heap)[2]
        while self.heap:
            run = _merge(run, heapq.heappop(self.heap)[2])
        return run


def _merged_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (radix, share, pairs), sorted by radix and share, with the runs of each merged into one."""
    key, merger = None, _Merger()

    def done() -> pa.RecordBatch:
        columns = [pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()), pa.array([_packed(*merger.merged())], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["radix", "share", "pairs"])

    for batch in batches:
        for radix, share, pairs in zip(*(batch.column(c) for c in ("radix", "share", "pairs"))):
            found = radix.as_py(), share.as_py()
            if found != key and key is not None:
                yield done()
                merger = _Merger()
            key = found
            merger.add(tuple(_unpacked(pairs.as_py(), np.int64, np.int64)))
    if key is not None:
        yield done()


def _count_pairs(runs: DataFrame) -> DataFrame:
    """(radix, pairs): every pair of ids with the number of documents that link it, one row for each radix."""
    schema = "radix int, share int, pairs binary"
    shares = runs.select("radix", "share", "pairs").repartition("radix", "share").sortWithinPartitions("radix", "share").mapInArrow(_merged_runs, schema)
    whole = shares.select("radix", F.lit(0).alias("share"), "pairs").repartition("radix").sortWithinPartitions("radix")
    return whole.mapInArrow(_merged_runs, schema).select("radix", "pairs")


def _contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each run's links of a radix add to its documents: rows (run, place, n_best, count_sum).

    Rows come sorted by radix and share, the radix's counts before the runs that use them.
    """
    for batch in batches:
        for run, pairs, records in zip(*(batch.column(c) for c in ("run", "pairs", "records"))):
            found, number = _unpacked(pairs.as_py(), np.int64, np.int64)
            if run.as_py() is None:
                known, counts = found, number
                first = np.flatnonzero(np.append(True, np.diff(known >> _ID_BITS) != 0))
                best = counts == np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(known))))
                continue
            at, place, links = _unpacked(records.as_py(), np.int32, np.int32, np.int64)
            at = np.searchsorted(known, found)[at]
            places, into = np.unique(place, return_inverse=True)
            n_best, count_sum = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
            np.add.at(n_best, into, links * best[at])
            np.add.at(count_sum, into, links * counts[at])
            columns = [pa.array([run.as_py()] * len(places), pa.int64()), pa.array(places, pa.int64()), pa.array(n_best), pa.array(count_sum)]
            yield pa.RecordBatch.from_arrays(columns, ["run", "place", "n_best", "count_sum"])


def align_tokens(docs: DataFrame, tokenizers: str | None = None, run_bytes: int = RUN_BYTES) -> DataFrame:
    """How two tokenizers cut each text of ``docs`` (doc_id, text), one row for each of its rows.

    ``tokenizers`` is the folder of the tokenizer files, the same on every machine; by
    default the environment variable TOKENIZER_DIR names it. ``run_bytes`` of text are held
    and sorted at a time. Both tokenizers see the text
    with a space in front. n_a and n_b are the numbers of tokens, n_groups and n_links those
    of groups and links. A pair's count is the number of rows that link it. n_best is the
    number of links whose count is the highest of their first id, ties included, and
    count_sum the sum of all links' counts. groups_sha256 is the digest of the groups'
    ids. A text that is null or empty, or that a tokenizer doesn't give back byte by byte,
    has no tokens: its numbers are 0 and the digest is empty.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    folder = new_run_dir(docs.sparkSession, "token_alignment")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    fields = "run long, radix int, pairs binary, records binary, " + ", ".join(f"{c} long" for c in _TALLIES)
    aligned = source.mapInArrow(lambda rows: _runs(rows, tokenizers, run_bytes), f"{fields}, groups_sha256 string, doc_id long")
    aligned = write_parquet(aligned, f"{folder}/runs")
    documents = aligned.where("radix is null")
    shares = 1 + documents.where("place = 0").count() // RUNS_PER_SHARE
    runs = aligned.where("radix is not null").withColumn("share", F.pmod(F.xxhash64("run"), F.lit(shares)).cast("int"))

    counts = write_parquet(_count_pairs(runs), f"{folder}/counts")
    uses = runs.select("radix", "share", "run", "pairs", "records")
    known = counts.select(
        "radix",
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
        F.lit(None).cast("long").alias("run"),
        "pairs",
        F.lit(None).cast("binary").alias("records"),
    )
    dealt = known.unionByName(uses).repartition("radix", "share").sortWithinPartitions("radix", "share", F.asc_nulls_first("run"))
    worth = dealt.mapInArrow(_contributions, "run long, place long, n_best long, count_sum long")
    worth = worth.groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return documents.join(worth, ["run", "place"], "left").select(
        "doc_id",
        *_TALLIES[1:],
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256",
    )


def document_alignments(spark: SparkSession, base: str) -> DataFrame:
    """The alignment of a byte-level and a piece tokenizer on every text of ``documents``."""
    return align_tokens(read_table(spark, base, "documents"))
