"""Byte-level BPE encoding and decoding of text columns.

A text is split by a pattern, and each piece is encoded by itself. New pieces of many texts are
encoded at once: dealt by length into padded numpy matrices of token ids, every piece merges its
leftmost pair of least rank in each round, until none has a pair that the vocabulary knows.
Pieces that are done leave the matrix, and the tokens after a merge move up.

Token ids travel as binary columns, four little-endian bytes an id, the form in which token
shards are stored.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from millrace.llm.words import cuts, slices
from millrace.sources.tables import read_table

#: How texts are split before merging: contractions, words, numbers, signs and blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(PATTERN).findall
_BLANK_BEFORE_SPACE = regex.compile(r"\s ").search
_NONE = np.iinfo(np.int32).max
#: Pieces beyond this many bytes are merged with a heap: a matrix would cost the square of the length.
_LONG = 256
#: Encoded words that a task keeps for reuse; the cache starts anew beyond that.
_KEPT = 200_000
#: Bytes of text encoded at once, which is what sets a task's memory.
_TOGETHER = 1 << 20


def _joined(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen runs of ``values``, one after another."""
    own = lengths[chosen]
    return values[np.repeat(starts[chosen] - np.cumsum(own) + own, own) + np.arange(own.sum())]


class Vocabulary:
    """Tokens by id, and the id that each mergeable pair of ids becomes."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.bytes = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.size = max(self.tokens) + 1
        known = [
            (left * self.size + right, rank)
            for token, rank in self.ids.items()
            for k in range(1, len(token))
            if (left := self.ids.get(token[:k])) is not None and (right := self.ids.get(token[k:])) is not None
        ]
        self._fill(*np.array(known, np.int64).reshape(-1, 2).T)
        self.after_space: dict[str, bytes] = {}
        spelled = [self.tokens.get(rank, b"") for rank in range(self.size)]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.lengths = np.array([len(token) for token in spelled])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def _fill(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        bits = max(8, int(4 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys, self.ranks = np.full(1 << bits, -1, np.int64), np.full(1 << bits, _NONE, np.int32)
        slots = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] == -1)
            free = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[free]], self.ranks[slots[free]] = keys[free], ranks[free]
            rest = np.ones(len(keys), bool)
            rest[free] = False
            keys, ranks, slots = keys[rest], ranks[rest], (slots[rest] + 1) & ((1 << bits) - 1)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank, and id, that each pair merges to; _NONE if it doesn't, or a side is padding."""
        keys = np.where((left < 0) | (right < 0), np.int64(-2), left.astype(np.int64) * self.size + right).ravel()
        out, open_ = np.full(len(keys), _NONE, np.int32), np.flatnonzero(keys >= 0)
        slots = self._slot(keys[open_])
        while len(open_):
            there = self.keys[slots]
            hit = there == keys[open_]
            out[open_[hit]] = self.ranks[slots[hit]]
            on = ~hit & (there != -1)
            open_, slots = open_[on], (slots[on] + 1) & (len(self.keys) - 1)
        return out.reshape(left.shape)

    def _merged_together(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Packed ids of pieces of similar length: one piece a column, one merge a column in each round."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        ids = np.full((len(pieces), width + 1), -1, np.int32)
        ids[np.arange(width + 1) < lengths[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ids = np.ascontiguousarray(ids.T)
        ranks = self.merged(ids[:-1], ids[1:])
        out, at = np.full((len(pieces), width), -1, "<i4"), np.arange(len(pieces))
        while len(at):
            best = ranks.argmin(axis=0)
            rank = ranks[best, np.arange(len(at))]
            on = rank != _NONE
            out[at[~on], : len(ranks)] = ids[:-1, ~on].T
            at, ids, ranks, best, rank = at[on], ids[:, on], ranks[:, on], best[on], rank[on]
            every = np.arange(len(at))
            ids[best, every] = rank
            # Every column got shorter by one token, and so does the matrix.
            behind = np.arange(len(ranks))[:, None] > best
            ids = np.where(behind, ids[1:], ids[:-1])
            ranks = np.where(behind[:-1], ranks[1:], ranks[:-1])
            right = np.flatnonzero(best < len(ranks))
            ranks[best[right], right] = self.merged(ids[best[right], right], ids[best[right] + 1, right])
            left = np.flatnonzero(best > 0)
            ranks[best[left] - 1, left] = self.merged(ids[best[left] - 1, left], ids[best[left], left])
            if not len(ranks):
                out[at, 0] = ids[0]
                break
        counts = (out >= 0).sum(axis=1)
        packed = out.tobytes()
        return [packed[a : a + n] for a, n in zip(range(0, len(packed), 4 * width), (4 * counts).tolist())]

    def _long(self, piece: bytes) -> np.ndarray:
        """Ids of one long piece: the same merges, by a heap of pairs over linked tokens."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.merged(np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32)).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(ranks) if r != _NONE]
        heapq.heapify(heap)

        def push(i: int, j: int) -> None:
            rank = self.ids.get(self.tokens[ids[i]] + self.tokens[ids[j]])
            if rank is not None:
                heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                push(i, after[i])
            if before[i] >= 0:
                push(before[i], i)
        return np.array([x for x in ids if x >= 0], np.int32)

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return _joined(self.spelled, self.starts, self.lengths, np.frombuffer(packed, "<u4")).tobytes()

    def _pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of distinct pieces."""
        out, merged = {}, defaultdict(list)
        for piece in pieces:
            raw = piece.encode()
            if (own := self.ids.get(raw)) is not None:
                out[piece] = own.to_bytes(4, "little")
            elif len(raw) > _LONG:
                out[piece] = self._long(raw).astype("<u4").tobytes()
            else:
                merged[len(raw) if len(raw) < 16 else len(raw) // 16 * 16].append((piece, raw))
        for bucket in merged.values():
            for at in range(0, len(bucket), 20_000):
                some, raw = zip(*bucket[at : at + 20_000])
                out.update(zip(some, self._merged_together(raw)))
        return out

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of whole texts; a null text has none.

        No match of the pattern reaches from a sign or letter into a space. So texts are cut at
        spaces, and what follows a space is encoded once for all its places. Texts with a blank
        before a space are matched as a whole.
        """
        if not len(texts):
            return []
        whole = {i: t for i, t in enumerate(texts.to_pylist()) if t and _BLANK_BEFORE_SPACE(t)}
        plain = pc.fill_null(pc.if_else(pa.array([i in whole for i in range(len(texts))]), "", texts), "")
        cut = pc.split_pattern(plain, " ")
        bounds, words = cut.offsets.to_numpy(), cut.flatten().dictionary_encode()
        places, distinct = words.indices.to_numpy().astype(np.int64), words.dictionary.to_pylist()
        heads = [whole.get(i, distinct[k]) for i, k in enumerate(places[bounds[:-1]])]
        places[bounds[:-1]] = np.arange(len(distinct), len(distinct) + len(heads))

        known = self.after_space
        if len(known) > _KEPT:
            known.clear()
        new = [word for word in distinct if word not in known]
        parts = [_SPLIT(text) for text in chain(heads, map(" ".__add__, new))]
        ids = self._pieces(set(chain.from_iterable(parts))).__getitem__
        packed = [ids(p[0]) if len(p) == 1 else b"".join(map(ids, p)) for p in parts]
        known.update(zip(new, packed[len(heads) :]))
        runs = [*map(known.__getitem__, distinct), *packed[: len(heads)]]

        lengths = np.array([len(run) // 4 for run in runs])
        out = _joined(np.frombuffer(b"".join(runs), "<u4"), np.cumsum(lengths) - lengths, lengths, places)
        ends = np.append(0, np.cumsum(lengths[places]))[bounds]
        return [out[a:b].tobytes() for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    """One vocabulary per rank file and Python worker."""
    return Vocabulary(ranks)


def _encoded(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    parts = (pa.array(vocabulary.encode(texts.slice(a, b - a)), pa.binary()) for a, b in cuts(texts, _TOGETHER))
    return pa.concat_arrays([pa.array([], pa.binary()), *parts])


def bpe_encoded(text: Column, rank_file: str) -> Column:
    """Packed token ids of a text; a null or empty text has none.

    ``rank_file`` is a file on the driver with a base64 token and its rank in each line. Special
    tokens' names are ordinary text. Whole texts are encoded, whatever their length.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(_vocabulary(ranks), texts)

    return encode(text)


def _ids_for_text(ranks: bytes):
    """Rows with the ids of ``text`` in its place, a part of a batch at a time."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            others = [c for c in batch.schema.names if c != "text"]
            for part in slices(batch, limit=_TOGETHER):
                ids = pa.array(vocabulary.encode(part.column("text")), pa.binary())
                yield pa.record_batch([*(part.column(c) for c in others), ids], [*others, "ids"])

    return encode


def with_token_ids(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with packed token ``ids``, as ``bpe_encoded`` gives them, in place of their ``text``.

    Ids leave a task as soon as a megabyte of text is encoded, so it never holds those of a whole batch.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()
    fields = [f for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(_ids_for_text(ranks), StructType([*fields, StructField("ids", BinaryType())]))


def bpe_round_trip(text: Column, rank_file: str) -> Column:
    """A text's packed token ids, and the bytes that they decode to, as ``ids`` and ``decoded``.

    Spark repeats an expression that another one builds on. So decoding the result of
    ``bpe_encoded`` in the same query would encode every text twice; this does it once.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def both(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks)
        ids = _encoded(vocabulary, texts)
        columns = [ids, pa.array((vocabulary.decode(x.as_py()) for x in ids), pa.binary())]
        return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    return both(text)


def bpe_decoded(ids: Column, rank_file: str) -> Column:
    """The bytes that packed token ids stand for; null ids give null."""
    with open(rank_file, "rb") as file:
        ranks = file.read()

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        spelled = _vocabulary(ranks).decode
        return pa.array([None if x is None else spelled(x) for x in packed.to_pylist()], pa.binary())

    return decode(ids)


def token_round_trip(spark: SparkSession, tables: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    rank_file = rank_file or default_rank_file()
    docs = read_table(spark, tables, "documents").select("doc_id", bpe_round_trip(F.col("text"), rank_file).alias("trip"))
    return docs.select("doc_id", "trip.*").select(
        "doc_id",
        F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_rank_file() -> str:
    """The many-language vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
