"""Byte-level BPE: encode whole texts to token ids and decode them again.

A split pattern cuts each text into pieces, and every piece is merged on its
own. Distinct pieces of similar length form one padded numpy matrix, one row a
piece. In each round, every row merges its leftmost pair of lowest rank; pairs
are looked up in a hash table, and rows that can merge no further leave the
matrix. A task remembers the pieces that it has encoded, since most recur.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import read_documents

# Contractions, letters, digits, marks and white space, as the vocabulary expects them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space next to other white space or at either end, where it may not start a piece.
SPACE_AT_SPACE = re.compile(r"(?:^|\s) | (?:\s|$)")
# Pieces of more bytes than this are merged one at a time, with a heap.
LONG_PIECE = 256
# Characters of remembered text chunks after which a task forgets them all.
MEMORY_CHARS = 16 << 20

_NONE = np.uint32(0xFFFFFFFF)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairTable:
    """Open-addressing hash table from two adjacent tokens to the token they merge into."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        bits = max(4, (4 * len(pairs)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, 0xFFFFFFFFFFFFFFFF, np.uint64)
        self._merged = np.full(1 << bits, _NONE, np.uint32)
        waiting = np.fromiter(pairs, np.uint64, len(pairs))
        merged = np.fromiter(pairs.values(), np.uint32, len(pairs))
        self._probes = 0
        while len(waiting):
            slot = self._slot(waiting, self._probes)
            free = np.flatnonzero(self._merged[slot] == _NONE)
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self._keys[slot[put]], self._merged[slot[put]] = waiting[put], merged[put]
            waiting, merged = np.delete(waiting, put), np.delete(merged, put)
            self._probes += 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        return (((keys * _SPREAD) >> self._shift).astype(np.int64) + probe) & (len(self._keys) - 1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or the largest value if it has none."""
        keys = left.astype(np.uint64) << np.uint64(32) | right
        out = np.full(keys.shape, _NONE, np.uint32)
        open_ = np.arange(keys.size)
        flat, result = keys.ravel(), out.ravel()
        for probe in range(self._probes):
            slot = self._slot(flat[open_], probe)
            hit = self._keys[slot] == flat[open_]
            result[open_[hit]] = self._merged[slot[hit]]
            open_ = open_[~hit & (self._merged[slot] != _NONE)]
            if not len(open_):
                break
        return out


class ByteBpe:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self._pairs = PairTable(ranks)
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.uint32)
        self._split = regex.compile(PATTERN)
        self._known: dict[str, bytes] = {}
        self._known_chars = 0

    def merge_all(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece."""
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(pieces)
        sizes = np.array([len(p) for p in pieces])
        order = np.argsort(sizes, kind="stable")
        for bucket in (1, 2, 4, 8, 12, 16, 24, 32, 48, 64, 128, LONG_PIECE):
            lower = 0 if bucket == 1 else previous
            previous = bucket
            members = order[np.searchsorted(sizes[order], lower, "right") : np.searchsorted(sizes[order], bucket, "right")]
            step = max(1, (1 << 20) // bucket)
            for start in range(0, len(members), step):
                self._merge_matrix(pieces, members[start : start + step], bucket, out)
        for i in order[np.searchsorted(sizes[order], LONG_PIECE, "right") :]:
            out[i] = self._merge_long(pieces[i])
        return out

    def _merge_matrix(self, pieces: list[bytes], rows: np.ndarray, width: int, out: list[np.ndarray]) -> None:
        packed = b"".join([pieces[i].ljust(width, b"\0") for i in rows.tolist()])
        ids = self._bytes[np.frombuffer(packed, np.uint8)].reshape(len(rows), width)
        used = np.array([len(pieces[i]) for i in rows.tolist()])
        while len(rows):
            ids = ids[:, : used.max()]
            place = np.arange(ids.shape[1])
            if ids.shape[1] > 1:
                merged = np.where(place[1:] < used[:, None], self._pairs(ids[:, :-1], ids[:, 1:]), _NONE)
                at = merged.argmin(1)
                best = merged[np.arange(len(rows)), at]
            else:
                at, best = np.zeros(len(rows), int), np.full(len(rows), _NONE)
            done = best == _NONE
            for i, row, n in zip(rows[done].tolist(), ids[done], used[done].tolist(), strict=True):
                out[i] = row[:n].copy()
            rows, ids, used, at, best = rows[~done], ids[~done], used[~done], at[~done], best[~done]
            if len(rows):  # close the gap that the merged pair leaves
                shift = np.minimum(place + (place > at[:, None]), ids.shape[1] - 1)
                ids = np.take_along_axis(ids, shift, 1)
                ids[np.arange(len(rows)), at] = best
                used = used - 1

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, in time n log n."""
        ids = self._bytes[np.frombuffer(piece, np.uint8)].tolist()
        tokens, ranks, end = self._tokens, self._ranks, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            nxt = after[at]
            if nxt < end and (rank := ranks.get(tokens[ids[at]] + tokens[ids[nxt]])) is not None:
                heapq.heappush(heap, (rank, at, ids[at], ids[nxt]))

        for at in range(end - 1):
            offer(at)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            nxt = after[at]
            if ids[at] != left or nxt >= end or ids[nxt] != right:
                continue
            ids[at], ids[nxt] = rank, -1
            after[at] = after[nxt]
            if after[at] < end:
                before[after[at]] = at
            if before[at] >= 0:
                offer(before[at])
            offer(at)
        return np.array([i for i in ids if i >= 0], np.uint32)

    def _chunks(self, text: str) -> list[str]:
        """Cut a text where a single space starts a new piece, else into its pieces."""
        if text and not SPACE_AT_SPACE.search(text):
            first, *others = text.split(" ")
            return [first, *[" " + p for p in others]]
        return self._split.findall(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if self._known_chars > MEMORY_CHARS:
            self._known, self._known_chars = {}, 0
        known = self._known
        chunked = [self._chunks(t) for t in texts]
        fresh = list({c for chunks in chunked for c in chunks if c not in known})
        pieces = [self._split.findall(c) for c in fresh]
        distinct = {p: None for found in pieces for p in found}
        ids = dict(zip(distinct, self.merge_all([p.encode() for p in distinct]), strict=True))
        for chunk, found in zip(fresh, pieces, strict=True):
            known[chunk] = b"".join([ids[p].tobytes() for p in found])
            self._known_chars += len(chunk)
        return [np.frombuffer(b"".join([known[c] for c in chunks]), np.uint32) for chunks in chunked]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that a sequence of token ids stands for."""
        return b"".join(map(self._tokens.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` (doc_id, text) with tokens (array of ids), their SHA-256, and that of the decoded bytes.

    Null texts count as empty and have no tokens. Columns: doc_id, tokens,
    ids_sha256 (ids as little-endian 32-bit integers), decoded_sha256.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                ids = bpe.encode([t or "" for t in rows.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32))),
                        pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids]),
                        pa.array([hashlib.sha256(bpe.decode(i)).hexdigest() for i in ids]),
                    ],
                    ["doc_id", "tokens", "ids_sha256", "decoded_sha256"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, tokens array<int>, ids_sha256 string, decoded_sha256 string"
    )


def default_ranks() -> dict[bytes, int]:
    """The 50k-token vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents in ``folder``."""
    encoded = encode_documents(read_documents(spark, folder), default_ranks())
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "ids_sha256", "decoded_sha256")
