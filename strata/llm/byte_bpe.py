"""Byte-level BPE encoding and decoding with a bitmap queue over merge ranks.

Merging always takes the lowest-ranked pair, leftmost first.  Pairs wait in one
bucket per rank; a three-level bitmap marks the buckets that hold any, so
find-first-set on three small integers names the next rank.  The tokens form a
linked list; entries whose pair has changed meanwhile are skipped when they
come up.  The time for a text without any split point, however long, stays
near-linear.

Pieces never touch each other, so many are merged in one list: a rank is then
looked for once for all of them.

Null texts encode as empty ones: no ids, no bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from strata.llm.hashing import text_batches
from strata.llm.tokens import PieceMemory, read_definition, row_batches

#: The split pattern that belongs to the rank file.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class RankQueue:
    """Positions in buckets by rank, with a bitmap of 64-bit words on three levels."""

    def __init__(self):
        self.buckets: dict[int, list[int]] = {}
        self.low: dict[int, int] = {}
        self.middle: dict[int, int] = {}
        self.top = 0

    def open(self, rank: int, positions: list[int]) -> None:
        """Start the bucket of a rank that has none, with ascending positions."""
        self.buckets[rank] = positions
        word, block = rank >> 6, rank >> 12
        self.low[word] = self.low.get(word, 0) | 1 << (rank & 63)
        self.middle[block] = self.middle.get(block, 0) | 1 << (word & 63)
        self.top |= 1 << block

    def lowest(self) -> int:
        """The lowest rank that has a bucket."""
        block = (self.top & -self.top).bit_length() - 1
        words = self.middle[block]
        word = block << 6 | (words & -words).bit_length() - 1
        ranks = self.low[word]
        return word << 6 | (ranks & -ranks).bit_length() - 1

    def close(self, rank: int) -> None:
        """Drop the bucket of a rank."""
        del self.buckets[rank]
        word, block = rank >> 6, rank >> 12
        self.low[word] ^= 1 << (rank & 63)
        if not self.low[word]:
            self.middle[block] ^= 1 << (word & 63)
            if not self.middle[block]:
                self.top ^= 1 << block


class ByteBpe:
    """Encoder and decoder of one rank table (token bytes to rank)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT)
        self.memory = PieceMemory(self._ids, "<u4")
        self.letters = np.array([ranks[bytes([x])] for x in range(256)], np.int64)
        self.pairs = np.full(1 << 16, -1, np.int64)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = rank

    @classmethod
    def from_file(cls, content: bytes) -> "ByteBpe":
        pairs = (line.split() for line in content.splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def _ids(self, texts: list[str]) -> list[bytes]:
        pieces = [self.split.findall(text) for text in texts]
        ids, ends = self.merge([piece.encode() for found in pieces for piece in found])
        cuts = np.append(0, ends)[np.cumsum([0, *map(len, pieces)])].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces of the split pattern, joined, and where those of each end."""
        get, data = self.ranks.get, b"".join(pieces)
        values = np.frombuffer(data, np.uint8)
        n = len(data)
        if not n:
            return np.zeros(0, "<u4"), np.zeros(len(pieces), np.int64)
        stops = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        starts = np.append(0, stops[:-1])
        first = np.zeros(n + 1, bool)
        first[starts] = first[n] = True
        pair = np.full(n, -1, np.int64)
        pair[:-1] = self.pairs[values[:-1].astype(np.int64) << 8 | values[1:]]
        pair[first[1:]] = -1
        tokens = self.letters[values]
        whole = np.fromiter((get(piece, -1) for piece in pieces), np.int64, len(pieces))
        inside = np.repeat(whole >= 0, stops - starts)  # a piece that is a token needs no merging
        pair[inside], tokens[inside] = -1, -1
        tokens[starts[whole >= 0]] = whole[whole >= 0]

        queue = RankQueue()
        waiting = np.flatnonzero(pair >= 0)
        waiting = waiting[np.argsort(pair[waiting], kind="stable")]
        found, at = np.unique(pair[waiting], return_index=True)
        for rank, positions in zip(found.tolist(), np.split(waiting, at[1:])):
            queue.open(rank, positions.tolist())
        tokens, pair, first = tokens.tolist(), pair.tolist(), first.tolist()
        after, before, buckets = list(range(1, n + 1)), list(range(-1, n)), queue.buckets
        while queue.top:
            rank = queue.lowest()
            bucket, lower = buckets[rank], False
            while bucket and not lower:
                left = heappop(bucket)
                if pair[left] != rank:
                    continue
                right = after[left]
                tokens[left], tokens[right], pair[right] = rank, -1, -1
                end = after[left] = after[right]
                new = -1
                if not first[end]:
                    before[end] = left
                    new = get(data[left:after[end]], -1)
                pair[left] = new
                if new >= 0:
                    if new in buckets:
                        heappush(buckets[new], left)
                    else:
                        queue.open(new, [left])
                    lower = new < rank
                if first[left]:
                    continue
                start = before[left]
                new = get(data[start:end], -1)
                if new != pair[start]:
                    pair[start] = new
                    if new >= 0:
                        if new in buckets:
                            heappush(buckets[new], start)
                        else:
                            queue.open(new, [start])
                        lower = lower or new < rank
            if not bucket:
                queue.close(rank)
        tokens = np.asarray(tokens, np.int64)
        kept = tokens >= 0
        return tokens[kept].astype("<u4"), np.cumsum(kept)[stops - 1]

    def encode(self, text: str) -> np.ndarray:
        return self.memory.ids(pa.array([text], pa.string()))[0]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_codecs: dict[int, ByteBpe] = {}


def codec(content: bytes) -> ByteBpe:
    """The codec of a rank file's content; one per process."""
    key = hash(content)
    if key not in _codecs:
        _codecs[key] = ByteBpe.from_file(content)
    return _codecs[key]


ROUND_TRIP = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                        ("decoded_sha256", pa.string())])


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Encode every text, decode the ids again and return length and digests of both."""
    content = read_definition(tokenizer_dir, name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(content)

        def rows():
            for doc_id, ids in bpe.memory.encoded(batches):
                yield (doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                       hashlib.sha256(bpe.decode(ids)).hexdigest())

        return row_batches(rows(), ROUND_TRIP)

    return (text_batches(docs).select("doc_id", "text")
            .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
