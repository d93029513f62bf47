"""Token ids of whole texts with a per-process memory of pieces already encoded.

Both tokenizer kinds split a text before merging, and no token reaches over a
blank followed by a word, nor from letters to the punctuation after them.  Such
pieces therefore encode alike wherever they stand, and a text's ids are the
joined ids of its pieces.  A word without its punctuation returns far more often
than with it, so fewer pieces than words are new.

Pieces are found on the bytes of many texts at once, and only different ones are
looked up.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from strata.llm.hashing import Texts, slices

#: Pieces in a generation of the memory, which holds two.
MEMORY_PIECES = 250_000
#: Bytes of the texts that are encoded together.
GROUP_BYTES = 1 << 21

_ASCII = np.arange(256) < 128
_LETTER = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_MARK = _ASCII & ~_LETTER & ~_SPACE
_MARK[ord("'")] = False  # may belong to the letters after it
_GAP = np.isin(np.arange(256), [10, 32])


def _pairs(first: list[int], second: list[int]) -> np.ndarray:
    """The given pairs of bytes, as numbers."""
    return (np.array(first)[:, None] * 256 + np.array(second)).ravel()


#: Whether a pair of bytes is one of the letters from U+00C0 to U+00FF.
_LATIN = np.zeros(1 << 16, bool)
_LATIN[_pairs([0xC3], [x for x in range(0x80, 0xC0) if x not in (0x97, 0xB7)])] = True
#: Whether a character that ends in a pair of bytes may be white space.
_BLANK = np.zeros(1 << 16, bool)
_BLANK[_pairs(list(range(256)), np.flatnonzero(_SPACE).tolist())] = True
_BLANK[_pairs([0xC2], [0x85, 0xA0])] = True
_BLANK[_pairs([0x80, 0x81, 0x9A], [*range(0x80, 0x8B), 0x9F, 0xA8, 0xA9, 0xAF])] = True


def piece_starts(texts: Texts) -> np.ndarray:
    """Where the pieces of all texts start; empty texts have none."""
    data = texts.bytes
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        pair = data[:-1].astype(np.uint16) << 8 | data[1:]
        latin = np.zeros(len(data) + 1, bool)
        latin[:-2] = _LATIN[pair]
        begins = _LETTER[data] | latin[:-1]
        ends = _LETTER[data]
        ends[1:] |= latin[:-2]
        solid = ~_BLANK[data]
        solid[1:] = ~_BLANK[pair]
        gap = solid[:-1] & _GAP[data[1:]]
        cut[1:-1] = gap | ends[:-1] & (_ASCII & ~_LETTER)[data[1:]] | _MARK[data[:-1]] & begins[1:]
        cut[2:-1] |= gap[:-1] & (data[1:-1] == 10) & begins[2:]  # a single line end before letters
    cut[texts.offsets] = True
    return np.flatnonzero(cut[:-1])


class PieceMemory:
    """Joins the encoded ids of pieces, encoding each new piece once.

    When a generation is full, the next one starts and takes over what is still
    in use, so frequent pieces are not encoded again.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], dtype: str):
        self.encode, self.dtype = encode, np.dtype(dtype)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        if len(self.known) > MEMORY_PIECES:
            self.known, self.earlier = {}, self.known
        new = []
        for piece in pieces:
            if piece not in self.known:
                ids = self.earlier.get(piece)
                if ids is None:
                    new.append(piece)
                else:
                    self.known[piece] = ids
        if new:
            self.known.update(zip(new, self.encode(new)))

    def ids(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of every text; a null text has none."""
        texts = Texts(column)
        starts = piece_starts(texts)
        bounds = np.append(starts, len(texts.bytes))
        found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(texts.bytes)).dictionary_encode()
        pieces, which = found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy()
        self._learn(pieces)
        encoded = [self.known[piece] for piece in pieces]
        flat = np.frombuffer(b"".join(encoded), self.dtype)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // self.dtype.itemsize
        number = sizes[which]
        ends = np.append(0, np.cumsum(number))
        joined = flat[np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], number) + np.arange(ends[-1])]
        cuts = ends[np.searchsorted(starts, texts.offsets)].tolist()
        return [joined[a:b] for a, b in zip(cuts, cuts[1:])]

    def encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray]]:
        """(doc_id, ids) of every row."""
        for batch in slices(batches, max_bytes=GROUP_BYTES):
            yield from zip(batch.column("doc_id").to_pylist(), self.ids(batch.column("text")))


_loaded: dict[tuple[str, str], PieceMemory] = {}


def library_memory(definition: str, dtype: str) -> PieceMemory:
    """Memory over a ``tokenizers`` definition (its JSON text); one per process."""
    key = (str(hash(definition)), dtype)
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        code = np.dtype(dtype).char

        def encode(pieces: list[str]) -> list[bytes]:
            return [array(code, x.ids).tobytes()
                    for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

        _loaded[key] = PieceMemory(encode, dtype)
    return _loaded[key]


def read_definition(folder: str | None, name: str) -> bytes:
    """A tokenizer file of ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str]]:
    """(doc_id, text) of every row; a null text reads as empty."""
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for start in range(0, len(ids), 256):
            texts = batch.column("text").slice(start, 256).to_pylist()
            for doc_id, text in zip(ids[start:start + 256], texts):
                yield doc_id, text or ""


def row_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), schema)], schema=schema)
