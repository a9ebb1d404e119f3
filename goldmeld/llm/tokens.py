"""Token ids of whole texts, as the tokenizers library gives them, at the speed of
a dictionary.

Byte-level BPE first splits a text into words, numbers, signs and white space, and
never joins two of them.  So a text can be cut where such a split is certain: in
front of white space, and between letters and signs.  Most pieces of a corpus were
seen before, and a worker keeps their ids.  Texts that hold one of the tokenizer's
special strings go to the library whole, as do all texts of other kinds of tokenizers.

New pieces are encoded together, as one text: a call for every piece would cost
twice as much.  Each begins with a blank or a line feed, whose tokens tell where its
ids start.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Pieces a worker remembers; about 80 MB.
CACHED_PIECES = 500_000
# Characters of text that are encoded together, unless one text has more.
RUN_CHARS = 1 << 21
# How byte-level vocabularies write the blank and the line feed.
_WRITTEN = {" ": "\u0120", "\n": "\u010a"}
# Kinds of bytes: those that need a closer look, letters, signs and digits, white space.
_OTHER, _LETTER, _SIGN, _SPACE = range(4)
_KINDS = np.full(256, _OTHER, dtype=np.uint8)
_KINDS[:128] = [_LETTER if chr(i).isalpha() else _SPACE if chr(i) in " \t\n\v\f\r" else _SIGN for i in range(128)]
# The last bytes but one of white space outside ASCII, such as the no-break space.
_WIDE_SPACES = [0xE19A, 0xE280, 0xE281, 0xE380]


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each byte of a UTF-8 text.  Where that isn't certain, none does."""
    kind = _KINDS[data]
    # U+00C0 to U+024F are letters of two bytes each, but for two signs.
    latin = np.flatnonzero((data >= 0xC3) & (data <= 0xC8))
    latin = latin[(data[latin] != 0xC3) | ~np.isin(data[latin + 1], (0x97, 0xB7))]
    kind[latin] = kind[latin + 1] = _LETTER
    before, starts = kind[:-1], np.zeros(len(data), dtype=bool)
    starts[1:] = (before == _LETTER) & (kind[1:] == _SIGN)
    # An apostrophe stays with the letters after it, as in "it's".
    starts[1:] |= (before == _SIGN) & (kind[1:] == _LETTER) & (data[:-1] != ord("'"))
    starts[1:] |= ((before == _LETTER) | (before == _SIGN)) & (kind[1:] == _SPACE)
    unclear = np.flatnonzero((before == _OTHER) & (kind[1:] == _SPACE)) + 1
    last = data[unclear - 2].astype(np.int64)
    starts[unclear] = (last != 0xC2) & ~np.isin((data[unclear - 3].astype(np.int64) << 8) + last, _WIDE_SPACES)
    # A single line feed is a piece of its own.
    lines = np.flatnonzero(starts[:-1] & (data[:-1] == ord("\n"))) + 1
    starts[lines] = (kind[lines] == _LETTER) | (kind[lines] == _SIGN)
    return starts


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """One tokenizer per worker process and file, which uses no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


class TextEncoder:
    """Encodes texts with one tokenizer, without special tokens around them."""

    def __init__(self, path: str, cached_pieces: int = CACHED_PIECES):
        self.tokenizer = load_tokenizer(path)
        self.cached_pieces = cached_pieces
        setup = json.loads(self.tokenizer.to_str())
        self.special = [token["content"] for token in setup["added_tokens"]]
        split = setup["pre_tokenizer"] or {}
        self.by_piece = (
            setup["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
        )
        self.begins = {mark: np.zeros(self.tokenizer.get_vocab_size(), dtype=bool) for mark in _WRITTEN}
        for token, i in self.tokenizer.get_vocab().items():
            for mark, written in _WRITTEN.items():
                self.begins[mark][i] = token.startswith(written)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _together(self, pieces: list[str], mark: str) -> list[bytes]:
        """The ids of each piece.  All must begin with ``mark`` and have no other white space."""
        if not pieces:
            return []
        ids = self.tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0].ids
        ids = np.array(ids, dtype="<u4")
        starts = (4 * np.flatnonzero(self.begins[mark][ids])).tolist()
        ids = ids.tobytes()
        return [ids[i:j] for i, j in zip(starts, [*starts[1:], len(ids)], strict=True)]

    def _learn(self, pieces: list[str]) -> None:
        """Make sure that all of these pieces are in ``known``."""
        new = [piece for piece in pieces if piece not in self.known]
        if len(self.known) + len(new) > self.cached_pieces // 2:
            # What isn't used again before the next change is forgotten.
            self.known, self.older, new = {}, self.known, pieces
        blank, others = [], []
        for piece in new:
            bare = piece.removeprefix(" ")
            if piece in self.older:
                self.known[piece] = self.older[piece]
            elif bare.split() != [bare]:
                # White space alone, or more of it than the blank.
                self.known[piece] = self._whole(piece)
            else:
                (others if bare == piece else blank).append(piece)
        self.known.update(zip(blank, self._together(blank, " "), strict=True))
        marked = self._together(["\n" + piece for piece in others], "\n")
        self.known.update((piece, ids[4:]) for piece, ids in zip(others, marked, strict=True))

    def _by_piece(self, texts: list[str]) -> list[bytes]:
        texts = [text.encode() for text in texts]
        data = b"".join(texts)
        bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts])])
        starts = piece_starts(np.frombuffer(data, np.uint8))
        starts[bounds[bounds < len(data)]] = True
        starts = np.append(np.flatnonzero(starts), len(data))
        bounds = np.searchsorted(starts, bounds)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        pieces = pieces.dictionary_encode()
        # Many times as fast as ``to_pylist``.
        different, place = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy()
        self._learn(different)
        found = [self.known[piece] for piece in different]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, sizes = (np.cumsum(sizes) - sizes)[place], sizes[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        # Each piece's ids are copied from where they stand in ``found``.
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        ids, bounds = ids.tobytes(), (4 * ends[bounds]).tolist()
        return [ids[i:j] for i, j in zip(bounds, bounds[1:])]

    def _encode_run(self, texts: list[str]) -> Iterator[bytes]:
        cut = [self.by_piece and not any(s in text for s in self.special) for text in texts]
        by_piece = iter(self._by_piece([text for text, c in zip(texts, cut) if c]))
        return (next(by_piece) if c else self._whole(text) for text, c in zip(texts, cut))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.  Texts are taken
        together up to ``RUN_CHARS``, so that a piece is looked up once for all of them."""
        run, chars = [], 0
        for text in texts:
            run.append(text.as_py())
            chars += len(run[-1])
            if chars >= RUN_CHARS:
                yield from self._encode_run(run)
                run, chars = [], 0
        yield from self._encode_run(run)


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; it keeps its pieces from task to task."""
    return TextEncoder(path)


def whole_text(text_col: str) -> Column:
    """The column ``text``, NULL as empty."""
    return F.coalesce(F.col(text_col), F.lit("")).alias("text")


def token_ids(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row: the token ids of the whole text, four bytes each,
    little-endian.  NULL and empty texts have none."""

    def run(batches):
        encoder = text_encoder(tokenizer)
        for batch in batches:
            ids = pa.array(encoder.encode_all(batch.column(1)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col))
    return rows.mapInArrow(run, rows.select("doc_id", F.col("text").cast("binary").alias("ids")).schema)
