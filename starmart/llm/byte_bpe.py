"""Byte-level BPE token ids of whole texts, and exact decoding back to bytes.

The tokenizers library merges characters, not bytes, so every byte is written as one
printable character first; decoding goes back through the same table.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, functions as F
from tokenizers import Tokenizer, models

# The pre-tokenisation pattern published with this family of vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED_PIECES = 300_000


def byte_characters() -> list[str]:
    """The character for each byte: itself if it is printable Latin-1, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _merges(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The pair that forms each longer token: what its bytes merge to under lower ranks."""
    pairs = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            options = [(ranks.get(parts[i] + parts[i + 1], rank), i) for i in range(len(parts) - 1)]
            best, at = min(options)
            if best >= rank:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            pairs.append((parts[0], parts[1]))
    return pairs


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Codec:
    """Encodes and decodes with one vocabulary; sent to tasks as text and built once per worker."""

    def __init__(self, ranks: dict[bytes, int]):
        characters = byte_characters()
        written = {token: "".join(characters[b] for b in token) for token in ranks}
        model = models.BPE(vocab={written[t]: rank for t, rank in ranks.items()},
                           merges=[(written[a], written[b]) for a, b in _merges(ranks)], ignore_merges=True)
        self.model = Tokenizer(model).to_str()
        self._prepare()

    def __getstate__(self):
        return self.model

    def __setstate__(self, model):
        self.__dict__.update(_built(model).__dict__)

    def _prepare(self):
        self.tokenizer = Tokenizer.from_str(self.model)
        characters = byte_characters()
        self.to_characters = {b: character for b, character in enumerate(characters)}
        byte_of = {character: b for b, character in enumerate(characters)}
        vocabulary = self.tokenizer.get_vocab()
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.tokens[number] = bytes(byte_of[character] for character in token)
        self.split = regex.compile(SPLIT)
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; every match of the split pattern is merged on its own."""
        split = [self.split.findall(text) for text in texts]
        if len(self.pieces) > _CACHED_PIECES:
            self.pieces.clear()
        fresh = list({piece for pieces in split for piece in pieces if piece not in self.pieces})
        characters = [piece.encode().decode("latin-1").translate(self.to_characters) for piece in fresh]
        for piece, encoding in zip(fresh, self.tokenizer.encode_batch_fast(characters, add_special_tokens=False)):
            self.pieces[piece] = np.array(encoding.ids, "<u4").tobytes()
        known = self.pieces
        return [np.frombuffer(b"".join([known[piece] for piece in pieces]), "<u4") for pieces in split]

    def decode(self, ids) -> bytes:
        """The bytes of a token sequence; it may begin or end inside a character."""
        tokens = self.tokens
        return b"".join([tokens[number] for number in ids])

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The code point in which each token begins; tokens that split a character share it."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        lengths = np.array([len(self.tokens[number]) for number in ids], np.int64)
        return character[np.cumsum(lengths) - lengths]


@lru_cache(4)
def _built(model: str) -> Codec:
    codec = Codec.__new__(Codec)
    codec.__dict__["model"] = model
    codec._prepare()
    return codec


@lru_cache(4)
def load_codec(path: str) -> Codec:
    """The codec of a rank file, which only the calling process has to reach."""
    return Codec(load_ranks(path))


def _encoded(codec: Codec, texts: pa.Array):
    """(text, ids) of each value, a few at a time; null counts as empty."""
    for first in range(0, len(texts), 64):
        block = [text or "" for text in texts.slice(first, 64).to_pylist()]
        yield from zip(block, codec.encode(block))


def token_ids(text: Column, codec: Codec) -> Column:
    """The token ids of each whole text as array<int>; null and empty texts have none."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([ids.astype(np.int32) for _, ids in _encoded(codec, texts)], pa.list_(pa.int32()))

    return encode(text)


def token_starts(text: Column, codec: Codec) -> Column:
    """For each token of a text, the code point in which it begins, as array<int>."""
    @F.arrow_udf("array<int>")
    def locate(texts: pa.Array) -> pa.Array:
        return pa.array([codec.starts(value, ids).astype(np.int32) for value, ids in _encoded(codec, texts)],
                        pa.list_(pa.int32()))

    return locate(text)


def decoded_bytes(ids: Column, codec: Codec) -> Column:
    """The exact bytes of each id array; null gives null.  Cast to string for whole texts."""
    @F.arrow_udf("binary")
    def decode(values: pa.Array) -> pa.Array:
        return pa.array([None if value is None else codec.decode(value) for value in values.to_pylist()], pa.binary())

    return decode(ids)


def checked_ids(text: Column, codec: Codec) -> Column:
    """The token ids of each whole text, and whether they decode to exactly its bytes, in one pass."""
    kind = pa.struct([("token_ids", pa.list_(pa.int32())), ("decodes_exactly", pa.bool_())])

    @F.arrow_udf("struct<token_ids: array<int>, decodes_exactly: boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([{"token_ids": ids.astype(np.int32), "decodes_exactly": codec.decode(ids.tolist()) == value.encode()}
                         for value, ids in _encoded(codec, texts)], kind)

    return encode(text)


def round_trip(text: Column, codec: Codec) -> Column:
    """Encode and decode each whole text, keeping only the token count and two SHA-256 digests.

    ``ids_sha256`` is taken over the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` over the decoded bytes.
    """
    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digest(texts: pa.Array) -> pa.Array:
        rows = [(len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                 hashlib.sha256(codec.decode(ids.tolist())).hexdigest()) for _, ids in _encoded(codec, texts)]
        return pa.array([dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), row)) for row in rows],
                        pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                                   ("decoded_sha256", pa.string())]))

    return digest(text)
