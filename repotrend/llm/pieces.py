"""SentencePiece encoding that keeps track of the original text, and decoding.

A model's text normalisation is a compiled character map: a trie over UTF-8
prefixes whose longest match at each place is replaced. Applying it here,
rather than inside the model, records which original byte every normalised
byte came from, so that every piece can be projected to its span of original
bytes. Pieces never span a space in these vocabularies; a text is therefore
encoded word by word and each word is segmented once.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from repotrend.llm.arrow_text import map_texts, strings

SPACE = "▁"
#: Words remembered by one Python worker before it starts afresh.
REMEMBERED = 300_000


class Pieces(NamedTuple):
    """Ids of a text and the end of each piece in the text's UTF-8 bytes; a piece starts where the last one ended."""

    ids: np.ndarray
    ends: np.ndarray


class CharacterMap:
    """The compiled normalisation rules of a model: a double-array trie and the replacements it points to."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self._trie = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self._targets = compiled[4 + size :]

    def __bool__(self) -> bool:
        return bool(self._trie)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest rule that matches ``text`` at ``at``."""
        trie, found = self._trie, None
        node = _child(trie[0], 0)
        for place in range(at, len(text)):
            node ^= text[place]
            if node >= len(trie) or trie[node] & 0x800000FF != text[place]:
                break
            ends_here, node = trie[node] >> 8 & 1, _child(trie[node], node)
            if ends_here:
                target = trie[node] & 0x7FFFFFFF
                found = place + 1 - at, self._targets[target : self._targets.index(b"\0", target)]
        return found


def _child(unit: int, node: int) -> int:
    return node ^ ((unit >> 10) << ((unit & 0x200) >> 6))


class PieceCodec:
    """Encodes and decodes with one SentencePiece model given as bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as definitions

        proto = definitions.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self._map = CharacterMap(rules.precompiled_charsmap)
        self._prefixed, self._tight = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        if not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model must mark a space at the start of a word")
        self._whole = SentencePieceProcessor(model_proto=model)
        # The same pieces without any normalisation, for text that is normalised already.
        rules.precompiled_charsmap, rules.name = b"", "identity"
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self._plain = SentencePieceProcessor(model_proto=proto.SerializeToString())
        kinds = definitions.ModelProto.SentencePiece
        surface = [
            bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else b"" if p.type == kinds.CONTROL
            else p.piece.replace(SPACE, " ").encode()
            for p in proto.pieces
        ]
        self._surface, self._unknown = surface, self._plain.unk_id()
        self._size = np.array([len(s) for s in surface])
        self._opens = np.array([p.piece.startswith(SPACE) for p in proto.pieces])
        #: Words can be encoded alone if no piece goes on past a space or a line break, and all bytes have pieces.
        self._by_word = proto.trainer_spec.byte_fallback and not any(
            SPACE in p.piece.lstrip(SPACE) or "\n" in p.piece or p.type == kinds.USER_DEFINED for p in proto.pieces
        )
        self._known: dict[str, bytes] = {}

    # Encoding

    def encode(self, texts: list[str]) -> list[Pieces]:
        """Ids and spans of every text, without begin and end ids."""
        if self._map or self._tight or not self._by_word:
            return [self._aligned(text) for text in texts]
        split = [None if _irregular(text) else text.replace("\n", " \n").split(" ") for text in texts]
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        self._learn(list({word for text in split if text for word in text if word not in known}))
        return [
            self._aligned(text) if words is None
            else self._spanned(np.frombuffer(b"".join(map(known.__getitem__, words)), "<i4"))
            for text, words in zip(texts, split, strict=True)
        ]

    def _learn(self, words: list[str]) -> None:
        """Segment new words together; the piece that opens with a space tells where each begins."""
        for start in range(0, len(words), 5000):
            some = words[start : start + 5000]
            ids = np.array(self._plain.encode("".join(SPACE + word for word in some if word)), "<i4")
            cuts = [*(np.flatnonzero(self._opens[ids]) * 4).tolist(), len(ids) * 4]
            held = ids.tobytes()
            spans = iter(zip(cuts, cuts[1:]))
            for word in some:
                if not word:
                    self._known[word] = np.array(self._plain.encode(SPACE), "<i4").tobytes()
                    continue
                a, b = next(spans)
                # A word after a line break has no space of its own: the lone space before the break goes.
                self._known[word] = held[a + 4 if word[0] == "\n" else a : b]

    def _spanned(self, ids: np.ndarray) -> Pieces:
        """Spans of a text that is its own normal form, but for the space put before it."""
        return Pieces(ids, np.cumsum(self._size[ids]) - (1 if self._prefixed and len(ids) else 0))

    def _aligned(self, text: str) -> Pieces:
        """Normalise the whole text, segment it and project the pieces to the original bytes."""
        normal, origin = self.normalised(text)
        if not normal:
            return Pieces(np.zeros(0, np.int32), np.zeros(0, np.int64))
        found = self._plain.encode(normal.replace(b" ", SPACE.encode()).decode(), return_type="proto").pieces
        ids = np.array([p.id for p in found], np.int32)
        sizes = np.where(ids == self._unknown, [len(p.piece.replace(SPACE, " ").encode()) for p in found], self._size[ids])
        return Pieces(ids, origin[np.cumsum(sizes)])

    def normalised(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text in the model's normal form (with plain spaces), and where each byte of it came from.

        The second value has one entry more than there are bytes: the offset
        in the original text at which the normalised prefix of that length ends.
        """
        data = text.encode("utf-8", "replace")
        out, origin, at = bytearray(), [0], 0
        if self._prefixed and data:
            out += b" "
            origin.append(0)
        while at < len(data):
            match = self._map.longest(data, at) if self._map else None
            size, target = match or (_char_size(data[at]), data[at : at + _char_size(data[at])])
            target = target.replace(SPACE.encode(), b" ")
            at += size
            for byte in target:
                if self._tight and byte == 32 and (not out or out[-1] == 32):
                    origin[-1] = at if len(out) > self._prefixed else origin[-1]
                    continue
                out.append(byte)
                origin.append(at)
        while self._tight and out and out[-1] == 32:
            out.pop()
            origin.pop()
        return bytes(out), np.array(origin)

    # Decoding

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids."""
        held = ids.tolist()
        text = b"".join(map(self._surface.__getitem__, held))
        try:
            if self._unknown in held:
                return self._whole.decode(held)
            return text[1 if self._prefixed and text[:1] == b" " else 0 :].decode()
        except UnicodeDecodeError:  # ids that don't make up whole characters
            return self._whole.decode(held)


@lru_cache(maxsize=1)
def shared_codec(model: bytes) -> PieceCodec:
    """One codec for all tasks of a Python worker, so that learned words are kept."""
    return PieceCodec(model)


def _char_size(first: int) -> int:
    return 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4


def _irregular(text: str) -> bool:
    """Texts with runs of spaces, a space in front or a literal space mark, and empty ones, are encoded as a whole."""
    return not text or text[0] == " " or "  " in text or SPACE in text


def _map_pieces(docs: DataFrame, model: str, schema: str, columns: Callable[[PieceCodec, list[Pieces]], dict]) -> DataFrame:
    """``doc_id`` and the ``columns`` that a function makes of the encoded texts."""
    held = _shared(docs, model)

    def begin() -> Callable[[pa.Array], dict]:
        codec = shared_codec(held.value)
        return lambda texts: columns(codec, codec.encode(strings(texts)))

    return map_texts(docs, schema, begin)


def _shared(frame: DataFrame, model: str) -> Broadcast:
    with open(model, "rb") as file:
        return frame.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``ends`` of every document: each piece's id and where it ends in the UTF-8 text.

    ``model`` is the path of a SentencePiece model file. A null text counts as
    empty and has no pieces; every row gives one row, repeated and null ids
    included.
    """

    def columns(codec: PieceCodec, encoded: list[Pieces]) -> dict:
        return {"ids": [e.ids for e in encoded], "ends": [e.ends for e in encoded]}

    return _map_pieces(docs, model, "ids array<int>, ends array<long>", columns)


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; null ids give an empty text."""
    held = _shared(encoded, model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(held.value)
        for batch in batches:
            texts = [codec.decode(np.array(ids or [], np.int32)) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def piece_digests(docs: DataFrame, model: str) -> DataFrame:
    """``n_tokens``, and checksums of every document's ids and of the text decoded from them.

    The ids are summed up where they are made, so they never leave the task.
    """

    def columns(codec: PieceCodec, encoded: list[Pieces]) -> dict:
        return {
            "n_tokens": [len(e.ids) for e in encoded],
            "ids_sha256": [sha256(",".join(map(str, e.ids.tolist())).encode()).hexdigest() for e in encoded],
            "decoded_sha256": [sha256(codec.decode(e.ids).encode()).hexdigest() for e in encoded],
        }

    return _map_pieces(docs, model, "n_tokens long, ids_sha256 string, decoded_sha256 string", columns)
