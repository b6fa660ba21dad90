"""SentencePiece encoding that keeps every piece's place in the source text, and decoding.

Normalisation is done here: the model's compiled character map, a double-array
trie, gives the longest source prefix at each position and its replacement,
and every normalised byte records the source byte it came from. The library
then only merges: it runs the same vocabulary without any normalisation of its
own. A piece's span in the normalised text is thereby a span of source bytes.

Defined cases: a NULL or empty text has the end id alone and decodes to the
empty string; the end id spans nothing at the end of the text; a character cut
into byte pieces gives each of them its own byte; repeated rows and other
columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.llm.arrow import text_slices
from sillon.llm.tokens import WordCache, once_per_worker
from sillon.session import ship_python_code

SPACE = "▁"  # how the model writes a space
PIECE, NORMALISER = 1, 3  # members of the model file
NAME, CHARACTER_MAP, DUMMY_PREFIX, STRIP, ESCAPE = 1, 2, 3, 4, 5  # members of the normaliser's settings


def _members(message: bytes) -> Iterator[tuple[int, int | bytes, bytes]]:
    """Number, value and raw bytes of each member of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        start, tag = at, varint()
        if tag & 7 == 0:
            value: int | bytes = varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            value, at = message[at:at + size], at + size
        yield tag >> 3, value, message[start:at]


class CharacterMap:
    """A compiled character map: a double-array trie of source prefixes and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size:]

    @staticmethod
    def _jump(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that starts at ``at``."""
        found, node = None, self._jump(self.units[0])
        for length, byte in enumerate(text[at:], 1):
            node ^= byte
            unit = self.units[node]
            if unit & 0x800000FF != byte:
                break
            node ^= self._jump(unit)
            if unit >> 8 & 1:
                found = length, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]


class PieceModel:
    """A SentencePiece model with offset-preserving ``encode`` and the library's ``decode``."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        settings = {NAME: b"", CHARACTER_MAP: b"", DUMMY_PREFIX: 1, STRIP: 1, ESCAPE: 1}
        rest = b""
        for number, value, raw in _members(model):
            if number == NORMALISER:
                settings |= {n: v for n, v, _ in _members(value)}
            else:
                rest += raw
        plain = b"\x0a\x08identity" + bytes([DUMMY_PREFIX << 3, 0, STRIP << 3, 0, ESCAPE << 3, 0])
        self.library = SentencePieceProcessor(model_proto=model)
        self.merger = SentencePieceProcessor(model_proto=rest + bytes([NORMALISER << 3 | 2, len(plain)]) + plain)
        self.map = CharacterMap(settings[CHARACTER_MAP]) if settings[CHARACTER_MAP] else None
        self.prefix, self.strip = bool(settings[DUMMY_PREFIX]), bool(settings[STRIP])
        self.space = SPACE if settings[ESCAPE] else " "
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.sizes = [1 if self.library.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)]
        # Words are independent when no piece goes on with a space after something else.
        self.by_word = self.space == SPACE and not any(regex.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self.words = WordCache(self._merge)

    @classmethod
    def from_file(cls, path: str) -> PieceModel:
        with open(path, "rb") as file:
            return cls(file.read())

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte it came from."""
        source, space = text.encode("utf-8"), self.space.encode()
        if not source:
            return "", np.zeros(1, dtype=np.int64)
        if self.map is None and not self.strip:
            raw = np.frombuffer(source, dtype=np.uint8)
            origin = np.repeat(np.arange(len(raw)), np.where(raw == 32, len(space), 1))
            head = np.zeros(len(space) if self.prefix else 0, dtype=np.int64)
            return (self.space if self.prefix else "") + text.replace(" ", self.space), np.concatenate(
                [head, origin, [len(raw)]])
        out, origin, at, after_space = bytearray(), [], 0, self.strip
        while at < len(source):
            size, new = (self.map and self.map.longest_prefix(source, at)) or self._character(source, at)
            if after_space:
                new = new.lstrip(b" ")
            if new:
                if not out and self.prefix:
                    out += space
                    origin += [at] * len(space)
                after_space = self.strip and new.endswith(b" ")
                new = new.replace(b" ", space)
                out += new
                origin += [at] * len(new)
            at += size
        end = at
        while self.strip and out.endswith(space):
            end = origin[-len(space)]
            del out[-len(space):], origin[-len(space):]
        return out.decode("utf-8"), np.array([*origin, end], dtype=np.int64)

    @staticmethod
    def _character(source: bytes, at: int) -> tuple[int, bytes]:
        lead = source[at]
        size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return size, source[at:at + size]

    def _merge(self, words: list[str]) -> list[tuple[bytes, bytes]]:
        out, unknown = [], self.merger.unk_id()
        for word, ids in zip(words, self.merger.encode(words, num_threads=1)):
            if unknown in ids:
                sizes = [len(p.surface.encode()) for p in self.merger.encode(word, out_type="immutable_proto").pieces]
            else:
                sizes = [self.sizes[i] for i in ids]
            out.append((np.array(ids, "<i4").tobytes(), np.array(sizes, "<i4").tobytes()))
        return out

    def _split(self, text: str) -> list[str]:
        if not self.by_word:
            return [text] if text else []
        if SPACE * 2 in text or text.endswith(SPACE) or not text.startswith(SPACE):
            return regex.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", text)
        return [SPACE + word for word in text.split(SPACE)[1:]]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, and the first and past-the-end source byte of each piece, with the end id last."""
        normal = [self.normalise(t or "") for t in texts]
        split = [self._split(t) for t, _ in normal]
        self.words.learn(split)
        for words, (_, origin) in zip(split, normal):
            found = [self.words.known[w] for w in words]
            ids = np.frombuffer(b"".join(f[0] for f in found), dtype="<i4")
            ends = np.cumsum(np.frombuffer(b"".join(f[1] for f in found), dtype="<i4"), dtype=np.int64)
            marks = origin[np.concatenate([[0], ends, [len(origin) - 1]])]
            yield np.append(ids, self.library.eos_id()), marks[:-1], marks[1:]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1)


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids, begins, ends, decoded`` per row; ``begins`` and ``ends`` are source bytes, ends exclusive."""
    ship_python_code()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = once_per_worker(PieceModel.from_file, model)
        for batch in text_slices(rows, "text", 1 << 20):
            ids, begins, ends = zip(*pieces.encode(batch.column("text").to_pylist()))
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(c).astype(np.int32)))
                     for c in (ids, begins, ends)]
            decoded = pa.array(pieces.decode([i.tolist() for i in ids]), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *lists, decoded],
                                             ["id", "ids", "begins", "ends", "decoded"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(batches, "id long, ids array<int>, begins array<int>, ends array<int>, decoded string"))
