"""Exact encoding and decoding with merge-type SentencePiece vocabularies.

The library merges neighbouring symbols again and again, best score first.  The same result
is found here from left to right: a row of pieces is the merge result exactly if every two
neighbours stay apart when their joined text is merged anew.  So the encoder takes the
longest piece that an Aho-Corasick automaton finds at a position, checks it against the piece
before it, tries shorter ones where they do not fit, and steps back where none does.  Positions
that have failed are marked, so no position is tried twice and the work stays linear.

``sentencepiece`` itself is used only to read the vocabulary and to normalise texts.  The
vocabulary needs byte pieces for characters that it lacks, and may not have user-defined symbols.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from stayflow.llm.batches import each_text

SPACE = "▁"
# Encoded words that a worker process keeps in each of two generations.
WORDS_KEPT = 400_000
LONGEST_KEPT = 64
PAIRS_KEPT = 1_000_000

codecs.register_error("each-byte", lambda e: ("�", e.start + 1))


class PieceCodec:
    def __init__(self, model: bytes):
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = reader.normalize
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (reader.bos_id(), reader.eos_id()))
        self.score: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids: dict[int, int] = {}
        self.surface: list[bytes] = []
        for i in range(reader.get_piece_size()):
            piece = reader.id_to_piece(i)
            if reader.is_control(i):
                self.surface.append(b"")
            elif reader.is_unknown(i):
                self.surface.append(" ⁇ ".encode())
            elif reader.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            else:
                self.surface.append(piece.replace(SPACE, " ").encode())
                if not reader.is_unused(i):
                    self.score[piece], self.ids[piece] = reader.get_score(i), i
        if len(self.byte_ids) < 256:
            raise ValueError("the vocabulary has no byte pieces")
        self.written = {i for p, i in self.ids.items() if p[0] == SPACE}
        self.hidden = np.array([not s for s in self.surface])
        # Pieces that merging never yields are left out of the automaton.
        reachable = {p for p in self.ids if len(p) == 1 or self.merge(p) == [p]}
        self.matches = ahocorasick.Automaton()
        for piece in reachable:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.shorter = {
            p: next((p[:k] for k in range(len(p) - 1, 1, -1) if p[:k] in reachable), p[0])
            for p in reachable
            if len(p) > 1
        }
        self.packed = _Packed(self)
        self.apart: dict[tuple[str, str], bool] = {}
        # Words are encoded one by one if no piece reaches over the space before a word.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.words = _Words(self)

    def merge(self, text: str) -> list[str]:
        """The vocabulary's merges on a short text: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives the two pieces."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= PAIRS_KEPT:
                self.apart.clear()
            known = self.apart[left, right] = self.merge(left + right) == [left, right]
        return known

    def segment(self, text: str) -> list[str]:
        """The pieces of a normalised text (a character outside the vocabulary is its own)."""
        longest = list(text)
        for last, piece in self.matches.iter(text):  # by last position, so later ones are longer
            longest[last - len(piece) + 1] = piece
        failed = bytearray(len(text) + 1)
        done: list[str] = []
        at, piece = 0, longest[0] if text else None
        while at < len(text):
            to = at + len(piece)
            if not failed[to] and (not done or self.fits(done[-1], piece)):
                done.append(piece)
                at = to
                piece = longest[at] if at < len(text) else None
                continue
            piece = self.shorter.get(piece)
            while piece is None:
                failed[at] = 1
                piece = done.pop()
                at -= len(piece)
                piece = self.shorter.get(piece)
        return done

    def piece_ids(self, text: str) -> bytes:
        """Packed ids of a normalised text."""
        return b"".join(map(self.packed.__getitem__, self.segment(text)))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, with begin and end ids."""
        text = self.normalize(text)
        if not self.by_word:
            ids = self.piece_ids(text)
        elif text[:1] == SPACE and text[-1] != SPACE and SPACE + SPACE not in text:
            ids = b"".join(map(self.words.__getitem__, text[1:].split(SPACE)))
        else:  # a row of spaces belongs to the word after it
            ids = b"".join(map(self.piece_ids, re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", text)))
        return self.begin + ids + self.end

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that make no character become replacement characters."""
        numbers = np.frombuffer(ids, "<u4")
        data = []
        # Control ids are not seen, but bytes on either side of one make no character together.
        for part in np.split(numbers, np.flatnonzero(self.hidden[numbers])):
            data.append(b"".join(map(self.surface.__getitem__, part.tolist())).decode("utf-8", "each-byte"))
        seen = numbers[~self.hidden[numbers]]
        text = "".join(data)
        return text[1:] if len(seen) and int(seen[0]) in self.written else text  # the space before the first word


class _Packed(dict):
    """Packed ids of pieces; a character outside the vocabulary becomes its bytes."""

    def __init__(self, codec: PieceCodec):
        super().__init__({p: np.array([i], "<u4").tobytes() for p, i in codec.ids.items()})
        self.codec = codec

    def __missing__(self, char: str) -> bytes:
        return np.array([self.codec.byte_ids[b] for b in char.encode()], "<u4").tobytes()


class _Words(dict):
    """Ids of words that follow a space, encoded when first asked for.

    When the table is full it becomes the older generation, from which words still in use
    are taken over.
    """

    def __init__(self, codec: PieceCodec):
        super().__init__()
        self.codec = codec
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_KEPT:  # text without spaces is one word
            return self.codec.piece_ids(SPACE + word)
        if len(self) >= WORDS_KEPT:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = self.codec.piece_ids(SPACE + word)
        self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    """One codec per worker process and vocabulary."""
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """A model file's bytes, which travel to the executors with the function that uses them."""
    with open(path, "rb") as f:
        return f.read()


def encode(text: Column, model: bytes) -> Column:
    """Ids of a text column as packed little-endian unsigned 32-bit integers.

    A null text counts as empty: its ids are those of begin and end.
    """

    @F.arrow_udf(BinaryType())
    def run(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array([codec.encode(t) for t in each_text(texts)], pa.binary())

    return run(text)


def decode(ids: Column, model: bytes) -> Column:
    """Texts of a column of packed ids; null ids give an empty text."""

    @F.arrow_udf(StringType())
    def run(packed: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array([codec.decode(i or b"") for i in packed.to_pylist()], pa.string())

    return run(ids)
