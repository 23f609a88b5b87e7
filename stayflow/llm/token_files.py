"""Token ids in binary files from which single documents can be read.

A file is a row of zstandard frames, one for each document, so that a reader decompresses the
documents it wants and no others.  Behind the frames stands a seek table with each document's id,
frame size, number of tokens and checksum.  The table is a frame that zstandard tools skip: they
can unpack the whole file.  A frame holds little-endian unsigned integers of four bytes, or of two if
all ids of the document fit.

Tasks write files under new names and report them; the index that Spark writes last names the files
that count.  What a failed or repeated attempt leaves behind is in no index and is never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer
from xxhash import xxh32_intdigest

from stayflow.llm.batches import each_text
from stayflow.session import ensure_shared_root

SKIPPABLE = 0x184D2A5E  # the first number of a frame that zstandard tools skip
SEEK_ENTRY = np.dtype([("named", "u1"), ("doc_id", "<i8"), ("size", "<u4"), ("tokens", "<u4"), ("checksum", "<u4")])
FILE_BYTES = 1 << 27
BATCH_BYTES = 1 << 22
# Texts are encoded section by section, cut before white space, so that long ones take little memory.
SECTION = 1 << 16
SPACE = re.compile(r"[ \n]")
# Ids of words up to this many bytes are remembered, for so many words at once (some 100 MB).
SHORT = 40
REMEMBERED = 1 << 19
# In words of ASCII characters and small Latin letters, tokens never cross these parts.
PLAIN = re.compile(rb"(?:[!-~]|\xc3[\x9f-\xb6\xb8-\xbf])+")
PART = re.compile(rb"'(?:[stmd]|re|ve|ll)|(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+|[0-9]|[!-/:-@\[-`{-~]+")

# Vocabularies over bytes write each as one visible character: bytes that are none take those from 256 on.
HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = {byte: 256 + place for place, byte in enumerate(HIDDEN)}


class DamagedFile(ValueError):
    """A frame does not match its checksum, or a file has no seek table."""


class WordEncoder:
    """Encodes text with a vocabulary in lower case whose tokens never hold white space.

    What stands between white space is encoded on its own, so frequent words are encoded once.  Plain
    words are cut into letters, digits and signs, as the tokenizer does, and only their new parts are
    merged; other words take the tokenizer's whole way through Unicode.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already keep all cores busy
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # control strings in texts are plain text
        self.merge = self.tokenizer.model.tokenize
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Packed ids of a text."""
        return b"".join(map(self._encode, sections(text)))

    def _encode(self, text: str) -> bytes:
        words = text.encode().lower().split()  # the vocabulary has lower case only
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set(words).difference(self.known)
        if new:
            self._learn(new)
        ids = b"".join(map(self.known.__getitem__, words))
        for word in [w for w in new if len(w) > SHORT]:
            del self.known[word]
        return ids

    def _learn(self, words: set[bytes]) -> None:
        if len(self.parts) > REMEMBERED:
            self.parts.clear()
        known, part_ids, others = self.known, self.parts.get, []
        for word in words:
            if len(word) <= SHORT and PLAIN.fullmatch(word):
                known[word] = b"".join([part_ids(part) or self._merge_part(part) for part in PART.findall(word)])
            else:
                others.append(word)
        if others:
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)
            known.update((w, array("I", e.ids).tobytes()) for w, e in zip(others, encoded))

    def _merge_part(self, part: bytes) -> bytes:
        letters = part.decode("latin-1")
        if not part.isascii():
            letters = letters.translate(BYTE_LETTERS)
        ids = self.parts[part] = array("I", [token.id for token in self.merge(letters)]).tobytes()
        return ids


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def sections(text: str) -> Iterator[str]:
    """A long text in parts that begin with white space, where no token crosses from part to part."""
    at = 0
    while len(text) - at > SECTION and (space := SPACE.search(text, at + SECTION)):
        yield text[at : space.start()]
        at = space.start()
    yield text[at:]


def tokenize(text: Column, vocabulary: str, end_id: int) -> Column:
    """Packed ids of a text column, closed by ``end_id`` (all there is of a null text).

    ``vocabulary`` is the content of a tokenizer's JSON file that drops case and white space.
    """
    end = struct.pack("<I", end_id)

    @F.arrow_udf(BinaryType())
    def run(texts: pa.Array) -> pa.Array:
        encode = _encoder(vocabulary).encode
        return pa.array([encode(text) + end for text in each_text(texts)], pa.binary())

    return run(text)


def _narrow(packed: bytes) -> bytes:
    """Ids in two bytes each if all of them fit."""
    ids = np.frombuffer(packed, "<u4")
    return ids.astype("<u2").tobytes() if ids.max(initial=0) < 1 << 16 else packed


@F.arrow_udf(StructType([StructField("tokens", LongType()), StructField("checksum", LongType()), StructField("frame", BinaryType())]))
def _frame(ids: pa.Array) -> pa.Array:
    packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
    sizes = [len(i.as_buffer()) // 4 if i.is_valid else 0 for i in ids]
    packed = [_narrow(i.as_py() or b"") for i in ids]
    return pa.StructArray.from_arrays([
        pa.array(sizes, pa.int64()), pa.array(map(xxh32_intdigest, packed), pa.int64()),
        pa.array(map(packer.compress, packed), pa.binary()),
    ], ["tokens", "checksum", "frame"])


def _file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _write_files(folder: str):
    """Write a partition's frames, which come in order, and report its files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        partition = TaskContext.get().partitionId()
        out, number = None, 0

        def close() -> pa.RecordBatch:
            table = np.array(entries, SEEK_ENTRY)
            body = table.tobytes() + struct.pack("<Q", len(table))
            out.write(struct.pack("<II", SKIPPABLE, len(body)) + body)
            out.close()
            named = table["doc_id"][table["named"] > 0]
            return pa.RecordBatch.from_pylist([{
                "name": name, "partition": partition, "number": number, "documents": len(table),
                "tokens": int(table["tokens"].sum(dtype=np.int64)),
                "first_id": int(named.min()) if len(named) else None, "last_id": int(named.max()) if len(named) else None,
            }], FILES)

        for batch in batches:
            for doc_id, tokens, checksum, frame in zip(*(batch[c] for c in ("doc_id", "tokens", "checksum", "frame"))):
                if out is None:
                    name, entries = f"{uuid.uuid4().hex}.zst", []
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                data = frame.as_buffer()
                out.write(data)
                entries.append((doc_id.is_valid, doc_id.as_py() or 0, len(data), tokens.as_py(), checksum.as_py()))
                if out.tell() >= FILE_BYTES:
                    yield close()
                    out, number = None, number + 1
        if out is not None:
            yield close()

    return run


FILES = pa.schema([
    ("name", pa.string()), ("partition", pa.int64()), ("number", pa.int64()), ("documents", pa.int64()),
    ("tokens", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
])


def write_tokens(docs: DataFrame, folder: str, ids: str = "ids") -> None:
    """Write the packed ids of all documents, in ascending order of ``doc_id``, to a new folder.

    Null ids come first; rows with the same id are all kept.  Null token ids count as none.  Only
    compressed frames are shuffled.  ``folder`` has to be one that all executors see (a path, or a
    URI that Arrow's file systems open).
    """
    ensure_shared_root(docs.sparkSession)
    framed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _frame(F.col(ids)).alias("f"))
    frames = framed.select("doc_id", "f.tokens", "f.checksum", "f.frame").checkpoint()
    order = ["doc_id", "checksum"]
    files = frames.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _write_files(f"{folder}/files"),
        "name string, partition long, number long, documents long, tokens long, first_id long, last_id long",
    )
    files.write.parquet(f"{folder}/index")


def read_frames(data: pa.NativeFile, wanted: Collection[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """Id, tokens before it in the file, and packed ids of the documents, or of the wanted ones."""
    end = data.size()
    if end < 16:
        raise DamagedFile("no seek table")
    data.seek(end - 8)
    count = struct.unpack("<Q", data.read(8))[0]
    size = count * SEEK_ENTRY.itemsize + 8
    if size + 8 > end:
        raise DamagedFile("no seek table")
    data.seek(end - size - 8)
    if struct.unpack("<II", data.read(8)) != (SKIPPABLE, size):
        raise DamagedFile("no seek table")
    table = np.frombuffer(data.read(size - 8), SEEK_ENTRY)
    frame_at = np.cumsum(table["size"], dtype=np.int64) - table["size"]
    tokens_at = np.cumsum(table["tokens"], dtype=np.int64) - table["tokens"]
    chosen = np.arange(count) if wanted is None else np.flatnonzero(np.isin(table["doc_id"], list(wanted)) & (table["named"] > 0))
    unpacker = zstandard.ZstdDecompressor()
    for i in chosen.tolist():
        entry = table[i]
        data.seek(int(frame_at[i]))
        try:
            packed = unpacker.decompress(data.read(int(entry["size"])))
        except zstandard.ZstdError as error:
            raise DamagedFile(f"frame {i}: {error}") from error
        tokens = int(entry["tokens"])
        if len(packed) not in (2 * tokens, 4 * tokens) or xxh32_intdigest(packed) != entry["checksum"]:
            raise DamagedFile(f"frame {i} does not match its checksum")
        if len(packed) < 4 * tokens:
            packed = np.frombuffer(packed, "<u2").astype("<u4").tobytes()
        yield int(entry["doc_id"]) if entry["named"] else None, int(tokens_at[i]), packed


def _read_files(folder: str, wanted: Collection[int] | None):
    kinds = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        rows, size = [], 0
        for batch in batches:
            for file in batch.to_pylist():
                with system.open_input_file(f"{root}/{file['name']}") as data:
                    for doc_id, before, packed in read_frames(data, wanted):
                        rows.append((doc_id, file["start"] + before, packed))
                        size += len(packed) + 64
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds.types)), schema=kinds)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), kinds.types)), schema=kinds)

    return run


def read_tokens(spark: SparkSession, folder: str, wanted: Collection[int] | None = None) -> DataFrame:
    """``doc_id, start, ids`` of the stored documents; ``start`` counts the tokens of all before it.

    With ``wanted``, a set of ids, only the files that may hold them are opened and only their
    frames are decompressed.  A damaged frame raises ``DamagedFile``.
    """
    index = spark.read.parquet(f"{folder}/index")
    files = index.count()
    in_order = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row for each file
    placed = index.withColumn("start", F.sum("tokens").over(in_order) - F.col("tokens"))
    if wanted is not None:
        wanted = set(wanted)
        low, high = min(wanted, default=0), max(wanted, default=-1)
        placed = placed.where((F.col("first_id") <= high) & (F.col("last_id") >= low))
    spread = placed.select("name", "start").repartition(max(1, files))
    return spread.mapInArrow(_read_files(f"{folder}/files", wanted), "doc_id long, start long, ids binary")
