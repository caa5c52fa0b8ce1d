"""Token ids of documents in seekable binary files.

A file holds independent zstandard frames and ends with a seek table in the public seekable
format: a skippable frame with each frame's compressed size, size and checksum (the low 32 bits of
the XXH64 of its content). A frame's content is, in little-endian order::

    uint32 documents | int64 id of each | uint32 tokens of each | uint16 or uint32 token ids

Files and frames are in ascending order of document id. A table beside the files (``frames``) says
which ids each frame holds, so a reader fetches and decompresses only the frames it needs.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrispark.llm.tables import NO_ID, keyed_texts, read, slices_of_texts
from nutrispark.session import work_dir
from nutrispark.sources.store import new_version

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
FRAME_TOKENS = 2 ** 19
MEMO_WORDS = 1_000_000
# Compressed bytes that a task reads back.
READ_BYTES = 2 ** 24
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ATTACHED = "\0"
_MARK_AFTER_WORD = re.compile(r"(?<=[0-9A-Za-z\u00e0-\u00f6])([.,])(?=[ \n])")

_encoders: dict[str, TextEncoder] = {}


class TextEncoder:
    """Encodes texts with a byte-level tokenizer, each different word once as long as it is remembered.

    Byte-level pieces never reach across a single white-space character between two others, so a
    text may be cut there. Texts with longer white space, or with any at their ends, are encoded whole.
    """

    def __init__(self, specification: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use all cores
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(specification)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        names = self._tokenizer.get_vocab()
        self._spaced = np.zeros(max(names.values()) + 1, bool)
        self._spaced[[i for name, i in names.items() if name.startswith("\u0120")]] = True  # how byte-level names write a space
        self._memo: dict[str, bytes] = {}

    @staticmethod
    def shared(specification: str) -> TextEncoder:
        """The encoder of this Python worker, which keeps its words from task to task."""
        key = xxhash.xxh64_hexdigest(specification)
        if key not in _encoders:
            _encoders[key] = TextEncoder(specification)
        return _encoders[key]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words that follow a space each, many at a time: only their first tokens begin with a space."""
        runs = [" " + " ".join(words[first:first + 64]) for first in range(0, len(words), 64)]
        for run in self._tokenizer.encode_batch_fast(runs, add_special_tokens=False):
            ids = np.array(run.ids, np.uint32)
            bounds = [*(4 * np.flatnonzero(self._spaced[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            yield from [data[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text as little-endian uint32; none for null."""
        texts = [t or "" for t in texts]
        words = [self._words(t) for t in texts]
        whole = iter(self._encode([t for t, w in zip(texts, words) if w is None]))
        if len(self._memo) > MEMO_WORDS:
            self._memo.clear()
        new = set().union(*filter(None, words)).difference(self._memo)
        after_space = [w for w in new if w.isalpha()]
        others = list(new.difference(after_space))
        self._memo.update(zip(after_space, self._encode_words(after_space), strict=True))
        self._memo.update(zip(others, self._encode([w[1:] if w[0] == _ATTACHED else " " + w for w in others])))
        return [next(whole) if w is None else b"".join(map(self._memo.__getitem__, w)) for w in words]

    @staticmethod
    def _words(text: str) -> list[str] | None:
        """The text cut into words; a word that no space precedes is marked. None if it may not be cut so."""
        plain = text.split()
        if not plain or len(text) - len("".join(plain)) != len(plain) - 1 or _ATTACHED in text:
            return None
        text = _MARK_AFTER_WORD.sub(f" {_ATTACHED}\\1", text)
        return (_ATTACHED + text.replace("\n", f" {_ATTACHED}\n {_ATTACHED}")).split(" ")


def open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path of a local path or a URL such as ``hdfs://`` or ``s3://``."""
    return pa.fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (pa.fs.LocalFileSystem(), folder)


class FrameWriter:
    """Writes documents to one file; ``add`` and ``close`` return the index rows of finished frames."""

    def __init__(self, folder: str, name: str, id_type: str):
        fs, path = open_folder(folder)
        fs.create_dir(path, recursive=True)
        self.name, self._type, self._out = name, np.dtype(id_type), fs.open_output_stream(f"{path}/{name}", compression=None)
        self._table: list[tuple[int, int, int]] = []
        self._offset = 0
        self._clear()

    def _clear(self) -> None:
        self._ids: list[int] = []
        self._tokens: list[bytes] = []
        self._size = 0

    def add(self, doc_id: int, tokens: bytes) -> Iterator[dict]:
        """Append a document with its token ids as little-endian uint32."""
        self._ids.append(doc_id)
        self._tokens.append(tokens)
        self._size += len(tokens) // 4
        if self._size >= FRAME_TOKENS:
            yield self._flush()

    def _flush(self) -> dict:
        content = b"".join([struct.pack("<I", len(self._ids)), np.array(self._ids, "<i8").tobytes(),
                            np.array([len(t) // 4 for t in self._tokens], "<u4").tobytes(),
                            np.frombuffer(b"".join(self._tokens), "<u4").astype(self._type).tobytes()])
        packed = zstandard.ZstdCompressor(level=3).compress(content)
        self._out.write(packed)
        row = {"file": self.name, "frame": len(self._table), "offset": self._offset, "size": len(packed),
               "first_id": self._ids[0], "last_id": self._ids[-1], "n_tokens": self._size}
        self._table.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self._offset += len(packed)
        self._clear()
        return row

    def close(self) -> Iterator[dict]:
        if self._ids:
            yield self._flush()
        entries = b"".join(struct.pack("<III", *e) for e in self._table)
        footer = struct.pack("<IBI", len(self._table), 0x80, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer)
        self._out.close()


def read_seek_table(stream: pa.NativeFile) -> list[tuple[int, int, int, int]]:
    """(offset, compressed size, size, checksum) of each frame, from the end of a file."""
    end = stream.size()
    stream.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", stream.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    stream.seek(end - 9 - 12 * count)
    frames, offset = [], 0
    for size, full, checksum in struct.iter_unpack("<III", stream.read(12 * count)):
        frames.append((offset, size, full, checksum))
        offset += size
    return frames


def read_frame(stream: pa.NativeFile, frame: tuple[int, int, int, int], id_type: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Document ids and token ids of one frame, after comparing its checksum."""
    offset, size, full, checksum = frame
    stream.seek(offset)
    content = zstandard.ZstdDecompressor().decompress(stream.read(size), max_output_size=full)
    if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
        raise ValueError(f"the frame at byte {offset} is damaged")
    count = struct.unpack_from("<I", content)[0]
    ids = np.frombuffer(content, "<i8", count, 4)
    sizes = np.frombuffer(content, "<u4", count, 4 + 8 * count)
    tokens = np.frombuffer(content, np.dtype(id_type), -1, 4 + 12 * count)
    return ids, np.split(tokens, np.cumsum(sizes)[:-1])


def token_id_type(specification: str) -> str:
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_str(specification).get_vocab_size() <= 2 ** 16 else "<u4"


def write_documents(docs: DataFrame, specification: str, folder: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` and write the token files and their ``frames`` table to a new ``folder``.

    Each task writes one file under a name of its own and reports it in the ``frames`` table when
    the file is complete, so a task that is lost and run again leaves no wrong data. Null and empty
    texts have the end id alone. Documents without an id come first.
    """
    id_type = token_id_type(specification)
    shared = docs.sparkSession.sparkContext.broadcast(specification)
    schema = pa.schema([("part", pa.int32()), ("file", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()),
                        ("size", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(shared.value)
        part = TaskContext.get().partitionId()
        writer, rows, end = None, [], struct.pack("<I", end_id)
        for batch in batches:
            for some in slices_of_texts(batch):
                for doc_id, ids in zip(some.column("_id").to_pylist(), encoder.encode(some.column("text").to_pylist())):
                    writer = writer or FrameWriter(folder, f"part-{part:05d}-{uuid.uuid4().hex}.zst", id_type)
                    rows += writer.add(doc_id, ids + end)
        if writer:
            rows += writer.close()
            yield pa.RecordBatch.from_pylist([r | {"part": part} for r in rows], schema)

    texts = keyed_texts(docs).repartitionByRange("_id", "_tag").sortWithinPartitions("_id", "_tag")
    texts.select("_id", "text").mapInArrow(
        run, "part int, file string, frame int, offset bigint, size bigint, first_id bigint, last_id bigint, n_tokens bigint"
    ).write.parquet(f"{folder}/frames")


def read_documents(spark: SparkSession, folder: str, specification: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """``doc_id, start, tokens``: token ids as little-endian uint32, and how many ids all earlier documents have.

    With ``doc_ids``, only frames that may hold one of them are read.
    """
    id_type = token_id_type(specification)
    frames = spark.read.parquet(f"{folder}/frames")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    files = frames.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # one row per file
    files = files.select("part", F.coalesce(F.sum("tokens").over(before.orderBy("part")), F.lit(0)).alias("earlier"))
    within = F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("frame")), F.lit(0))
    frames = frames.withColumn("start", within).join(files, "part").withColumn("start", F.col("start") + F.col("earlier"))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        ids = spark.createDataFrame([(i,) for i in sorted(wanted)], "wanted bigint")
        frames = frames.join(ids, F.col("wanted").between(F.col("first_id"), F.col("last_id")), "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = open_folder(folder)
                with fs.open_input_file(f"{path}/{row['file']}") as stream:
                    ids, tokens = read_frame(stream, read_seek_table(stream)[row["frame"]], id_type)
                sizes = np.array([len(t) for t in tokens])
                starts = row["start"] + np.cumsum(sizes) - sizes
                keep = [i for i, d in enumerate(ids) if wanted is None or d in wanted]
                yield pa.RecordBatch.from_arrays([
                    pa.array([None if ids[i] == NO_ID else int(ids[i]) for i in keep], pa.int64()), pa.array(starts[keep], pa.int64()),
                    pa.array([tokens[i].astype("<u4").tobytes() for i in keep], pa.binary())], ["doc_id", "start", "tokens"])

    tasks = 1 + (frames.agg(F.sum("size")).first()[0] or 0) // READ_BYTES
    return frames.select("file", "frame", "start").repartition(tasks, "file", "frame").mapInArrow(run, "doc_id bigint, start bigint, tokens binary")


def vocabulary_text(name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to files, and report position, size and checksum as read back from them."""
    specification = vocabulary_text(VOCABULARY)
    folder = work_dir(spark, "token-files", new_version())
    write_documents(read(spark, root, "documents"), specification, folder)
    return read_documents(spark, folder, specification).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
