"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in the order of their ids, each followed by an end id, and packed without gaps into
sequences of one length. Every file is an Arrow IPC file whose record batches hold fixed-size lists, so a
training job maps it into memory and reaches any sequence without copying or decoding. Columns:

* ``input_ids``: the sequence, in the smallest unsigned type that holds the vocabulary
* ``mask``: false only for the padding after a file's last document
* ``documents``: the documents that start in the sequence, with their ``doc_id`` and ``offset``
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantline.llm import hashing
from plantline.llm.storage import documents, stored
from plantline.session import scratch_path

BATCH_SEQUENCES = 64


def _breaks(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens.

    Byte-level tokenizers join a space to the word after it, so a space that follows anything but
    white space always starts a token. Of characters beyond ASCII only those of two bytes from U+00C0 on
    count here; others might be white space.
    """
    before, lead = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    before[1:], lead[2:] = data[:-1], data[:-2]
    solid = ((before > 32) & (before < 127)) | ((before >= 128) & (lead >= 0xC3) & (lead < 0xE0))
    cut = np.append((data == 32) & solid, True)
    cut[bounds] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes many texts at once; each different piece of text is tokenized only once."""

    def __init__(self, path: str, keep: int = 3_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.keep = keep
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, pieces: list[str], hashes: np.ndarray) -> None:
        found, sizes = [self.ids], []
        for i in range(0, len(pieces), 10_000):
            own = [e.ids for e in self.tokenizer.encode_batch_fast(pieces[i:i + 10_000], add_special_tokens=False)]
            sizes += [len(x) for x in own]
            found.append(np.fromiter((x for ids in own for x in ids), np.uint32))
        starts = len(self.ids) + np.cumsum([0, *sizes[:-1]])
        self.ids = np.concatenate(found)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.sizes = np.insert(self.sizes, at, sizes)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in ``data``, and the bounds of each text's ids."""
        cuts = _breaks(data, bounds)
        hashes = hashing.hash_pieces(data, cuts)
        kinds, first, kind = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(kinds) > self.keep:
            self._forget()
        at = np.searchsorted(self.known, kinds)
        new = np.append(self.known, np.uint64(0))[at] != kinds
        if new.any():
            raw = data.tobytes()
            self._learn([raw[cuts[i]:cuts[i + 1]].decode() for i in first[new].tolist()], kinds[new])
            at = np.searchsorted(self.known, kinds)
        at = at[kind]
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(cuts, bounds)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    return Encoder(path)


class _Packer:
    """Writes one file: collects documents and writes full record batches of sequences."""

    def __init__(self, out: pa.NativeFile, length: int, kind: np.dtype):
        self.length, self.kind = length, kind
        self.schema = pa.schema([
            ("input_ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length)),
            ("documents", pa.list_(pa.struct([("doc_id", pa.int64()), ("offset", pa.int32())])))])
        self.writer = pa.ipc.new_file(out, self.schema)
        self.waiting: list[np.ndarray] = []
        self.doc_ids: list[int | None] = []
        self.at: list[int] = []
        self.size = self.total = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.at.append(self.size)
        self.waiting.append(ids)
        self.size += len(ids)
        self.total += len(ids)
        if self.size >= self.length * BATCH_SEQUENCES:
            self._write(self.size // self.length * self.length)

    def _write(self, size: int) -> None:
        """Write the first ``size`` waiting ids, padded to whole sequences."""
        ids = np.concatenate(self.waiting).astype(self.kind)
        rows = -(-size // self.length)
        flat = np.zeros(rows * self.length, self.kind)
        flat[:size] = ids[:size]
        at = np.array(self.at, np.int64)
        now = int(np.searchsorted(at, size))
        starts = pa.StructArray.from_arrays(
            [pa.array(self.doc_ids[:now], pa.int64()), pa.array(at[:now] % self.length, pa.int32())], ["doc_id", "offset"])
        ends = np.searchsorted(at[:now], np.arange(rows + 1) * self.length).astype(np.int32)
        self.writer.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(flat), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(flat)) < size), self.length),
            pa.ListArray.from_arrays(pa.array(ends), starts)], schema=self.schema))
        self.waiting, self.size = [ids[size:]], self.size - size
        self.doc_ids, self.at = self.doc_ids[now:], (at[now:] - size).tolist()

    def close(self) -> None:
        if self.size:
            self._write(self.size)
        self.writer.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode all documents and write them to ``folder``, in ascending order of ``doc_id``.

    Returns one row per file: ``part`` (files in this order hold ascending ids), ``path``, ``n_tokens`` and
    ``first_token`` (tokens in all files before it). A file name is new for every attempt, and only files
    of tasks that ended well are listed, so lost executors and repeated tasks do no harm.

    Null and empty texts become a lone end id. Repeated rows are all written, null ids first. Other
    columns are ignored. An empty table gives no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(tokenizer_file), None
        kind = np.dtype(np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        store, base = pa.fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for row, data, bounds in hashing.blocks(batch.column("text"), 1 << 23):
                if packer is None:
                    store.create_dir(base)
                    out = store.open_output_stream(f"{base}/{name}")
                    packer = _Packer(out, length, kind)
                ids, ends = encoder.encode(data, bounds)
                for i in range(len(bounds) - 1):
                    packer.add(doc_ids[row + i], np.append(ids[ends[i]:ends[i + 1]], np.uint32(end_id)))
        if packer is not None:
            packer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int64()), "path": [f"{folder}/{name}"], "n_tokens": pa.array([packer.total], pa.int64())})

    files = stored(
        docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text")).mapInArrow(write, "part long, path string, n_tokens long"),
        "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _documents_of(source: pa.NativeFile) -> Iterator[tuple[int | None, int, int, int]]:
    """Each document of a file: its id, first token in the file, number of tokens, CRC-32 of its ids."""
    reader = pa.ipc.open_file(source)
    doc_id, start, crc, done = None, 0, 0, 0
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        ids = batch.column("input_ids").flatten().to_numpy()
        size = batch.column("mask").flatten().true_count
        lists = batch.column("documents")
        starts = lists.flatten()
        sequence = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        at = sequence * batch.schema.field("input_ids").type.list_size + starts.field("offset").to_numpy()
        cuts, names = [0, *at.tolist(), size], starts.field("doc_id").to_pylist()
        for k, (begin, end) in enumerate(pairwise(cuts)):
            if k > 0:
                if done + begin > 0:
                    yield doc_id, start, done + begin - start, crc
                doc_id, start, crc = names[k - 1], done + begin, 0
            crc = zlib.crc32(ids[begin:end].astype("<u4").tobytes(), crc)
        done += size
    if done:
        yield doc_id, start, done - start, crc


def read_token_files(files: DataFrame) -> DataFrame:
    """Read the documents back from the files that :func:`write_token_files` lists.

    Returns ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` (with the end id) and
    ``ids_crc32`` (CRC-32 of the ids as little-endian unsigned 32-bit integers).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("first_token").to_pylist(), strict=True):
                store, name = pa.fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    found = list(_documents_of(source))
                doc_ids, starts, sizes, crcs = zip(*found, strict=True)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array([before + s for s in starts], pa.int64()),
                    "n_tokens": pa.array(sizes, pa.int64()), "ids_crc32": pa.array(crcs, pa.int64())})

    return files.select("path", "first_token").repartition(max(1, files.count()), "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_at(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents in ``folder`` as token files in the shared work folder and read them back.

    ``tokenizers`` is the folder that holds ``byte_bpe_50k.json``; by default the environment's TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = scratch_path(spark, "tokens")
    if "://" not in target and not target.startswith("file:"):
        target = f"file://{target}"
    return read_token_files(write_token_files(documents(spark, folder), target, tokenizer_file))
