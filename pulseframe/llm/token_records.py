"""Token sequences of documents as framed binary records, with an index for reads in any order.

A record file is a run of frames, one for each document, without a header:

    length of the data      unsigned 64-bit
    its masked checksum     unsigned 32-bit
    data: the token ids     unsigned, 16 or 32 bits each
    its masked checksum     unsigned 32-bit

All numbers are little-endian. A checksum is the CRC-32 of the bytes, rotated right by 15 bits and
moved by a constant, so that data which holds checksums of its own still gets a sound one. The
index is a Parquet table that names each record's file, offset and length, so that a trainer can
read records shuffled, or share them out, without scanning the files.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.storage import stored
from pulseframe.llm.token_ids import byte_level_ids, read_definition
from pulseframe.llm.words import chunks

TOKENIZER_FILE = "byte_bpe_50k.json"
_MASK = 0xA282EAD8
_INDEX = "doc_id {}, part int, file string, offset long, length long, n_tokens long, before long, width int"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), data, struct.pack("<I", masked_checksum(data))))


def unframe(record: bytes) -> bytes:
    """The data of one frame; a frame that is cut short or altered raises an error."""
    if len(record) < 16 or struct.unpack("<I", record[8:12])[0] != masked_checksum(record[:8]):
        raise ValueError("a record's length is damaged")
    data = record[12:-4]
    if len(data) != struct.unpack("<Q", record[:8])[0] or struct.unpack("<I", record[-4:])[0] != masked_checksum(data):
        raise ValueError("a record's data is damaged")
    return data


def write_records(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = 0) -> DataFrame:
    """Write the token ids of all texts to record files in ascending doc_id order; return the index.

    `docs` needs doc_id and text; other columns are ignored. `folder` is a new or existing folder
    that all executors reach (a path or a URI that pyarrow opens). `tokenizer_file`, by default the
    byte-level one in the folder TOKENIZER_DIR, is read where the job is started. `end_id` closes
    each document, so a null or empty text is a record of one id. Repeated ids give a record each,
    in order of their texts; rows without an id come last.

    The index has doc_id, the file's place in the order (part), file, offset, length, n_tokens,
    the tokens before it in its file, and the bytes of an id. A task that is run again writes a
    new file, and the index names only files of tasks that ended well.
    """
    definition = read_definition(tokenizer_file, TOKENIZER_FILE)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_level_ids(definition)
        kind = np.dtype("<u2" if own.vocabulary_size <= 1 << 16 else "<u4")
        end = np.array([end_id], kind).tobytes()
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}.records"
        store, root = fs.FileSystem.from_uri(folder)
        out, offset, before = None, 0, 0
        try:
            for batch in batches:
                for piece in chunks(batch, "text"):
                    out = out or store.open_output_stream(f"{root}/{name}")
                    rows = []
                    for text in piece.column("text").to_pylist():
                        ids = own.encode(text or "").astype(kind).tobytes() + end
                        record = frame(ids)
                        out.write(record)
                        count = len(ids) // kind.itemsize
                        rows.append((part, name, offset, len(record), count, before, kind.itemsize))
                        offset, before = offset + len(record), before + count
                    names = ["part", "file", "offset", "length", "n_tokens", "before", "width"]
                    kinds = [pa.int32(), pa.string(), *[pa.int64()] * 4, pa.int32()]
                    columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
                    yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *columns], names=["doc_id", *names])
        finally:
            if out:
                out.close()

    rows = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    order = F.col("doc_id").asc_nulls_last()
    index = rows.repartitionByRange(order).sortWithinPartitions(order, "text").mapInArrow(
        write, _INDEX.format(rows.schema["doc_id"].dataType.simpleString())
    )
    return stored(index, "record-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, ids) of the records that `index` names, in any selection and order.

    `start` counts the ids of all documents before it in the whole index's files; `ids` are
    little-endian unsigned 32-bit integers. Damaged records raise an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, file = None, io.BytesIO()
        for batch in batches:
            ids, size, done = [], 0, 0
            for i, (own, offset, length, width) in enumerate(
                zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length", "width")))
            ):
                if own != name:
                    file.close()
                    name, file = own, store.open_input_file(f"{root}/{own}")
                data = unframe(file.read_at(length, offset))
                ids.append(np.frombuffer(data, f"<u{width}").astype("<u4").tobytes())
                size += len(ids[-1])
                if size > 16 << 20 or i == batch.num_rows - 1:
                    rows = batch.slice(done, i + 1 - done)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id"), rows.column("start"), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"]
                    )
                    ids, size, done = [], 0, i + 1
        file.close()

    return index.mapInArrow(read, f"doc_id {index.schema['doc_id'].dataType.simpleString()}, start long, ids binary")


def with_starts(index: DataFrame) -> DataFrame:
    """The index with `start`, the tokens of all documents before each one.

    Only one total for each file is put in order, not the records.
    """
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens")).collect()
    starts, total = [], 0
    for part, tokens in sorted(totals):
        starts.append((part, total))
        total += tokens
    files = index.sparkSession.createDataFrame(starts, "part int, first long")
    return index.join(F.broadcast(files), "part").withColumn("start", F.col("first") + F.col("before")).drop("first")
