"""Token sequences as length-delimited binary records, with an index for shuffled reads.

A record file holds one record per document in ascending id order:

    8 bytes  length of the payload, little-endian
    4 bytes  masked CRC-32 of those 8 bytes
    payload  token ids, little-endian, ``width`` bytes each
    4 bytes  masked CRC-32 of the payload

A checksum is masked by rotating it right by 15 bits and adding a constant, since
checksums of data that holds checksums are weak. The index is a Parquet table with the
file and the byte offset of every record, so any order of reading needs no scan.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.llm.tokens import encoder

_MASK = 0xA282EAD8
_HEAD, _TAIL = struct.Struct("<QI"), struct.Struct("<I")
_INDEX = "id long, n_tokens long, file string, offset long, size long, part int, before long"
_INDEX_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


class CorruptRecord(ValueError):
    """A record whose length or checksums don't fit its bytes."""


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + _TAIL.pack(masked_crc(length)) + payload + _TAIL.pack(masked_crc(payload))


def unframe(data: memoryview | bytes, offset: int = 0) -> bytes:
    """The payload of the record at ``offset``; raises ``CorruptRecord`` if it is damaged."""
    view = memoryview(data)[offset:]
    if len(view) < _HEAD.size + _TAIL.size:
        raise CorruptRecord(f"{len(view)} bytes are left at offset {offset}")
    length, crc = _HEAD.unpack_from(view)
    end = _HEAD.size + length
    if crc != masked_crc(bytes(view[:8])) or end + _TAIL.size > len(view):
        raise CorruptRecord(f"bad length at offset {offset}")
    payload = bytes(view[_HEAD.size : end])
    if _TAIL.unpack_from(view, end)[0] != masked_crc(payload):
        raise CorruptRecord(f"bad checksum at offset {offset}")
    return payload


def _writer(folder: str, tokenizer: str, end_id: int | None, width: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        name = f"part-{part:05d}-{uuid.uuid4().hex}.rec"
        end = b"" if end_id is None else struct.pack("<I", end_id)
        offset = before = 0
        with store.open_output_stream(posixpath.join(root, name)) as out:
            for batch in batches:
                rows = []
                for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    ids = np.frombuffer(encode(text) + end, "<u4")
                    record = frame(ids.astype(f"<u{width}").tobytes())
                    out.write(record)
                    rows.append((key, len(ids), name, offset, len(record), part, before))
                    offset, before = offset + len(record), before + len(ids)
                columns = zip(*rows, strict=True) if rows else [()] * len(_INDEX_TYPES)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _INDEX_TYPES, strict=True)], [c.split()[0] for c in _INDEX.split(", ")])

    return write


def write_token_records(
    docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int | None = None, width: int = 2
) -> DataFrame:
    """Encode every text, write record files and their index under ``folder``; return the index.

    ``folder`` is a URI that all executors can write to. Documents are range-partitioned
    by id, so files and the records in them ascend. Every task attempt writes a file of
    its own and the index names the file of the attempt that succeeded, so retries and
    lost executors leave no damage. ``width`` is 2 for vocabularies up to 65,536 ids,
    else 4. A null text has no ids but ``end_id``; rows without an id are left out;
    repeated rows give repeated records; an empty table gives an empty index.
    Columns: id, ``start`` (ids of all documents before it), ``n_tokens``, ``file``,
    ``offset`` and ``size`` in bytes.
    """
    spark = docs.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    written = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(_writer(folder, tokenizer, end_id, width), _INDEX)
    written.write.parquet(f"{folder}/attempts")
    index = spark.read.schema(_INDEX).parquet(f"{folder}/attempts")
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    return index.join(F.broadcast(base), "part").select(
        F.col("id").alias(id_col), (F.col("base") + F.col("before")).alias("start"), "n_tokens", "file", "offset", "size"
    )


def _reader(folder: str, width: int) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # a worker that wrote records before needs its words no more
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            files, offsets, sizes = (batch[c].to_pylist() for c in ("file", "offset", "size"))
            ids = []
            open_name, source = None, None
            for name, offset, size in zip(files, offsets, sizes, strict=True):
                if name != open_name:
                    open_name, source = name, store.open_input_file(posixpath.join(root, name))
                ids.append(unframe(source.read_at(size, offset)))
            yield batch.append_column("ids", pa.array([np.frombuffer(x, f"<u{width}").astype("<u4").tobytes() for x in ids], pa.binary()))

    return read


def read_token_records(spark: SparkSession, folder: str, index: DataFrame, width: int = 2) -> DataFrame:
    """``index`` with ``ids``: the records that its rows name, checked and read in its order.

    ``ids`` are little-endian unsigned 32-bit integers, whatever the width in the files.
    Any subset, order or repetition of index rows can be read.
    """
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema.fields)
    return index.mapInArrow(_reader(folder, width), f"{kinds}, ids binary")
