"""Token ids in files of length-delimited binary records, with a separate index.

A record is: payload length (8 bytes), masked checksum of these 8 bytes (4), payload,
masked checksum of the payload (4); all numbers are little-endian and unsigned.  The
payload is one byte that says if there is an id, one with the width of a token id (2 or
4 bytes), the document's id (8, signed) and the token ids.  A checksum is a CRC-32,
rotated right by 15 bits and increased by a constant, so that it can itself be summed.

``index`` beside the files is a Parquet table with one row per record: file, place in
the file, and the number of tokens before it.  Only files named there count; those of
failed tasks are never read.
"""

from __future__ import annotations

import os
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

from corpfacts.llm.encoding import read_definition, worker_encoder
from corpfacts.llm.jobs import documents, map_batches, small_batches
from corpfacts.session import fresh_folder

INDEX_SCHEMA = "part int, file string, offset long, size long, before long, n_tokens long"
READ_SCHEMA = "id long, start long, n_tokens long, token_ids binary"
MASK_DELTA = 0xA282EAD8
END_ID = 2


def masked_checksum(data: bytes) -> int:
    value = zlib.crc32(data)
    return ((value >> 15 | value << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked_checksum(length)), payload,
                     struct.pack("<I", masked_checksum(payload))])


def unframe(record: bytes) -> bytes:
    """The payload of one record; raises ``ValueError`` if a length or checksum is off."""
    length, check = struct.unpack_from("<QI", record)
    payload = record[12:-4]
    if (check != masked_checksum(record[:8]) or length != len(payload)
            or struct.unpack("<I", record[-4:])[0] != masked_checksum(payload)):
        raise ValueError("damaged record: its length or checksum does not match")
    return payload


def pack_ids(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return struct.pack("<BBq", doc_id is not None, width, doc_id or 0) + ids.astype(f"<u{width}").tobytes()


def unpack_ids(payload: bytes) -> tuple[int | None, np.ndarray]:
    has_id, width, doc_id = struct.unpack_from("<BBq", payload)
    return doc_id if has_id else None, np.frombuffer(payload, f"<u{width}", offset=10).astype("<u4")


def _write(definition: str, folder: str, end_id: int | None) -> Callable:
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        store, path = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.ids"
        file, offset, before = None, 0, 0
        for batch in small_batches(batches):
            file = file or store.open_output_stream(f"{path}/{name}", buffer_size=1 << 20)
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(encoder.encode(text.as_py()) + end, dtype="<u4")
                record = frame(pack_ids(doc_id, ids))
                file.write(record)
                rows.append((part, name, offset, len(record), before, len(ids)))
                offset, before = offset + len(record), before + len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(
                    zip(*rows), [pa.int32(), pa.string(), *[pa.int64()] * 4])],
                ["part", "file", "offset", "size", "before", "n_tokens"])
        if file:
            file.close()
    return write


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text of ``docs`` and write its ids in ascending order of id.

    ``folder`` must be new and one that all executors reach: a local path in local mode,
    or a URI that pyarrow can open.  Null texts count as empty; null ids come first;
    repeated rows stay, each with a record.  Other columns are not read.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id"))
    write = _write(read_definition(tokenizer_file), folder, end_id)
    map_batches(rows, write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index, with ``start``: the number of ids of all records before this one."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    return index.join(starts, "part").withColumn("start", F.col("first") + F.col("before")).drop("first")


def _read(folder: str) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            rows, held = [], 0
            for wanted, offset, size, start in zip(*(column.to_pylist() for column in batch.columns)):
                if wanted != name:
                    if file:
                        file.close()
                    name, file = wanted, store.open_input_file(f"{path}/{wanted}")
                doc_id, ids = unpack_ids(unframe(file.read_at(size, offset)))
                rows.append((doc_id, start, len(ids), ids.tobytes()))
                held += size
                if held > 16 << 20:
                    yield _read_rows(rows)
                    rows, held = [], 0
            if rows:
                yield _read_rows(rows)
        if file:
            file.close()
    return read


def _read_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                                      ["id", "start", "n_tokens", "token_ids"])


def read_token_files(records: DataFrame, folder: str) -> DataFrame:
    """(id, start, n_tokens, token_ids) of the ``records`` of an index, in their order.

    Takes any rows of ``read_index``, sampled or shuffled as training needs them.
    ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    return map_batches(records.select("file", "offset", "size", "start"), _read(folder), READ_SCHEMA)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids with an end id, read the files back and sum them up."""
    files = fresh_folder(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(documents(spark, folder), tokenizer, files, END_ID)
    index = read_index(spark, files).repartition("part").sortWithinPartitions("part", "offset")
    return read_token_files(index, files).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
