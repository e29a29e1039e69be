"""Token ids as length-delimited binary records with an offset index.

A record frames one serialised sequence:

    length    u64   bytes of the payload
    checksum  u32   masked CRC-32 of the eight length bytes
    payload         width u8 (bytes of an id, 2 or 4), ordinal u64 (place in the
                    file), document id i64, first u64 (ids before it in the
                    file), then the ids
    checksum  u32   masked CRC-32 of the payload
    mark            16 bytes that end the record

All numbers are little-endian.  The mark cannot occur inside a record: it has no
zero byte, as any 16 bytes outside the ids and ids of four bytes have, and ids of
two bytes stay below the numbers that its letters outside ASCII would make.  So
Spark's own text writer and reader move the records: output commits are
atomic, a lost task is simply repeated, large files are read in parallel, and
any store Spark can reach will do.

Files hold ascending document ids, file after file.  The index is a table of
its own with the file, offset and length of every record, for loaders that
read records in shuffled order with :func:`read_record`.

A null text is an empty document.  A null document id is stored as the lowest
64-bit integer and read back as null; repeated rows give repeated records.
"""

from __future__ import annotations

import os
import struct
import zlib
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipeguard.llm.common import id_and_text, map_batches, read_documents
from swipeguard.llm.word_cache import word_cached_encoder
from swipeguard.session import new_run_dir

MARK = "\u01ff~\u01fftoken-recs\n"
#: Ids below this take two bytes; from here on they could look like the mark.
_SHORT_IDS = 0xC700
_HEAD = "<BQqQ"
_HEAD_BYTES = struct.calcsize(_HEAD)
_NO_ID = -(2**63)
#: Bytes of a record besides its ids.
OVERHEAD = 8 + 4 + _HEAD_BYTES + 4 + len(MARK.encode())


def masked_checksum(data: bytes) -> int:
    """CRC-32 rotated and shifted, so that a checksum over data that holds
    checksums stays meaningful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    checks = (struct.pack("<I", masked_checksum(part)) for part in (length, payload))
    return b"".join((length, next(checks), payload, next(checks)))


def unframe(record: bytes) -> bytes:
    """The payload of a record without its mark; an error if it is damaged."""
    payload = record[12:-4]
    if frame(payload) != record:
        raise ValueError("damaged token record")
    return payload


def sequence_record(width: int, ordinal: int, doc_id: int | None, first: int, ids: bytes) -> bytes:
    """``ids`` are unsigned 32-bit integers."""
    head = struct.pack(_HEAD, width, ordinal, _NO_ID if doc_id is None else doc_id, first)
    return frame(head + np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())


def parse_record(record: bytes) -> tuple[int, int, int | None, int, bytes]:
    """What :func:`sequence_record` was given."""
    payload = unframe(record)
    width, ordinal, doc_id, first = struct.unpack_from(_HEAD, payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=_HEAD_BYTES).astype("<u4").tobytes()
    return width, ordinal, None if doc_id == _NO_ID else doc_id, first, ids


def read_record(file: BinaryIO, offset: int, length: int) -> tuple[int | None, bytes]:
    """Document id and ids of the record that the index places there."""
    file.seek(offset)
    _, _, doc_id, _, ids = parse_record(file.read(length)[: -len(MARK.encode())])
    return doc_id, ids


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` and write ``folder``/records and
    ``folder``/index."""
    end = end_id.to_bytes(4, "little")

    def records(batches):
        import pyarrow as pa

        encoder = word_cached_encoder(tokenizer_file)
        width = 2 if max(end_id, encoder.highest_id) < _SHORT_IDS else 4
        ordinal = first = 0
        slices = (b.slice(k, 1000) for b in batches for k in range(0, b.num_rows, 1000))
        for batch in slices:
            framed = []
            texts = batch["text"].to_pylist()
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(texts), strict=True):
                framed.append(sequence_record(width, ordinal, doc_id, first, ids + end))
                ordinal += 1
                first += len(ids) // 4 + 1
            yield pa.RecordBatch.from_arrays([pa.array(framed, pa.binary())], names=["record"])

    in_order = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        in_order.mapInArrow(records, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", MARK)
        .text(f"{folder}/records")
    )
    read = read_token_records(docs.sparkSession, folder)
    ids = F.octet_length("ids")
    read.select(
        "doc_id",
        "file",
        (F.col("ordinal") * OVERHEAD + F.col("first") * F.col("width")).alias("offset"),
        (ids / 4 * F.col("width") + OVERHEAD).cast("long").alias("length"),
        "first",
        (ids / 4).cast("long").alias("n_tokens"),
    ).write.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder: doc_id, file, width, ordinal, first and
    ids (binary, unsigned 32-bit integers)."""
    lines = spark.read.option("lineSep", MARK).text(f"{folder}/records")

    def parse(batch) -> dict:
        records = [parse_record(r) for r in batch["record"].to_pylist()]
        names = ("width", "ordinal", "doc_id", "first", "ids")
        return {"file": batch["file"]} | {name: [r[i] for r in records] for i, name in enumerate(names)}

    return map_batches(
        lines.select(F.col("value").cast("binary").alias("record"), F.col("_metadata.file_name").alias("file")),
        parse,
        "doc_id long, file string, width int, ordinal long, first long, ids binary",
    )


def token_record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document as token records, read the files back and return
    each document's place in the whole stream of ids, length and checksum."""
    out = new_run_dir(spark, "token-records")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_records(read_documents(spark, folder), out, tokenizer_file, end_id=2)
    # One row per file; names ascend with the ids the files hold.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        spark.read.parquet(f"{out}/index")
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n"))
        .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    )
    return (
        read_token_records(spark, out)
        .join(F.broadcast(files), "file")
        .select(
            "doc_id",
            (F.col("before") + F.col("first")).alias("start"),
            (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
            F.crc32("ids").alias("ids_crc32"),
        )
    )
