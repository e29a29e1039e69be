"""Byte-level BPE encoding and decoding of whole texts.

Most texts are encoded in one piece.  A long text is cut into overlapping
chunks that are pre-tokenised in parallel; two neighbours are stitched at the
first place in their overlap where both have a pre-token boundary, and the
pieces between the stitches are encoded in parallel.  Only boundaries between
a non-space character and a blank or line feed are used: every pre-tokenisation
has them, wherever it started, and they leave the tokens on both sides as they
are in the whole text.  Chunks without such a place in their overlap stay
together as one piece.

Ids are kept as little-endian unsigned 32-bit integers in one binary value.
Decoding concatenates the tokens' raw bytes.  A null text is an empty text and
has no ids; repeated rows and null document ids are kept as they are.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipeguard.llm.common import id_and_text, map_batches, read_documents

#: How texts split into pre-tokens, each of which is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 4_096


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT, mergeable_ranks=_ranks(path), special_tokens={}
    )


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in _ranks(path).items()}


def encode_texts(
    docs: DataFrame,
    ranks_file: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """One row per document: doc_id and ids (binary)."""
    texts = id_and_text(docs)
    is_long = F.length("text") > chunk_chars

    def encode(batch) -> dict:
        encode_one = _encoding(ranks_file).encode_ordinary
        ids = [np.asarray(encode_one(t), "<u4").tobytes() for t in batch["text"].to_pylist()]
        return {name: batch[name] for name in batch.schema.names if name != "text"} | {"ids": ids}

    short = map_batches(texts.where(~is_long), encode, "doc_id long, ids binary")
    pieces = stitched_pieces(texts.where(is_long), chunk_chars, overlap_chars)
    encoded = map_batches(
        pieces.repartition("row", "piece"), encode, "row long, doc_id long, piece int, ids binary"
    )
    long = encoded.groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces")
    )
    joined = F.array_join(F.transform("pieces", lambda p: F.hex(p["ids"])), "")
    return short.unionByName(long.select("doc_id", F.unhex(joined).alias("ids")))


def stitched_pieces(texts: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Long texts as pieces (row, doc_id, piece, text) that can be encoded apart."""

    def cut(batch) -> dict:
        out: dict[str, list] = {"row": [], "doc_id": [], "chunk": [], "text": []}
        for row, doc_id, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text")), strict=True):
            for chunk, start in enumerate(range(0, len(text), chunk_chars)):
                out["row"].append(row)
                out["doc_id"].append(doc_id)
                out["chunk"].append(chunk)
                out["text"].append(text[start : start + chunk_chars + overlap_chars])
        return out

    def pre_tokenise(batch) -> dict:
        pattern = regex.compile(SPLIT)
        heads, tails = [], []
        for text in batch["text"].to_pylist():
            starts = (m.start() for m in pattern.finditer(text))
            safe = [s for s in starts if s and text[s] in " \n" and not text[s - 1].isspace()]
            heads.append([s for s in safe if s < overlap_chars])
            tails.append([s - chunk_chars for s in safe if s > chunk_chars])
        return {c: batch[c] for c in batch.schema.names} | {"head": heads, "tail": tails}

    chunks = map_batches(
        texts.withColumn("row", F.monotonically_increasing_id()),
        cut,
        "row long, doc_id long, chunk int, text string",
    )
    split = map_batches(
        chunks.repartition("row", "chunk"),
        pre_tokenise,
        "row long, doc_id long, chunk int, text string, head array<int>, tail array<int>",
    )
    in_order = Window.partitionBy("row").orderBy("chunk")
    shared = F.array_intersect("tail", F.lead("head").over(in_order))
    stitched = (
        split.withColumn("stitch", F.array_min(shared))
        .withColumn("before", F.lag("stitch").over(in_order))
        .withColumn("piece", F.count("before").over(in_order).cast("int"))
    )
    first = F.coalesce("before", F.lit(0))
    end = F.coalesce("stitch", F.lit(0)) + chunk_chars
    part = F.substring("text", first + 1, end - first)
    return (
        stitched.select("row", "doc_id", "piece", "chunk", part.alias("text"))
        .groupBy("row", "doc_id", "piece")
        .agg(F.sort_array(F.collect_list(F.struct("chunk", "text"))).alias("parts"))
        .select("row", "doc_id", "piece", F.array_join("parts.text", "").alias("text"))
    )


def decode_ids(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, ids`` with the bytes the ids stand for, as ``decoded``."""

    def decode(batch) -> dict:
        token = _token_bytes(ranks_file).__getitem__
        ids = batch["ids"].to_pylist()
        decoded = [b"".join(map(token, np.frombuffer(i, "<u4").tolist())) for i in ids]
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": decoded}

    return map_batches(
        tokens.select("doc_id", "ids"), decode, "doc_id long, ids binary, decoded binary"
    )


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of
    the ids and of the decoded bytes."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_documents(spark, folder), ranks_file), ranks_file)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
