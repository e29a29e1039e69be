"""Align the tokens of two tokenizers over the same texts.

A is a byte-level tokenizers file and encodes a blank and the text; B is a
sentencepiece model, which puts the blank there itself.  Byte offsets where
tokens of both end cut a text into groups, and tokens whose bytes overlap are
linked.  A pair of ids counts as often as the corpus links it.

Both tokenizers start afresh at a single blank, so a text is aligned word by
word, and a word met before is not aligned again.  Texts with a blank beside
other white space are one word, however long.  Alignment is a galloping
intersection of the tokens' end offsets: each end in the shorter list is
searched in the longer one from where the last search stopped, first in
doubling steps, then by bisection.  Equal ends cut the groups, and the ranks of
two neighbouring ends span the tokens that overlap the one between them.

Pairs are counted over all texts.  Those met most often, a bounded number, are
sent to every task; links of rarer pairs are joined with their counts.

Null and empty texts have no tokens, nor has a text that either tokenizer does
not give back byte by byte.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from bisect import bisect_left
from collections import Counter
from functools import lru_cache
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.llm.common import id_and_text, map_batches, read_documents, stored
from swipeguard.llm.word_cache import word_cached_encoder

#: Pairs whose counts are sent to every task, at most (16 bytes each).
SENT_PAIRS = 1_000_000
#: Words remembered in a Python worker (about 200 MB), and how many different
#: ones are counted before their pairs are handed on.
_WORDS = 500_000
_ODD_BLANK = re.compile(r"^\s| (?=\s|$)")


def overlaps(shorter: list[int], longer: list[int]) -> list[tuple[int, int, bool]]:
    """Galloping intersection of two ascending lists with the same last end.

    For each token of the shorter list, the tokens of the longer one that it
    overlaps, first to last, and whether it ends where the last of them does.
    """
    found = []
    first = 0
    final = len(longer) - 1
    for end in shorter:
        last = first
        if longer[first] < end:
            low, step = first + 1, 2
            while longer[min(low + step - 1, final)] < end:
                low += step
                step *= 2
            last = bisect_left(longer, end, low, min(low + step, final + 1))
        same = longer[last] == end
        found.append((first, last, same))
        first = last + same
    return found


class Alignment(NamedTuple):
    """Token counts, groups written as text and linked pairs of one word."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: list[int]


_NO_BRACKETS = str.maketrans("", "", "[] ")


def align(ids_a: list[int], ends_a: list[int], ids_b: list[int], ends_b: list[int]) -> Alignment:
    """Tokens of both sides with the byte offsets where they end."""
    swapped = len(ids_a) > len(ids_b)
    short, long = (ids_b, ids_a) if swapped else (ids_a, ids_b)
    pairs, groups = [], []
    from_short = from_long = 0
    for k, (first, last, ends_group) in enumerate(overlaps(ends_b, ends_a) if swapped else overlaps(ends_a, ends_b)):
        own = short[k]
        for other in long[first : last + 1]:
            pairs.append(other << 32 | own if swapped else own << 32 | other)
        if ends_group:
            one, other = str(short[from_short : k + 1]), str(long[from_long : last + 1])
            groups.append(f"{other}|{one}" if swapped else f"{one}|{other}")
            from_short, from_long = k + 1, last + 1
    written = ";".join(groups).translate(_NO_BRACKETS)
    return Alignment(len(ids_a), len(ids_b), len(groups), written, pairs)


def _byte_level_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class WordAligner:
    """Aligns words that follow a blank, given without it."""

    def __init__(self, tokenizer_file: str, piece_file: str):
        self.encoder = word_cached_encoder(tokenizer_file)
        letters = _byte_level_letters()
        self.bytes_a = [b""] * (self.encoder.highest_id + 1)
        for token, i in self.encoder.tokenizer.get_vocab().items():
            self.bytes_a[i] = bytes(letters.get(c, 63) for c in token)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        if self.pieces.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def align(self, words: list[str]) -> list[Alignment | None]:
        """None for a word that a tokenizer does not give back."""
        out: list[Alignment | None] = []
        encoded = self._encode_a(words)
        flat = np.frombuffer(b"".join(encoded), "<u4").tolist()
        start = 0
        for word, a, b in zip(words, encoded, self.pieces.encode(words, num_threads=1), strict=True):
            ids_a = flat[start : start + len(a) // 4]
            start += len(ids_a)
            tokens_a = list(map(self.bytes_a.__getitem__, ids_a))
            tokens_b = list(map(self.bytes_b.__getitem__, b))
            if b"".join(tokens_a) == b"".join(tokens_b) == f" {word}".encode():
                out.append(align(ids_a, list(accumulate(map(len, tokens_a))), b, list(accumulate(map(len, tokens_b)))))
            else:
                out.append(None)
        return out

    def _encode_a(self, words: list[str]) -> list[bytes]:
        odd = {k for k, w in enumerate(words) if not w or _ODD_BLANK.search(w)}
        plain = iter(self.encoder.encode_words([w for k, w in enumerate(words) if k not in odd]))
        whole = iter(self.encoder.encode_whole([f" {words[k]}" for k in sorted(odd)]))
        return [next(whole if k in odd else plain) for k in range(len(words))]


@lru_cache(maxsize=1)
def _word_aligner(tokenizer_file: str, piece_file: str) -> WordAligner:
    return WordAligner(tokenizer_file, piece_file)


@lru_cache(maxsize=1)
def _memory(purpose: str) -> dict:
    """Words remembered by this worker; those of another purpose are forgotten."""
    return {}


def _words(text: str) -> list[str]:
    """The text's words, each standing for itself and the blank before it."""
    if not text:
        return []
    return [text] if _ODD_BLANK.search(text) else text.split(" ")


def _learn(known: dict, texts: list[list[str]], look_at) -> set[str]:
    """Enter the new words of the texts; which of them to forget afterwards."""
    new = list(set(chain.from_iterable(texts)).difference(known))
    known.update(zip(new, look_at(new), strict=True))
    room = max(0, _WORDS - (len(known) - len(new)))
    return {word for k, word in enumerate(new) if k >= room or len(word) > 60}


def _forget(known: dict, words: set[str]) -> None:
    for word in words:
        del known[word]


def pair_counts(docs: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """pair (A's id times 2**32, plus B's) and how many links of the corpus hold it."""

    def count(batches):
        known = _memory(f"pairs {tokenizer_file} {piece_file}")
        aligner = _word_aligner(tokenizer_file, piece_file)

        def look_at(words: list[str]) -> list:
            return [None if a is None else np.array(a.pairs, np.int64).tobytes() for a in aligner.align(words)]

        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                texts = [_words(t) for t in batch["text"].slice(start, 1000).to_pylist()]
                forgotten = _learn(known, texts, look_at)
                used = Counter(chain.from_iterable(texts))
                if None in map(known.get, used):
                    used = Counter(chain.from_iterable(t for t in texts if None not in map(known.get, t)))
                pairs = [known[word] for word in used]
                times = np.repeat(np.fromiter(used.values(), np.int64, len(used)), [len(p) // 8 for p in pairs])
                codes = np.concatenate([codes, np.frombuffer(b"".join(pairs), np.int64)])
                counts = np.concatenate([counts, times])
                _forget(known, forgotten)
                if len(codes) > 2_000_000:
                    codes, counts = _summed(codes, counts)
                if len(codes) > 1_000_000:
                    yield _pair_rows(codes, counts)
                    codes, counts = codes[:0], counts[:0]
        yield _pair_rows(*_summed(codes, counts))

    counted = id_and_text(docs).select("text").mapInArrow(count, "pair long, n long")
    return counted.groupBy("pair").agg(F.sum("n").alias("n"))


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(codes, return_inverse=True)
    return distinct, np.bincount(which, counts, len(distinct)).astype(np.int64)


def _pair_rows(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["pair", "n"])


def frequent_pairs(counts: DataFrame, most: int) -> DataFrame:
    """The pairs met most often, at most ``most``, down to a power of two."""
    size = F.floor(F.log2("n")).cast("int").alias("size")
    left, least = most, 64
    # At most 64 rows.
    for row in counts.groupBy(size).count().orderBy(F.desc("size")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["size"]
    return counts.where(F.floor(F.log2("n")) >= least)


def align_documents(docs: DataFrame, tokenizer_file: str, piece_file: str, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Per row: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links
    whose pair is the most frequent one of its B id), count_sum (over links)
    and groups_sha256 (of the groups as text; empty without tokens)."""
    counts = stored(pair_counts(docs, tokenizer_file, piece_file), "token-pairs")
    b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF).cast("long"))
    # One row for each id of B's vocabulary.
    best = counts.groupBy(b.alias("b")).agg(F.max("n").alias("best"))
    judged = counts.join(F.broadcast(best), b == F.col("b")).select("pair", "n", (F.col("n") == F.col("best")).alias("is_best"))
    table = frequent_pairs(judged, sent_pairs).orderBy("pair").toArrow()
    frequent = docs.sparkSession.sparkContext.broadcast(
        tuple(table[c].to_numpy().astype(kind) for c, kind in (("pair", np.int64), ("n", np.int64), ("is_best", np.int64)))
    )
    purpose = f"documents {uuid.uuid4()}"

    def measure(batch) -> dict:
        known = _memory(purpose)
        aligner = _word_aligner(tokenizer_file, piece_file)
        pairs, n, is_best = frequent.value

        def look_at(words: list[str]) -> list:
            """Counts of the word to be summed, its groups and its rare pairs."""
            found = aligner.align(words)
            codes = np.fromiter(chain.from_iterable(a.pairs for a in found if a), np.int64)
            at = np.searchsorted(pairs, codes)
            there = at < len(pairs)
            there[there] = pairs[at[there]] == codes[there]
            at = np.where(there, at, 0)
            sums = [np.where(there, c[at], 0) if len(c) else np.zeros(len(codes), np.int64) for c in (is_best, n)]
            totals = [np.concatenate(([0], np.cumsum(s))).tolist() for s in sums]
            missing = np.concatenate(([0], np.cumsum(~there))).tolist()
            out, start = [], 0
            for a in found:
                if a is None:
                    out.append(None)
                    continue
                end = start + len(a.pairs)
                rare = codes[start:end][~there[start:end]].tolist() if missing[end] > missing[start] else ()
                best_links, count_sum = (t[end] - t[start] for t in totals)
                out.append((a.n_a, a.n_b, a.n_groups, len(a.pairs), best_links, count_sum, a.groups, rare))
                start = end
            return out

        texts = [_words(t) for t in batch["text"].to_pylist()]
        forgotten = _learn(known, texts, look_at)
        names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rare")
        rows = []
        for words in texts:
            found = [known[word] for word in words]
            if not found or None in found:
                rows.append((0, 0, 0, 0, 0, 0, "", []))
                continue
            *sums, groups, rare = zip(*found, strict=True)
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
            rows.append((*map(sum, sums), digest, list(chain.from_iterable(rare))))
        _forget(known, forgotten)
        return {"doc_id": batch["doc_id"]} | {name: [r[k] for r in rows] for k, name in enumerate(names)}

    numbers = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    measured = stored(
        map_batches(id_and_text(docs), measure, f"doc_id long, {numbers}, groups_sha256 string, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()),
        "token-alignments",
    )
    rest = (
        measured.select("row", F.explode("rare").alias("pair"))
        .join(judged, "pair")
        .groupBy("row")
        .agg(F.sum(F.col("is_best").cast("long")).alias("more_best"), F.sum("n").alias("more_count"))
    )
    return measured.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece vocabulary cut every document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_documents(read_documents(spark, folder), *files)
