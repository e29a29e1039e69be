"""Toxicity scores from averaged subword embeddings and a linear softmax.

Every word is the average of the vectors of its character n-grams and of
itself, so a misspelling never seen before shares most of its vectors with the
word it stands for.  A passage is the average of its words, a linear softmax
over both labels scores it, and vectors and softmax are trained jointly, in
numpy, on labelled documents.  A document is as toxic as its worst passage of
``PASSAGE_WORDS`` words, so a long text does not dilute an insult.

Training uses a bounded sample of labelled rows: per label, the
``TRAIN_PER_LABEL`` with the lowest hash of their id.  As the model is linear
in the n-grams, scoring needs one number for each, which is sent to every task.

A null or empty text scores like a passage without words.  Without labelled
rows of both kinds nothing can be learnt and every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.llm.common import id_and_text, map_batches, read_documents

TRAIN_PER_LABEL = 2_500
PASSAGE_WORDS = 8
BUCKETS = 1 << 18
DIMENSIONS = 6
STEPS = 40
#: Pulls vectors towards zero, so that rare n-grams carry little.
DECAY = 3e-5
_GRAMS = (3, 4, 5)
_STRIP = ".,;:!?\"'()[]{}<>*_-"
_WORDS = 400_000


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(index of the word, bucket) of every n-gram of ``<word>`` and of the word."""
    marked = [f"<{w}>" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.array([len(m) for m in marked], np.int64)
    ends = np.cumsum(lengths)
    word = np.repeat(np.arange(len(words)), lengths)
    factor = np.uint64(0x9E3779B97F4A7C15)
    owners, hashes = [], []
    gram = np.zeros(len(codes), np.uint64)
    for n in range(1, max(_GRAMS) + 1):
        # The hash of n characters from that of the first n - 1.
        gram = gram[: len(codes) - n + 1] * factor + codes[n - 1 :] + np.uint64(n)
        if n in _GRAMS:
            inside = np.arange(len(gram)) + n <= ends[word[: len(gram)]]
            owners.append(word[: len(gram)][inside])
            hashes.append(gram[inside])
    powers = np.cumprod(np.full(int(lengths.max(initial=1)), factor))
    place = np.arange(len(codes)) - np.repeat(ends - lengths, lengths)
    whole = np.add.reduceat(codes * powers[place], ends - lengths) if len(words) else np.zeros(0, np.uint64)
    owners.append(np.arange(len(words)))
    hashes.append(whole)
    mixed = np.concatenate(hashes)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.concatenate(owners), (mixed >> np.uint64(64 - 18)).astype(np.int64)


def _words(text: str) -> list[str]:
    """Distinct words in order of appearance: repeating one adds nothing."""
    return list(dict.fromkeys(text.lower().split()))


@dataclass
class ToxicityModel:
    """Per n-gram bucket its share in the log-odds of a toxic passage."""

    weights: np.ndarray
    bias: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        owner, bucket = subwords([w.strip(_STRIP) for w in words])
        total = np.bincount(owner, self.weights[bucket], len(words))
        return total / np.maximum(np.bincount(owner, minlength=len(words)), 1)

    def score(self, texts: list[str], known: dict[str, float]) -> list[float]:
        """``known`` remembers words between calls."""
        split = [_words(t) for t in texts]
        if len(known) > _WORDS:
            known.clear()
        new = list(set().union(*split).difference(known)) if split else []
        known.update(zip(new, self.word_scores(new).tolist(), strict=True))
        out = []
        for words in split:
            values = np.fromiter(map(known.__getitem__, words), float, len(words))
            worst = _passage_means(values).max() if words else 0.0
            out.append(float(1 / (1 + np.exp(-np.clip(worst + self.bias, -30, 30)))))
        return out


def _passage_starts(n: int) -> np.ndarray:
    """Passages of equal length; a remainder joins the last one."""
    return np.arange(max(1, n // PASSAGE_WORDS)) * PASSAGE_WORDS


def _passage_means(values: np.ndarray) -> np.ndarray:
    starts = _passage_starts(len(values))
    return np.add.reduceat(values, starts) / np.diff(np.append(starts, len(values)))


def train(texts: list[str], toxic: list[int], seed: int = 7) -> ToxicityModel:
    """Full-batch Adam on vectors and softmax together.  First a document's
    passages all count, then only the one that scores highest."""
    labels = np.array(toxic, np.float32)
    if not 0 < labels.sum() < len(labels):
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -30.0)
    split = [[w.strip(_STRIP) for w in _words(t)] or [""] for t in texts]
    numbers: dict[str, int] = {}
    tokens = np.array([numbers.setdefault(w, len(numbers)) for words in split for w in words], np.int32)
    sizes = np.array([len(words) for words in split])
    firsts = np.cumsum(sizes) - sizes
    starts = np.concatenate([f + _passage_starts(n) for f, n in zip(firsts, sizes, strict=True)])
    lengths = np.diff(np.append(starts, len(tokens)))
    passages = np.array([len(_passage_starts(n)) for n in sizes])
    document = np.repeat(np.arange(len(split)), passages)
    first_passage = np.cumsum(passages) - passages
    passage = np.repeat(np.arange(len(starts)), lengths)

    owner, bucket = subwords(list(numbers))
    used, column = np.unique(bucket, return_inverse=True)
    per_word = np.bincount(owner, minlength=len(numbers)).astype(np.float32)
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (DIMENSIONS, len(used))).astype(np.float32)
    softmax = rng.normal(0, 0.1, DIMENSIONS).astype(np.float32)
    # Both classes of the softmax enter only by their difference.
    bias = np.zeros(1, np.float32)
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    parameters = [vectors, softmax, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]

    for step in range(1, STEPS + 1):
        value = softmax @ vectors
        word_value = np.bincount(owner, value[column], len(numbers)) / per_word
        scores = np.bincount(passage, word_value[tokens], len(starts)) / lengths + bias[0]
        if step <= STEPS // 4:
            share = 1 / passages[document]
        else:
            share = (scores == np.maximum.reduceat(scores, first_passage)[document]).astype(float)
        wrong = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels[document]
        slope = wrong * share * weight[document]
        # Back through passages, words and n-grams to one slope per vector.
        word_slope = np.bincount(tokens, (slope / lengths)[passage], len(numbers)) / per_word
        value_slope = np.bincount(column, word_slope[owner], len(used))
        slopes = [
            np.outer(softmax, value_slope) + DECAY * vectors,
            vectors @ value_slope + DECAY * softmax,
            np.array([slope.sum()]),
        ]
        for parameter, (mean, square), g in zip(parameters, moments, slopes, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            rate = 0.3 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            parameter -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)

    # Even odds lie halfway between the two labels' outer documents.
    highest = np.maximum.reduceat(scores, first_passage)
    middle = (np.quantile(highest[labels == 0], 0.99) + np.quantile(highest[labels == 1], 0.01)) / 2
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = softmax @ vectors
    return ToxicityModel(weights, float(bias[0] - middle))


def train_on_labels(docs: DataFrame, labels: DataFrame, per_label: int = TRAIN_PER_LABEL) -> ToxicityModel:
    """Train on ``labels`` (doc_id, toxic), at most ``per_label`` rows of each."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    picked = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        for label in (0, 1)
    ]
    sample = (
        id_and_text(docs)
        .join(F.broadcast(picked[0].union(picked[1])), "doc_id")
        .orderBy("doc_id")
        .select("text", "toxic")
        .toArrow()
    )
    return train(sample["text"].to_pylist(), sample["toxic"].to_pylist())


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        import pyarrow as pa

        known: dict[str, float] = {}
        for batch in batches:
            texts = batch["text"].to_pylist()
            scores = [s for k in range(0, len(texts), 200) for s in shared.value.score(texts[k : k + 200], known)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "score"]
            )

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model that never saw a fifth of the labels."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return score_documents(docs, train_on_labels(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
