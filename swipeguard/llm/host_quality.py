"""Quality rules for texts, enforced host by host.

Two rules reject a document anywhere: fewer than ``MIN_WORDS`` words, or more
than ``MAX_REPEATED`` per cent of its words in eight-word windows that the text
repeats.  Three softer rules (symbols, word length, repeated lines) err on
tables, poems or code, so narrowly failing one says little.  Host and document
are weighed together: the failures of every host are counted and its rate is
shrunk towards the rate of all hosts with a beta prior fitted to them.  The odds
of that rate, times the square of how many times over the document passes the
rule's limit, decide.  Where failing is habitual every failing document goes;
at ordinary hosts the clear failures do.  A document that fails no rule always
stays.

A null or empty text has no words and is rejected; a null host is a host.
Words are what stands between blanks and the control characters from tab to
carriage return.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.llm.common import id_and_text, map_batches, read_documents, stored

MIN_WORDS = 20
MAX_REPEATED = 30
WINDOW_WORDS = 8
#: Share of a host's documents from which on failing a soft rule is habitual.
HABIT = 0.3
#: Hosts with failures that are sent to every task; more are joined by shuffling.
SENT_HOSTS = 100_000
_BLANKS = " \t\n\r\x0b\x0c"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
SOFT_RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "lines": "n_dup_lines > 0.3 * n_lines",
}
#: How many times over a failing document passes the limit, null if without end.
#: Shares of lines are compared by their odds, and word lengths by the characters
#: after the first, so that the worst texts are far from the limit in every rule.
EXCESS = {
    "symbols": "try_divide(n_symbols, 0.1D * n_words)",
    "word_length": "if(word_chars < 2 * n_words, try_divide(double(n_words), word_chars - n_words), "
    "try_divide(word_chars - n_words, 14D * n_words))",
    "lines": "try_divide(0.7D * n_dup_lines, 0.3D * (n_lines - n_dup_lines))",
}


def text_counts(text: str) -> tuple[int, ...]:
    """The numbers named in COUNTS."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, _BLANKS)),
        len(data) - len(data.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words in windows found twice or more.  ``window`` is a power of two:
    runs of 1, 2, 4, ... words are numbered by their two halves."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    width = 1
    while width < window:
        pairs = runs[:-width] * (int(runs.max()) + 1) + runs[width:]
        seen, runs, times = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(seen) == len(pairs):
            return 0
        width *= 2
    again = np.flatnonzero(times[runs] > 1)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, again, 1)
    np.add.at(steps, again + window, -1)
    return int((np.cumsum(steps) > 0).sum())


def _base_failed() -> Column:
    return F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED} * n_words")


def host_limits(counts: DataFrame) -> DataFrame:
    """Hosts with failures: host and, per soft rule, the excess from which on
    its failing documents go; 1 or less where failing is habitual.

    ``counts`` has host and COUNTS.  The prior of a rule is the beta
    distribution with the mean and variance of the hosts' rates."""
    by_host = counts.groupBy("host").agg(
        F.count("*").alias("n"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in SOFT_RULES.items())
    )
    rates = {name: F.col(name) / F.col("n") for name in SOFT_RULES}
    prior = by_host.agg(
        *(f(rate).alias(f"{f.__name__}_{name}") for name, rate in rates.items() for f in (F.avg, F.var_pop))
    ).first()
    limits = []
    for name in SOFT_RULES:
        mean, variance = prior[f"avg_{name}"] or 0.0, prior[f"var_pop_{name}"] or 0.0
        strength = min(max(mean * (1 - mean) / variance - 1, 1.0), 1e6) if variance else 1e6 if mean else 1.0
        shrunk = (F.col(name) + mean * strength) / (F.col("n") + strength)
        even = F.sqrt(HABIT / (1 - HABIT) * (1 - shrunk) / shrunk)
        limits.append(F.when(F.col(name) > 0, even).alias(f"{name}_limit"))
    return by_host.where(" or ".join(f"{name} > 0" for name in SOFT_RULES)).select("host", *limits)


def _verdict(counted: DataFrame, limits: DataFrame) -> DataFrame:
    """``counted`` with base_failed and kept."""
    sent = F.broadcast(limits) if limits.count() <= SENT_HOSTS else limits
    named = sent.withColumnRenamed("host", "_limit_host")
    guilty = F.lit(False)
    for name, rule in SOFT_RULES.items():
        clear = F.coalesce(F.expr(EXCESS[name]) > F.col(f"{name}_limit"), F.lit(True))
        guilty = guilty | (F.expr(rule) & clear)
    return (
        counted.join(named, F.col("host").eqNullSafe(F.col("_limit_host")), "left")
        .withColumn("base_failed", _base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~guilty)
    )


_COUNT_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)


def _count_batch(batch) -> dict:
    found = [text_counts(text) for text in batch["text"].to_pylist()]
    return dict(zip(COUNTS, zip(*found, strict=True) if found else [[]] * len(COUNTS), strict=True))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Every row's doc_id, COUNTS, base_failed and kept."""
    texts = id_and_text(docs, F.col(host).cast("string").alias("host"))
    counts = stored(
        map_batches(
            texts,
            lambda b: _count_batch(b) | {"doc_id": b["doc_id"], "host": b["host"]},
            f"doc_id long, host string, {_COUNT_SCHEMA}",
        ),
        "text-counts",
    )
    limits = stored(host_limits(counts), "host-limits")
    return _verdict(counts, limits).select("doc_id", *COUNTS, "base_failed", "kept")


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without the rejected rows, all columns kept.  The texts are
    counted once for the hosts and once to filter, and shuffled only if more than
    ``SENT_HOSTS`` hosts have failures."""
    texts = id_and_text(docs, F.col(host).cast("string").alias("host"))
    counts = map_batches(
        texts, lambda b: _count_batch(b) | {"host": b["host"]}, f"host string, {_COUNT_SCHEMA}"
    )
    limits = stored(host_limits(stored(counts, "text-counts")), "host-limits")
    columns = [F.col(c).alias(f"document_{i}") for i, c in enumerate(docs.columns)]
    carried = docs.select(
        *columns, F.coalesce("text", F.lit("")).alias("text"), F.col(host).cast("string").alias("host")
    )
    kept_names = [c for c in carried.columns if c != "text"]
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in carried.schema if f.name != "text")
    counted = map_batches(
        carried, lambda b: _count_batch(b) | {c: b[c] for c in kept_names}, f"{kinds}, {_COUNT_SCHEMA}"
    )
    return (
        _verdict(counted, limits)
        .where("kept")
        .select(*(F.col(f"document_{i}").alias(c) for i, c in enumerate(docs.columns)))
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and verdict."""
    return judge_documents(read_documents(spark, folder))
