"""Delete runs of lines that repeat an earlier run, by winnowing line hashes.

A run is ``run_lines`` consecutive lines of one document, at least one of them
with a visible character, or fewer lines with more than ``LONG_WORDS`` words
together.  Among the line hashes of every run the smallest is
selected as its fingerprint, so equal runs share one however they lie.
Fingerprints that occur more than once lead back to their positions; from each
position the match is extended both ways, to all runs that hold the line, and
equal runs are grouped.  Longer repeats are covered by overlapping runs.

The first occurrence, by document id, stays.  Every line of a later one goes,
unless it overlaps the first occurrence in the same document.  Lines are
compared unchanged.  A null text counts as empty and stays null; a document of
which nothing is left keeps its row with an empty text.  Rows that repeat a document id with
the same text count as one occurrence, so neither removes the other.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.llm.common import read_documents, stored

#: Three lines: single boilerplate lines (a licence, a heading) are left alone.
RUN_LINES = 3
#: Fewer lines with more words than this are a passage, not boilerplate.
LONG_WORDS = 50


def _lines(text: str = "text") -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def _runs(run_lines: int) -> Column:
    """Start and width of the runs in ``lines``.  A run is left out where the
    runs one line shorter at both its ends are long: they cover all its lines."""

    def long(start: Column, width: int) -> Column:
        words = F.slice("words", start + 1, width)
        return F.aggregate(words, F.lit(0), lambda total, n: total + n) > LONG_WORDS

    def of_width(width: int) -> Column:
        def listed(start: Column) -> Column:
            inside = start + width <= F.size("lines")
            enough = long(start, width) if width < run_lines else F.lit(True)
            if width == 1:
                return inside & enough
            return inside & enough & ~(long(start, width - 1) & long(start + 1, width - 1))

        starts = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), listed)
        return F.transform(starts, lambda s: F.struct(s.alias("start"), F.lit(width).alias("width")))

    return F.concat(*map(of_width, range(1, run_lines + 1)))


def repeated_runs(docs: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """Later occurrences: doc_id, text_key, start (from 0) and width in lines."""
    # The lowest bit of a line's hash says whether the line is blank.
    hashes = F.transform(
        _lines(),
        lambda line: F.shiftleft(F.xxhash64(line), 1) + F.when(line.rlike(r"\S"), 0).otherwise(1),
    )
    words = F.transform(
        _lines(), lambda line: F.least(F.regexp_count(line, F.lit(r"\S+")), F.lit(LONG_WORDS + 1))
    )
    lines = stored(
        docs.select("doc_id", _text_key(), hashes.alias("lines"), words.alias("words")).distinct(),
        "line-hashes",
    )

    def described(r: Column) -> Column:
        run = F.slice("lines", r["start"] + 1, r["width"])
        return F.struct(
            r["start"].alias("start"),
            r["width"].alias("width"),
            F.array_min(run).alias("fingerprint"),
            F.array_position(run, F.array_min(run)).alias("place"),
            F.xxhash64(run).alias("run_a"),
            F.hash(run).alias("run_b"),
            F.exists(run, lambda line: line % 2 == 0).alias("visible"),
        )

    runs = (
        lines.select("doc_id", "text_key", F.explode(F.transform(_runs(run_lines), described)).alias("r"))
        .select("doc_id", "text_key", "r.*")
        .where("visible")
    )
    occurrences = runs.groupBy("fingerprint").agg(
        F.min(F.struct("doc_id", "text_key", F.col("start") + F.col("place"))).alias("low"),
        F.max(F.struct("doc_id", "text_key", F.col("start") + F.col("place"))).alias("high"),
    )
    repeated = occurrences.where("low != high").select("fingerprint")
    candidates = runs.join(repeated, "fingerprint")
    first = (
        candidates.groupBy("run_a", "run_b")
        .agg(F.min(F.struct("doc_id", "text_key", "start")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    same_text = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.col("first.text_key") == F.col("text_key")
    )
    overlaps = same_text & (F.col("start") < F.col("first.start") + F.col("width"))
    return (
        candidates.join(first, ["run_a", "run_b"])
        .where(~overlaps)
        .select("doc_id", "text_key", "start", "width")
    )


def remove_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """``docs`` with later repeated runs deleted from ``text``, all columns kept.
    ``n_chars``, where there is one, follows the text."""
    found = (
        repeated_runs(docs, run_lines)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "width")).alias("runs"))
        .select(F.struct("doc_id", "text_key", "runs").alias("found_runs"))
    )
    same = docs["doc_id"].eqNullSafe(F.col("found_runs.doc_id")) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("found_runs.text_key")
    )
    gone = F.array_distinct(
        F.flatten(
            F.transform("found_runs.runs", lambda r: F.sequence(r["start"], r["start"] + r["width"] - 1))
        )
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size(_lines()) - 1), gone)
    lines = _lines()
    text = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    changed = F.col("found_runs").isNotNull()
    columns = {"text": F.when(changed, text).otherwise(F.col("text"))}
    joined = docs.join(found, same, "left").withColumns(columns)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return joined.select(*docs.columns)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, later repeated runs of lines deleted."""
    return remove_repeated_lines(read_documents(spark, folder))
