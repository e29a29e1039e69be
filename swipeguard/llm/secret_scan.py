"""Find credentials in texts and tell live ones from copied examples.

Three kinds are always reported: values assigned to a telling name
(``assign``), access key ids (``access``) and long lower-case hexadecimal
strings (``hex``).  Other long strings are only candidates, and only if they mix
letters and digits without a break, which paths and UUIDs do not.  The corpus decides: every candidate's hash is counted over the
documents and owners that hold it.  An example from a manual turns up under
many owners; a candidate that fewer than ``EXAMPLE_OWNERS`` hold looks live, be
it copied once or twice, and is reported as ``owned``.

Spans are code points, end exclusive.  A null text is empty; a null owner
counts as one more owner.  Rows that repeat id and text get the same spans.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.llm.common import id_and_text, map_batches, read_documents, stored

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: A stretch of a candidate that no path, dashed title or UUID has.
_DENSE = re.compile(r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{16}")
#: Texts that none of the patterns can match in fail this one.
_ANY = r"(?i)passw|secret|token|api_?key|AKIA|[A-Za-z0-9+/_-]{20}"
#: Base kinds, in the order in which equal starts are listed; then the added one.
KINDS = ("assign", "access", "hex", "owned")
#: A value that at least this many owners hold is a copied example.
EXAMPLE_OWNERS = 5
MASK = "[REDACTED]"
SENT_MASKS = 200_000


def find_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the value) of all spans and candidates."""
    spans = [
        (m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6
    ]
    spans += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    base = list(spans)
    for m in _CANDIDATE.finditer(text):
        if _DENSE.search(m[0]) and not any(s[0] < m.end() and m.start() < s[2] for s in base):
            spans.append((m.start(), 3, m.end(), m.start()))
    return sorted(spans)


def judged_spans(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Spans and candidates with the owners and documents that hold the value:
    doc_id, text_key, start, kind (index in KINDS), end, value_start, owners,
    documents."""

    def scan(batch) -> dict:
        names = ("doc_id", "text_key", "owner", "start", "kind", "end", "value_start", "value")
        out: dict[str, list] = {name: [] for name in names}
        rows = zip(*(batch[c].to_pylist() for c in ("doc_id", "text_key", "owner", "text")), strict=True)
        for doc_id, key, held_by, text in rows:
            for start, kind, end, value_start in find_spans(text):
                value = xxhash.xxh64_intdigest(text[value_start:end].encode()) - 2**63
                row = (doc_id, key, held_by, start, kind, end, value_start, value)
                for name, item in zip(names, row, strict=True):
                    out[name].append(item)
        return out

    texts = id_and_text(docs, F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"))
    found = stored(
        map_batches(
            texts.withColumn("text_key", F.xxhash64("text")),
            scan,
            "doc_id long, text_key long, owner string, start int, kind int, end int, "
            "value_start int, value long",
        ),
        "secret-spans",
    )
    held = (
        found.select("value", "owner", "doc_id", "text_key")
        .distinct()
        .groupBy("value", "owner")
        .agg(F.count("*").alias("n"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("n").alias("documents"))
    )
    return (
        found.join(held, "value")
        .where((F.col("kind") < 3) | (F.col("owners") < EXAMPLE_OWNERS))
        .drop("value", "owner")
        .distinct()
    )


def scan_documents(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Every row's spans: doc_id and spans, an array in order of place and kind
    of (start, kind, end, value_start, owners, documents)."""
    span = F.struct("start", "kind", "end", "value_start", "owners", "documents")
    by_document = (
        judged_spans(docs, owner).groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    ).select(F.struct("doc_id", "text_key", "spans").alias("found"))
    rows = id_and_text(docs).select("doc_id", F.xxhash64("text").alias("text_key"))
    same = rows["doc_id"].eqNullSafe(F.col("found.doc_id")) & (rows["text_key"] == F.col("found.text_key"))
    none = F.array().cast(by_document.schema["found"].dataType["spans"].dataType)
    return rows.join(by_document, same, "left").select(
        rows["doc_id"], F.coalesce("found.spans", none).alias("spans")
    )


def redact_documents(docs: DataFrame, owner: str = "source") -> DataFrame:
    """``docs`` with the value of every span masked in ``text``, but for copied
    examples.  ``n_chars``, where there is one, follows the text.  Few documents
    hold secrets, so the masks are sent to every task if there are at most
    ``SENT_MASKS``; else only texts that a pattern can match in are shuffled."""
    span = F.struct("value_start", "end")
    masks = stored(
        judged_spans(docs, owner)
        .where(F.col("owners") < EXAMPLE_OWNERS)
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_set(span)).alias("masks"))
        .select(F.struct("doc_id", "text_key", "masks").alias("_found_masks")),
        "secret-masks",
    )
    n_masks = masks.agg(F.sum(F.size("_found_masks.masks"))).first()[0] or 0
    if n_masks <= SENT_MASKS:
        return _with_masks(docs, F.broadcast(masks))
    suspect = F.coalesce(F.col("text").rlike(_ANY), F.lit(False))
    return docs.where(~suspect).union(_with_masks(docs.where(suspect), masks))


def _with_masks(docs: DataFrame, masks: DataFrame) -> DataFrame:
    same = docs["doc_id"].eqNullSafe(F.col("_found_masks.doc_id")) & (
        F.xxhash64(docs["text"]) == F.col("_found_masks.text_key")
    )
    found = F.col("_found_masks").isNotNull()
    masked = docs.join(masks, same, "left").withColumn("text", _masked(F.col("text"), F.col("_found_masks.masks")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        masked = masked.withColumn("n_chars", F.when(found, length).otherwise(F.col("n_chars")))
    return masked.select(*docs.columns)


def _masked(text: Column, masks: Column) -> Column:
    """The text between the masks, joined by MASK; overlapping masks are one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state, mask):
        fresh = mask["value_start"] >= state["at"]
        before = F.substring(text, state["at"] + 1, mask["value_start"] - state["at"])
        done = F.when(fresh, F.concat(state["done"], before, F.lit(MASK))).otherwise(state["done"])
        return F.struct(done.alias("done"), F.greatest(state["at"], mask["end"]).alias("at"))

    def rest(state):
        return F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(masks.isNull(), text).otherwise(F.aggregate(masks, start, step, rest))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts and digest of the base kinds, all spans,
    and how many spans hold live-looking values or copied examples."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
        )

    def count(test) -> Column:
        return F.size(F.filter("spans", test)).cast("long")

    def of_kind(kind: int):
        return lambda span: span["kind"] == kind

    return scan_documents(read_documents(spark, folder)).select(
        "doc_id",
        *(count(of_kind(k)).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(lambda s: s["owners"] < EXAMPLE_OWNERS).alias("n_live"),
        count(lambda s: s["owners"] >= EXAMPLE_OWNERS).alias("n_copied_examples"),
    )
