"""Removing personal data, and the words that give it away.

Addresses and numbers of people are found by their form. A word in the same
document reveals one of them when the corpus hardly uses the word elsewhere:
co-occurrence counts over whole documents estimate how likely the protected
value is, given the word. As most values occur once, they are counted by their
holders too: the owner and domain of an address, the network of an IP, the
exchange of a phone number. Words beyond the disclosure threshold are then
generalised or removed throughout the documents that hold such a value.
"""

from __future__ import annotations

import math
import re
import string
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from textsieve.session import new_work_dir

#: What is found by form, in the order of reports, and what words are called.
KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
#: Words on either side of a protected value whose surroundings are told apart.
BESIDE = 3
#: Least share of a word's documents in which it stands with the same value or holder.
DISCLOSURE = 0.5
#: Least number of different texts, or surroundings of one value, in which they stand together; copies count once.
SURROUNDINGS = 3
#: Stands for the holder of words that an address in the same text spells out; these need no further support.
SPELLED = ""

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Runs of digits are taken whole and from their start, so that long ones are read once.
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"\w+")
_NAME = re.compile(r"[^\W\d_]{2,}")
_FINDINGS = (
    "doc_id bigint, text_hash bigint, spans array<struct<kind:string,start:int,end:int>>, "
    "holders array<string>, beside array<struct<entity:string,term:string,around:string>>, "
    "words array<struct<term:string,spelled:boolean,places:array<struct<start:int,end:int>>>>"
)
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_BESIDE = pa.list_(pa.struct([("entity", pa.string()), ("term", pa.string()), ("around", pa.string())]))
_PLACES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_WORDS = pa.list_(pa.struct([("term", pa.string()), ("spelled", pa.bool_()), ("places", _PLACES)]))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, each read from its @ outwards, so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by kind and place; a match that fails its check is passed over."""
    spans = [("email", a, b) for a, b in _emails(text)]
    for run in _DOTTED.finditer(text):
        for m in _IP.finditer(text, run.start(), run.end()):
            if all(int(part) <= 255 for part in m[0].split(".")):
                spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def _words_beside(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """The nearest words on either side of each span, but those that are personal data themselves."""
    if not spans:
        return []
    starts, ends = array("q"), array("q")
    for m in _WORD.finditer(text):
        starts.append(m.start())
        ends.append(m.end())
    taken = bytearray(len(starts))
    for _, start, end in spans:
        first, last = bisect_right(ends, start), bisect_left(starts, end)
        taken[first:last] = b"\1" * (last - first)
    rows = []
    for _, start, end in spans:
        first, last = bisect_right(ends, start), bisect_left(starts, end)
        beside = [*range(max(0, first - BESIDE), first), *range(last, min(len(starts), last + BESIDE))]
        words = [(starts[i], ends[i]) for i in beside if not taken[i]]
        around = " ".join(text[a:b].lower() for a, b in words)
        rows += [{"entity": text[start:end].lower(), "term": text[a:b].lower(), "around": around} for a, b in words]
    return rows


def holders(kind: str, value: str) -> list[str]:
    """The value itself and the wider groups that it belongs to."""
    value = value.lower()
    if kind == "email":
        owner, _, domain = value.partition("@")
        return [value, f"{owner}@", f"@{domain}"]
    if kind == "ip":
        return [value, value.rpartition(".")[0] + "."]
    if kind == "phone":
        return [value, "+" + re.sub("[^0-9]", "", value)[:-4]]
    return [value]


def _words(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """All different words outside the spans with their places, and whether an address spells them."""
    names = {n for kind, a, b in spans if kind == "email" for n in _NAME.findall(text[a:b].lower().partition("@")[0])}
    taken, at = sorted((a, b) for _, a, b in spans), 0
    places: dict[str, list[dict]] = {}
    for m in _WORD.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            places.setdefault(m[0].lower(), []).append({"start": m.start(), "end": m.end()})
    return [{"term": term, "spelled": term in names, "places": found} for term, found in places.items()]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, the personal spans with their holders, and the words of texts with any."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, held, beside, words = [], [], [], []
            for text in batch.column(2).to_pylist():
                found = personal_spans(text or "")
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
                held.append(sorted({h for k, a, b in found for h in holders(k, text[a:b])}))
                beside.append(_words_beside(text, found) if found else [])
                words.append(_words(text, found) if found else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(spans, _SPANS), pa.array(held, pa.list_(pa.string())),
                    pa.array(beside, _BESIDE), pa.array(words, _WORDS),
                ],
                ["doc_id", "text_hash", "spans", "holders", "beside", "words"],
            )

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("text_hash"), text.alias("text")).mapInArrow(find, _FINDINGS)


def _beyond_chance(share: Column, usual: Column, texts: Column, total: int) -> Column:
    """Whether a holder in ``share`` of a word's ``texts`` and ``usual`` of all is rarer by chance than one document in ``total``."""
    without = F.when(share < 1, (1 / share - 1) * F.log((1 - share) / F.greatest(1 - usual, F.lit(1e-12)))).otherwise(0.0)
    return (share > usual) & (texts * (F.log(share / usual) + without) >= math.log(max(total, 1)))


def revealing_terms(docs: DataFrame, findings: DataFrame, disclosure: float, surroundings: int) -> DataFrame:
    """(holder, term) pairs where the term tells the holder: share is the part of the term's documents with it.

    A pair counts if it stands in enough different texts, and more often than a
    common holder meets any word by chance; or if the value has enough different
    surroundings with the term; or if an address spells the term.
    """
    private = findings.where(F.size("holders") > 0)
    total = findings.count()
    near = (
        private.select("doc_id", "text_hash", F.inline("beside"))
        .groupBy(F.col("entity").alias("holder"), "term")
        .agg(F.count_distinct("around").alias("texts"), F.count_distinct("doc_id", "text_hash").alias("documents"))
        .where(F.col("texts") >= surroundings)
    )
    spelled = (
        private.select(F.inline("words")).where("spelled").groupBy("term").agg(F.count("*").alias("documents"))
        .select(F.lit(SPELLED).alias("holder"), "term", F.lit(1).cast("bigint").alias("texts"), "documents")
    )
    # Only holders in enough texts can have support, so the words of the others are never paired.
    held = private.groupBy("text_hash", "holders").agg(F.count("*").alias("rows")).select("text_hash", "rows", F.explode("holders").alias("holder"))
    common = held.groupBy("holder").agg(F.count("*").alias("texts"), (F.sum("rows") / max(total, 1)).alias("usual"))
    known = (
        held.join(common.where(F.col("texts") >= surroundings), "holder")
        .groupBy("text_hash")
        .agg(F.collect_list(F.struct("holder", "usual")).alias("known"))
    )
    texts = private.groupBy("text_hash", F.col("words.term").alias("terms")).agg(F.count("*").alias("rows"))
    together = (
        texts.join(known, "text_hash")
        .select("rows", "known", F.explode("terms").alias("term"))
        .select("rows", "term", F.inline("known"))
        .groupBy("holder", "term")
        .agg(F.count("*").alias("texts"), F.sum("rows").alias("documents"), F.max("usual").alias("usual"))
        .where(F.col("texts") >= surroundings)
    )
    words = F.array_distinct(F.split(F.lower(F.col("text").cast("string")), r"(?U)\W+"))
    used = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("everywhere"))
    pairs = near.unionByName(spelled).withColumn("usual", F.lit(None).cast("double")).unionByName(together)
    return (
        pairs.join(used, "term")
        .withColumn("share", F.col("documents") / F.greatest("documents", "everywhere"))
        .where(F.col("share") >= disclosure)
        .where(F.col("usual").isNull() | _beyond_chance(F.col("share"), F.col("usual"), F.col("texts"), total))
        .groupBy("holder", "term")
        .agg(F.max("share").alias("share"))
    )


def sanitising_spans(
    docs: DataFrame, work_dir: str, disclosure: float = DISCLOSURE, surroundings: int = SURROUNDINGS
) -> tuple[DataFrame, DataFrame]:
    """What to take out of ``docs``: findings per row, and (doc_id, text_hash, terms) for those with revealing words.

    ``work_dir`` is a new shared folder for the findings. Rows that repeat id and
    text have the same spans; a null doc_id is kept as it is.
    """
    spark = docs.sparkSession
    find_personal_data(docs).write.parquet(f"{work_dir}/findings")
    findings = spark.read.schema(_FINDINGS).parquet(f"{work_dir}/findings")
    revealing_terms(docs, findings, disclosure, surroundings).write.parquet(f"{work_dir}/terms")
    terms = spark.read.schema("holder string, term string, share double").parquet(f"{work_dir}/terms")
    told = F.array_contains("holders", F.col("holder")) | (F.col("spelled") & (F.col("holder") == SPELLED))
    spans = (
        findings.select("doc_id", "text_hash", "holders", F.inline("words"))
        .join(terms, "term")
        .where(told)
        .select("doc_id", "text_hash", F.inline("places"))
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("terms"))
    )
    return findings, spans


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & left["text_hash"].eqNullSafe(right["text_hash"])


def _label(text: str, kind: str) -> str:
    # A number is generalised to its kind; any other revealing word goes.
    return f"[{kind.upper()}]" if kind != TERM else "[NUMBER]" if text.isdigit() else "[REMOVED]"


@F.pandas_udf(StringType())
def _cleaned(texts: pd.Series, terms: pd.Series) -> pd.Series:
    def clean(text: str | None, words) -> str | None:
        if text is None:
            return None
        spans = personal_spans(text)
        if words is not None:
            spans += [(TERM, w["start"], w["end"]) for w in words]
        parts, at = [], 0
        for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
            if start >= at:
                parts += [text[at:start], _label(text[start:end], kind)]
            at = max(at, end)
        return "".join(parts) + text[at:]

    return pd.Series([clean(t, w) for t, w in zip(texts, terms, strict=True)], dtype=object)


def sanitised(docs: DataFrame, work_dir: str) -> DataFrame:
    """``docs`` with personal data and revealing words replaced in ``text``; other columns and clean texts stay as they are."""
    _, terms = sanitising_spans(docs, work_dir)
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    )
    joined = rows.join(terms, _same_row(rows, terms), "left").select("row", _cleaned(F.col("row.text").cast("string"), F.col("terms")).alias("clean"))
    return joined.select(*[F.col("clean").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def document_disclosures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans found by form, and all spans."""
    findings, terms = sanitising_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"), new_work_dir(spark, "disclosures"))
    joined = findings.join(terms, _same_row(findings, terms), "left").select(findings["*"], terms["terms"])
    form = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    words = F.transform(F.coalesce("terms", F.array()), lambda s: F.concat_ws(":", F.lit(TERM), s["start"], s["end"]))
    return joined.select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.array_join(form, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(form, words), ",").alias("spans"),
    )
