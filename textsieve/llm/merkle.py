"""A manifest that proves what a dataset holds, row by row: a content-addressed Merkle tree.

Rows are hashed to leaves. In each part of the dataset the leaves, in order,
are hashed run by run until one digest remains, and the parts' digests
likewise give the root. The manifest stores records that map a digest to the
digests some levels below it. To prove rows, requests start at the root and
descend by the digits of the rows' ranks: each step looks one record up by its
digest, follows the selected child and collects the others. Collected from the
top, the path's segments are reversed at the end, as a proof is folded from the leaf.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.operators.ordering import running_totals
from textsieve.session import new_work_dir

#: Digests hashed together.
ARITY = 2
#: Levels of the tree that one record spans, so that few steps lead to a leaf.
SPAN = 8
WIDTH = ARITY**SPAN

_STEPS = "array<struct<place int, others array<string>>>"
_PROOFS = "array<struct<doc_id bigint, leaf string, proof_sha256 string, folded_root string>>"
_RECORDS = "part string, rank bigint, n bigint, height int, children array<string>, digest string"
_LEAVES = "part string, doc_id bigint, leaf string, claimed string, block int"
#: Columns of a document that its leaf covers.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest_of(digests: list[str]) -> str:
    """SHA-256 of digests put end to end as lowercase hex."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def height_of(n: int) -> int:
    """Levels above n nodes until one remains."""
    height = 0
    while n > 1:
        n, height = -(-n // ARITY), height + 1
    return height


def levels_above(digests: list[str], height: int) -> list[list[str]]:
    """The digests and the levels above them, lowest first."""
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        levels.append([digest_of(below[i : i + ARITY]) for i in range(0, len(below), ARITY)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[tuple[int, list[str]]]:
    """The way up from node ``at`` of the lowest level: its place in each run, and the run's others."""
    steps = []
    for level in levels[:-1]:
        first = at - at % ARITY
        run = level[first : first + ARITY]
        steps.append((at - first, run[: at - first] + run[at - first + 1 :]))
        at //= ARITY
    return steps


def fold(digest: str, steps: list) -> str:
    """The root that a digest leads to with the siblings on its way."""
    for place, others in steps:
        digest = digest_of([*others[:place], digest, *others[place:]])
    return digest


def row_digest(row: dict[str, Column]) -> Column:
    """SHA-256 of a row's values in order: ``-`` for null, else the length in bytes, a colon and the value."""
    texts = [value.cast("string") for value in row.values()]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def _top(children, n):
    height = min(SPAN, height_of(n))
    return height, levels_above(children, height)[-1][0]


def write_records(nodes: DataFrame, n: int, path: str) -> DataFrame:
    """Write the records above ``nodes`` (part, rank, digest, n: nodes of the part) to new folders in ``path``.

    ``n`` is the size of the largest part. Returns each part's last digest as (part, digest).
    """
    tops, step = nodes.where("n = 1").select("part", "digest"), 0
    while n > 1:
        runs = nodes.where("n > 1").groupBy("part", F.expr(f"rank div {WIDTH}").alias("rank")).agg(
            F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children")
        )
        runs.withColumn("top", F.udf(_top, "struct<height int, digest string>", useArrow=False)("children", "n")).select(
            "part", "rank", "n", "top.height", "children", "top.digest"
        ).write.parquet(f"{path}/{step}")
        records = nodes.sparkSession.read.schema(_RECORDS).parquet(f"{path}/{step}")
        nodes = records.select("part", "rank", "digest", F.ceil(F.col("n") / WIDTH).alias("n"))
        tops = tops.unionByName(nodes.where("n = 1").select("part", "digest"))
        n, step = -(-n // WIDTH), step + 1
    return tops


def _records(spark: SparkSession, path: str, step: int) -> DataFrame:
    """Records by digest; equal content has one."""
    return spark.read.schema(_RECORDS).parquet(f"{path}/{step}").select("digest", "height", "children").dropDuplicates(["digest"])


def _follow(digest, height, children, digit, steps):
    if children is None:
        return digest, steps
    return children[digit], [*steps, *reversed(siblings(levels_above(children, height), digit))]


def descend(requests: DataFrame, path: str, steps: range) -> DataFrame:
    """Follow requests (digest, rank, steps from the root on) down through the records of the given steps.

    A request whose part has no record at a step waits there for the next one.
    """
    follow = F.udf(_follow, f"struct<digest string, steps {_STEPS}>", useArrow=False)
    for step in steps:
        digit = F.expr(f"cast(rank div {WIDTH**step} % {WIDTH} as int)")
        met = requests.join(_records(requests.sparkSession, path, step), "digest", "left")
        found = met.withColumn("found", follow("digest", "height", "children", digit, "steps"))
        requests = found.withColumns({"digest": F.col("found.digest"), "steps": F.col("found.steps")}).select(requests.columns)
    return requests


def _prove(digest, height, children, steps, rows):
    levels = levels_above(children or [digest], height or 0)
    out = []
    for digit, doc_id, claimed in rows:
        way = [*siblings(levels, digit), *reversed(steps)]
        proof = digest_of([other for _, others in way for other in others])
        out.append((doc_id, levels[0][digit], proof, fold(claimed, way)))
    return out


def _steps(n: int) -> int:
    """Records between a part of n leaves and its last digest."""
    return -(-height_of(n) // SPAN)


def prove_rows(rows: DataFrame, work_dir: str) -> DataFrame:
    """Write the manifest of ``rows`` to a new shared folder, and prove every row by it.

    ``rows`` holds part, doc_id, leaf (the digest on record) and claimed (the digest of
    the row as it is found now). Leaves stand by doc_id within their part, a null id
    first and repeated ids by digest; parts stand in order of their names, null first.
    Returns per row: doc_id, leaf, subroot, root, proof_sha256 (of all siblings, from
    the leaf up), folded_root (what ``claimed`` leads to) and verified. An empty table gives none.
    """
    spark = rows.sparkSession
    # A marked name keeps the order and lets a null part be joined.
    part = F.coalesce(F.concat(F.lit("="), F.col("part").cast("string")), F.lit(""))
    named = rows.select(part.alias("part"), F.col("doc_id").cast("bigint"), "leaf", "claimed")
    named.write.parquet(f"{work_dir}/rows")
    named = spark.read.schema(_LEAVES).parquet(f"{work_dir}/rows").drop("block")
    # Ranges of the order are the blocks in which ranks are counted.
    named.repartitionByRange("part", "doc_id", "leaf").withColumn("block", F.spark_partition_id()).write.parquet(f"{work_dir}/ordered")
    ordered = spark.read.schema(_LEAVES).parquet(f"{work_dir}/ordered")
    counted = running_totals(
        ordered.withColumn("one", F.lit(1)), ["part"], ["doc_id", "leaf"], {"rank": "one"}, [F.col("block")], inclusive=False, group_totals={"n": "rank"}
    )
    counted.select("part", "doc_id", "leaf", "claimed", "rank", "n").write.parquet(f"{work_dir}/leaves")
    leaves = spark.read.schema("part string, doc_id bigint, leaf string, claimed string, rank bigint, n bigint").parquet(f"{work_dir}/leaves")

    largest, parts = leaves.agg(F.coalesce(F.max("n"), F.lit(0)), F.count_if(F.col("rank") == 0)).first()
    nodes = leaves.select("part", "rank", F.col("leaf").alias("digest"), "n")
    write_records(nodes, largest, f"{work_dir}/parts").write.parquet(f"{work_dir}/subroots")
    subroots = spark.read.schema("part string, digest string").parquet(f"{work_dir}/subroots")
    # One row per part of the dataset.
    ranked = subroots.select("part", (F.row_number().over(Window.orderBy("part")) - 1).cast("bigint").alias("rank"), "digest")
    tops = ranked.select(F.lit("").alias("part"), "rank", "digest", F.lit(parts).cast("bigint").alias("n"))
    last = write_records(tops, parts, f"{work_dir}/top").first()

    start = ranked.select("part", "rank", F.col("digest").alias("subroot")).withColumns(
        {"root": F.lit(last and last["digest"]).cast("string"), "steps": F.array().cast(_STEPS)}
    ).withColumn("digest", F.col("root"))
    descend(start, f"{work_dir}/top", range(_steps(parts) - 1, -1, -1)).drop("rank").write.parquet(f"{work_dir}/known")
    known = spark.read.schema(f"part string, subroot string, root string, digest string, steps {_STEPS}").parquet(f"{work_dir}/known")
    # Rows below one lowest record are requested together; only their number travels down.
    asked = leaves.groupBy("part", F.expr(f"rank - rank % {WIDTH}").alias("rank")).agg(
        F.collect_list(F.struct(F.expr(f"cast(rank % {WIDTH} as int)").alias("digit"), "doc_id", "claimed")).alias("rows")
    )
    requests = asked.select("part", "rank").join(known, "part")
    reached = descend(requests, f"{work_dir}/parts", range(_steps(largest) - 1, 0, -1)).join(asked, ["part", "rank"])
    if largest > 1:
        reached = reached.join(_records(spark, f"{work_dir}/parts", 0), "digest", "left")
    else:
        reached = reached.withColumns({"height": F.lit(0), "children": F.lit(None).cast("array<string>")})
    prove = F.udf(_prove, _PROOFS, useArrow=False)
    proved = reached.select("subroot", "root", F.inline(prove("digest", "height", "children", "steps", "rows")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document by the manifest of all, with one in seven claimed to hold one character more than it does."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    row = {name: F.col(name) for name in FIELDS}
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    claimed = row | {"n_chars": F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    rows = docs.select(F.col("lang").alias("part"), "doc_id", row_digest(row).alias("leaf"), row_digest(claimed).alias("claimed"))
    return prove_rows(rows, new_work_dir(spark, "manifest"))
