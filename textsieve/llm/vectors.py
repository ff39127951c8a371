"""Nearest vectors by cosine, with candidates given up early.

Vectors are dealt to lists by their nearest centre, and a query looks into the
lists nearest to it. Within a list, all vectors are turned by one random
rotation, so that any first dimensions tell about the whole distance, and
compared column block by column block. After each block a test drops the
candidates whose distance so far is too large to end among the nearest.
What remains is scored exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.session import new_work_dir

#: Vectors that the index is fitted on, at most; every vector is indexed.
SAMPLE = 20_000
#: Lists at most; otherwise there are half as many as the square root of all vectors.
LISTS = 1024
#: Share of the sample's true neighbours that the probed lists must hold.
RECALL = 0.97
#: Columns compared between two tests, and how many standard deviations a test allows.
COLUMNS, ALLOWED = 16, 2.5
#: Vectors, or queries, of a list that one task compares.
BLOCK = 4096


@dataclass(frozen=True)
class VectorIndex:
    """Centres of the lists, the rotation and how many lists a query probes."""

    centres: np.ndarray
    rotation: np.ndarray
    probes: int

    def nearest_lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` lists nearest to each vector."""
        return np.argsort(-_unit(vectors) @ self.centres.T, axis=1, kind="stable")[:, :count]


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def fit_index(sample: np.ndarray, lists: int, neighbours: int, recall: float = RECALL) -> VectorIndex:
    """Fit centres by k-means on sample vectors, and the probes that find ``recall`` of the sample's own neighbours."""
    draw = np.random.default_rng(7)
    vectors = _unit(sample)
    centres = vectors[draw.choice(len(vectors), min(lists, len(vectors)), replace=False)]
    for _ in range(8):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        lengths = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    rotation = np.linalg.qr(draw.normal(size=(vectors.shape[1],) * 2))[0]
    index = VectorIndex(centres, rotation, len(centres))
    asked = draw.choice(len(vectors), min(400, len(vectors)), replace=False)
    near = vectors[asked] @ vectors.T
    near[np.arange(len(asked)), asked] = -2
    true = np.argsort(-near, axis=1)[:, :neighbours]
    own = (vectors @ centres.T).argmax(1)
    order = index.nearest_lists(vectors[asked], len(centres))
    place = np.argsort(order, axis=1)
    reached = np.sort(np.take_along_axis(place, own[true], 1).ravel())
    return VectorIndex(centres, rotation, int(reached[min(len(reached) - 1, int(recall * len(reached)))]) + 1)


def _best(query: np.ndarray, distance: np.ndarray, ties: np.ndarray, count: int) -> np.ndarray:
    """Places of each query's ``count`` smallest distances, ties by ``ties``."""
    order = np.lexsort((ties, distance, query))
    sorted_query = query[order]
    first = np.searchsorted(sorted_query, sorted_query, "left")
    return order[np.arange(len(order)) - first < count]


def scan_list(queries: np.ndarray, vectors: np.ndarray, same: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that may be among a query's ``count`` nearest, by unit vectors in rotated columns.

    ``same`` gives for each query the id that it may not find, beside the vectors' ids.
    """
    own, ids = same
    size = queries.shape[1]
    found_q, found_v, found_d = (np.zeros(0, t) for t in (np.int64, np.int64, float))
    worst = np.full(len(queries), np.inf)
    for start in range(0, len(vectors), 512):
        part = vectors[start : start + 512]
        distance = np.zeros((len(queries), len(part)))
        q, v = np.nonzero(own[:, None] != ids[None, start : start + 512])
        so_far = np.zeros(len(q))
        for column in range(0, size, COLUMNS):
            a, b = queries[:, column : column + COLUMNS], part[:, column : column + COLUMNS]
            if 4 * len(q) > distance.size:
                distance = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
                so_far += distance[q, v]
            else:
                gap = a[q] - b[v]
                so_far += (gap * gap).sum(1)
            seen = min(size, column + COLUMNS)
            if seen < size:
                # A rotated vector's first columns hold their share of the distance, give or take.
                limit = worst * seen / size * (1 + ALLOWED / np.sqrt(seen)) ** 2
            else:
                limit = worst + 1e-9
            alive = so_far <= limit[q] + 1e-12
            q, v, so_far = q[alive], v[alive], so_far[alive]
        found_q, found_v = np.concatenate([found_q, q]), np.concatenate([found_v, v + start])
        found_d = np.concatenate([found_d, so_far])
        # Rounding must not decide between equal vectors, so those just beyond the last place stay too.
        top = _best(found_q, found_d, found_v, count)
        full = np.flatnonzero(np.bincount(found_q[top], minlength=len(queries)) >= count)
        last = np.zeros(len(queries))
        np.maximum.at(last, found_q[top], found_d[top])
        worst[full] = last[full]
        stay = found_d <= worst[found_q] + 1e-9
        found_q, found_v, found_d = found_q[stay], found_v[stay], found_d[stay]
    return found_q, found_v


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector has numbers only, not all zero, and the given length."""
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = number & F.exists(vector, lambda x: x != 0)
    return F.coalesce(usable & (F.size(vector) == size) if size else usable, F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, count: int, work_dir: str) -> DataFrame:
    """Each query's ``count`` nearest vectors by cosine: query_id, rank from 1, vec_id, score.

    Both tables hold (vec_id, embedding); a query doesn't find its own id. Ties go
    to the smaller vec_id. Vectors that are null, zero, of another length than most
    or with a null or non-finite component take no part; repeated queries count once.
    The index is fitted on a bounded sample and holds every vector; ``work_dir`` is a
    new shared folder for its lists.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>").alias("v"))

    usable = clean(vectors).where(_usable(F.col("v")))
    sizes = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = usable.where(F.size("v") == sizes["size"])
    sampled = usable.orderBy(F.xxhash64("id", "v")).limit(SAMPLE).select("v").toArrow()
    lists = int(np.clip(np.sqrt(sizes["count"]) / 2, 1, LISTS))
    index = fit_index(_matrix(sampled.column("v")), lists, count)

    # Of equal vectors only the first few ids can be an answer: as many as asked for, and the query's own.
    equal = Window.partitionBy("v").orderBy("id")
    firsts = usable.distinct().withColumn("n", F.row_number().over(equal)).where(F.col("n") <= count + 1).select("id", "v")

    def dealt(df: DataFrame, lists_each: int, name: str) -> tuple[DataFrame, Column]:
        """Rows with each of their lists, and the blocks that each list's rows are dealt to."""

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    chosen = index.nearest_lists(_matrix(batch.column(1)), lists_each)
                    rows = batch.take(pa.array(np.repeat(np.arange(len(batch)), lists_each)))
                    yield pa.RecordBatch.from_arrays([pa.array(chosen.ravel().astype(np.int32)), *rows.columns], ["list", "id", "v"])

        df.mapInArrow(deal, "list int, id bigint, v array<double>").write.parquet(f"{work_dir}/{name}")
        rows = spark.read.schema("list int, id bigint, v array<double>").parquet(f"{work_dir}/{name}")
        held = dict(rows.groupBy("list").count().collect())
        blocks = [str(-(-held.get(i, 1) // BLOCK)) for i in range(len(index.centres))]
        return rows, F.get(F.split(F.lit(",".join(blocks)), ",").cast("array<int>"), F.col("list"))

    asked = clean(queries).where(_usable(F.col("v"), sizes["size"])).distinct()
    listed, vector_blocks = dealt(firsts, 1, "vectors")
    probing, query_blocks = dealt(asked, index.probes, "queries")

    def spread(rows: DataFrame, own: Column, others: Column, names: list[str], asks: bool) -> DataFrame:
        """Each row in one block of its own kind, beside every block of the other kind."""
        return rows.select(
            "list", F.pmod(F.xxhash64("id"), own).cast("int").alias(names[0]),
            F.explode(F.sequence(F.lit(0), others - 1)).alias(names[1]), F.lit(asks).alias("asks"), "id", "v",
        )

    both = spread(listed, vector_blocks, query_blocks, ["vector_block", "query_block"], False).unionByName(
        spread(probing, query_blocks, vector_blocks, ["query_block", "vector_block"], True)
    )

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, original = table.column("id").to_numpy(), _matrix(table.column("v"))
        query_ids, vector_ids = ids[asks], ids[~asks]
        empty = pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], ["query_id", "vec_id", "score"])
        if not len(query_ids) or not len(vector_ids):
            return empty
        turned = _unit(original) @ index.rotation
        parts = [empty]
        for at in range(0, len(query_ids), 256):
            own = query_ids[at : at + 256]
            q, v = scan_list(turned[asks][at : at + 256], turned[~asks], (own, vector_ids), count)
            a, b = original[asks][at : at + 256][q], original[~asks][v]
            score = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
            top = _best(q, -score, vector_ids[v], count)
            parts.append(pa.table([pa.array(own[q[top]]), pa.array(vector_ids[v[top]]), pa.array(score[top])], ["query_id", "vec_id", "score"]))
        return pa.concat_tables(parts)

    found = both.groupBy("list", "vector_block", "query_block").applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5, new_work_dir(spark, "vectors"))
