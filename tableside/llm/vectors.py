"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors of one label are sorted by their first principal component and cut into
tiles. Only tiles whose ranges lie close enough are compared, each pair of tiles
in a task of its own, so the work of one label spreads over the cluster. Within
a pair the leading components are multiplied first. What the remaining ones can
add is bounded by the norms of the vectors' remainders, and rows and columns
without a pair that can still reach the threshold are dropped step by step.

Equal vectors are compared once. A pair of tiles returns counts and a spanning
forest of its links instead of the links, so large groups of copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableside.llm.components import connected_components
from tableside.session import work_dir

TILE_ROWS = 2_000
FIRST_STEP = 8
ROUNDING = 1e-9
LAST_ID = (1 << 63) - 1


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows of norm 1, in double precision."""
    rows = np.stack(list(vectors)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of tiny and huge values in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Axes of largest spread over all unit vectors, by number of dimensions, largest first."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, group in batch.groupby("size")["embedding"]:
                rows = unit_rows(group)
                sums[size] = sums.get(size, 0) + rows.T @ rows
        for size, total in sums.items():
            yield pd.DataFrame({"size": size, "place": np.arange(total.size), "part": total.ravel()})

    rows = (vectors.select("size", "embedding").mapInPandas(products, "size int, place int, part double")
            .groupBy("size", "place").agg(F.sum("part").alias("total")).toPandas())
    return {int(size): np.linalg.eigh(group.sort_values("place")["total"].to_numpy().reshape(int(size), int(size)))[1][:, ::-1]
            for size, group in rows.groupby("size")}


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean matrix: which unit rows of ``a`` and ``b`` have a cosine of ``threshold`` or more."""
    turned_a, turned_b = a @ axes, b @ axes
    rows, columns = np.arange(len(a)), np.arange(len(b))
    sums, done, size = np.zeros((len(a), len(b))), 0, a.shape[1]
    linked = np.zeros((len(a), len(b)), bool)
    while len(rows) and len(columns):
        after = min(size, max(FIRST_STEP, 2 * done))
        sums += turned_a[rows, done:after] @ turned_b[columns, done:after].T
        rest_a, rest_b = (np.linalg.norm(turned[:, after:], axis=1) for turned in (turned_a[rows], turned_b[columns]))
        possible = sums + np.outer(rest_a, rest_b) >= threshold - ROUNDING
        if after == size:
            for i, j in np.argwhere(possible & (np.abs(sums - threshold) <= ROUNDING)):
                possible[i, j] = a[rows[i]] @ b[columns[j]] >= threshold  # too close to call after turning
            linked[np.ix_(rows, columns)] = possible
            break
        keep_rows, keep_columns = possible.any(axis=1), possible.any(axis=0)
        rows, columns, sums, done = rows[keep_rows], columns[keep_columns], sums[np.ix_(keep_rows, keep_columns)], after
    return linked


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links of a spanning forest between the rows and the columns of a boolean matrix."""
    links, free_rows, free_columns = [], linked.any(axis=1), np.ones(linked.shape[1], bool)
    for root in np.flatnonzero(free_rows):
        if not free_rows[root]:
            continue
        free_rows[root], waiting = False, [root]
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(linked[row] & free_columns):
                free_columns[column] = False
                links.append((row, column))
                new = np.flatnonzero(linked[:, column] & free_rows)
                free_rows[new] = False
                links.extend((other, column) for other in new)
                waiting.extend(new)
    return links


def compare_tiles(tiles: DataFrame, axes: dict[int, np.ndarray], threshold: float) -> DataFrame:
    """Links between the vectors of all tiles that lie close enough.

    ``tiles`` has ``tile``, ``label``, ``size``, ``lead`` (first component),
    ``node``, ``copies`` and ``embedding``. Returns ``node`` with a part of its
    number of ``links``, or with an ``other`` node that it is linked to.
    """
    reach = float(np.sqrt(2 - 2 * threshold)) + ROUNDING
    extent = tiles.groupBy("tile", "label", "size").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    a, b = extent.alias("a"), extent.alias("b")
    pairs = a.join(b, ["label", "size"]).where(
        (F.col("a.tile") <= F.col("b.tile")) & (F.col("b.low") - F.col("a.high") <= reach)
        & (F.col("a.low") - F.col("b.high") <= reach)).select(
        F.col("a.tile").alias("left"), F.col("b.tile").alias("right")).distinct()
    members = tiles.select("tile", "label", "size", "node.first", "node.print", "copies", "embedding")
    left, right = (members.join(pairs, members["tile"] == pairs[side]).drop("tile") for side in ("left", "right"))
    right = right.toDF(*right.columns)  # new column identities, since both sides come from one table

    def compare(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        counts, links = [], []
        same = len(one) > 0 and one["left"].iloc[0] == one["right"].iloc[0]
        others = dict(list(other.groupby(["label", "size"])))
        for key, a in one.groupby(["label", "size"]):
            if (b := others.get(key)) is None:
                continue
            if same:
                b = a
            linked = linked_pairs(unit_rows(a["embedding"]), unit_rows(b["embedding"]), axes[key[1]], threshold)
            if same:
                np.fill_diagonal(linked, False)
            nodes, partners = (list(zip(table["first"], table["print"])) for table in (a, b))
            counts += zip(nodes, (linked @ b["copies"].to_numpy()).tolist())
            if not same:
                counts += zip(partners, (a["copies"].to_numpy() @ linked).tolist())
            links += [(*nodes[i], 0, True, *partners[j]) for i, j in spanning_links(linked)]
        rows = [(*node, count, False, *node) for node, count in counts if count] + links
        return pd.DataFrame(rows, columns=["first", "print", "links", "linked", "other_first", "other_print"])

    found = left.groupBy("left", "right").cogroup(right.groupBy("left", "right")).applyInPandas(
        compare, "first long, print long, links long, linked boolean, other_first long, other_print long")
    return found.select(
        F.struct("first", "print").alias("node"), "links",
        F.when(F.col("linked"), F.struct(F.col("other_first").alias("first"), F.col("other_print").alias("print")))
        .alias("other"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Near-duplicates among embeddings of equal ``label``.

    Vectors link when their cosine is ``threshold`` or more. Returns one row per
    input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable over links) and ``kept``
    (whether it is that one). Vectors that are null, empty or zero or hold null,
    infinite or NaN components link with nothing, as do rows without a label and
    vectors of different length. A null ``vec_id`` comes after all others. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("usable"))
    first = F.min(F.coalesce("vec_id", F.lit(LAST_ID))).alias("first")
    classes = (rows.where("usable").groupBy("label", "embedding").agg(first, F.count("*").alias("copies"))
               .select("label", "embedding", "copies", F.size("embedding").alias("size"),
                       F.struct("first", F.xxhash64("label", "embedding").alias("print")).alias("node")).checkpoint())
    axes = principal_axes(classes)

    @F.pandas_udf("double")
    def lead(embeddings: pd.Series) -> pd.Series:
        return pd.Series([float(unit_rows([row])[0] @ axes[len(row)][:, 0]) for row in embeddings], dtype=float)

    n_tiles = max(1, -(-classes.count() // TILE_ROWS))
    tiles = (classes.withColumn("lead", lead("embedding")).repartitionByRange(n_tiles, "label", "size", "lead", "node")
             .withColumn("tile", F.spark_partition_id()).checkpoint())
    found = compare_tiles(tiles, axes, threshold).checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = (classes.join(counts, "node", "left").join(roots, "node", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root.first", "node.first").alias("root"), F.lit(True).alias("usable")))
    component = F.when(F.col("root").isNull(), F.col("vec_id")).otherwise(F.nullif("root", F.lit(LAST_ID)))
    return (rows.join(known, ["label", "embedding", "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates in the whole ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
