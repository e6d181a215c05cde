"""Exact range join of embedding vectors by angle.

Pivot vectors cut each label's vectors into cells of nearest pivots. A vector is
also copied into every other cell that may hold one of its neighbours; the
triangle inequality on angles says which. Each cell is then joined on its own, in
blocks of bounded size, and only counts and a spanning forest of the links leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import cut, read_table, stored
from daybook.llm.components import connected_components

# One pivot for so many vectors, and no more pivots than that in all: they travel with every task.
ROWS_PER_PIVOT, MAX_PIVOTS = 8192, 512
# Most vectors on either side of one block.
BLOCK = 2048


def _angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ pivots.T, -1.0, 1.0))


def forest(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Edges that connect what the links of one block connect: every linked vector to its smallest reachable key."""
    rows, columns = links.any(axis=1), links.any(axis=0)
    links, left, right = links[rows][:, columns], left[rows], right[columns]
    if not links.size:
        return pd.DataFrame({"src": left[:0], "dst": left[:0]})
    top = np.iinfo(np.int64).max
    by_row, by_column = left.copy(), right.copy()
    while True:
        rows_now = np.minimum(by_row, np.where(links, by_column, top).min(axis=1))
        columns_now = np.minimum(by_column, np.where(links, rows_now[:, None], top).min(axis=0))
        if (rows_now == by_row).all() and (columns_now == by_column).all():
            break
        by_row, by_column = rows_now, columns_now
    edges = pd.DataFrame({"src": np.concatenate([left, right]), "dst": np.concatenate([by_row, by_column])})
    return edges[edges.src != edges.dst].drop_duplicates()


def _block(blocks: str) -> Column:
    """The block that a vector falls in."""
    return F.pmod(F.xxhash64("node"), F.col(blocks))


def _every(blocks: str) -> Column:
    """All blocks of the other side."""
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _join_block(min_cosine: float):
    def join(block: pd.DataFrame) -> pd.DataFrame:
        home, near = block[block.home], block[~block.home]
        if home.empty or near.empty:
            return pd.DataFrame({"src": [], "dst": [], "links": []}).astype("int64")
        left, right = home.node.to_numpy(), near.node.to_numpy()
        links = np.stack(home.unit.to_list()) @ np.stack(near.unit.to_list()).T >= min_cosine
        links &= left[:, None] != right[None, :]
        counts = pd.DataFrame({"src": left, "dst": left, "links": links @ near.copies.to_numpy()})
        return pd.concat([counts[counts.links > 0], forest(links, left, right).assign(links=0)]).astype("int64")

    return join


def embedding_links(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", min_cosine: float = 0.93
) -> DataFrame:
    """Number of direct links and group of every vector.

    Two vectors of one label are linked if their cosine is at least
    ``min_cosine``. Returns ``key``, ``n_links`` and ``component_id`` (smallest key
    reachable over links), one row per input row. Vectors that are null, empty,
    zero or hold a null, NaN or infinite component link with nothing, nor do those
    without a label; so do vectors of different lengths. Keys must be integers.
    """
    spark = vectors.sparkSession
    parts = F.col(vector).cast("array<double>")
    norm = F.sqrt(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.select(F.col(key).cast("long").alias("_key"), F.col(label).alias("_label"), F.col(vector).alias("_vector"))
    # A null component makes the sum null, NaN and infinity make it NaN or infinite.
    usable = vectors.select(F.col(key).cast("long").alias("node"), F.col(label).alias("_label"), F.col(vector).alias("_vector"), parts.alias("parts"), norm.alias("norm")).where(
        "_label is not null and node is not null and norm > 0 and norm < double('infinity')"
    )
    # Equal vectors are one node with a number of copies.
    nodes = cut(
        usable.groupBy("_label", "_vector")
        .agg(F.min("node").alias("node"), F.count("*").alias("copies"), F.first("parts").alias("parts"), F.first("norm").alias("norm"))
        .select(
            "node",
            "copies",
            "_vector",
            "_label",
            F.struct(F.col("_label"), F.size("parts").alias("width")).alias("space"),
            F.expr("transform(parts, x -> x / norm)").alias("unit"),
        )
    )
    n_nodes = nodes.count()
    chosen = (
        nodes.select(F.to_json("space").alias("space"), "unit", "node")
        .orderBy(F.xxhash64("node"), "node")
        .limit(min(MAX_PIVOTS, n_nodes // ROWS_PER_PIVOT))
        .collect()
    )
    pivots: dict[str, tuple[list[int], np.ndarray]] = {}
    for space in {row.space for row in chosen}:
        own = [i for i, row in enumerate(chosen) if row.space == space]
        pivots[space] = own, np.array([chosen[i].unit for i in own])

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["cell"], batch["angle"] = -1, 0.0  # labels without a pivot are one cell
            for space, own in batch.groupby("space").groups.items():
                if space in pivots:
                    angles = _angles(np.stack(batch.loc[own, "unit"].to_list()), pivots[space][1])
                    batch.loc[own, "cell"] = np.array(pivots[space][0])[angles.argmin(axis=1)]
                    batch.loc[own, "angle"] = angles.min(axis=1)
            yield batch

    flat = nodes.select("node", "copies", F.to_json("space").alias("space"), "unit")
    homes = cut(flat.mapInPandas(nearest, "node long, copies long, space string, unit array<double>, cell long, angle double"))
    reach = {row.cell: row.reach for row in homes.where("cell >= 0").groupBy("cell").agg(F.max("angle").alias("reach")).collect()}
    limit = float(np.arccos(min_cosine)) + 1e-9

    def copied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["cells"] = [[cell] for cell in batch.cell]
            for space, own in batch.groupby("space").groups.items():
                if space in pivots:
                    ids, units = pivots[space]
                    angles = _angles(np.stack(batch.loc[own, "unit"].to_list()), units)
                    near = angles <= np.minimum(
                        np.array([reach.get(i, -np.inf) for i in ids])[None, :] + limit,
                        batch.loc[own, "angle"].to_numpy()[:, None] + 2 * limit,
                    )
                    batch.loc[own, "cells"] = pd.Series([np.array(ids)[row].tolist() for row in near], index=own)
            yield batch[["node", "copies", "space", "unit", "cells"]]

    near = homes.mapInPandas(copied, "node long, copies long, space string, unit array<double>, cells array<long>").select(
        "node", "copies", "space", "unit", F.explode("cells").alias("cell")
    )
    n_home = homes.groupBy("space", "cell").agg(F.count("*").alias("n_home"))
    n_near = near.groupBy("space", "cell").agg(F.count("*").alias("n_near"))
    sizes = stored(
        n_near.join(n_home, ["space", "cell"]).select(
            "space",
            "cell",
            F.ceil(F.col("n_home") / BLOCK).alias("home_blocks"),
            F.ceil(F.col("n_near") / BLOCK).alias("near_blocks"),
        )
    )
    columns = ["space", "cell", "node", "copies", "unit"]
    sides = (
        homes.join(sizes, ["space", "cell"])
        .select(*columns, F.lit(True).alias("home"), _block("home_blocks").alias("i"), _every("near_blocks").alias("j"))
        .unionByName(
            near.join(sizes, ["space", "cell"]).select(
                *columns, F.lit(False).alias("home"), _block("near_blocks").alias("j"), _every("home_blocks").alias("i")
            )
        )
    )
    joined = cut(
        sides.groupBy("space", "cell", "i", "j").applyInPandas(_join_block(min_cosine), "src long, dst long, links long")
    )
    counts = joined.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(joined.where("links = 0").select("src", "dst"))
    described = (
        nodes.join(counts, "node", "left")
        .join(groups, "node", "left")
        .select(
            F.col("_label"),
            F.col("_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return rows.join(described, ["_label", "_vector"], "left").select(
        F.col("_key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "_key").alias("component_id"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding: same label and cosine of at least 0.93."""
    links = embedding_links(read_table(spark, folder, "embeddings"))
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))
