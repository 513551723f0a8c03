"""Near-duplicate vectors: an exact range join over pivot cells."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.components import Forest, connected_components
from docweave.llm.tables import ready, stored

# So many pivots at most go to every task; larger corpora have larger cells, compared in more blocks.
PIVOTS = 512
CELL_ROWS, BLOCK_ROWS = 8192, 4096
ROUNDING = 1e-6  # widens the cells' borders, never the links
CELL = ["label", "width", "pivot"]


def unit(vectors) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.array(list(vectors), np.float64)
    largest = np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares within range
    rows = rows / largest
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def comparable() -> Column:
    """Whether a row has an id, a label and a vector of finite numbers that are not all zero."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists(value, lambda x: x != 0)
    return F.coalesce(usable, F.lit(False))


def placed_in_cells(nodes: DataFrame, radius: float) -> DataFrame:
    """Add ``pivot`` and ``home``: each vector in its own cell, and in the cells it may have links into.

    A vector's own cell is that of the nearest pivot of its label.  If it lies within
    ``radius`` of a vector of cell ``p``, the triangle inequality puts ``p`` at most twice the
    radius farther from it than its own pivot; only such cells get it as a guest.
    """
    rate = min(1 / CELL_ROWS, PIVOTS / 2 / max(nodes.count(), 1))
    sample = nodes.filter(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int(rate * (1 << 30)))
    pivots: dict = {}
    for row in sample.orderBy(F.xxhash64("node"), "node").limit(PIVOTS).select("label", "embedding").collect():
        pivots.setdefault((row.label, len(row.embedding)), []).append(row.embedding)
    shared = nodes.sparkSession.sparkContext.broadcast({key: unit(found) for key, found in pivots.items()})

    def place(frames):
        for frame in frames:
            for key, group in frame.groupby(["label", "width"], sort=False):
                points = shared.value.get(key)
                if points is None:
                    yield group.assign(pivot=0, home=True)
                    continue
                away = np.sqrt(np.maximum(2 - 2 * unit(group["embedding"]) @ points.T, 0))
                row, pivot = np.nonzero(away <= away.min(axis=1)[:, None] + 2 * radius + ROUNDING)
                yield group.iloc[row].assign(pivot=pivot, home=pivot == away.argmin(axis=1)[row])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.mapInPandas(place, f"{columns}, pivot long, home boolean")


def linked(cell: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """For the vectors of one block pair: how many others they link to, and links that connect them."""
    own = cell[cell["own"]]
    other = cell[~cell["own"]]
    if own.empty or other.empty:
        return pd.DataFrame({"node": [], "links": [], "other": []}).astype("int64")
    a, b = unit(own["embedding"]), unit(other["embedding"]).T
    ids, others = own["node"].to_numpy(), other["node"].to_numpy()
    copies, forest = other["copies"].to_numpy(), Forest(len(ids) + len(others))
    links = np.zeros(len(ids), np.int64)
    for at in range(0, len(ids), 512):
        near = (a[at : at + 512] @ b >= cosine) & (ids[at : at + 512, None] != others)
        links[at : at + 512] = near @ copies
        row, column = np.nonzero(near)
        forest.link(row + at, column + len(ids))
    everyone, roots = np.concatenate([ids, others]), forest.roots()
    found = pd.DataFrame({"node": everyone, "links": np.concatenate([links, np.zeros(len(others), np.int64)]), "other": everyone[roots]})
    return found[(found["links"] > 0) | (found["node"] != found["other"])]


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``).

    Vectors of one label are linked if their cosine, in double precision, is ``cosine`` or
    more.  ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the vector that has it.  Vectors
    without a label, null or zero vectors and those with null or non-finite numbers link
    with nothing; vectors of different lengths never link.  Equal vectors are compared
    with others once, so large groups of copies cost little.  Repeated rows count as
    copies; rows without an id are kept by themselves and have no component.
    """
    ready(vectors.sparkSession)
    hashed = F.when(comparable(), F.xxhash64("label", "embedding")).alias("node")
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label").select("*", hashed), "vectors")
    classes = rows.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    nodes = stored(classes.withColumn("width", F.size("embedding")), "vector-nodes")

    placed = stored(placed_in_cells(nodes, float(np.sqrt(2 - 2 * cosine))), "vector-cells")
    # Blocks of a cell's own vectors meet blocks of all its vectors, each pair in a task of its own.
    blocks = placed.groupBy(*CELL).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    spread = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cut = placed.join(blocks, CELL).withColumn("block", block).withColumn("with", spread)
    own = cut.filter("home").select(*CELL, F.col("block").alias("i"), F.col("with").alias("j"), "node", "copies", "embedding", F.lit(True).alias("own"))
    others = cut.select(*CELL, F.col("with").alias("i"), F.col("block").alias("j"), "node", "copies", "embedding", F.lit(False).alias("own"))
    found = own.unionByName(others).groupBy(*CELL, "i", "j").applyInPandas(lambda cell: linked(cell, cosine), "node long, links long, other long")
    found = stored(found, "vector-links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    joined = nodes.select("node", "first", "copies").join(counts, "node", "left").join(component, "node", "left").select(
        "node", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    smallest = joined.groupBy("component").agg(F.min("first").alias("smallest"))
    return rows.select("vec_id", "node").join(joined.join(smallest, "component"), "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("smallest", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
