"""Near-duplicate embeddings, exactly, by comparing cover trees.

A cover tree's nodes hold vectors within a radius of a centre, and the radii
halve from level to level.  Two trees are walked together: if the centres of
two nodes are further apart than both radii and the threshold together, no
pair between them can be near, and both are left with all that is below them.

No task could hold the tree of a large label, so its vectors are first dealt to
the nearest of many centres.  A vector visits the cell of another centre only if
it is near enough to the plane halfway between the two, since whatever is dealt
to the other centre lies beyond that plane.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components, small_components
from .vectors import matrix, usable
from .workspace import stored

#: Vectors of one tree, about; also one vector in so many is a centre.
BLOCK = 2048
#: A node of the tree holds more vectors than this; fewer are cheaper to compare one by one than to walk.
LEAF = 64
#: Distances between vectors and centres that are held at once.
HELD = 4_000_000
#: Rounded cosines put the distance of nearly equal vectors, and so a radius, wrong by some 1e-8.
SLACK = 1e-6


@dataclass
class Node:
    """A centre, how far its vectors are from it at most, and what they are dealt to: nodes, or single vectors where few are close."""

    centre: int
    radius: float
    single: np.ndarray
    below: list[Node]


def distances(cosines: np.ndarray) -> np.ndarray:
    """Between unit vectors, from their cosines."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    rows = matrix(column)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cover_tree(unit: np.ndarray, members: np.ndarray, reach: float = 1.0) -> Node:
    """The tree of some unit vectors; children lie within ``reach`` of their centres.

    A vector that no earlier centre reaches is the next one.  Centres are sought
    among a few vectors at a time, so that one product gives all their cosines.
    """
    node = Node(int(members[0]), float(distances(unit[members] @ unit[members[0]]).max()), members, [])
    # Vectors this close are told apart one by one.
    if len(members) <= LEAF or reach <= 1e-3:
        return node
    single, left = [], members
    while len(left):
        near = distances(unit[left[:LEAF]] @ unit[left].T) <= reach
        np.fill_diagonal(near, True)
        centres: list[int] = []
        for k in range(len(near)):
            if not near[centres, k].any():
                centres.append(k)
        dealt, child = near[centres].any(axis=0), near[centres].argmax(axis=0)
        large = np.bincount(child[dealt], minlength=len(centres)) > LEAF
        single.append(left[dealt & ~large[child]])
        node.below += [cover_tree(unit, left[dealt & (child == c)], reach / 2) for c in np.flatnonzero(large)]
        left = left[~dealt]
    node.single = np.concatenate(single)
    return node


def near_pairs(a: Node, b: Node, unit_a: np.ndarray, unit_b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a vector below ``a`` and one below ``b`` with a cosine of at least ``least``.

    Cosines are worked out only between what lies below nodes that may hold such a pair.
    """
    limit, found, open_pairs = float(distances(np.array(least))) + SLACK, [], [(a, b)]

    def reached(single: np.ndarray, unit: np.ndarray, node: Node, centre: np.ndarray) -> Node:
        """The single vectors that may be near one below the node."""
        return Node(node.centre, node.radius, single[distances(unit[single] @ centre) <= node.radius + limit], [])

    while open_pairs:
        a, b = open_pairs.pop()
        i, j = np.nonzero(unit_a[a.single] @ unit_b[b.single].T >= least)
        found.append((a.single[i], b.single[j]))
        open_pairs += [(reached(a.single, unit_a, y, unit_b[y.centre]), y) for y in b.below if len(a.single)]
        open_pairs += [(x, reached(b.single, unit_b, x, unit_a[x.centre])) for x in a.below if len(b.single)]
        open_pairs += [(x, y) for x in a.below for y in b.below
                       if distances(unit_a[x.centre] @ unit_b[y.centre]) <= x.radius + y.radius + limit]
    return tuple(np.concatenate(x) for x in zip(*found))


def _compare(rows: pa.Table, least: float) -> pa.Table:
    """Links between two blocks or within one: for each vector their number, and the first vector of its cluster."""
    own = np.flatnonzero(rows["block"].to_numpy() == rows["low"].to_numpy())
    other = np.flatnonzero(rows["block"].to_numpy() == rows["high"].to_numpy())
    nodes, copies, unit = rows["node"].to_numpy(), rows["copies"].to_numpy(), unit_vectors(rows["vector"])
    links, root = np.zeros(len(nodes), "i8"), np.arange(len(nodes))
    if len(own) and len(other):
        within = rows["low"][0] == rows["high"][0]
        tree = cover_tree(unit[own], np.arange(len(own)))
        a, b = near_pairs(tree, tree if within else cover_tree(unit[other], np.arange(len(other))), unit[own], unit[other], least)
        a, b = own[a], other[b]
        a, b = a[a != b], b[a != b]
        np.add.at(links, a, copies[b])
        if not within:
            np.add.at(links, b, copies[a])
        root = small_components(len(nodes), a, b)
    linked = links > 0
    return pa.table({"node": nodes[linked], "links": links[linked], "root": nodes[root][linked]})


def _deal(rows: pa.Table, centres: pa.Table, least: float) -> pa.Table:
    """Each vector's nearest centre, and the earlier centres whose cells may hold a vector near it."""
    centres = centres.sort_by("centre")
    names, middle, unit = centres["centre"].to_numpy(), unit_vectors(centres["vector"]), unit_vectors(rows["vector"])
    limit, step = float(distances(np.array(least))), max(1, HELD // len(names))
    home, visits = [np.empty(0, "i8")], []
    for start in range(0, len(unit), step):
        alike = unit[start:start + step] @ middle.T
        nearest = alike.argmax(axis=1)
        # How far a vector is from the plane between two centres: the cosines' difference over the centres' distance.
        lead = alike[np.arange(len(alike)), nearest][:, None] - alike
        near = (lead <= limit * distances(middle[nearest] @ middle.T) + SLACK) & (np.arange(len(names)) < nearest[:, None])
        home.append(names[nearest])
        visits += [names[n] for n in near]
    return pa.table({"node": rows["node"], "copies": rows["copies"], "vector": rows["vector"], "home": np.concatenate(home),
                     "visits": pa.array(visits, pa.list_(pa.int64()))})


def in_cells(vectors: DataFrame, least: float) -> DataFrame:
    """(group, node, copies, vector, home, visits): the cells of its group in which each vector is to be compared."""
    sizes = vectors.groupBy("group").agg(F.min("node").alias("first"), F.ceil(F.count("*") / (4 * BLOCK)).alias("slices"))
    rows = vectors.join(sizes, "group")
    chosen = (F.pmod(F.xxhash64("node", F.lit("centre")), F.lit(BLOCK)) == 0) | (F.col("node") == F.col("first"))
    # New names for equal columns, so that Spark can tell the two sides apart.
    centres = rows.where(chosen).select(F.col("group").alias("group"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
                                        F.col("node").alias("centre"), F.col("vector").alias("vector"))
    sliced = rows.select("group", F.pmod(F.xxhash64("node"), F.col("slices")).alias("slice"), "node", "copies", "vector")

    def deal(key: tuple, rows: pa.Table, centres: pa.Table) -> pa.Table:
        dealt = _deal(rows, centres, least) if len(rows) else rows.select([]).slice(0, 0)
        return dealt.add_column(0, "group", pa.array([key[0].as_py()] * len(dealt), pa.int64()))

    kind = vectors.schema["vector"].dataType.simpleString()
    return sliced.groupBy("group", "slice").cogroup(centres.groupBy("group", "slice")).applyInArrow(
        deal, f"group long, node long, copies long, vector {kind}, home long, visits array<long>")


def in_pairs_of_blocks(dealt: DataFrame) -> DataFrame:
    """Cut each cell into blocks, and copy its rows to every pair of blocks that must be compared.

    The vectors at home in a cell are compared with each other and with the
    visitors, but the visitors not among themselves.
    """
    placed = dealt.select("group", F.explode(F.concat(F.array("home"), "visits")).alias("cell"), "home", "node", "copies", "vector")
    at_home = F.col("cell") == F.col("home")
    counts = dealt.select("group", F.explode(F.concat(F.array("home"), "visits")).alias("cell"), "home").groupBy("group", "cell").agg(
        F.ceil(F.count_if(at_home) / BLOCK).alias("homes"), F.ceil(F.count_if(~at_home) / BLOCK).alias("guests"))
    spot = F.xxhash64("node")
    block = F.when(at_home, F.pmod(spot, F.col("homes"))).otherwise(F.col("homes") + F.pmod(spot, F.col("guests")))
    last = F.when(at_home, F.col("homes") + F.col("guests")).otherwise(F.col("homes")) - 1
    met = placed.join(counts, ["group", "cell"]).where("homes > 0").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return met.select("group", "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "node", "copies", "vector")


def near_duplicates(df: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) of every row; ``key`` is an integer.

    Rows with equal labels are linked if their cosine is at least ``least``.
    n_links counts a row's links, component_id is the smallest key that links
    lead to, the row's own included, and kept marks the rows that have it.
    Rows without a label, and vectors that are null, empty, zero or hold null or
    non-finite components, have no links.  Equal vectors are compared once.
    Vectors are compared only in cells that may hold one near them, so clustered
    vectors need far less work than all pairs; a large cell is cut into blocks.
    """
    rows = df.select(F.col(key).alias("_key"), F.col(label).alias("_label"), F.col(vector).alias("_vector"))
    fit = F.col("_label").isNotNull() & F.col("_key").isNotNull() & usable("_vector") & F.exists("_vector", lambda x: x != 0)
    equal = rows.where(fit).groupBy("_label", "_vector").agg(F.min("_key").cast("long").alias("node"), F.count("*").alias("copies"))
    equal = stored(equal.withColumn("group", F.xxhash64("_label", F.size("_vector"))), "vectors")
    dealt = stored(in_cells(equal.select("group", "node", "copies", F.col("_vector").alias("vector")), least), "cells")
    found = stored(in_pairs_of_blocks(dealt).groupBy("group", "cell", "low", "high").applyInArrow(
        lambda table: _compare(table, least), "node long, links long, root long"), "links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.where("node != root"), "node", "root")
    classes = equal.join(counts, "node", "left").join(roots, "node", "left").select(
        "_label", "_vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    linked = rows.where(fit).join(classes, ["_label", "_vector"]).select("_key", "n_links", "component_id")
    alone = rows.where(~fit).select("_key", F.lit(0).cast("long").alias("n_links"), F.col("_key").cast("long").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("_key").alias(key), "n_links", "component_id", F.coalesce(F.col("_key") == F.col("component_id"), F.lit(True)).alias("kept"))
