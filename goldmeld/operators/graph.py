"""Connected components by hooking and contraction.

In each pass every vertex hooks onto its smallest neighbour, the resulting trees
are flattened by pointer jumping, and each tree becomes one vertex of the next
pass.  Every vertex that still has an edge disappears into another or absorbs
one, so the number of vertices at least halves from pass to pass: a chain of n
records needs about log2(n) steps, however its ids are ordered, and there is no
limit on the number of passes.  Parents are never larger than their children, so
a component ends up labelled with its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldmeld.sources.store import materialize


def flatten(parents: DataFrame) -> DataFrame:
    """Point every ``id`` at the root of its tree; ``parents`` has ``id, root`` and
    one row per vertex, roots included."""
    while True:
        above = parents.select(F.col("id").alias("root"), F.col("root").alias("_next"))
        jumped = materialize(
            parents.join(above, "root").select(
                "id", F.col("_next").alias("root"), (F.col("_next") != F.col("root")).alias("_moved")
            )
        )
        parents = jumped.drop("_moved")
        if jumped.where("_moved").isEmpty():
            return parents


def component_labels(edges: DataFrame) -> DataFrame:
    """``id, label`` for every vertex with an edge to another vertex; ``label`` is the
    smallest id of its component.  ``edges`` has columns ``a`` and ``b``; direction
    and repeats do not matter, and rows with a NULL end are ignored."""
    ends = edges.select("a", "b").where("a != b")
    links = materialize(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = None
    while not links.isEmpty():
        hooks = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
        roots = flatten(hooks.select("id", F.least("id", "root").alias("root")))
        if labels is None:
            labels = roots.withColumnRenamed("root", "label")
        else:
            moved = roots.select(F.col("id").alias("label"), "root")
            labels = materialize(
                labels.join(moved, "label", "left").select("id", F.coalesce("root", "label").alias("label"))
            )
        links = materialize(
            links.join(roots.select(F.col("id").alias("a"), F.col("root").alias("_a")), "a")
            .join(roots.select(F.col("id").alias("b"), F.col("root").alias("_b")), "b")
            .where("_a != _b")
            .select(F.col("_a").alias("a"), F.col("_b").alias("b"))
            .distinct()
        )
    return labels if labels is not None else links.select(F.col("a").alias("id"), F.col("b").alias("label"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, group_id, group_size`` for every vertex; ``group_id`` is the smallest id
    of its component, and a vertex without edges is a group of its own."""
    grouped = vertices.select("id").distinct().join(component_labels(edges), "id", "left").select(
        "id", F.coalesce("label", "id").alias("group_id")
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("id", "group_id", "group_size")
