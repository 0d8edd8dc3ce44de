"""Reachability between members that share items, such as users and devices or actors and films.

The graph stays bipartite, with one row per member and item; it is never expanded into all member
pairs. Every step is materialized to shared scratch storage, which truncates query plans and lets a
job survive executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from factfold.functions.nulls import all_not_null
from factfold.operators.joins import KeyFilter, broadcast_enrich
from factfold.operators.skew import HotKeys, salted_join
from factfold.runtime.workspace import intermediate_steps, materialize, new_scratch_path

# BFS levels between prunings of visited members' edges, so deep searches scan only what remains.
_PRUNING_INTERVAL = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to every ``node`` in the edge list ``node, other``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the smallest hash among itself and its neighbours. Each new hash shrinks any graph by a
    constant factor, so a chain takes logarithmically many iterations. Each hash is used twice,
    which fully collapses a star graph.
    """
    with intermediate_steps(edges.sparkSession) as store:
        merges = []
        while not merges or not edges.isEmpty():
            targets = store(_select_merge_targets(edges, seed=len(merges) // 2))
            merge = targets.drop("degree"), HotKeys.from_counts(
                targets, "node", "degree"
            )
            merges.append(merge)
            edges = store(_contract_edges(edges, *merge))

        labels, _ = merges.pop()
        for targets, hot_keys in reversed(merges):
            joined = salted_join(
                targets.toDF("origin", "node"), labels, ["node"], "left", hot_keys
            )
            labels = joined.select("origin", coalesce("label", "node")).toDF(
                "node", "label"
            )
        return materialize(labels)


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's merge target as ``label``, along with the node's ``degree``."""
    node = col("node")
    other = col("other")
    salt = lit(seed)
    target = when(xxhash64(salt, other) < xxhash64(salt, node), other).otherwise(node)
    symmetric = edges.select(
        stack(lit(2), node, other, other, node).alias("node", "other")
    )
    return symmetric.groupBy("node").agg(
        min_by(target, xxhash64(salt, target)).alias("label"),
        F.count("*").alias("degree"),
    )


def _contract_edges(
    edges: DataFrame, targets: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace both endpoints with their labels, then drop self-loops and duplicate edges."""

    def relabel_and_swap(pairs: DataFrame) -> DataFrame:
        labelled = salted_join(pairs, targets, ["node"], "inner", hot_keys)
        return labelled.select("other", "label").toDF("node", "other")

    remaining = relabel_and_swap(relabel_and_swap(edges)).filter(
        col("node") != col("other")
    )
    ordered = remaining.select(least("node", "other"), greatest("node", "other"))
    return ordered.toDF("node", "other").distinct()


def find_connected_groups(edges: DataFrame, member: str, item: str) -> DataFrame:
    """Group members that are transitively connected by shared items. Null items connect nothing.

    Returns each member with its group's smallest member as ``group_id``, and the group's
    ``members`` and ``items`` counts.
    """
    is_anchor = col(member) == col("_anchor")
    with intermediate_steps(edges.sparkSession) as store:
        pairs = store(
            edges.filter(all_not_null(member)).select(member, item).distinct()
        )
        # Link each member to the item's smallest member, connecting them all with one edge each.
        anchors = pairs.groupBy(item).agg(F.min(member).alias("_anchor"))
        anchor_edges = store(
            salted_join(pairs, anchors, [item], "left").select(member, "_anchor")
        )
        labels = connected_components(
            anchor_edges.filter(~is_anchor).toDF("node", "other")
        )
        members = materialize(
            anchor_edges.groupBy(member)
            .agg(count_if(is_anchor).alias("items"))
            .join(labels.withColumnRenamed("node", member), member, "left")
            .withColumn("label", coalesce("label", member))
        )
    groups = members.groupBy("label").agg(
        F.min(member).alias("group_id"),
        F.count("*").alias("members"),
        F.sum("items").alias("items"),
    )
    return salted_join(members.select("label", member), groups, ["label"]).drop("label")


def compute_shortest_distances(
    edges: DataFrame, member: str, item: str, sources: DataFrame
) -> DataFrame:
    """Compute each reachable member's ``distance`` to the nearest source, in shared-item hops.

    Runs a breadth-first search that alternates between members and items. All neighbours of a level
    lie in the next or previous level, so expanding the frontier never reads earlier levels. Edges
    are materialized once, and are not shuffled when the frontier is small enough to broadcast.
    """
    spark = edges.sparkSession
    edges = edges.select(member, item).filter(all_not_null(member, item))
    hot_keys = {key: HotKeys.find(edges, key) for key in (member, item)}
    output_path = new_scratch_path(spark, "distances")
    members = materialize(sources.select(member), f"{output_path}/distance=0")
    items = edges.select(item).limit(0)

    def expand_frontier(
        frontier: DataFrame, key: str, previous_frontier: DataFrame
    ) -> DataFrame:
        candidates = KeyFilter(frontier, [key]).touched(edges)
        neighbours = (
            salted_join(candidates, frontier, [key], "left_semi", hot_keys[key])
            .drop(key)
            .distinct()
        )
        return neighbours.join(
            previous_frontier, previous_frontier.columns, "left_anti"
        )

    def read_visited() -> DataFrame:
        return spark.read.schema(members.withColumn("distance", lit(0)).schema).parquet(
            output_path
        )

    with intermediate_steps(spark) as store:
        shared_items = edges.groupBy(item).count().filter(col("count") > 1).select(item)
        edges = store(
            salted_join(edges, shared_items, [item], "left_semi", hot_keys[item])
        )
        for distance in count(1):
            items = store(expand_frontier(members, member, items))
            if distance % _PRUNING_INTERVAL == 0:
                edges = store(
                    broadcast_enrich(edges, read_visited(), member, "left_anti")
                )
            members = materialize(
                expand_frontier(items, item, members),
                f"{output_path}/distance={distance}",
            )
            if members.isEmpty():
                return read_visited()
