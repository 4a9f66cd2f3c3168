"""Graph algorithms as iterative joins. Edges are rows with a ``source`` and a ``target``.

Intermediate results are materialized to keep query plans short and survive executor loss. Loops
run until convergence, with no iteration limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.numbers import null_to_zero
from cabstand.session import get_parallelism, materialize, materialize_with_metrics

_CHECKPOINT_INTERVAL = 10
_SALT_BUCKETS = 1024


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``smallest`` to each edge: the minimum of its source and all that source's targets.

    One node eventually links to its entire component, so the join is salted by target to avoid skew.
    """
    salted = edges.withColumn(
        "salt", F.pmod(F.xxhash64("target"), F.lit(_SALT_BUCKETS))
    )
    min_neighbour = F.least(F.col("source"), F.min("target")).alias("smallest")
    by_source = salted.groupBy("source").agg(
        min_neighbour, F.collect_set("salt").alias("salt")
    )
    return salted.join(
        by_source.withColumn("salt", F.explode("salt")), ["source", "salt"]
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to ``nodes``: the smallest ``node`` reachable over undirected edges.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which need few iterations even for long chains.
    """
    source = F.col("source")
    target = F.col("target")
    min_neighbour = F.col("smallest")
    current_edges = materialize(
        edges.filter(source != target)
        .select(
            F.greatest(source, target).alias("source"),
            F.least(source, target).alias("target"),
        )
        .distinct()
    )
    while True:
        symmetric_edges = current_edges.union(current_edges.select(target, source))
        large_star = (
            _with_min_neighbour(symmetric_edges)
            .filter(target > source)
            .select(
                target.alias("source"),
                min_neighbour.alias("target"),
                (min_neighbour != source).alias("moved"),
            )
        )
        small_star = (
            _with_min_neighbour(large_star)
            .groupBy(
                F.when(target == min_neighbour, source).otherwise(target).alias("node"),
                "smallest",
            )
            .agg(F.max(F.col("moved") | (target != min_neighbour)).alias("moved"))
        )
        stars, metrics = materialize_with_metrics(small_star, moved=F.count_if("moved"))
        if not metrics["moved"]:
            component = F.coalesce("smallest", "node").alias("component")
            return nodes.join(stars, "node", "left").select(*nodes.columns, component)
        current_edges = stars.select(
            F.col("node").alias("source"), min_neighbour.alias("target")
        )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return ``weight_out``, ``weight_in`` and the PageRank ``score`` for each ``node``.

    Edges are weighted by ``weight``. Teleports and all transitions from dangling nodes go through
    a virtual node that links to all others. This preserves relative scores and makes each step a
    single join. Iteration stops when the L1 change in scores over one step is below ``tolerance``.
    """
    edges = materialize(edges)
    weight = F.col("weight")
    zero = F.lit(0)
    node = F.col("node")
    nodes, counts = materialize_with_metrics(
        edges.select(
            F.col("source").alias("node"), weight.alias("out"), zero.alias("in")
        )
        .union(edges.select("target", zero, weight))
        .groupBy(node)
        .agg(F.sum("out").alias("weight_out"), F.sum("in").alias("weight_in")),
        nodes=F.count("*"),
    )
    # A state is [node], or an empty array for the virtual node, which avoids reserving an id.
    node_state = F.array(node)
    virtual_state = F.slice(F.array(node), 1, 0)
    uniform_prob = 1 / max(counts["nodes"], 1)
    transitions = materialize(
        edges.join(nodes, F.col("source") == node)
        .select(node_state, F.array("target"), weight / F.col("weight_out") * damping)
        .union(
            nodes.select(
                node_state, virtual_state, 1 - F.signum("weight_out") * damping
            )
        )
        .union(nodes.select(virtual_state, node_state, F.lit(uniform_prob / 2)))
        # A self-loop with probability 1/2 prevents oscillation between virtual and dangling nodes.
        .union(nodes.select(virtual_state, virtual_state, F.lit(uniform_prob / 2)))
        .toDF("state", "next_state", "chance")
    )

    def propagate(scores: DataFrame) -> DataFrame:
        return (
            transitions.join(scores.hint("shuffle_hash"), "state")
            .groupBy(F.col("next_state").alias("state"))
            .agg(F.sum(F.col("score") * F.col("chance")).alias("score"))
        )

    scores = nodes.select(node_state.alias("state"), F.lit(uniform_prob).alias("score"))
    residual = 1.0
    while residual >= tolerance:
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = propagate(scores)
        real_node_total = F.sum(F.col("score") * F.size("state"))
        scores, totals = materialize_with_metrics(scores, of_nodes=real_node_total)
        score_pairs = scores.join(
            propagate(scores).toDF("state", "next_score"), "state"
        )
        abs_diff = F.abs(F.col("next_score") - F.col("score"))
        residual = score_pairs.agg(null_to_zero(F.sum(abs_diff))).first()[0]
    normalized_score = (F.col("score") / F.lit(totals["of_nodes"])).alias("score")
    return nodes.join(scores, node_state == F.col("state")).select(
        *nodes.columns, normalized_score
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost``, and the fewest ``hops`` at that cost, for each reachable pair.

    Requires positive costs and one edge per pair. Each iteration doubles the path length: a
    shortest path of more than n hops starts with one of exactly n, so only those are extended.
    """
    best_paths = materialize(
        edges.select("source", "target", "cost", F.lit(1).alias("hops"))
    )
    hops = 1
    num_partitions = get_parallelism(edges.sparkSession)
    while True:
        # The join has high fan-out, so repartition both sides; Spark may broadcast either one.
        prefixes = best_paths.filter(F.col("hops") == hops).repartition(
            num_partitions, "source"
        )
        prefixes = prefixes.toDF("start", "via", "head_cost", "head_hops")
        suffixes = best_paths.repartition(num_partitions, "target")
        extended_paths = prefixes.join(
            suffixes, F.col("via") == F.col("source")
        ).select(
            "start", "target", F.col("head_cost") + F.col("cost"), F.col("hops") + hops
        )
        hops *= 2
        best_paths, metrics = materialize_with_metrics(
            best_paths.union(extended_paths.filter(F.col("start") != F.col("target")))
            # min() on a struct needs a sort aggregate, so reduce its input with a hash aggregate.
            .groupBy("source", "target", "hops")
            .agg(F.min("cost").alias("cost"))
            .groupBy("source", "target")
            .agg(F.min(F.struct("cost", "hops")).alias("path"))
            .select("source", "target", "path.*"),
            extendable=F.count_if(F.col("hops") == hops),
        )
        if not metrics["extendable"]:
            return best_paths
