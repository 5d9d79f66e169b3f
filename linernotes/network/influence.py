"""Weighted PageRank of the artists."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.aggregates import row_count
from linernotes.network.graph import Network
from linernotes.operators.columns import union_all
from linernotes.scratch import prepare_next_iteration, checkpoint_with_metrics


def compute_pagerank(
    network: Network, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return each artist's PageRank `score`, normalized to a mean of 1, and its degree (`collaborators`).

    The scores are proportional to the solution of x = (1 - damping) + damping * (sum of incoming contributions).
    Convergence is checked explicitly: once no residual exceeds tolerance * (1 - damping), the relative error of each
    score is at most `tolerance`. Edges are symmetric, which allows Chebyshev acceleration and takes about a third as
    many iterations as plain power iteration.
    """
    reset_prob = 1 - damping
    nodes, graph_metrics = checkpoint_with_metrics(
        _weighted_degrees(network), linked=row_count(), strength=F.avg("strength")
    )
    initial_score = reset_prob + damping * F.col("strength") / F.lit(
        graph_metrics["strength"]
    )
    state = nodes.withColumns({"score": initial_score, "previous": initial_score})

    with network.in_place() as cached_network:
        for iteration, omega in enumerate(_chebyshev_factors(damping), 1):
            contributions = network.per_node(
                state.selectExpr("node", "score / strength AS value")
            )
            received = cached_network.send(contributions, F.sum).selectExpr(
                "node", "value * weight AS flow"
            )
            # Subtract the node's own contribution, which each of its implicit cliques sends back to it.
            self_correction = state.drop("target").withColumn(
                "flow", F.expr("-crowds * score / strength")
            )
            target_sql = f"({reset_prob}D + {damping}D * sum(flow))"
            next_state = (
                union_all([received, self_correction])
                .groupBy("node")
                .agg(
                    F.expr("max(strength) AS strength"),
                    F.expr("max(crowds) AS crowds"),
                    F.expr(
                        f"max(previous) + {omega}D * ({target_sql} - max(previous)) AS score"
                    ),
                    F.expr("max(score) AS previous"),
                    F.expr(f"{target_sql} AS target"),
                )
            )
            state, residuals = checkpoint_with_metrics(
                next_state, worst=F.expr("coalesce(max(abs(target - previous)), 0)")
            )
            if residuals["worst"] <= tolerance * reset_prob:
                break
            state = prepare_next_iteration(state, iteration)

    # The solution has a mean of 1 over nodes with edges and equals `reset_prob` for isolated nodes.
    scale = (
        network.size
        / (
            graph_metrics["linked"]
            + reset_prob * (network.size - graph_metrics["linked"])
        )
        if network.size
        else 1.0
    )
    scores = state.select("node", (F.col("target") * scale).alias("score")).join(
        network.partners().counts(), "node"
    )
    return network.named(scores).fillna(
        {"score": reset_prob * scale, "collaborators": 0}
    )


def _weighted_degrees(network: Network) -> DataFrame:
    """Return the weighted degree (`strength`) and implicit clique count (`crowds`) of each non-isolated node."""
    parts = [network.links.withColumn("crowds", F.lit(0))]
    if network.crowds is not None:
        parts.append(
            network.crowds.selectExpr("node", "size - 1 AS weight", "1 AS crowds")
        )
    return (
        union_all(parts)
        .groupBy("node")
        .agg(F.sum("weight").alias("strength"), F.sum("crowds").alias("crowds"))
    )


def _chebyshev_factors(damping: float) -> Iterator[float]:
    """Yield the over-relaxation factors of the Chebyshev semi-iterative method (Golub and Varga, 1961)."""
    yield 1.0
    omega = 2.0
    while True:
        omega = 1 / (1 - damping**2 * omega / 4)
        yield omega
