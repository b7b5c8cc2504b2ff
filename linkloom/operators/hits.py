"""HITS hub and authority scores (Kleinberg, 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linkloom.operators.edges import drop_self_loops
from linkloom.operators.graph import open_graph
from linkloom.operators.iteration import STEPS_PER_CHECKPOINT, check_iterations
from linkloom.operators.walks import ITERATIONS
from linkloom.scratch import checkpoint_with_metrics


def hubs_and_authorities(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute each page's `hub` and `authority` score over distinct links; each column sums to 1.

    A good hub links to good authorities, and a good authority is linked to by good hubs.
    """
    check_iterations(iterations)
    score_sum = F.sum("score").alias("score")
    with open_graph(drop_self_loops(edges)) as graph:
        forward = graph.links("forward")
        backward = graph.links("backward")
        authorities = forward.gather(
            graph.pages.select("id", lit(1.0).alias("score")), score_sum
        )
        for iteration in range(1, iterations):
            # Scaling does not affect relative scores, so normalise here only to avoid overflow.
            if iteration % STEPS_PER_CHECKPOINT == 0:
                authorities = _normalise_scores(authorities)
            authorities = forward.gather(
                backward.gather(authorities, score_sum), score_sum
            )
        authorities = _normalise_scores(authorities)
        hubs = _normalise_scores(backward.gather(authorities, score_sum))
    scores = hubs.toDF("id", "hub").join(
        authorities.toDF("id", "authority"), "id", "full"
    )
    return graph.named(scores.fillna(0.0, ["hub", "authority"]))


def _normalise_scores(scores: DataFrame) -> DataFrame:
    scores, totals = checkpoint_with_metrics(scores, score=F.sum("score"))
    return scores.withColumn("score", col("score") / (totals["score"] or 1.0))
