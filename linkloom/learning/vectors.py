"""Low-dimensional page embeddings using iterated random projection (Chen et al., 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, sqrt, xxhash64

from linkloom.operators.edges import drop_self_loops
from linkloom.operators.graph import open_graph
from linkloom.operators.iteration import check_iterations
from linkloom.operators.local_links import KEYS, partition_links
from linkloom.scratch import DROP_SHUFFLE_FILES, checkpoint
from linkloom.session import session_settings

# Approximate number of edges combined map-side into one vector before the shuffle.
_EDGES_PER_SUM = 8


def page_embeddings(
    edges: DataFrame, dimensions: int = 32, steps: int = 3
) -> DataFrame:
    """Return `page` and a unit-length `vector` that is similar to those of nearby pages.

    Each page starts with a random vector and repeatedly adds those of its incoming and outgoing
    neighbours. Contributions are down-weighted by degree so that high-degree hubs do not dominate
    every embedding.
    """
    check_iterations(steps)
    # One column per coordinate keeps the sums in generated code, with map-side combining.
    axes = [f"x{axis}" for axis in range(dimensions)]
    norm = expr(f"sqrt({' + '.join(f'{axis} * {axis}' for axis in axes)})")
    sums = [F.sum(col(axis) * col("volume")).alias(axis) for axis in axes]
    count = F.count("*").alias("count")

    edge_pairs = drop_self_loops(edges).select("src", "dst")
    with open_graph(edge_pairs, load=max(2, dimensions // _EDGES_PER_SUM)) as graph:
        links = partition_links(graph, "both", loops=True)

        def add_weights(vectors: DataFrame) -> DataFrame:
            return vectors.withColumn("volume", 1 / (norm * sqrt("count")))

        # Initial coordinates are derived from the id, so compute them where they are needed.
        initial_coords = {
            axis: _initial_coordinate("dst", i) for i, axis in enumerate(axes)
        }
        counts = links.routes().join(links.by_source(links.pairs, count), KEYS)
        messages = add_weights(
            links.with_targets(links.pairs, counts).withColumns(initial_coords)
        )
        vectors = checkpoint(links.by_source(messages, count, *sums))
        with session_settings(edges.sparkSession, DROP_SHUFFLE_FILES):
            for _ in range(steps - 1):
                vectors = checkpoint(links.gather(add_weights(vectors), count, *sums))

    unit_vector = array(*((col(axis) / col("norm")).cast("float") for axis in axes))
    return graph.named(
        vectors.withColumn("norm", norm).select("id", unit_vector.alias("vector"))
    )


def _initial_coordinate(id_col: str, axis: int) -> Column:
    """Hash a page id and axis to a deterministic value between -1 and 1."""
    return xxhash64(id_col, lit(axis)) / 2.0**63
