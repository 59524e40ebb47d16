"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Neighbours are only aggregated to their minimum, and high-degree nodes are salted in the joins to handle skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlake.llm.staging import stage
from lotlake.operators.joins import join_salted
from lotlake.operators.skew import plan_salting


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest reachable node as its ``component``.

    The smallest node of each component is omitted. The iteration count is logarithmic in the component size.
    """
    edges = _orient_edges(pairs)
    while not _is_star_forest(edges):
        edges = contract_edges(edges)
    return edges.toDF("node", "component")


def contract_edges(pairs: DataFrame) -> DataFrame:
    """Run one iteration, returning staged (``node``, ``lower``) edges with the same connectivity but shorter paths."""
    edges = _orient_edges(pairs)
    salting = plan_salting(_explode_endpoints(edges), F.col("end"))

    def with_min_neighbour(
        join_key: str, other_endpoint: str, df: DataFrame
    ) -> DataFrame:
        min_neighbours = df.groupBy(F.col("node").alias(join_key)).agg(
            F.min("lower").alias("lowest")
        )
        return join_salted(
            df, min_neighbours, join_key, [other_endpoint], "left", salting
        )

    large_stars = with_min_neighbour("lower", "node", edges)
    large_stars = large_stars.select(
        "node", F.coalesce("lowest", "lower").alias("lower")
    )
    small_stars = with_min_neighbour("node", "lower", large_stars)
    return stage(
        small_stars.selectExpr(
            "if(lower > lowest, lower, node) AS node", "lowest AS lower"
        ).distinct()
    ).rows


def _orient_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("lower")
    )
    return edges.filter("node > lower")


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(F.posexplode(F.array("node", "lower")).alias("side", "end"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _explode_endpoints(edges)
        .groupBy("end")
        .agg(F.min("side").alias("first_side"), F.count("*").alias("degree"))
    )
    return degrees.filter("first_side = 0 AND degree > 1").isEmpty()
