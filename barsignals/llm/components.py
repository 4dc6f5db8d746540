"""Connected components using alternating large-star and small-star steps (Kiveris et al. 2014).

No step adds edges or collects an adjacency list, and even long chains converge in a few steps.
"""

from itertools import cycle

from pyspark.sql import DataFrame

from barsignals.functions.sql import aggregate
from barsignals.operators.joins import Lookup
from barsignals.session import materialize

# Each step is a join key for the minimum-neighbour lookup, and expressions for the rewired edge.
_LARGE_STAR = ("low", ["high", "coalesce(least, low) AS low"])
_SMALL_STAR = (
    "high",
    ["IF(least < low, low, high) AS high", "coalesce(least, low) AS low"],
)


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between ``a`` and ``b``.

    The root is the smallest node in the component. Roots have no output row of their own.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    for join_key, rewire_exprs in cycle([_SMALL_STAR, _LARGE_STAR]):
        edges = materialize(edges.distinct())
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        nodes = aggregate(endpoints, ["node"], least="min(low)", degree="count(*)")
        # Once a component converges to a star, any node with a smaller neighbour has degree 1.
        unconverged = nodes.filter("least < node AND degree > 1").withColumnRenamed(
            "node", join_key
        )
        lookup = Lookup.of(unconverged, [join_key], load="degree")
        if not lookup.size:
            return edges.toDF("node", "root")
        edges = lookup.join(edges, "left").selectExpr(*rewire_exprs)
