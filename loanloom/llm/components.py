"""Connected components, implemented with DataFrame operations only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from loanloom.llm.staging import MeasuredFrame, join_lookup, measured
from loanloom.runtime import written


def with_component(
    df: DataFrame,
    components: MeasuredFrame | None,
    node_col: str = "node",
    name: str = "component",
):
    """Add the component ID of ``node_col`` as column ``name``. A node not in ``components`` is its own component."""
    if components is None:
        return df.withColumn(name, col(node_col))
    lookup = MeasuredFrame(
        components.frame.toDF(node_col, name), components.rows, components.size
    )
    return join_lookup(df, lookup, node_col, "left", spread_by=df.columns).withColumn(
        name, coalesce(name, node_col)
    )


def connected_components(
    edges: DataFrame, components: MeasuredFrame | None = None
) -> MeasuredFrame | None:
    """Compute connected components over numeric ``node`` and ``other`` edges, extending any existing ``components``.

    The result maps each ``node`` to the smallest node in its ``component``, omitting that smallest node itself, and
    is ``None`` if no nodes are connected. Each iteration hooks every component onto its smallest neighbour and
    contracts the edges, so the number of iterations is logarithmic even for long chains.
    """
    while (contracted_edges := _contract_edges(edges, components)).rows:
        edges = contracted_edges.frame
        parents = edges.groupBy("node").agg(F.min("other").alias("component"))
        components = _compress_paths(
            parents if components is None else parents.unionByName(components.frame)
        )
    return components


def filter_cross_component_pairs(
    pairs: DataFrame, components: MeasuredFrame | None
) -> DataFrame:
    """Keep pairs whose ``node`` and ``other`` are in different components, adding those as ``one`` and ``another``."""
    labelled_pairs = with_component(
        with_component(pairs, components, "node", "one"), components, "other", "another"
    )
    return labelled_pairs.filter(col("one") != col("another"))


def _contract_edges(
    edges: DataFrame, components: MeasuredFrame | None
) -> MeasuredFrame:
    canonical_cols = greatest("one", "another").alias("node"), least(
        "one", "another"
    ).alias("other")
    return measured(
        filter_cross_component_pairs(edges, components)
        .select(*canonical_cols)
        .distinct()
    )


def _compress_paths(parents: DataFrame) -> MeasuredFrame:
    """Replace each node's parent with its grandparent until every node points to a root (pointer jumping)."""
    while True:
        # A checkpoint would inherit the optimizer's size estimate, which every self-join squares until arithmetic
        # on that number stalls query planning. Writing to Parquet resets the estimate.
        forest = measured(parents, store=written)
        grandparents = with_component(
            forest.frame.toDF("node", "parent"), forest, "parent"
        )
        if grandparents.filter(col("parent") != col("component")).isEmpty():
            return forest
        parents = grandparents.select("node", "component")
