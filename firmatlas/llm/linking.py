"""Group linked ids into connected components, each labeled with its smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from firmatlas.operators.components import connected_components
from firmatlas.operators.joins import skew_safe_join
from firmatlas.sources.workspace import Workspace


def find_connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Return each ``node`` in ``edges`` (a, b) with the smallest node reachable from it as ``component``."""
    roots = connected_components(edges, folder=work.folder)
    labels = roots.groupBy("root").agg(F.min("node").alias("component"))
    return work.save(
        skew_safe_join(roots, labels, "root", "inner").select("node", "component")
    )


def add_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself if it has no edges."""
    return skew_safe_join(df, components, "node").withColumn(
        "component", coalesce("component", "node")
    )
