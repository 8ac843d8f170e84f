"""Economic groups, ultimate owners, cycles, influence and exposure in one month's ownership graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, lit

from firmatlas import defaults
from firmatlas.catalog import COMPANIES, ESTABLISHMENTS, PARTNERS
from firmatlas.functions.labels import UNFIT, has_status, is_headquarters
from firmatlas.operators.components import connected_components, cyclic_components
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.operators.paths import (
    find_nearest_seeds,
    page_rank,
    find_reachable_from_sources,
)
from firmatlas.plans.partners.ties import ownership_links, company_hub_edges
from firmatlas.sources.registry import Registry
from firmatlas.sources.workspace import leaves_only_its_result


def _label_by_min_key(members: DataFrame, prefix: str) -> DataFrame:
    """Replace each company's ``root`` with its component's smallest company key and size."""
    components = members.groupBy("root").agg(
        F.min("cnpj_basico").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return skew_safe_join(members, components, "root").drop("root")


@leaves_only_its_result
def economic_groups(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Assign each company to a group: its connected component over shared individual partners and ownership links."""
    registry = Registry(spark, source).at(year, month)
    # Prefix the node IDs so that a company key cannot collide with a hub ID.
    edges = company_hub_edges(registry).selectExpr(
        "concat('h', hub) AS a", "concat('c', node) AS b"
    )
    linked_companies = (
        connected_components(edges)
        .filter("startswith(node, 'c')")
        .selectExpr("substr(node, 2) AS cnpj_basico", "root")
    )
    company_key_dfs = [
        registry.keyed(dataset).select("cnpj_basico")
        for dataset in (COMPANIES, PARTNERS)
    ]
    companies = (
        union_by_name([linked_companies, *company_key_dfs])
        .groupBy("cnpj_basico")
        .agg(coalesce(F.max("root"), concat(lit("c"), "cnpj_basico")).alias("root"))
    )
    return _label_by_min_key(companies, "group")


@leaves_only_its_result
def ultimate_owners(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Return each company's ultimate owners (those with no corporate owner) and the shortest path length to each."""
    registry = Registry(spark, source).at(year, month)
    edges = (
        ownership_links(registry)
        .filter("owner != cnpj_basico")
        .selectExpr("owner AS a", "cnpj_basico AS b")
    )
    owners = skew_safe_join(
        find_reachable_from_sources(edges),
        registry.company_names(),
        {"source": "cnpj_basico"},
    )
    return owners.selectExpr(
        "node AS cnpj_basico",
        "source AS top_owner",
        "int(depth) AS depth",
        "razao_social AS owner_name",
    )


def find_ownership_cycle_members(registry: Registry) -> DataFrame:
    """Return companies that own themselves directly or indirectly, with the cycle's ``root`` and ``owns_itself``."""
    links = ownership_links(registry)
    edges = links.selectExpr("owner AS a", "cnpj_basico AS b")
    cycle_members = cyclic_components(edges).withColumnRenamed("node", "cnpj_basico")
    self_loops = links.filter("owner = cnpj_basico").selectExpr(
        "cnpj_basico", "true AS direct"
    )
    return (
        union_by_name([cycle_members, self_loops])
        .groupBy("cnpj_basico")
        .agg(
            coalesce(F.max("root"), "cnpj_basico").alias("root"),
            (count("direct") > 0).alias("owns_itself"),
        )
    )


@leaves_only_its_result
def ownership_cycles(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
) -> DataFrame:
    """Return the companies in ownership cycles, grouped by strongly connected component."""
    cycles = _label_by_min_key(
        find_ownership_cycle_members(Registry(spark, source).at(year, month)), "circle"
    )
    return cycles.select("cnpj_basico", "circle_id", "circle_size", "owns_itself")


def ownership_influence(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute PageRank on edges from owned company to owner, so owners of much of the network score highest."""
    links = ownership_links(Registry(spark, source).at(year, month)).filter(
        "owner != cnpj_basico"
    )
    scores = page_rank(
        links.selectExpr("cnpj_basico AS a", "owner AS b"), iterations, damping
    )
    return scores.selectExpr(
        "node AS cnpj_basico", "score", "fan_in AS owned_companies"
    )


def exposure_to_unfit_companies(
    spark: SparkSession,
    source: str,
    year: int | str = defaults.YEAR,
    month: int | str = defaults.MONTH,
    max_steps: int = 3,
) -> DataFrame:
    """Return companies within ``max_steps`` partner or ownership hops of one whose headquarters is declared unfit."""
    registry = Registry(spark, source).at(year, month)
    unfit = registry.keyed(ESTABLISHMENTS).filter(is_headquarters() & has_status(UNFIT))
    exposed = find_nearest_seeds(
        company_hub_edges(registry), unfit.selectExpr("cnpj_basico AS node"), max_steps
    )
    return exposed.selectExpr(
        "node AS cnpj_basico", "distance", "seed AS nearest_unfit"
    )
