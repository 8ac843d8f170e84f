"""Person-to-company and company-to-company relationships derived from the partner table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, substring

from firmatlas.catalog import PARTNERS
from firmatlas.functions.evaluation import evaluate_once
from firmatlas.functions.labels import CORPORATE_PARTNER, PERSONAL_PARTNER
from firmatlas.functions.text import fold
from firmatlas.operators.joins import union_by_name
from firmatlas.sources.registry import Registry

PERSON_KEY = ("partner_name", "partner_number")


def individual_partners(registry: Registry) -> DataFrame:
    """Return the partner rows of individuals, identified by a composite key of normalized name and masked number."""
    partners = registry.keyed(PARTNERS).filter(
        col("identificador_socio") == PERSONAL_PARTNER
    )
    normalized = partners.withColumn(
        "partner_name", evaluate_once(fold("nome_do_socio"))
    )
    return normalized.withColumnRenamed("cpf_cnpj_do_socio", "partner_number").dropna(
        subset=PERSON_KEY
    )


def ownership_links(registry: Registry) -> DataFrame:
    """Return the distinct pairs where the company ``owner`` is a partner of ``cnpj_basico``, including self-loops."""
    is_corporate = (col("identificador_socio") == CORPORATE_PARTNER) & (
        length("cpf_cnpj_do_socio") == 14
    )
    partners = registry.keyed(PARTNERS).filter(is_corporate)
    return partners.select(
        substring("cpf_cnpj_do_socio", 1, 8).alias("owner"), "cnpj_basico"
    ).distinct()


def company_hub_edges(registry: Registry) -> DataFrame:
    """Return bipartite edges between each company ``node`` and its ``hub``: a person or a single ownership link.

    A person in n companies produces n rows, whereas company-to-company edges would need O(n^2).
    """
    person_edges = individual_partners(registry).selectExpr(
        "cnpj_basico AS node", "concat(partner_name, '|', partner_number) AS hub"
    )
    ownership_edges = ownership_links(registry).selectExpr(
        "explode(array(owner, cnpj_basico)) AS node",
        "concat('|', owner, cnpj_basico) AS hub",
    )
    return union_by_name([person_edges, ownership_edges])
