"""Tests for jobs whose plan changes, or whose cost could explode, under key skew. All data is synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import pytest

from firmatlas.plans.lookup.months import company_profile, enrich_registry_month
from firmatlas.plans.lookup.requests import lookup_batch
from firmatlas.plans.lookup.steps import companies_with_tax_regime
from firmatlas.plans.market.activities import activity_pairs
from firmatlas.plans.market.demography import successor_establishments
from firmatlas.plans.ownership.network import (
    economic_groups,
    exposure_to_unfit_companies,
)
from firmatlas.verification import build_expected_sql
from tests.building import START_TIME, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, arrow_to_rows


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write skewed tables: one hot key in companies, another in tax regimes, and many null company keys."""
    companies = [
        {"cnpj_basico": key, "razao_social": f"N{n % 700}"}
        for key in ("A", None)
        for n in range(2500)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        empresas=companies + [{"cnpj_basico": key} for key in "BCC"],
        dados_do_simples=[
            {"cnpj_basico": "B", "opcao_pelo_mei": "SN"[n % 2]} for n in range(2500)
        ]
        + [{"cnpj_basico": "A"}],
        estabelecimentos=[{"cnpj_basico": key} for key in (*"AABCD", None)],
        lookup_requests=[
            {
                "request_id": n,
                "requested_at": START_TIME,
                "year": "2024",
                "month": "1",
                "cnpj_basico": key,
            }
            for n, key in enumerate("BCD")
        ],
    )


@pytest.mark.parametrize("job", [company_profile, enrich_registry_month, lookup_batch])
def test_skewed_company_lookups_match_expected_sql(spark, crowded, job):
    assert_matches_sql(job(spark, crowded), crowded, build_expected_sql(job))


def test_skewed_tax_regime_join_matches_expected_sql(spark, crowded):
    assert_matches_sql(
        companies_with_tax_regime(spark, crowded),
        crowded,
        build_expected_sql(companies_with_tax_regime),
    )


def test_long_activity_lists_are_paired_across_tiles(spark, tmp_path):
    activity_lists = [
        ",".join(f"{code:03d}" for code in range(start, start + 150))
        for start in (0, 0, 10, 20, 100)
    ]
    rows = [
        {
            "cnpj_basico": f"{n}",
            "situacao_cadastral": "02",
            "cnae_fiscal_secundario": codes,
        }
        for n, codes in enumerate(activity_lists)
    ]
    source = write_tables(tmp_path, estabelecimentos=rows)
    assert_matches_sql(
        activity_pairs(spark, source), source, build_expected_sql(activity_pairs)
    )


def test_hot_address_key_avoids_join_explosion(spark, tmp_path):
    def make_date_string(day_offset: int) -> str:
        return (date(2020, 1, 1) + timedelta(days=day_offset % 100)).strftime("%Y%m%d")

    base_row = {
        "cep": "1",
        "logradouro": "A",
        "numero": "1",
        "situacao_cadastral": "08",
    }
    rows = [
        {
            **base_row,
            "cnpj_basico": f"{n:08d}",
            "data_inicio_atividade": make_date_string(n),
            "data_situacao_cadastral": make_date_string(n),
        }
        for n in range(60_000)
    ]
    successors_df = successor_establishments(
        spark, write_tables(tmp_path, estabelecimentos=rows)
    )
    expected = [
        (f"{n:08d}", f"{n + 100 if n < 100 else n % 100:08d}", 0) for n in range(60_000)
    ]
    assert_same_rows(
        successors_df.select("closed_cnpj", "successor_cnpj", "gap_days"), expected
    )


def test_hot_partner_key_avoids_join_explosion(spark, tmp_path):
    shared_partner = {
        "identificador_socio": "2",
        "nome_do_socio": "ANA",
        "cpf_cnpj_do_socio": "***000001**",
    }
    source = write_tables(
        tmp_path,
        socios=[{**shared_partner, "cnpj_basico": f"{n:08d}"} for n in range(60_000)],
        estabelecimentos=[
            {
                "cnpj_basico": "00000007",
                "identificador_matriz_filial": "1",
                "situacao_cadastral": "04",
            }
        ],
    )
    assert Counter(
        row[1:] for row in arrow_to_rows(economic_groups(spark, source))
    ) == {("00000000", 60_000): 60_000}
    exposure_counts = Counter(
        row[1:] for row in arrow_to_rows(exposure_to_unfit_companies(spark, source))
    )
    assert exposure_counts == {(0, "00000007"): 1, (1, "00000007"): 59_999}
