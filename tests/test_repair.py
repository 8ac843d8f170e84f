"""Repair tests with hand-computed expected results. All establishments and locations are synthetic."""

from __future__ import annotations

import pytest

from firmatlas.plans.ingest.datasets import ingest_establishments
from firmatlas.plans.lookup.requests import establishment_lookup
from firmatlas.plans.quality.repair import (
    establishment_repairs,
    zero_pad_code,
    repair_establishment_records,
)
from tests.building import answers, write_tables, zipped
from tests.comparing import assert_same_rows, get_parquet_mtimes, arrow_to_rows


def test_zero_pad_code_strips_non_digits_and_restores_leading_zeros(spark):
    expected = {
        "1": "0001",
        " 12-3\n": "0123",
        "1234": "1234",
        "1000": "1000",
        "٣7": "0007",
    }
    expected |= dict.fromkeys(["01234", "123456789", "0", "0000", "x", None])
    codes_df = spark.createDataFrame([(code,) for code in expected], "code string")
    assert (
        dict(arrow_to_rows(codes_df.select("code", zero_pad_code("code", 4))))
        == expected
    )


def test_repairs_locations_using_most_frequent_value_per_month(spark, tmp_path):
    # Maps each key to its raw (postcode, municipality, state), the repaired values, and the changed columns.
    cases = {
        "thrice": (("00000001", "0002", "RJ"), ("00000001", "0002", "RJ"), []),
        "first": (
            ("1", "1", " sp"),
            ("00000001", "0001", "MG"),
            ["cep", "municipio", "uf"],
        ),
        "unlisted": (
            ("00000001", "0009", "MG"),
            ("00000001", "0001", "MG"),
            ["municipio"],
        ),
        "missing": (
            ("00000001", None, None),
            ("00000001", "0001", "MG"),
            ["municipio", "uf"],
        ),
        "alone": (("00000007", "0009", "ba"), ("00000007", "0009", "BA"), ["uf"]),
        "alone too": ((None, "0009", "AC"), (None, "0009", "AC"), []),
    }
    keys = [*cases, "thrice", "thrice"]
    rows = [
        {"cnpj_basico": key, **dict(zip(("cep", "municipio", "uf"), cases[key][0]))}
        for key in keys
    ]
    next_month_rows = [
        {"cnpj_basico": key, "cep": "7", "municipio": "0002", "month": 2}
        for key in "ab"
    ]
    towns = [
        {"codigo": code, "descricao": f"town {code}", "month": n}
        for code in ("0001", "0002")
        for n in (1, 1, 2)
    ]
    source = write_tables(
        tmp_path / "source", estabelecimentos=rows + next_month_rows, municipios=towns
    )
    source_mtimes = get_parquet_mtimes(tmp_path / "source")
    warehouse = str(tmp_path / "warehouse")

    repair_establishment_records(spark, source, warehouse=warehouse)
    repaired_df = repair_establishment_records(spark, source, 2024, "01", warehouse)
    assert_same_rows(
        repaired_df.select("cnpj", "cep", "municipio", "uf", "repaired"),
        [(key, *cases[key][1], cases[key][2]) for key in keys],
    )
    changes_df = establishment_repairs(spark, warehouse)
    assert_same_rows(changes_df.groupBy("month").count(), [(1, 7), (2, 2)])
    assert_same_rows(
        changes_df.filter("cnpj = 'first'").select("column_name", "before", "after"),
        [("cep", "1", "00000001"), ("municipio", "1", "0001"), ("uf", " sp", "MG")],
    )
    assert establishment_lookup(spark, warehouse, 2024, 1, "missing").first().uf == "MG"
    assert get_parquet_mtimes(tmp_path / "source") == source_mtimes
    with pytest.raises(ValueError, match="another warehouse"):
        repair_establishment_records(spark, warehouse, warehouse=warehouse)


def test_repaired_month_can_be_added_to_ingested_table(spark, tmp_path):
    archives = answers((3, "Estabelecimentos0", zipped("loaded\n")))
    source = write_tables(
        tmp_path / "source", estabelecimentos=[{"cep": "1"}], source_archives=archives
    )
    warehouse = str(tmp_path / "warehouse")
    ingest_establishments(spark, source, warehouse)
    repair_establishment_records(spark, source, warehouse=warehouse)
    result_df = ingest_establishments(spark, source, warehouse)
    assert_same_rows(
        result_df.select("month", "cnpj_basico", "cep"),
        [(1, None, "00000001"), (3, "loaded", None)],
    )
