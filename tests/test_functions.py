"""Tests for column expressions and dataset specifications. All identifiers and names are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from firmatlas.catalog import NULL_TOKENS, Dataset, get_dataset, datasets_from_json
from firmatlas.functions.identifiers import activity_codes, compute_check_digits
from firmatlas.functions.parsing import (
    parse_int_param,
    cast_to_schema,
    parse_amount,
    parse_date,
    parse_request_int,
)
from firmatlas.functions.periods import validate_year_month, shift_month
from firmatlas.functions.text import fold


def evaluate_expression(spark, expression, values) -> dict:
    return dict(
        spark.createDataFrame([(value,) for value in values], "x string")
        .select("x", expression)
        .collect()
    )


def test_parse_date(spark):
    expected = {
        "20240229": date(2024, 2, 29),
        "16770922": date(1677, 9, 22),
        "22620411": date(2262, 4, 11),
    }
    invalid_dates = [
        "20230229",
        "0",
        "00000000",
        "2024-01-01",
        "2023011",
        "16770921",
        "22620412",
        "2024011 ",
        "20240101\n",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_dates)
    assert evaluate_expression(spark, parse_date("x"), expected) == expected


def test_parse_amount(spark):
    expected = {"000000001000,50": 1000.5, "-0,5": -0.5, "+7": 7.0, "1.25": 1.25}
    expected |= dict.fromkeys(
        ["1.000,50", "1d", "1e3", ",5", "5,", " 5", "5\n", "NaN", "Infinity", "", None]
    )
    assert evaluate_expression(spark, parse_amount("x"), expected) == expected


def test_request_int_parsing_matches_in_spark_and_python(spark):
    expected = {"01": 1, " +12 ": 12, "-1": -1, "999999999": 999999999}
    expected |= dict.fromkeys(
        ["1234567890", "1.0", "jan", "", "1\n", "\t1", "１", "+ 1", None]
    )
    assert evaluate_expression(spark, parse_request_int("x"), expected) == expected
    assert {value: parse_int_param(value) for value in expected} == expected


def test_null_tokens_match_exactly_and_are_configurable(spark):
    values = ["", *NULL_TOKENS, " ", "Na", "S/N", "00", "NA ", "it's"]
    raw_df = spark.createDataFrame([(value,) for value in values], "x string")

    def get_non_null_values(**options) -> list[str]:
        return [
            row.x
            for row in cast_to_schema(
                raw_df, Dataset("t", "T", {"x": "string"}, **options)
            )
            .dropna()
            .collect()
        ]

    assert get_non_null_values() == [" ", "Na", "S/N", "00", "NA ", "it's"]
    assert get_non_null_values(null_words=("it's",)) == values[1:-1]


def test_text_normalization(spark):
    expected = {
        " Pão-de-Açúcar  nº 2 ": "PAO DE ACUCAR N 2",
        "straße ÿ ıý": "STRA E Y",
        "a\r\nb": "A B",
        "--": None,
        None: None,
    }
    assert evaluate_expression(spark, fold("x"), expected) == expected


def test_check_digits(spark):
    expected = {"11222333000181": "81", "12ABC34501DE35": "35", "00000000000099": "00"}
    expected |= dict.fromkeys(
        ["1122233300018", "12abc34501de35", "112223330001AA", "11222333000181\n", ""]
    )
    assert evaluate_expression(spark, compute_check_digits("x"), expected) == expected


def test_activity_codes_are_stripped_of_spaces_only(spark):
    rows = [(" 1", " 2 ,,3 4, ,\t5"), (None, "1"), ("1", None), (None, None)]
    codes_df = spark.createDataFrame(
        rows, "cnae_fiscal_principal string, cnae_fiscal_secundario string"
    ).select(activity_codes())
    assert [row[0] for row in codes_df.collect()] == [
        [" 1", "2", "3 4", "\t5"],
        ["1"],
        ["1"],
        [],
    ]


def test_shift_month_crosses_year_boundaries(spark):
    shifts = [("2024-01-31", -1), ("2024-11-30", 1), ("2024-12-01", 1)]
    shifted = (
        spark.range(1)
        .select(*(shift_month(lit(day).cast("date"), months) for day, months in shifts))
        .first()
    )
    assert tuple(shifted) == (date(2023, 12, 1), date(2024, 12, 1), date(2025, 1, 1))


@pytest.mark.parametrize("month", [0, 13, "jan", None])
def test_rejects_invalid_snapshot_month(month):
    assert validate_year_month("2024", "08") == (2024, 8)
    with pytest.raises(ValueError):
        validate_year_month(2024, month)


@pytest.mark.parametrize(
    "fields", ['{"a": "decimal"}', '{"year": "int"}', '{"a b": "string"}', "{}"]
)
def test_rejects_invalid_dataset_spec(fields):
    with pytest.raises(ValueError):
        datasets_from_json(f'{{"t": {{"stem": "T", "fields": {fields}}}}}')


def test_rejects_unknown_dataset():
    with pytest.raises(ValueError):
        get_dataset("orders")
