"""Tests that bucketing avoids shuffles and Bloom filters skip row groups, using synthetic data."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from firmatlas.catalog import DATASETS, ESTABLISHMENTS
from firmatlas.plans.ingest.datasets import ingest_datasets
from firmatlas.plans.lookup.months import company_profile
from firmatlas.plans.lookup.steps import (
    companies_with_tax_regime,
    establishments_of_company,
    establishments_with_profile,
)
from firmatlas.plans.storage.bucketing import store_bucketed_months
from firmatlas.sources.buckets import split_by_layout
from firmatlas.sources.feeds import SOURCE_ARCHIVES
from firmatlas.sources.registry import Registry
from tests.building import answers, write_tables, zipped
from tests.comparing import assert_same_rows, get_parquet_mtimes, arrow_to_rows

CHAIN_ROWS = 20_000


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def load(spark, folder: Path, warehouse: str, **csv_by_archive: str) -> Registry:
    source = write_tables(
        folder,
        source_archives=answers(
            *((3, name, zipped(text)) for name, text in csv_by_archive.items())
        ),
    )
    return ingest_datasets(SOURCE_ARCHIVES.read(spark, source), DATASETS, warehouse)


@pytest.fixture(scope="module")
def chain(tmp_path_factory) -> str:
    """Write skewed tables in which a third of the establishments belong to one company."""
    keys = [f"{i:08d}" for i in range(2 * CHAIN_ROWS)]
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        estabelecimentos=[
            {"cnpj_basico": key, "cnpj_ordem": f"{i * 2654435761 % 2**32:x}"}
            for i, key in enumerate(keys + ["chain"] * CHAIN_ROWS)
        ],
        empresas=[
            {"cnpj_basico": key, "natureza_juridica": "1"} for key in [*keys, "chain"]
        ],
        dados_do_simples=[
            {"cnpj_basico": key, "opcao_pelo_mei": "S"} for key in keys[::2]
        ],
        naturezas_juridicas=[{"codigo": "1", "descricao": "Limitada"}],
    )


def test_bucketed_joins_avoid_shuffle(spark, chain, tmp_path):
    store_bucketed_months(spark, chain, str(tmp_path), buckets=4)
    assert len(get_parquet_mtimes(tmp_path / "estabelecimentos")) == 4
    for job, join_count in (
        (companies_with_tax_regime, 1),
        (establishments_with_profile, 2),
        (company_profile, 1),
    ):
        plan = get_final_plan(job(spark, str(tmp_path)))
        assert (
            plan.count("SortMergeJoin") == join_count
            and plan.count("Bucketed: true") == join_count + 1
        )
        assert not re.search(r"(?<!Broadcast)Exchange", plan)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_unbucketed_company_profile_shuffles_and_sorts_each_table_once(
    spark, settings, chain
):
    # Only the code lookup table fits under the broadcast threshold, as in the full registry.
    threshold_bytes = sum(
        path.stat().st_size
        for path in get_parquet_mtimes(Path(chain))
        if "naturezas_juridicas" in str(path)
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": str(threshold_bytes)}):
        plan = (
            company_profile(spark, chain)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.count("SortMergeJoin") == 1
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 2


def test_skewed_key_is_excluded_from_buckets_and_split_across_tasks(
    spark, settings, chain, tmp_path
):
    report_df = store_bucketed_months(
        spark, chain, str(tmp_path), buckets=8, crowded_rows=2000
    )
    assert_same_rows(
        report_df.select("dataset", "crowded_rows"),
        [("estabelecimentos", CHAIN_ROWS), ("empresas", 1), ("dados_do_simples", 0)],
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in get_parquet_mtimes(tmp_path))
        < CHAIN_ROWS / 3
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(skew_join_conf):
        joined_df = establishments_with_profile(spark, str(tmp_path)).withColumn(
            "task", spark_partition_id()
        )
        assert "skew=true" in get_final_plan(joined_df)
        partition_ids = [
            row.task for row in joined_df.collect() if row.base_cnpj == "chain"
        ]
    assert len(partition_ids) == CHAIN_ROWS and len(set(partition_ids)) >= 4


def test_late_arriving_shard_is_included_after_in_place_bucketing(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    registry = load(
        spark,
        tmp_path / "early",
        warehouse,
        Estabelecimentos0="1\n2\n",
        Empresas0="1;ONE\n",
    )

    def get_colocation_and_names() -> tuple:
        names_by_cnpj = dict(
            arrow_to_rows(
                establishments_with_profile(spark, warehouse).select(
                    "cnpj", "razao_social"
                )
            )
        )
        return [part.colocated for part in split_by_layout(registry)], names_by_cnpj

    store_bucketed_months(spark, warehouse, warehouse, buckets=2)
    assert get_colocation_and_names() == ([True], {"1": "ONE", "2": None})
    load(
        spark,
        tmp_path / "late",
        warehouse,
        Empresas0="1;LOADED BEFORE\n",
        Empresas1="2;TWO\n",
    )
    assert get_colocation_and_names() == ([False], {"1": "ONE", "2": "TWO"})
    store_bucketed_months(spark, warehouse, warehouse, buckets=5)
    assert get_colocation_and_names() == ([True], {"1": "ONE", "2": "TWO"})


def test_in_place_bucketing_rejects_table_without_subpartitions(
    spark, awkward, tmp_path
):
    Registry(spark, awkward).store([ESTABLISHMENTS], str(tmp_path))
    mtimes = get_parquet_mtimes(tmp_path)
    with pytest.raises(ValueError, match="no folders within its months"):
        store_bucketed_months(spark, str(tmp_path), str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == mtimes


def test_lookup_skips_row_groups_using_bloom_filter(spark, settings, tmp_path):
    # Every shard spans the full key range, so min/max statistics cannot prune any row group.
    shards = {
        f"Estabelecimentos{n}": "".join(f"{key:08d}\n" for key in range(n, 40_000, 20))
        for n in range(20)
    }
    warehouse = load(
        spark, tmp_path / "source", str(tmp_path / "warehouse"), **shards
    ).root

    def count_scanned_rows() -> int:
        result_df = establishments_of_company(spark, warehouse, "00020007")
        assert [row.cnpj_basico for row in result_df.collect()] == ["00020007"]
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows() <= 4000
    spark.conf.set("parquet.filter.bloom.enabled", "true")
    with settings({"parquet.filter.bloom.enabled": "false"}):
        assert count_scanned_rows() == 40_000
