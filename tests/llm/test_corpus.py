"""Tests for the operators' runtime dependencies."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest

import firmatlas
from firmatlas.llm.corpus import create_id_df


@pytest.mark.parametrize("ids", [[], [7, -(2**63), 2**63 - 1]])
def test_create_id_df_preserves_ids_without_python_worker(spark, ids):
    ids_df = create_id_df(spark, ids)
    assert [row.doc_id for row in ids_df.collect()] == ids
    assert "PythonRDD" not in ids_df._jdf.queryExecution().toRdd().toDebugString()


def test_only_encoding_requires_tokenizers_package():
    script = "import sys; sys.modules['tokenizers'] = None; from firmatlas.llm import queries, tokenizing; print('ready')"
    command = [sys.executable, "-c", f"{script}; tokenizing.Encoder('')"]
    result = subprocess.run(
        command, cwd=Path(firmatlas.__file__).parents[1], capture_output=True, text=True
    )
    assert result.stdout == "ready\n"
    assert "ModuleNotFoundError" in result.stderr
