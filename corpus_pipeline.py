"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and
processes the full output of the previous stage. All but the last return the columns of ``docs``.

No stage truncates long texts. Rows with a null id are dropped, and empty input gives empty output.
The first four stages pass other columns through unchanged, even if their names collide with an operator's own.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from firmatlas.llm.corpus import quoted, read, steps
from firmatlas.llm.lookup import anti_join_documents
from firmatlas.llm.mixing import mix_sources
from firmatlas.llm.near_duplicates import near_duplicate_groups
from firmatlas.llm.packing import chunk_documents, pack_pieces
from firmatlas.llm.queries import TRAINING_MIX
from firmatlas.llm.repeated_passages import remove_repeated_passages
from firmatlas.llm.toxicity import score_toxicity
from firmatlas.sources.workspace import saving_for_now

# Upsampling would undo the deduplication, so the weights only decide which 20% of the tokens to drop.
SINGLE_PASS_MIX = replace(TRAINING_MIX, share=0.8, max_epochs=1)


def _apply_preserving_columns(
    operator, docs: DataFrame, input_cols: list[str], *args
) -> DataFrame:
    """Apply ``operator`` and return the columns of ``docs``, protecting passthrough columns from being overwritten."""
    extra_cols = [name for name in docs.columns if name not in input_cols]
    aliases = {name: f"other_{index}" for index, name in enumerate(extra_cols)}
    result = operator(
        docs.select(
            *input_cols, *(quoted(name).alias(alias) for name, alias in aliases.items())
        ),
        *args,
    )
    return result.select(
        *(col(aliases.get(name, name)).alias(name) for name in docs.columns)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Null texts are scored as empty strings.

    Identical texts in the same language get the same result. If a row is rejected, all rows with its id are dropped.
    """
    return anti_join_documents(
        docs, score_toxicity(docs, read(spark, sf_dir, "labels")).filter("rejected")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the rows with the smallest id in each near-duplicate group.

    Null texts and texts without words are never grouped. Identical rows are kept or dropped together.
    """
    return anti_join_documents(docs, near_duplicate_groups(docs).filter("NOT kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of any 20-word sequence and update ``n_chars``. Every row with an id is kept."""
    deduped_df = _apply_preserving_columns(
        remove_repeated_passages, docs, ["doc_id", "text"]
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement according to ``SINGLE_PASS_MIX``.

    Documents without words are dropped. A null source is treated as a separate source.
    """
    return _apply_preserving_columns(
        mix_sources, docs, ["doc_id", "text", "lang", "source"], SINGLE_PASS_MIX
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack documents, returning each chunk's token ``ids``, their checksum and its packed position.

    A null text yields a single end token.
    """
    return pack_pieces(chunk_documents(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each stage's output in shared storage for the next.

    The last stage persists its own output, after which the intermediate results are deleted.
    """
    docs = read(spark, sf_dir, "documents")
    with steps(spark, "corpus") as workspace:
        for _, stage in STAGES[:-1]:
            with saving_for_now(spark, "stage"):
                docs = workspace.save(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)
