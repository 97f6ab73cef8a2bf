"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.session import shared_dir
from railpulse.sources.tables import read_table

WORD_SPACE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")


def settle(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and cut its lineage.

    The stored copy survives the loss of any executor, and what was costly to
    compute (hashes, encodings) is not computed again by later actions.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
