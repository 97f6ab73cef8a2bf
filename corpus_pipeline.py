"""Prepares a text corpus for training: from raw documents to token ids.

The stages run in order, each on everything that the one before it kept.  A
stage's result is stored as Parquet and read again, so a stopped run loses at
most one stage and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.llm.byte_bpe import tokenize_documents
from railpulse.llm.quality_rules import keep_good_documents
from railpulse.llm.secret_scan import mask_documents
from railpulse.llm.simhash import keep_one_of_each
from railpulse.llm.source_mix import sample_mix
from railpulse.llm.tables import documents
from railpulse.session import scratch_path

STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_documents),
    ("source mix", sample_mix),
    ("token ids", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the token ids."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
