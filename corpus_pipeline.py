"""From raw documents to training tokens, in five steps.

Documents that fail the quality rules go; lines that occurred before go; one document of each
near-duplicate group stays; documents that hold benchmark items go; the rest is tokenized. Each
step is written as Parquet and read again, so that a lost executor costs a step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigmawatch.llm import bpe, decontaminate, line_runs, near_duplicates, quality
from sigmawatch.llm.frames import stage
from sigmawatch.session import join_path

#: Name and function of each step; a function takes (spark, docs, tables_dir).
STAGES = [
    ("quality rules", quality.keep_good),
    ("line dedup", line_runs.keep_new_lines),
    ("near-duplicates", near_duplicates.drop_near_duplicates),
    ("benchmark decontamination", decontaminate.drop_leaked),
    ("tokenization", bpe.tokenize_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that pass all steps, with their token ids."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
