"""Documents to training sequences: quality rules, language, exact and near copies, packing.

``run`` applies the stages in order. Each stage's rows are written as Parquet to the shared checkpoint folder and read
again by the next, so a lost executor never costs an earlier stage. All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestream.llm import jobs
from candlestream.session import new_run_folder

STAGES = [
    ("quality rules", jobs.passing_quality),
    ("language", jobs.in_known_language),
    ("exact copies", jobs.without_copies),
    ("near copies", jobs.without_near_copies),
    ("packing", jobs.in_length_buckets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the documents that every stage keeps."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
