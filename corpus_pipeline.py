"""Pipeline that turns raw documents into packed training sequences. Part of `cabstand.llm`.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cabstand.llm import privacy, queries, simhash
from cabstand.llm.frames import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the `labels` table. Keep null and empty texts."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return queries.train_toxicity_model(docs, labels).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id per SimHash cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def sanitize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, preserving all rows and null values."""
    return privacy.sanitize(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to meet per-source targets. Drop texts with no words."""
    return queries.plan_training_mix(docs).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Repeated documents are packed once per copy."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", sanitize),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
