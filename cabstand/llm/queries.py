"""Predefined corpus queries over a directory's `documents`, `labels` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from cabstand.llm import (
    licenses,
    mixing,
    packing,
    privacy,
    repeats,
    search,
    simhash,
    token_files,
    tokens,
    toxicity,
)
from cabstand.session import scratch_path

TOKENIZER_FILE_NAME = "word_bpe_49k.json"
MAX_SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words selected from each document for the training mix."""
    return plan_training_mix(read_table(spark, data_dir, "documents")).report()


def plan_training_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 150% of the corpus, with cyclic source weights 3, 1, 2 and up to two epochs."""
    weights = mixing.assign_cyclic_weights(documents, (3, 1, 2))
    return mixing.plan_mix(documents, weights, volume=1.5, max_epochs=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    scores = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels")
    ).score(documents)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train a toxicity model, holding out the labels of a third of the ids for evaluation."""
    return toxicity.fit(documents, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of at most 2,048 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Tokenize with end token id 0 and pack, replacing each chunk's token ids with a checksum."""
    tokenized = tokens.tokenize(
        documents, tokens.resolve_tokenizer_path(TOKENIZER_FILE_NAME), end_id=0
    )
    chunks = packing.chunk_documents(tokenized, MAX_SEQUENCE_TOKENS)
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), MAX_SEQUENCE_TOKENS
    )


def license_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, labels and highest confidence as `score`."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_detections = F.filter("detections", lambda detection: detection.tier == "base")

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections.start).alias("first_word"),
        array_max(base_detections.start).alias("last_word"),
        format_labels(base_detections.label).alias("base_labels"),
        format_labels(col("detections.label")).alias("labels"),
        coalesce(array_max("detections.confidence"), lit(0.0)).alias("score"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, identifier span hash and all PII spans."""
    findings = privacy.find_personal_data(read_table(spark, data_dir, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in privacy.IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_by_kind(*privacy.IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing duplicate substrings of 100 bytes or more."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"), 100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read them back and return a summary of each."""
    location = location or scratch_path(spark, "token-store")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_tokens(
        documents,
        location,
        tokens.resolve_tokenizer_path(TOKENIZER_FILE_NAME),
        end_id=2,
    )
    stored = token_files.read_tokens(spark, location)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate cluster."""
    documents = read_table(spark, data_dir, "documents")
    clusters = simhash.near_duplicate_classes(documents, shingle_words=4, radius=4)
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
