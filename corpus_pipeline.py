"""Corpus preprocessing: toxicity filtering, deduplication, PII redaction, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the source table directory. All but the last preserve their input columns. Every stage
handles nulls in any column, empty and very long texts, duplicate rows, extra columns and empty
input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.llm.byte_pairs import RANKS_FILE, BytePairCodec
from cursus.llm.frames import read_table
from cursus.llm.mixing import Mixture
from cursus.llm.near_duplicates import drop_near_duplicates
from cursus.llm.personal_data import redact_personal_data
from cursus.llm.token_ids import resolve_tokenizer_path
from cursus.llm.toxicity import drop_toxic, fit_toxicity
from cursus.runtime.scratch import materialize, materialize_result


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled source documents.

    Null and empty texts are kept.
    """
    classifier = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, classifier)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near duplicates (80% similarity).

    Duplicate rows count as one document. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped.

    A null text stays null and keeps its ``n_chars``.
    """
    n_chars = F.coalesce(F.length("text").cast("long"), "n_chars")
    return redact_personal_data(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using source weights that cycle through 5, 2 and 1.

    Each row appears up to three times and keeps its id. A null source is treated as a separate
    source, and a null text counts as zero words.
    """
    return Mixture(docs).sample()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its token ids decode back to the original text.

    A null text is treated as empty.
    """
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANKS_FILE))
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return docs.withColumn("trip", codec.round_trip("text")).select(
        "doc_id",
        "lang",
        "source",
        "trip.token_ids",
        F.size("trip.token_ids").cast("long").alias("n_tokens"),
        (F.col("trip.decoded") == original_bytes).alias("round_trips"),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mixing", mix_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""

    def run_stages() -> DataFrame:
        *upstream_stages, (_, final_stage) = STAGES
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_result(spark, run_stages)
