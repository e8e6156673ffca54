"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the snapshot directory. All stages except the last
preserve their input columns, regardless of name. Texts are never truncated. The first stage drops null and empty texts,
the second drops duplicate rows, and empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from nestlake.llm.decontamination import drop_contaminated
from nestlake.llm.quality import filter_by_quality
from nestlake.llm.queries import (
    fit_snapshot_rules,
    train_secret_scanner,
    pack_training_documents,
)
from nestlake.llm.simhash import drop_near_duplicates
from nestlake.scratch import materialize
from nestlake.sources.snapshot import read_table, spread


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or incompressible. Null and empty texts count as too short.

    Compression thresholds are fitted on the snapshot's ``labels`` table; the defaults apply if it is missing.
    """
    return filter_by_quality(docs, fit_snapshot_rules(docs, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the snapshot's benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    redacted = train_secret_scanner(docs).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks into sequences. A null or empty text yields a chunk of one EOS token."""
    return pack_training_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_redaction", secret_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materializing each result as Parquet in the shared directory."""
    docs = spread(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
