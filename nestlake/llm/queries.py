"""Queries that run each operator on a full snapshot table with production parameters and return comparable reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
)

from nestlake.llm.decontamination import find_contamination
from nestlake.llm.extraction import extract_articles
from nestlake.llm.license_scan import scan_licenses
from nestlake.llm.packing import pack_documents
from nestlake.llm.quality import QualityRules, fit_bands, evaluate_quality
from nestlake.llm.randomness import fit_randomness, generate_labelled_samples
from nestlake.llm.secret_scan import SecretScanner
from nestlake.llm.sharding import shuffle_into_shards
from nestlake.llm.simhash import find_near_duplicate_groups
from nestlake.llm.token_shards import write_token_shards
from nestlake.llm.tokenizing import resolve_vocabulary_path
from nestlake.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, evaluate_urls
from nestlake.scratch import new_scratch_path
from nestlake.sources.literals import create_literal_df
from nestlake.sources.snapshot import has_table, read_table, spread

SHARD_VOCABULARY = "byte_bpe_50k.json"
SHARD_END_ID = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_TOKENS = 2048
SHARDS, RECORD_OVERHEAD_BYTES = 40, 16
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def wavelet_token_shards(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the documents as token shards and read back each document's offset, token count and checksum."""
    docs = read_table(spark, snapshot, "documents")
    shards = write_token_shards(
        docs,
        new_scratch_path(spark, "tokens"),
        resolve_vocabulary_path(SHARD_VOCABULARY),
        SHARD_END_ID,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def differencing_packing(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token ids."""
    return pack_training_documents(_read_documents(spark, snapshot)).drop("token_ids")


def compression_quality(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's word counts, compression ratio and whether it passes the rules fitted to the labels."""
    docs = _read_documents(spark, snapshot)
    return evaluate_quality(docs, fit_snapshot_rules(docs, snapshot))


def spaced_seed_decontamination(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report whether each document contains a benchmark passage."""
    return find_contamination(
        _read_documents(spark, snapshot), read_table(spark, snapshot, "benchmark")
    )


def redirect_url_filter(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report whether each page is allowed or blocked, based on the rules matching its URL or its aliases."""
    return evaluate_urls(
        read_table(spark, snapshot, "pages"),
        create_literal_df(spark, URL_RULES, RULE_SCHEMA),
    )


def license_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the licenses mentioned in each document and how restrictive they are."""
    scanned = scan_licenses(_read_documents(spark, snapshot)).drop("findings")
    return scanned.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def simhash_near_dedup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, snapshot))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def wrapper_extraction(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the article text extracted from each page and its length."""
    articles = extract_articles(spread(read_table(spark, snapshot, "pages")))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def hypergeometric_sharding(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's position, size and checksum after a uniform shuffle into shards of equal row counts."""
    content = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(
        read_table(spark, snapshot, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def markov_secret_scan(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return all secret spans in each document, plus counts and a digest of the regex-matched ones."""
    docs = read_table(spark, snapshot, "documents")
    regex_kinds = ("assign", "access", "hex")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in regex_kinds
    ]
    digest = sha2(format_spans(filter_spans(*regex_kinds)), 256).alias("base_sha256")
    return (
        train_secret_scanner(docs)
        .find(docs)
        .select("doc_id", *counts, digest, format_spans("spans").alias("spans"))
    )


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position, checksum and ``token_ids``."""
    chunks = pack_documents(
        docs,
        resolve_vocabulary_path(PACKING_VOCABULARY),
        PACKING_END_ID,
        SEQUENCE_TOKENS,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def fit_snapshot_rules(docs: DataFrame, snapshot: str) -> QualityRules:
    """Fit quality rules to ``docs`` using the snapshot's ``labels`` table, or return the defaults if it is missing."""
    spark = docs.sparkSession
    if not has_table(spark, snapshot, "labels"):
        return QualityRules()
    return fit_bands(docs, read_table(spark, snapshot, "labels"))


def train_secret_scanner(docs: DataFrame) -> SecretScanner:
    """Train a secret scanner that treats the vocabulary of ``docs`` as non-random."""
    return SecretScanner(fit_randomness(generate_labelled_samples(docs)))


def _read_documents(spark: SparkSession, snapshot: str) -> DataFrame:
    return spread(read_table(spark, snapshot, "documents"))
