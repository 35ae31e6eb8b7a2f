"""Queries that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.llm.decontamination import find_contamination
from passagemill.llm.exact_duplicates import find_exact_duplicates
from passagemill.llm.language_id import identify_language, train_language_id_model
from passagemill.llm.near_duplicates import find_near_duplicates
from passagemill.llm.repeated_passages import remove_repeated_passages
from passagemill.llm.secret_scan import DETECTORS, scan_secrets
from passagemill.llm.sentence_pieces import encode_pieces
from passagemill.llm.token_counts import count_tokens
from passagemill.llm.token_files import read_token_files, write_token_files
from passagemill.llm.tokenizer_files import TokenizerFile
from passagemill.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    apply_site_list,
    mine_url_rules,
)
from passagemill.operators.partitioning import ensure_parallelism
from passagemill.sources.storage import materialize, scratch_path
from passagemill.sources.tables import get_table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"
END_ID = 2
CONTEXT_TOKENS = 4096

# Hosts and path prefixes that are explicitly allowed or blocked.
SITE_LIST = [
    {"host": "com", "path": "/", "verdict": ALLOW},
    {"host": "example.com", "path": "/en/", "verdict": BLOCK},
    {"host": "www.example.com", "path": "/en/", "verdict": ALLOW},
    {"host": "net", "path": "/es/", "verdict": BLOCK},
    {"host": "net", "path": "/fr/", "verdict": BLOCK},
]


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language ID training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def encode_piece_ids(docs: DataFrame) -> DataFrame:
    """Encode documents with the production SentencePiece model.

    Returns ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``.
    """
    encoded = encode_pieces(docs, TokenizerFile.read(docs.sparkSession, PIECE_MODEL))
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "round_trip")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matching benchmark items by 10-gram overlap."""
    docs, benchmark = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(read(spark, data_dir, "documents")).drop("row_key")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, using site list matches as labels to mine rules for the rest."""
    site_list = spark.createDataFrame(pa.Table.from_pylist(SITE_LIST))
    labeled_pages = materialize(
        apply_site_list(read(spark, data_dir, "pages"), site_list)
    )
    return apply_url_rules(labeled_pages, mine_url_rules(labeled_pages)).drop("url")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% not held out."""
    docs = ensure_parallelism(read(spark, data_dir, "documents")).withColumn(
        "held_out", is_held_out()
    )
    model = train_language_id_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def sentencepiece_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return encode_piece_ids(ensure_parallelism(read(spark, data_dir, "documents")))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts of live secrets and copied examples.

    A document's source is used as its owner, and each document is treated as one repository.
    """
    base_kinds = [detector.kind for detector in DETECTORS if detector.decisive]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    scanned = scan_secrets(
        read(spark, data_dir, "documents"), owner="source", repository="doc_id"
    )
    return scanned.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. Without ``cache_path``, the cache starts empty."""
    counts = count_tokens(
        ensure_parallelism(read(spark, data_dir, "documents")),
        TokenizerFile.read(spark, PIECE_MODEL),
        cache_path or scratch_path(spark, "token-counts"),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token ids and read back each document's location and checksum."""
    path = scratch_path(spark, "tokens")
    tokenizer = TokenizerFile.read(spark, BYTE_MODEL)
    write_token_files(read(spark, data_dir, "documents"), path, tokenizer, END_ID)
    return read_token_files(spark, path, with_ids=False)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words found in an earlier document and count the removed words."""
    deduplicated = remove_repeated_passages(read(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    kept_sha256 = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id with the same text, ignoring ASCII case."""
    groups = find_exact_duplicates(
        read(spark, data_dir, "documents"), keep="largest", fold_case=True
    )
    text_sha256 = F.translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", text_sha256)
