"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Each stage consumes the output of the previous one. Every stage except the last only filters rows,
preserving all columns (including extra ones) and returning an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from passagemill.llm.decontamination import drop_contaminated
from passagemill.llm.exact_duplicates import drop_exact_duplicates
from passagemill.llm.language_id import filter_by_language, train_language_id_model
from passagemill.llm.near_duplicates import drop_near_duplicates
from passagemill.llm.queries import is_held_out, encode_piece_ids, read
from passagemill.session import get_session
from passagemill.sources.storage import materialize, temporary_tables, write_parquet


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the corpus labels and drop documents that match no language.

    Null texts and texts with no letters are dropped. A null id or label does not exclude a row, and
    duplicate rows get the same result. If there are no usable training rows, all rows are dropped.
    """
    return filter_by_language(
        docs, train_language_id_model(docs.filter(~is_held_out()))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group.

    Null text is treated as empty, and non-null ids take precedence over null ids.
    """
    return drop_exact_duplicates(docs, keep="largest", fold_case=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per cluster of near duplicates.

    Documents are linked at 75% overlap of their five-word shingles. Texts with no words are kept,
    and non-null ids take precedence over null ids.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept, and ids are ignored.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids, verified by decoding. Null or empty text has no ids."""
    return encode_piece_ids(docs)


STAGES = [
    ("language_id", filter_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared Parquet storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training ids."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the ids, as Parquet")
    args = parser.parse_args(argv)
    spark = get_session("passagemill corpus pipeline")
    with temporary_tables(spark):
        write_parquet(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
