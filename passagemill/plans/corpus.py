"""Plans for reading, filtering, profiling and chunking the corpus of forum answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.functions import text
from passagemill.functions.sampling import is_sampled
from passagemill.jobs.corpus import CorpusTable
from passagemill.operators import chunking, corpus_stats
from passagemill.operators.keywords import match_keyword_sets
from passagemill.sources.csv_corpus import import_records
from passagemill.sources.storage import save_and_reload, scratch_path
from passagemill.sources.tables import read_table

SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 42
LENGTH_PER_MILLES = (250, 500, 750, 900, 990, 999)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus as stored."""
    return read_table(spark, data_dir, "answers")


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as zstd Parquet and read it back."""
    return save_and_reload(
        read_table(spark, data_dir, "answers"), scratch_path(spark, "corpus")
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV records into typed columns, flagging malformed records."""
    records = read_table(spark, data_dir, "answer_records")
    return import_records(records, scratch_path(spark, "records")).drop("raw_record")


def corpus_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all inserts, updates and deletes into the corpus table and return the result."""
    corpus = CorpusTable(spark, scratch_path(spark, "corpus"))
    updates = read_table(spark, data_dir, "answer_updates")
    corpus.merge(updates, export=read_table(spark, data_dir, "answers"))
    return corpus.read()


def project_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each answer's id and text by column position."""
    return chunking.select_text(read_table(spark, data_dir, "answers"), 0, 2)


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each keyword set, return the answers that contain all of its keywords."""
    answers = read_table(spark, data_dir, "answers").select(
        "answer_id", "thread_id", "text"
    )
    keyword_sets = read_table(spark, data_dir, "keyword_sets")
    return match_keyword_sets(answers, keyword_sets, "text", key=["answer_id"])


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of the answers."""
    in_sample = is_sampled(F.col("answer_id"), SAMPLE_FRACTION, SAMPLE_SEED)
    return read_table(spark, data_dir, "answers").filter(in_sample)


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each answer in characters."""
    with_length = chunking.add_text_length(read_table(spark, data_dir, "answers"))
    return with_length.select("answer_id", "answer_len_in_char")


def sort_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the corpus by answer length, longest first."""
    return chunking.sort_by_length_desc(read_table(spark, data_dir, "answers"))


def truncate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each answer at the embedding job's length limit into kept text and the remainder."""
    return read_table(spark, data_dir, "answers").select(
        "answer_id",
        text.truncate(F.col("text"), chunking.MAX_CHARS).alias("kept_text"),
        F.substr("text", F.lit(chunking.MAX_CHARS + 1)).alias("cut_text"),
    )


def split_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each answer into an array of chunks."""
    chunks = text.split_chunks(F.col("text"), chunking.CHUNK_CHARS).alias("chunks")
    return read_table(spark, data_dir, "answers").select("answer_id", chunks)


def explode_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the whole corpus into one row per chunk."""
    return chunking.chunk_answers(read_table(spark, data_dir, "answers"))


def corpus_chunking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the whole corpus and number the chunks globally, longest answer first."""
    return chunking.number_chunks(
        read_table(spark, data_dir, "answers"), by_length=True
    )


def chunk_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the chunks of on-topic answers consecutively in file order."""
    numbered = chunking.number_chunks(
        read_table(spark, data_dir, "answers"), chunking.TOPIC
    )
    return numbered.drop("answer_len_in_char")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each stage of the embedding job and the characters lost to truncation."""
    return corpus_stats.count_stages(read_table(spark, data_dir, "answers"))


def chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and on-topic chunks per thread to show how embedding work is distributed."""
    return corpus_stats.count_chunks_by_thread(read_table(spark, data_dir, "answers"))


def length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answer length quantiles, for choosing the chunk size and the length limit."""
    answers = read_table(spark, data_dir, "answers")
    return corpus_stats.compute_length_quantiles(answers, LENGTH_PER_MILLES)


def distinct_chunk_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct chunks, and thus the number of model calls needed."""
    return corpus_stats.estimate_distinct_chunks(read_table(spark, data_dir, "answers"))
