"""Input table schemas and readers. Timestamps are in UTC, stored without a time zone."""

from pyspark.sql import DataFrame, SparkSession

from passagemill.sources.storage import join_path

# Dimension of the vectors stored in these tables.
STORED_DIM = 64

SCHEMAS = {
    "answers": "answer_id bigint, thread_id bigint, text string, votes bigint",
    "answer_records": "record_id bigint, raw_record string",
    "answer_updates": (
        "update_id bigint, answer_id bigint, thread_id bigint, text string, votes bigint, "
        "is_deleted boolean, changed_at timestamp_ntz"
    ),
    "chunk_vectors": "chunk_id bigint, exec_date date, chunk string, embedding array<float>",
    "search_requests": (
        "request_id bigint, asked_at timestamp_ntz, question string, topn int, "
        "embedding array<float>"
    ),
    "chat_turns": (
        "session_id bigint, turn_no int, asked_at timestamp_ntz, question string, reply string, "
        "embedding array<float>"
    ),
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "bulk_attempts": (
        "load_id bigint, writer_no int, batch_no int, attempt_no int, sent_at timestamp_ntz, "
        "n_rows int, n_failed int, error_text string"
    ),
    "bucket_objects": "object_key string, last_modified timestamp_ntz, size_bytes bigint",
    "saved_questions": "question_id bigint, question string, embedding array<float>",
    "start_centroids": "cell_id bigint, centroid array<float>",
    "keyword_sets": "set_id bigint, keywords array<string>",
}

_STREAM_BYTES_PER_CORE = 256 << 20


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_files(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, using the schema of the table ``name``.

    Unless ``files_per_batch`` is set, micro-batch size scales with the cluster's parallelism.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = _STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream."""
    # The streaming file source rejects a single file's path but accepts a glob that matches it.
    return stream_files(spark, get_table_path(data_dir, f"{{{name}}}"), name)
