"""Vector search where either the requests or the searched chunks are a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passagemill.jobs.retrieval import with_hit_ids
from passagemill.operators.approximate import CellSearch
from passagemill.operators.ranking import top_per_group
from passagemill.operators.search import TOP_K, exact_search
from passagemill.sources.parts import MultipartTable
from passagemill.streaming.repeats import deduplicate_stream
from passagemill.streaming.runner import StreamRunner


class SearchResults:
    """Results table for a stream of search requests: ``request_id, n_hits, hit_ids``."""

    def __init__(self, spark: SparkSession, root: str, searcher: CellSearch):
        schema = f"request_id bigint, n_hits int, hit_ids array<{searcher.hit_id_type}>"
        self._table = MultipartTable(spark, root, schema)
        self._searcher = searcher

    def serve(self, requests: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Process each request once. State retains every ID to drop arbitrarily late duplicates."""

        def search_batch(batch_df: DataFrame, batch_label: str) -> None:
            self._table.append_and_merge(
                with_hit_ids(batch_df, self._searcher), batch_label
            )

        unique_requests = deduplicate_stream(
            requests.select("request_id", "topn", "embedding"), ["request_id"]
        )
        return runner.for_each_batch(unique_requests, search_batch)

    def read(self) -> DataFrame:
        return self._table.read()


class RunningTopKHits:
    """Incrementally maintained exact top-k chunks for a static table of questions."""

    def __init__(self, spark: SparkSession, root: str):
        schema = "question_id bigint, hit_rank int, chunk_id bigint, score double"
        self._table = MultipartTable(spark, root, schema)

    def follow(
        self,
        chunks: DataFrame,
        questions: DataFrame,
        dim: int,
        runner: StreamRunner,
        k: int = TOP_K,
    ) -> StreamingQuery:
        """Search only the chunks in each micro-batch and merge the hits into the stored top k."""

        def update_top_k(batch_df: DataFrame, batch_label: str) -> None:
            candidates_df = exact_search(questions, batch_df, dim, k=k).unionByName(
                self._table.read()
            )
            order_by = [F.desc("score"), F.desc("chunk_id")]
            top_k_df = top_per_group(
                candidates_df, ["question_id"], order_by, k, "hit_rank"
            )
            self._table.replace(top_k_df, batch_label)

        return runner.for_each_batch(
            chunks.select("chunk_id", "embedding"), update_top_k
        )

    def read(self) -> DataFrame:
        return self._table.read()
