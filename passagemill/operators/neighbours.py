"""Approximate nearest neighbours of every stored chunk, excluding self-matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagemill.functions.vectors import fingerprint
from passagemill.operators.approximate import CellSearch
from passagemill.operators.joins import salted_join
from passagemill.operators.search import TOP_K, filter_valid_vectors


def nearest_neighbours(chunks: DataFrame, dim: int, k: int = TOP_K) -> DataFrame:
    """Return ``chunk_id, hit_rank, neighbour_id, cosine`` for ``k`` approximate neighbours per row.

    Duplicate vectors are searched once, and only ``k + 1`` copies are kept as candidates, since no
    row can need more. Search cost therefore does not grow with the number of duplicates.
    """
    searcher = CellSearch.over(chunks, dim, ["chunk_id"], k + 1)
    distinct_vectors = searcher.entries.filter("copy_no = 1").select(
        "vector", "embedding"
    )
    hits = searcher.search(distinct_vectors, ["vector"], k + 1)
    sorted_hits = F.sort_array(
        F.collect_list(F.struct("hit_rank", "chunk_id", "score"))
    )
    hits_by_vector = hits.groupBy("vector").agg(sorted_hits.alias("hits"))

    neighbours = F.slice(
        F.filter("hits", lambda hit: hit["chunk_id"] != F.col("chunk_id")), 1, k
    )
    keyed = filter_valid_vectors(chunks, dim).select(
        "chunk_id", fingerprint(F.col("embedding")).alias("vector")
    )
    joined = salted_join(keyed, hits_by_vector, "vector", ["chunk_id"])
    return joined.select(
        "chunk_id", F.posexplode(neighbours).alias("place", "hit")
    ).select(
        "chunk_id",
        (F.col("place") + 1).alias("hit_rank"),
        F.col("hit.chunk_id").alias("neighbour_id"),
        F.col("hit.score").alias("cosine"),
    )
