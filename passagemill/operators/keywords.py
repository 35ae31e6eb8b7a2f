"""Match texts against a table of keyword sets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagemill.functions.text import contains_all
from passagemill.operators.blocks import tile_join

# Within these limits, keyword sets are compiled to column expressions evaluated during the scan.
_MAX_COMPILED_SETS = 128
_MAX_COMPILED_KEYWORDS_PER_SET = 16
_MAX_COMPILED_CHARS_PER_SET = 1024

_TYPICAL_TEXT_BYTES = 4096


def match_keyword_sets(
    df: DataFrame, keyword_sets: DataFrame, text: str, key: Sequence[str]
) -> DataFrame:
    """Return each row once per keyword set it matches, with ``set_id`` as the first column.

    A set matches if all its ``keywords`` occur in the ``text`` column. Null keywords are ignored,
    and null text never matches. A few small sets are evaluated during the scan, with no join or
    shuffle; otherwise sets and texts are compared in a tiled join that emits only matches.
    """
    sets = keyword_sets.select("set_id", F.array_compact("keywords").alias("keywords"))
    is_small = (F.size("keywords") <= _MAX_COMPILED_KEYWORDS_PER_SET) & (
        F.length(F.array_join("keywords", "")) <= _MAX_COMPILED_CHARS_PER_SET
    )
    collected = sets.select("set_id", F.when(is_small, F.col("keywords"))).take(
        _MAX_COMPILED_SETS + 1
    )
    if len(collected) > _MAX_COMPILED_SETS or any(
        keywords is None for _, keywords in collected
    ):
        return _match_in_tiles(df, sets, text, key)

    exprs = [
        F.when(contains_all(F.col(text), keywords), set_id)
        for set_id, keywords in collected
    ]
    matches = F.explode(F.array(*exprs).cast("array<bigint>")).alias("set_id")
    return df.select(matches, *df.columns).filter(F.col("set_id").isNotNull())


def _match_in_tiles(
    df: DataFrame, sets: DataFrame, text: str, key: Sequence[str]
) -> DataFrame:
    key = list(key)

    def match_tile(set_block: pa.Table, text_block: pa.Table) -> pa.Table:
        results = []
        for keyword_set in set_block.to_pylist():
            candidates = text_block
            for keyword in sorted(keyword_set["keywords"], key=len, reverse=True):
                candidates = candidates.filter(
                    pc.match_substring(candidates[text], keyword)
                )
            set_ids = pa.array(
                np.full(candidates.num_rows, keyword_set["set_id"], np.int64)
            )
            results.append(candidates.select(key).append_column("set_id", set_ids))
        return pa.concat_tables(results).combine_chunks()

    texts = df.filter(F.col(text).isNotNull()).select(*key, text)
    schema = StructType([*df.select(*key).schema, sets.schema["set_id"]]).toNullable()
    matches = tile_join(sets, texts, match_tile, schema, _TYPICAL_TEXT_BYTES)
    return matches.join(df, key).select("set_id", *df.columns)
