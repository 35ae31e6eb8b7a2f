"""SentencePiece encoding and decoding of DataFrames, without a shuffle."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagemill.llm.piece_model import PieceModel
from passagemill.llm.rows import text
from passagemill.llm.segments import ENCODING_SLICE_BYTES, SegmentEncoder
from passagemill.llm.tasks import cache_per_worker, with_arrow_columns
from passagemill.llm.tokenizer_files import TokenizerFile
from passagemill.llm.viterbi import SharedPrefixViterbi

# Smaller than the cache used with a tokenizer library, since the Viterbi pass keeps its own tables.
_WORD_CACHE_SIZE = 400_000


def encode_pieces(docs: DataFrame, model_file: TokenizerFile) -> DataFrame:
    """Add each text's token ``ids`` and a ``round_trip`` flag for whether they decode back to it.

    Each task sorts its distinct words, including word-start markers, and segments them with
    `SharedPrefixViterbi`. The round trip fails only where the model is lossy: on a literal
    word-start marker, a character it normalizes, or an out-of-vocabulary character.

    Null and empty texts get no ids, and texts are never truncated. Ties between paths are broken in
    favor of the longer last piece. Rows are encoded independently, regardless of other columns, and
    existing columns with the output names are replaced. Empty input produces empty output.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, _build_codec, _validated_model_bytes(model_file)
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        model, encoder = get_codec()
        ids = encoder(model.mark(texts))
        return [ids, pc.equal(model.decode(ids), texts)]

    schema = "ids array<int>, round_trip boolean"
    return with_arrow_columns(
        docs, encode_batch, [text()], schema, max_bytes=ENCODING_SLICE_BYTES
    )


def decode_pieces(df: DataFrame, model_file: TokenizerFile) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing it if it exists.

    A null or empty list decodes to empty text. Control ids are skipped, null or out-of-vocabulary
    ids decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    get_model = cache_per_worker(
        df.sparkSession, PieceModel, _validated_model_bytes(model_file)
    )
    id_lists = F.col("ids").cast("array<bigint>")
    return with_arrow_columns(
        df, lambda ids: [get_model().decode(ids)], [id_lists], "text string"
    )


def _build_codec(content: bytes) -> tuple[PieceModel, SegmentEncoder]:
    model = PieceModel(content)
    return model, SegmentEncoder(
        model.find_cuts, SharedPrefixViterbi(model), _WORD_CACHE_SIZE
    )


def _validated_model_bytes(model_file: TokenizerFile) -> bytes:
    if not (model_file.is_sentencepiece and PieceModel(model_file.content).is_plain):
        raise ValueError(
            "expected a unigram or BPE model with word-start marks and no user pieces"
        )
    return model_file.content
