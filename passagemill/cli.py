"""The batch jobs as commands. Models come from the settings in `jobs.configured_models`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagemill.functions.prompts import PROMPT_TEMPLATE
from passagemill.functions.vectors import hit_score
from passagemill.index import rebuilding
from passagemill.index.store import DEFAULT_DIM, VectorIndex
from passagemill.jobs import embedding, indexing, retrieval
from passagemill.jobs.configured_models import (
    load_configured_embedder,
    load_configured_language_model,
)
from passagemill.models.embedding import Embedder, HashingEmbedder
from passagemill.models.extractive import ExtractiveModel
from passagemill.operators import chunking, listings, text_model
from passagemill.operators.chat import Chatbot, replay
from passagemill.operators.conversations import get_answered_turns
from passagemill.operators.search import TOP_K
from passagemill.session import get_session
from passagemill.sources import csv_corpus, files
from passagemill.sources.endpoint import Endpoint
from passagemill.sources.sinks import DEFAULT_WRITERS, Delivery, summarize_receipts
from passagemill.sources.storage import temporary_tables, write_parquet
from passagemill.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 100


def convert_csv(spark: SparkSession, args: Arguments) -> None:
    """Convert semicolon-separated CSV files to Parquet."""
    schema = None if args.infer_schema else SCHEMAS["answers"]
    line_end = "\r\n" if args.crlf else "\n"
    csv_corpus.csv_to_parquet(spark, args.input, args.output, schema, line_end)


def embed(spark: SparkSession, args: Arguments) -> None:
    """Filter, chunk and embed a corpus into one date's snapshot."""
    recipe = _recipe(spark, args)
    embedding.embed_daily(
        spark, args.exec_date, args.input, args.output, recipe, args.columns
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Write the missing snapshots of a range of dates from a corpus and its updates."""
    recipe = _recipe(spark, args)
    answers = recipe.select(embedding.read_corpus(spark, args.input, args.columns))
    updates = spark.read.parquet(args.updates)
    store = embedding.open_snapshots(spark, args.output)
    embedding.backfill(answers, updates, store, args.first_date, args.last_date, recipe)


def index(spark: SparkSession, args: Arguments) -> None:
    """Load a snapshot into a vector index, which is created unless it exists."""
    location = (args.input, args.index_root, args.index_name)
    indexing.update_index(spark, *location, args.dim, args.exec_date)


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Do the daily run: embed the corpus, then index the snapshot. It is safe to repeat."""
    recipe = _recipe(spark, args)
    answers = recipe.select(embedding.read_corpus(spark, args.input, args.columns))
    indexing.refresh(answers, args.exec_date, args.snapshots, args.index, recipe)


def recluster(spark: SparkSession, args: Arguments) -> None:
    """Rebuild an index with cells learned from all its entries. It stays searchable meanwhile."""
    rebuilding.recluster(VectorIndex.open(spark, args.index), n_cells=args.cells)


def push(spark: SparkSession, args: Arguments) -> None:
    """Send a snapshot to an outside search server, and fail if any row does not arrive."""
    snapshot = spark.read.parquet(args.input)
    server = Endpoint(args.url, args.auth_variable)
    receipts = indexing.push_to_search_server(
        snapshot, server, args.index_name, args.report, args.dim, Delivery(args.writers)
    )
    writers = sorted(summarize_receipts(receipts, args.writers).collect())
    for writer in writers:
        log.info("delivered: %s", writer.asDict())
    if n_failed := sum(writer.rows_failed for writer in writers):
        raise SystemExit(
            f"{n_failed} rows failed; their receipts are under {args.report}"
        )


def search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the passages of an index that best match some typed questions."""
    stored = VectorIndex.open(spark, args.index)
    typed = spark.createDataFrame(
        [(text,) for text in set(args.question)], "question string"
    )
    asked = retrieval.embed_for_index(typed, stored, _resolve_embedder(spark))
    hits = stored.searcher().passages(asked, ["question"], args.topn)
    return hits.withColumn("score", hit_score(F.col("score"))).orderBy(
        "question", "hit_rank"
    )


def chat(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer a Parquet log of session_id, turn_no and question, from an index if given one."""
    turns = get_answered_turns(spark.read.parquet(args.input))
    if args.index:
        stored = VectorIndex.open(spark, args.index)
        asked = retrieval.embed_for_index(turns, stored, _resolve_embedder(spark))
        turns = retrieval.with_indexed_passages(asked, stored.searcher())
    model = load_configured_language_model(spark) or _use_fallback_model(
        ExtractiveModel()
    )
    return replay(turns, Chatbot(model, args.template, args.max_context_chars))


def train_embedder(spark: SparkSession, args: Arguments) -> None:
    """Learn an embedding model from a corpus and store it."""
    chunks = chunking.chunk_answers(
        embedding.read_corpus(spark, args.input, args.columns)
    )
    text_model.save_embedder(
        spark, args.output, text_model.train_embedder(chunks, args.dim)
    )


def list_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the files under a root: all, the newest one, or those older than a date."""
    listing = files.list_files(spark, args.root)
    if args.older_than is not None:
        listing = listings.expired_objects(listing, "", args.older_than)
    if args.latest is not None:
        return listings.latest_objects(listing, "", [args.latest])
    return listings.build_manifest(listing, "")


def copy_files(spark: SparkSession, args: Arguments) -> None:
    """Copy all files from one folder tree to another."""
    log.info("copied %d files", files.copy_files(spark, args.input, args.output))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="passagemill", description="Embed, index, search, chat."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *required: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for option in required:
            kind = date.fromisoformat if option.endswith("-date") else str
            options.add_argument(option, required=True, type=kind)
        return options

    options = command(convert_csv, "--input", "--output")
    options.add_argument("--crlf", action="store_true", help="records end in CR LF")
    options.add_argument(
        "--infer-schema", action="store_true", help="accept any columns"
    )

    embedding_commands = (
        command(embed, "--exec-date", "--input", "--output"),
        command(
            backfill, "--first-date", "--last-date", "--input", "--updates", "--output"
        ),
        command(refresh, "--exec-date", "--input", "--snapshots", "--index"),
    )
    for options in embedding_commands:
        options.add_argument("--keywords", nargs="*", default=chunking.KEYWORDS)
        options.add_argument(
            "--max-chars", type=int, default=chunking.MAX_CHARS, help="0: no cap"
        )
        options.add_argument("--chunk-chars", type=int, default=chunking.CHUNK_CHARS)

    options = command(index, "--input", "--index-root", "--index-name")
    options.add_argument("--dim", type=int, default=DEFAULT_DIM)
    options.add_argument(
        "--exec-date", type=date.fromisoformat, help="load only this date"
    )

    options = command(recluster, "--index")
    options.add_argument(
        "--cells", type=int, help="default: as many as suit the index's size"
    )

    options = command(push, "--input", "--url", "--index-name", "--report")
    options.add_argument("--dim", type=int, default=DEFAULT_DIM)
    options.add_argument("--writers", type=int, default=DEFAULT_WRITERS)
    options.add_argument(
        "--auth-variable", help="the variable with the Authorization header"
    )

    searching = command(search, "--index")
    searching.add_argument("--question", action="append", required=True)
    searching.add_argument("--topn", type=int, default=TOP_K)

    chatting = command(chat, "--input")
    chatting.add_argument("--index")
    chatting.add_argument("--template", default=PROMPT_TEMPLATE)
    chatting.add_argument("--max-context-chars", type=int)

    listing = command(list_files, "--root")
    listing.add_argument("--older-than", type=date.fromisoformat, metavar="DATE")
    listing.add_argument("--latest", nargs="?", const="", metavar="PART_OF_KEY")

    for options in (searching, chatting, listing):
        options.add_argument(
            "--output", help="write all rows as Parquet instead of showing some"
        )

    training = command(train_embedder, "--input", "--output")
    training.add_argument("--dim", type=int, default=64)

    for options in (*embedding_commands, training):
        options.add_argument(
            "--columns",
            nargs=2,
            default=embedding.CORPUS_COLUMNS,
            metavar=("ID", "TEXT"),
        )

    command(copy_files, "--input", "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("passagemill").setLevel(logging.INFO)
    spark = get_session(f"passagemill {args.run.__name__}")
    with temporary_tables(spark):
        result = args.run(spark, args)
        if result is None:
            return
        if args.output:
            log.info(
                "wrote %d rows to %s", write_parquet(result, args.output), args.output
            )
        else:
            result.show(_MAX_DISPLAY_ROWS, truncate=False, vertical=True)


def _recipe(spark: SparkSession, args: Arguments) -> embedding.Recipe:
    cutting = chunking.Chunking(
        tuple(args.keywords), args.max_chars or None, args.chunk_chars
    )
    return embedding.Recipe(_resolve_embedder(spark), cutting)


def _resolve_embedder(spark: SparkSession) -> Embedder:
    return load_configured_embedder(spark) or _use_fallback_model(HashingEmbedder())


def _use_fallback_model(
    model: HashingEmbedder | ExtractiveModel,
) -> HashingEmbedder | ExtractiveModel:
    log.warning("no model is configured, so the stand-in %r is used", model.name)
    return model
