"""End-to-end tests for CLI workflows. The corpus and chat turns are synthetic."""

from passagemill.cli import main
from passagemill.sources import storage
from passagemill.sources.tables import get_table_path
from tests.support import create_df, settings, collect_sorted_tuples

CORPUS_CSV = """answer_id;thread_id;text;votes
1;1;a quiet fan is the game hardware to buy first;3
2;1;"game hardware; a fast monitor matters";1
3;2;soup needs salt;9
"""


def test_pipeline_from_csv_to_answers(spark, tmp_path, capsys, monkeypatch):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(shared_dir))

    def run_cli(command):
        main(command.format(d=tmp_path).split())
        assert not list(shared_dir.glob("step-*"))

    (tmp_path / "corpus.csv").write_text(CORPUS_CSV)
    run_cli("convert-csv --input {d}/corpus.csv --output {d}/corpus")
    run_cli(
        "refresh --exec-date 2025-03-01 --input {d}/corpus --snapshots {d}/snap --index {d}/index"
    )
    run_cli("search --index {d}/index --question monitor --topn 1")
    assert "a fast monitor matters" in capsys.readouterr().out

    turns = [(1, 0, "which fan is quiet?"), (1, 1, "Bye")]
    create_df(
        spark, turns, "session_id bigint, turn_no int, question string"
    ).write.parquet(f"{tmp_path}/turns")
    run_cli("chat --input {d}/turns --index {d}/index --output {d}/answers")
    answers = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/answers"), "n_hits", "answer"
    )
    assert answers == [(2, "a quiet fan is the game hardware to buy first")]

    run_cli(
        "embed --exec-date 2025-03-02 --input {d}/corpus --output {d}/snap --keywords --max-chars 0"
    )
    run_cli("copy-files --input {d}/snap --output {d}/live")
    run_cli("list-files --root {d}/snap --latest _SUCCESS")
    assert "exec_date=2025-03-02/" in capsys.readouterr().out
    run_cli(
        "index --input {d}/live --exec-date 2025-03-02 --index-root {d} --index-name index --dim 64"
    )
    run_cli("recluster --index {d}/index --cells 3")
    run_cli("search --index {d}/index --question soup --output {d}/hits")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/hits"), "hit_rank", "answer_id"
    )[0] == (1, 3)
    assert shared_dir.exists()


def test_trained_embedder_is_loaded_from_configured_path(
    spark, awkward_tables, tmp_path
):
    answers_path, updates_path = (
        get_table_path(awkward_tables, name) for name in ("answers", "answer_updates")
    )
    main(
        f"train-embedder --input {answers_path} --output {tmp_path}/model --dim 6".split()
    )
    with settings(spark, {"spark.passagemill.embedder.path": tmp_path / "model"}):
        date_args = "--first-date 2025-03-01 --last-date 2025-03-02"
        input_args = f"--input {answers_path} --updates {updates_path}"
        main(f"backfill {date_args} {input_args} --output {tmp_path}/snap".split())
    dimensions_df = spark.read.parquet(f"{tmp_path}/snap").selectExpr(
        "string(exec_date)", "size(embedding)"
    )
    assert collect_sorted_tuples(dimensions_df.distinct()) == [
        ("2025-03-01", 6),
        ("2025-03-02", 6),
    ]
