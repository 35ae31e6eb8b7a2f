"""Small edge-case test tables. All texts, chat turns and malformed records are synthetic.

They cover extreme and sparse IDs, hot keys holding a third of the rows, boundary values, and
duplicate or late log records.
"""

import math
import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from passagemill.sources.tables import SCHEMAS, get_table_path
from tests.support import create_arrow_table

START_TIME = datetime(2025, 3, 1)
DATES = [date(2025, 3, day) for day in (2, 3, 6, 8)]
WORDS = "game hardware gaming pc of choices Café ÉCOLE naïve ½ 雲 x_y c++ 100% 🎮 e\u0301 42".split()

TEXTS = [
    *(
        None,
        "",
        " ",
        "\n",
        "\r",
        "null",
        "42",
        '""',
        '"',
        "\\",
        '\\"',
        "\ufeffx",
        "#x",
        "a\x00b",
    ),
    ' a;b "c" \\ d\r\ne\rf\n  ',
    "answer_id;thread_id;text;votes",
    *("Game hardware", "endgame hardwares", "game", "game hardware" + "." * 1100),
    "x" * 5120 + "game hardware",
    "game hardware " + "🎮" * 600,
    *(
        ("game hardware " * 400)[:length]
        for length in (511, 512, 513, 5119, 5120, 5121)
    ),
]

QUESTIONS = [
    "",
    "?!",
    "bye ",
    "goodbye",
    "{context} {0} {",
    "%s $1 \\n",
    "pc " * 900,
    "ＢＹＥ",
]

CSV_RECORDS = [
    *(
        "answer_id;thread_id;text;votes",
        '"answer_id";thread_id;text;votes',
        "",
        ";;;",
        "1;;;",
    ),
    *(
        '1;;"";',
        '"1";"";"";""',
        '"";2;x;3',
        "-0;007;x;-3",
        "+1;2;x;3",
        "1; 2;x;3",
        "1;2;x;3.0",
    ),
    *(
        "1;2;x;3\n",
        "1;2;x",
        "1;2;x;3;4",
        '1;2;a"b;3',
        '1;2;"a;3',
        '1;2;"a"b;3',
        '1;2;"""";3',
    ),
    *(
        '1;2;"a;""b"";\r\n;c";3',
        "1;2; a\\b ;3",
        "1;2;a\nb;3",
        "١;2;x;3",
        "-;2;x;3",
        "1;2;🎮;3",
    ),
    *("9223372036854775807;-9223372036854775808;x;0", "9223372036854775808;2;x;3"),
    *(
        "1;2;x;99999999999999999999",
        "0" * 30 + "1;2;x;3",
        '1;2;"' + 'a""' * 20_000 + '";3',
    ),
]

OBJECT_KEYS = [
    *(
        "snap/",
        "snap",
        "Snap/x",
        "snap_old/a.parquet",
        "live/",
        "live/2025-03-01/a.parquet",
    ),
    *(
        "snap/2025-03-01/",
        "snap/2025-03-01/a.parquet",
        "snap/2025-03-01/_SUCCESS",
        "snap/snap/x",
    ),
    *(
        "snap/2025-03-02/t/_SUCCESS",
        "snap/2025-03-02/t/a.parquet",
        "snap/2025-02-30/_SUCCESS",
    ),
    *(
        "snap/2025-3-3/_SUCCESS",
        "snap/2025-03-04",
        "snap/2024-02-29/_SUCCESS",
        "snap/.parquet",
    ),
    *("snap/2025-03-09/b.PARQUET", "snap/2025-03-09/.parquet", "snap/～", "snap/🎮"),
]


def make_invalid_vectors() -> list:
    """Return vectors for which cosine similarity is undefined."""
    non_finite = [
        [value] + [1.0] * 63 for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        None,
        [],
        [1.0] * 5,
        [1.0] * 128,
        [0.0] * 64,
        [-0.0] * 64,
        [None] * 64,
        *non_finite,
    ]


def _make_edge_case_vectors() -> list:
    """Return valid vectors with tiny values, huge values or leading zeros."""
    tiny = [[value] * 64 for value in (4e-6, -1.4e-5, 6e-6, -1.6e-5, 1e-40)]
    return [
        *tiny,
        [3e30, -2e30] * 32,
        [0.0] * 63 + [1.0],
        [-0.0] * 63 + [1.0],
        [0.0] * 7 + [2.0] * 57,
    ]


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    normal = np.random.default_rng(seed).normal
    topics = normal(size=(5, 64))
    hot_vector = (topics[0] + normal(size=64)).tolist()

    def make_ids(count: int) -> list[int]:
        extreme_ids = [-(2**63), 2**63 - 1, -1, 0, 2**16 - 1, 2**16, 2**40]
        sparse_ids = (rng.randrange(-(2**62), 2**62) for _ in range(count // 3))
        ids = [*extreme_ids, *sparse_ids, *range(1, count)][:count]
        return rng.sample(ids, count)

    def make_sentence() -> str:
        return " ".join(rng.choices(WORDS, k=rng.choice([1, 4, 12, 30, 150])))

    def make_skewed_values(make_value, hot_value, edge_cases: list, count: int) -> list:
        values = edge_cases + [hot_value] * (count // 3)
        values += [make_value() for _ in range(count - len(values))]
        return rng.sample(values, count)

    def make_vectors(count: int) -> list:
        collinear = [[2 * x for x in hot_vector], [-x for x in hot_vector]]
        edge_cases = make_invalid_vectors() + _make_edge_case_vectors() + collinear
        return make_skewed_values(
            lambda: (rng.choice(topics) + normal(size=64)).tolist(),
            hot_vector,
            edge_cases,
            count,
        )

    def make_texts(count: int) -> list:
        return make_skewed_values(make_sentence, "game hardware notice", TEXTS, count)

    def make_questions(count: int) -> list:
        return make_skewed_values(
            make_sentence,
            "gaming pc",
            QUESTIONS + ["bye", "BYE", "Bye"] * (count // 40),
            count,
        )

    def make_timestamp() -> datetime:
        boundary = rng.choice([timedelta(0), timedelta(hours=5), timedelta(minutes=10)])
        return (
            START_TIME
            + timedelta(rng.randrange(-1, 9), microseconds=rng.choice([-1, 0, 1]))
            + boundary
        )

    def duplicate_and_shuffle(rows: list[tuple]) -> list[tuple]:
        with_duplicates = (
            rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        return rng.sample(with_duplicates, len(with_duplicates))

    def make_nullable_int() -> int | None:
        return rng.choice([None, 1, 1, rng.randrange(-20, 20)])

    answer_ids = make_ids(150)
    changed_ids = make_skewed_values(
        lambda: rng.choice(answer_ids + [777, 888]), answer_ids[0], [], 120
    )
    passages = [
        "",
        " ",
        "a",
        "A",
        "é",
        "e\u0301",
        *(make_sentence()[:512] for _ in range(60)),
    ]
    turn_keys = [(5, turn) for turn in rng.sample(range(-3, 200_000), 40)]
    turn_keys += [
        (session, turn)
        for session in make_ids(27)[:20]
        if session != 5
        for turn in (0, 1, 3, 4)
    ]
    turn_questions = [make_sentence() for _ in range(40)] + make_questions(
        len(turn_keys) - 40
    )
    possible_attempts = product((1, 2**62), range(2), range(12), range(1, 5))
    attempt_keys = [key for key in possible_attempts if rng.random() < 0.5]
    centroids = [
        *topics.tolist(),
        topics[0].tolist(),
        *normal(size=(4, 64)).tolist(),
        [0.0] * 64,
        [],
    ]
    keywords = [
        ["game", "hardware"],
        [],
        [None],
        ["pc", None, "pc"],
        [""],
        ["c++", "100%"],
        ["_"],
    ]
    keywords += [["."], ["é"], ["🎮"], ["nowhere"]]

    return {
        "answers": [
            (key, make_nullable_int(), text, make_nullable_int())
            for key, text in zip(answer_ids, make_texts(150))
        ],
        "answer_records": list(zip(make_ids(len(CSV_RECORDS)), CSV_RECORDS)),
        "answer_updates": duplicate_and_shuffle(
            [
                (
                    key,
                    answer_id,
                    make_nullable_int(),
                    text,
                    make_nullable_int(),
                    rng.random() < 0.25,
                    make_timestamp(),
                )
                for key, answer_id, text in zip(
                    make_ids(120), changed_ids, make_texts(120)
                )
            ]
        ),
        "chunk_vectors": [
            (
                key,
                rng.choice(DATES),
                "hot" if vector is hot_vector else rng.choice(passages),
                vector,
            )
            for key, vector in zip(make_ids(240), make_vectors(240))
        ],
        "search_requests": duplicate_and_shuffle(
            [
                (
                    key,
                    make_timestamp(),
                    question,
                    rng.choice([None, -1, 0, 1, 10, 100, 2**31 - 1]),
                    vector,
                )
                for key, question, vector in zip(
                    make_ids(60), make_questions(60), make_vectors(60)
                )
            ]
        ),
        "chat_turns": duplicate_and_shuffle(
            [
                (
                    *key,
                    make_timestamp(),
                    question,
                    rng.choice([None, "", make_sentence()]),
                    vector,
                )
                for key, question, vector in zip(
                    turn_keys, turn_questions, make_vectors(len(turn_keys))
                )
            ]
        ),
        "conversations": [
            (
                rng.choice([1, rng.randrange(12)]),
                rng.choice([None, *range(9)]),
                rng.choice(
                    ["user", "user", "assistant", "assistant", "system", "User", None]
                ),
                text,
            )
            for text in make_questions(120) + [None] * 5
        ],
        "bulk_attempts": duplicate_and_shuffle(
            [
                (
                    *key,
                    make_timestamp(),
                    rng.choice([300, 7, 2**31 - 1]),
                    rng.choice([None, 0, 0, 5]),
                    rng.choice([None, None, "", "timeout"]),
                )
                for key in attempt_keys
            ]
        ),
        "bucket_objects": [
            (
                key,
                datetime(2025, 3, 4)
                + timedelta(seconds=rng.choice([-1, 0, 0.25, 0.5])),
                rng.choice([0, 5000, 15_000, 1_125_000, 1_135_000, 2_675_000, 2**40]),
            )
            for key in OBJECT_KEYS
        ],
        "saved_questions": list(
            zip(make_ids(45), make_questions(45), make_vectors(45))
        ),
        "start_centroids": list(zip(make_ids(len(centroids)), centroids)),
        "keyword_sets": list(zip(make_ids(len(keywords)), keywords)),
    }


def make_no_match_rows() -> dict[str, list[tuple]]:
    """Return the edge-case tables with no on-topic answers and no valid chunk vectors."""
    rows_by_table = make_edge_case_rows()
    rows_by_table["answers"] = [
        (i, None, text, None) for i, text in enumerate([None, "", "...", "game"])
    ]
    rows_by_table["answer_updates"] = [(1, 3, None, None, None, True, START_TIME)]
    rows_by_table["chunk_vectors"] = [
        (i, DATES[i % 2], "?", v) for i, v in enumerate(make_invalid_vectors())
    ]
    return rows_by_table


def write_tables(
    data_dir: Path, rows_by_table: dict[str, list[tuple]], n_files: int = 3
) -> str:
    """Write each table as ``n_files`` Parquet files. Tables without rows are written empty."""
    for name, schema in SCHEMAS.items():
        table_dir = Path(get_table_path(str(data_dir), name))
        table_dir.mkdir(parents=True)
        for i in range(n_files):
            file_rows = rows_by_table.get(name, [])[i::n_files]
            pq.write_table(
                create_arrow_table(file_rows, schema), table_dir / f"part-{i}.parquet"
            )
    return str(data_dir)
