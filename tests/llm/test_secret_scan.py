"""All keys, tokens and passwords in this module are fake test data and grant no access."""

import hashlib
import random
import re

import pyarrow.parquet as pq

from passagemill.llm import queries
from passagemill.llm.secret_scan import scan_secrets
from tests.llm.corpora import create_documents_df, sort_rows, make_edge_case_rows
from tests.support import create_arrow_table, collect_sorted_tuples

SOURCED_DOCS_SCHEMA = "doc_id bigint, text string, source string"
FAKE_SECRET = "Zq7Lm2Xv9Rt4Bn8Kw3Hs6Pd1Jf5"
KEY_NAME_PATTERN = "password|passwd|secret|token|api_?key"

# Each rule is (kind, regex, capture group of the value, minimum value length).
BASE_RULES = [
    ("assign", rf"""(?ai)({KEY_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_base_spans(text):
    return sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def collect_verdicts(docs_df):
    results = scan_secrets(
        docs_df, owner="source", repository="doc_id", max_repositories=3
    ).collect()
    return {
        row.doc_id: [
            (f.kind, f.n_owners, f.n_repositories, f.verdict) for f in row.findings
        ]
        for row in results
    }


def test_base_spans_match_reference_regex_scan_on_edge_cases(spark, tmp_path):
    fragments = [
        *"  \n=:\"'🎮é",
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "AKIA",
        "X" * 15,
        "Z",
    ]
    fragments += ["0a1b2c3d4e5f", "0a1b2c3d4e5", "token=", "secret: '"]
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(fragments, k=25))) for i in range(100, 500)]
    rows += [
        *make_edge_case_rows(),
        rows[0],
        (None, rows[1][1]),
        (99, "🎮 token=abcdef " * 20_000),
    ]
    rows_with_source = [(*row, rng.choice(["a", "b", None])) for row in rows]
    pq.write_table(
        create_arrow_table(rows_with_source, SOURCED_DOCS_SCHEMA),
        tmp_path / "documents.parquet",
    )

    def build_expected_row(doc_id, text):
        spans = find_base_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    actual = [
        (
            *row[:5],
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("owned")
            ),
        )
        for row in queries.secret_scan(spark, str(tmp_path)).collect()
    ]
    assert sort_rows(actual) == sort_rows(build_expected_row(*row) for row in rows)


def test_ownership_separates_examples_from_live_credentials(spark):
    rows = [(i, "token = tutorial1Value9", f"owner{i % 50}") for i in range(100, 400)]
    rows += [(i, "secret=inEveryFork1234", "one") for i in range(10, 14)]
    rows += [
        (1, f"password: {FAKE_SECRET}a", "one"),
        (1, f"password: {FAKE_SECRET}a", "one"),
    ]
    rows += [
        (2, f"see {FAKE_SECRET}a", "one"),
        (3, "password=changeme123", "one"),
        (4, "prose", "one"),
    ]
    rows += [
        (5, f"{FAKE_SECRET}b", "one"),
        (6, f"{FAKE_SECRET}b", None),
        (7, f"{FAKE_SECRET}c", None),
    ]
    verdicts = collect_verdicts(create_documents_df(spark, rows, SOURCED_DOCS_SCHEMA))
    assert verdicts[100] == [("assign", 50, 300, "example")]
    assert verdicts[10] == [("assign", 1, 4, "example")]
    assert verdicts[1] == [("assign", 1, 2, "live"), ("owned", 1, 2, "live")]
    assert verdicts[2] == [("owned", 1, 2, "live")] and verdicts[7] == [
        ("owned", 1, 1, "live")
    ]
    assert verdicts[3] == [("assign", 1, 1, "weak")]
    assert verdicts[4] == verdicts[5] == verdicts[6] == []


def test_finding_reports_offsets_and_digest_of_secret(spark):
    text = "🎮 token = 'abc123def' and more"
    docs_df = create_documents_df(spark, [(1, text, "one")], SOURCED_DOCS_SCHEMA)
    ((_, (finding,)),) = collect_sorted_tuples(
        scan_secrets(docs_df, owner="source", repository="source")
    )
    assert text[finding.start : finding.end] == "token = 'abc123def"
    assert text[finding.value_start : finding.end] == "abc123def"
    assert finding.digest == hashlib.sha256(b"abc123def").hexdigest()


def test_empty_input_returns_no_rows(spark):
    assert collect_verdicts(create_documents_df(spark, [], SOURCED_DOCS_SCHEMA)) == {}
