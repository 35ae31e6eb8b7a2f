"""Finding credentials, and telling live ones from copied examples by who holds them.

Patterns propose candidates. Their values are hashed and counted over the whole corpus by distinct
repositories and owners. A value that many owners hold is an example from some tutorial, while a
random-looking value with one owner is likely to be live. Built-in functions do all the work, and
no value leaves the scan except as a digest.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagemill.llm.rows import row_key, text
from passagemill.operators.joins import salted_join
from passagemill.sources.storage import materialize_with_metrics


@dataclass(frozen=True)
class Detector:
    """Leftmost non-overlapping matches of ``pattern`` whose ``value_group`` has ``min_chars``.

    That group must end the match. The matches of a detector that is not ``decisive`` are reported
    only if they are judged live.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_chars: int = 1
    decisive: bool = True


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_chars=6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
    # A long run of key characters that mixes digits and both letter cases.
    Detector(
        "owned",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
        decisive=False,
    ),
)

# Words that give a value away as a placeholder.
_PLACEHOLDER = "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx"
_MIN_DISTINCT_CHARS = 8


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    max_owners: int = 1,
    max_repositories: int = 20,
    detectors: tuple[Detector, ...] = DETECTORS,
) -> DataFrame:
    """For every row, its ``doc_id`` and its ``findings``, by start and then in detector order.

    A finding has the ``start`` and ``end`` of its match (code points from 0, end exclusive), its
    ``kind``, where the value begins, the value's SHA-256, its ``n_owners`` and ``n_repositories``,
    and a ``verdict``: "example" beyond either limit, else "live" if the value looks random, else
    "weak". ``owner`` and ``repository`` name the columns that say whose a document is.

    Null and empty texts have no findings, and texts of any length are scanned whole. Null is one
    more owner or repository. Repeated rows add none, and they and rows with null ids each get their
    result. Other columns are ignored. No rows give no rows.
    """
    holder = F.struct(
        F.col(owner).alias("owner"), F.col(repository).alias("repository")
    )
    holder = holder.cast("struct<owner: string, repository: string>")
    texts = docs.select(row_key().alias("row_key"), holder.alias("holder"), text())
    candidates, n_candidates = materialize_with_metrics(
        _find_candidates(texts, detectors)
    )

    ownership = (
        candidates.select("digest", "holder.*")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    is_copied = (F.col("n_owners") > max_owners) | (
        F.col("n_repositories") > max_repositories
    )
    verdict = (
        F.when(is_copied, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("weak")
    )
    place = ["start", "detector_no", "end", "kind", "value_start"]
    finding = F.struct(*place, "digest", "n_owners", "n_repositories", "verdict")
    findings = (
        salted_join(
            candidates,
            ownership,
            "digest",
            ["row_key", "end"],
            max_key_rows=n_candidates,
        )
        .withColumn("verdict", verdict)
        .filter("decisive OR verdict = 'live'")
        .groupBy("row_key")
        .agg(F.array_sort(F.collect_set(finding)).alias("findings"))
    )
    scanned = texts.select("row_key").join(findings, "row_key", "left")
    return scanned.select(
        "row_key.doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _find_candidates(texts: DataFrame, detectors: tuple[Detector, ...]) -> DataFrame:
    """One row per match that is long enough. A running sum within the document places it."""
    matches = F.concat(
        *(_extract_matches(detector, no) for no, detector in enumerate(detectors))
    )
    in_order = Window.partitionBy("row_key", "holder", "detector_no").orderBy(
        "match_no"
    )
    end = F.col("end")
    return (
        texts.select("row_key", "holder", F.inline(matches))
        .distinct()
        .withColumn(
            "end", F.sum(F.col("gap_chars") + F.col("match_chars")).over(in_order)
        )
        .filter("is_long_enough")
        .withColumn("start", end - F.col("match_chars"))
        .withColumn("value_start", end - F.col("value_chars"))
        .drop("match_no", "gap_chars", "match_chars", "value_chars", "is_long_enough")
    )


def _extract_matches(detector: Detector, detector_no: int) -> Column:
    """Every match in the text, each with the length of the gap since the one before."""
    pattern = F.lit(detector.pattern)
    pieces = F.arrays_zip(
        F.split("text", detector.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, detector.value_group).alias("value"),
    )

    def describe(piece: Column, match_no: Column) -> Column:
        value = piece["value"]
        return F.struct(
            F.lit(detector_no).alias("detector_no"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.decisive).alias("decisive"),
            match_no.alias("match_no"),
            F.length(piece["gap"]).alias("gap_chars"),
            F.length(piece["match"]).alias("match_chars"),
            F.length(value).alias("value_chars"),
            (F.length(value) >= detector.min_chars).alias("is_long_enough"),
            F.sha2(value, 256).alias("digest"),
            _looks_random(value).alias("looks_random"),
        )

    described = F.transform(
        F.filter(pieces, lambda piece: piece["match"].isNotNull()), describe
    )
    return F.when(F.col("text").rlike(detector.pattern), described).otherwise(F.array())


def _looks_random(value: Column) -> Column:
    is_varied = F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARS
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(_PLACEHOLDER)
        & is_varied
    )
