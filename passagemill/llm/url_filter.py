"""Filtering URLs by a list of sites, and by association rules for those that the list leaves open.

FP-growth mines the token combinations that are frequent among URLs labelled as blocked. Those with
enough support and confidence become rules. An inverted index files each rule under its rarest
token, so a URL meets only the few rules that could fit it. Built-in functions do all the work.
"""

import math
import string
from collections.abc import Iterator
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagemill.operators.joins import salted_join
from passagemill.settings import BROADCAST_LIMIT
from passagemill.sources.storage import materialize, create_empty_df

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_RULES_SCHEMA = "tokens array<string>, anchor string, support bigint, confidence double"

# FP-growth lists every subset of a frequent basket, so longer URLs are mined level by level.
_BASKET_TOKENS = 10


def apply_site_list(pages: DataFrame, site_list: DataFrame) -> DataFrame:
    """Match pages (``page_id``, ``url``) against a list of ``host``, ``path`` and ``verdict``.

    An entry fits its host and all subdomains where the path starts with its own. The longest wins,
    then the one with the longer host, then a block. Returns ``page_id``, ``url``, ``host``,
    ``path``, and the entry as ``rule`` and ``verdict``, both null if none fits.

    A null URL, or one without ``://``, has an empty host and path. An entry with a null path fits
    any path; one with a null host or verdict fits nothing. Repeated rows and null ids each get
    their result. Other columns are ignored.
    """
    entries = site_list.select(
        _lower_ascii(F.col("host")).alias("suffix"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    ).dropna()
    depth = entries.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    url = F.coalesce(F.col("page.url"), F.lit(""))
    located = pages.selectExpr("struct(page_id, string(url) AS url) AS page")
    located = located.withColumns(
        {
            "host": _lower_ascii(_extract_url_part(url, 1)),
            "path": _extract_url_part(url, 2),
        }
    )

    suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, depth + 1))
    )
    suffix = F.explode(F.array_distinct(suffixes)).alias("suffix")
    by_suffix = located.select("page", "path", suffix)
    rule = F.concat("suffix", "prefix").alias("rule")
    best = (
        _join_rules(by_suffix, entries, "suffix", "page")
        .filter(F.startswith("path", "prefix"))
        .groupBy("page")
        .agg(
            F.max(F.struct(F.length(rule), F.length("suffix"), "verdict", rule)).alias(
                "best"
            )
        )
    )
    judged = located.join(best, "page", "left")
    return judged.select("page.*", "host", "path", "best.rule", "best.verdict")


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_urls: int = 5,
    min_confidence: float = 0.9,
    max_tokens: int = 3,
) -> DataFrame:
    """Learn which token combinations mean "block", from all rows with a ``url`` and a ``verdict``.

    Returns ``tokens``, their ``anchor`` in the inverted index, ``support`` (the blocked URLs that
    hold them: at least ``min_urls`` and ``min_support`` of all blocked ones) and ``confidence``
    (the share of blocked URLs among those that hold them). Both are counted on whole URLs. A rule
    that only adds tokens to another is pruned.

    A URL counts once per verdict however often it is repeated. Rows with a null teach nothing, and
    too few blocked URLs give no rules.
    """
    examples = materialize(
        labelled.select(
            F.col("url").cast("string"), (F.col("verdict") == BLOCK).alias("blocked")
        )
        .dropna()
        .distinct()
        .select("url", "blocked", url_tokens(F.col("url")).alias("held"))
    )
    blocked = examples.filter("blocked AND size(held) > 0")
    n_blocked = blocked.count()
    least = max(min_urls, math.ceil(min_support * n_blocked), 1)
    if n_blocked < least:
        return create_empty_df(labelled.sparkSession, StructType.fromDDL(_RULES_SCHEMA))

    proposed = _with_anchor(
        _mine_frequent_itemsets(blocked, least, max_tokens), examples
    )
    confident = materialize(
        _match_rules(examples, proposed, "url")
        .groupBy("tokens", "anchor")
        .agg(
            F.count_if("blocked").alias("support"),
            F.avg(F.col("blocked").cast("int")).alias("confidence"),
        )
        .filter((F.col("support") >= least) & (F.col("confidence") >= min_confidence))
    )
    refined = _match_rules(
        confident.select(F.col("tokens").alias("held")), confident, "held"
    )
    redundant = refined.filter("size(tokens) < size(held)").select(
        F.col("held").alias("tokens")
    )
    return materialize(confident.join(redundant, "tokens", "left_anti"))


def apply_url_rules(listed: DataFrame, rules: DataFrame) -> DataFrame:
    """Fill in the open verdicts of `listed_verdicts`: block if a mined rule fits, else allow.

    Adds ``mined_rule`` (its tokens, joined by blanks) and its ``confidence``, both null if no mined
    rule decided. Of several, the most confident is named, then the best supported, then the last.
    """
    pages = listed.withColumn("page", F.struct("page_id", "url"))
    held = url_tokens(F.col("url")).alias("held")
    still_open = pages.filter("verdict IS NULL").select("page", held)
    best = F.max(F.struct("confidence", "support", "tokens")).alias("best")
    fitted = _match_rules(still_open, rules, "page").groupBy("page").agg(best)
    mined_verdict = F.when(F.col("best").isNull(), ALLOW).otherwise(BLOCK)
    return pages.join(fitted, "page", "left").select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", mined_verdict).alias("verdict"),
        F.array_join("best.tokens", " ").alias("mined_rule"),
        "best.confidence",
    )


def url_tokens(url: Column) -> Column:
    """A URL's distinct runs of letters, each tagged as ``host:``, ``path:`` or ``query:``."""

    def words(tag: str, part_no: int) -> Column:
        found = F.regexp_extract_all(
            _lower_ascii(_extract_url_part(url, part_no)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(found, lambda word: F.concat(F.lit(f"{tag}:"), word))

    return F.array_distinct(
        F.concat(words("host", 1), words("path", 2), words("query", 3))
    )


def _extract_url_part(url: Column, part_no: int) -> Column:
    return F.regexp_extract(url, _URL_PATTERN, part_no)


def _lower_ascii(value: Column) -> Column:
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def _mine_frequent_itemsets(
    examples: DataFrame, least: int, max_tokens: int
) -> DataFrame:
    """Sorted ``tokens``, among them all combinations up to ``max_tokens`` that ``least`` URLs hold.

    Short and long URLs are mined apart, with thresholds such that whatever is frequent overall is
    frequent on one side (Savasere, Omiecinski and Navathe, VLDB 1995).
    """
    is_long = F.size("held") > _BASKET_TOKENS
    n_long, n_short = examples.agg(F.count_if(is_long), F.count_if(~is_long)).first()
    least_long = min(math.ceil(least / 2), n_long + 1)
    least_short = least - least_long + 1

    found = []
    if n_short >= least_short:
        # Half a basket less keeps rounding from raising the count that the miner derives.
        miner = FPGrowth(itemsCol="held", minSupport=(least_short - 0.5) / n_short)
        itemsets = miner.fit(examples.filter(~is_long)).freqItemsets
        found.append(itemsets.select(F.array_sort("items").alias("tokens")))
    if n_long >= least_long:
        found.extend(
            _grow_itemsets_by_level(examples.filter(is_long), least_long, max_tokens)
        )
    return reduce(DataFrame.union, found).filter(F.size("tokens") <= max_tokens)


def _grow_itemsets_by_level(
    examples: DataFrame, least: int, max_tokens: int
) -> Iterator[DataFrame]:
    """The frequent ``tokens`` of each size: pattern growth that stops at ``max_tokens``.

    Within a URL, a frequent ``prefix`` is extended only by the tokens that were frequent beside it.
    """
    prefix = F.array().cast("array<string>").alias("prefix")
    bases = examples.repartition("url").select("url", prefix, "held")
    for _ in range(max_tokens):
        grown = bases.select("url", "prefix", F.explode("held").alias("token"))
        grown = grown.withColumn("tokens", F.array_append("prefix", F.col("token")))
        counts = grown.groupBy("tokens").count()
        frequent = materialize(counts.filter(F.col("count") >= least).select("tokens"))
        yield frequent
        bases = (
            _join_rules(grown, frequent, "tokens", "url")
            .groupBy("url", "prefix")
            .agg(F.array_sort(F.collect_list("token")).alias("held"))
            .select("*", F.posexplode("held").alias("place", "token"))
            .selectExpr(
                "url",
                "array_append(prefix, token) AS prefix",
                "slice(held, place + 2, size(held)) AS held",
            )
        )


def _with_anchor(combinations: DataFrame, examples: DataFrame) -> DataFrame:
    frequency = (
        examples.select(F.explode("held").alias("anchor")).groupBy("anchor").count()
    )
    choices = combinations.withColumn("anchor", F.explode("tokens")).join(
        frequency, "anchor"
    )
    rarest = F.min(F.struct("count", "anchor"))["anchor"].alias("anchor")
    return materialize(choices.groupBy("tokens").agg(rarest))


def _match_rules(rows: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """Each row with each rule whose tokens are all ``held`` by it, through the inverted index."""
    postings = rows.withColumn("anchor", F.explode("held"))
    met = _join_rules(postings, rules, "anchor", key)
    return met.filter(F.forall("tokens", lambda token: F.array_contains("held", token)))


def _join_rules(rows: DataFrame, rules: DataFrame, on: str, key: str) -> DataFrame:
    """Join with the rules where the rows lie, or by a salted shuffle if the rules are too large."""
    size = F.octet_length(F.to_json(F.struct("*")))
    n_rules, mean_bytes = rules.agg(F.count("*"), F.avg(size)).first()
    if n_rules <= BROADCAST_LIMIT.rows(rows.sparkSession, math.ceil(mean_bytes or 1)):
        return rows.join(F.broadcast(rules), on)
    return salted_join(rows, rules, on, [key])
