"""Allow or block URLs by pattern rules, using an inverted index to evaluate only the regexes that can match.

A *token* is a run of ASCII letters and digits in a host or a path. Each rule is indexed by one token that every
matching URL must contain: its literal token that is least frequent in the input URLs. An equi-join on token then
finds the candidate rules for each URL. The rules table can be any size; Spark broadcasts it only if its statistics
show that it is small.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.batches import get_temp_column_name
from martwright.operators.joins import lookup, prepare_for_skew_join
from martwright.session import create_small_df
from martwright.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
_LITERAL_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL's tokens. Rules with no literal token are indexed under it.
_WILDCARD_TOKEN = "*"


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Create a rules DataFrame from a small collection of (verdict, rule) pairs."""
    records = [{"verdict": verdict, "rule": rule} for verdict, rule in rules]
    return create_small_df(spark, records, "verdict string, rule string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best-matching ``rule`` and the resulting ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs
    from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has the columns ``verdict`` and ``rule``. A rule such as ``example.net/en/`` matches that host and its
    subdomains by path prefix; ``*`` matches any characters within the host or the path.
    The longest rule takes precedence, then block rules, then alphabetical order. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Rules with a null in either column are ignored.

    All rows are preserved, including duplicates. The four output columns replace any existing ones of the same name.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url_column, F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    tokens = pages.select(
        "host",
        "path",
        F.explode(_extract_tokens(F.col("host"), F.col("path"), _TOKEN_PATTERN)).alias(
            "token"
        ),
    )

    candidates = tokens.join(index_rules(rules, tokens), "token")
    matches = candidates.filter(F.regexp_like(F.concat("host", "path"), "regex"))
    precedence = F.struct(
        -F.length("rule"), F.col("verdict") != BLOCK, "rule", "verdict"
    )
    match_column = get_temp_column_name(pages, "best")
    best_matches = matches.groupBy("host", "path").agg(
        F.min(precedence).alias(match_column)
    )

    joined = lookup(pages, prepare_for_skew_join(best_matches), ["host", "path"])
    verdict = F.coalesce(F.col(match_column)["verdict"], F.lit(default))
    return joined.withColumns(
        {"rule": F.col(match_column)["rule"], "verdict": verdict}
    ).drop(match_column)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct (``verdict``, ``rule``) with its ``regex`` and its rarest ``token`` in ``url_tokens``."""
    host = _ascii_lower(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", r"(?s)/.*", 0)
    # A rule's path is a prefix match, so treat it as ending in a wildcard.
    literals = _extract_tokens(host, F.concat(path, F.lit("*")), _LITERAL_TOKEN_PATTERN)
    rule_tokens = (
        rules.select("verdict", "rule")
        .dropna()
        .withColumn("token", F.explode(literals))
    )

    # Aggregate before the join so that hot tokens such as "com" are combined map-side.
    token_counts = url_tokens.groupBy("token").count()
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    index = lookup(rule_tokens, prepare_for_skew_join(token_counts), "token").groupBy(
        "verdict", "rule"
    )
    index = index.agg(F.min(sort_key)["token"].alias("token"))
    return materialize(
        index.withColumn("regex", _build_rule_regex(host, path)), "rule-index"
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Return the distinct host and path tokens plus the wildcard token. Path tokens are prefixed with a slash."""
    path_tokens = F.transform(
        F.regexp_extract_all(path, F.lit(pattern), 0),
        lambda token: F.concat(F.lit("/"), token),
    )
    return F.array_distinct(
        F.concat(
            F.regexp_extract_all(host, F.lit(pattern), 0),
            path_tokens,
            F.lit([_WILDCARD_TOKEN]),
        )
    )


def _build_rule_regex(host: Column, path: Column) -> Column:
    host, path = (
        F.regexp_replace(part, r"[\p{Punct}&&[^*]]", r"\\$0") for part in (host, path)
    )
    host = F.regexp_replace(host, r"\*+", "[^/]*")
    # The earliest match is always sufficient, so use atomic groups to avoid backtracking on long paths.
    path = F.regexp_replace(path, r"\*+([^*]*)", "(?>.*?$1)")
    return F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), host, F.lit(r"(?=/|\z)"), path)
