"""URL filtering against host and path allowlists and blocklists, using only built-in Spark functions.

Matching suffixes and prefixes directly would require a cross join of URLs and rules. Instead, each URL is
expanded into the few host suffix and path prefix combinations that could match a rule. These lookup
expressions are equi-joined to the rules on a short SHA-256 prefix, and the full digest verifies each match.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm.rows import ascii_lower, left_join_results, with_struct_fields
from tieout.operators.frames import literal_table, make_struct
from tieout.operators.skew import size_aware_join

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_PREFIX_DIGITS = 8


def parse_rules(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Parse lines such as ``block example.org/ads/`` into a DataFrame of rules."""
    rules = []
    for verdict, pattern in map(str.split, lines):
        host, slash, rest = pattern.partition("/")
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule starts with {ALLOW} or {BLOCK}, not with {verdict}"
            )
        rules.append((host, slash + rest, verdict))
    return literal_table(spark, rules, "host string, path string, verdict string")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    continues to ``?`` or ``#``. ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its
    host and all subdomains when its path is a prefix of the URL's. Precedence goes to the longest rule,
    then the longest host, then ``block``. If no rule matches, ``rule`` is null and ``default`` applies.

    A URL that is null or has no ``://`` gets an empty host and path and matches no rule. Each row is
    classified by its URL alone. Rules without a host or verdict are ignored, and a null path counts as empty.
    """
    url_parts = make_struct(
        host=ascii_lower(
            F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, 1), F.lit(""))
        ),
        path=F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, 2), F.lit("")),
    )
    parsed_pages = with_struct_fields(pages, url_parts, ["host", "path"])
    valid_rules = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    matches = size_aware_join(
        _expand_lookup_expressions(parsed_pages, valid_rules),
        _rank_rules(valid_rules),
        ["prefix"],
    ).filter("digest = rule_digest")
    best_matches = matches.groupBy("address").agg(F.max("rank").alias("rank"))
    verdicts = best_matches.select("address", "rank.rule", "rank.verdict")
    return left_join_results(
        parsed_pages, verdicts, address=_host_path_key()
    ).withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _expand_lookup_expressions(parsed_pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Truncate and hash each URL once per distinct rule shape (host label count and path length).

    The number of shapes depends on the length of the rules, not on the number of rules.
    """
    shapes = (
        rules.select(
            _host_label_count().alias("labels"), F.length("path").alias("characters")
        )
        .distinct()
        .collect()
    )
    shapes_array = F.array(*[make_struct(**row.asDict()) for row in shapes]).cast(
        "array<struct<labels: int, characters: int>>"
    )
    split_urls = parsed_pages.select(
        "host",
        "path",
        _host_path_key().alias("address"),
        F.split("host", r"\.").alias("parts"),
    )
    candidates = split_urls.select("*", F.inline(shapes_array)).filter(
        "labels <= size(parts) AND characters <= length(path)"
    )
    digest = _digest(
        F.expr("array_join(slice(parts, -labels, labels), '.')"),
        F.expr("left(path, characters)"),
    )
    return with_struct_fields(
        candidates, make_struct(digest=digest), ["digest"]
    ).select("address", "digest", _digest_prefix("digest"))


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path, adding a ``rank`` that orders them by precedence."""
    rule = F.concat("host", "path")
    rank = make_struct(
        length=F.length(rule),
        host_length=F.length("host"),
        blocks=F.col("verdict") == BLOCK,
        rule=rule,
        verdict=F.col("verdict"),
    )
    distinct_rules = rules.groupBy(
        _digest(F.col("host"), F.col("path")).alias("rule_digest")
    ).agg(F.max(rank).alias("rank"))
    return distinct_rules.select("*", _digest_prefix("rule_digest"))


def _host_label_count() -> Column:
    return F.size(F.split("host", r"\."))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def _digest_prefix(digest: str) -> Column:
    return (
        F.conv(F.substring(digest, 1, _PREFIX_DIGITS), 16, 10)
        .cast("long")
        .alias("prefix")
    )


def _host_path_key() -> Column:
    """Hash the host and path, which may be very long, into a fixed-width join key."""
    return F.unhex(F.substring(_digest(F.col("host"), F.col("path")), 1, 32))
