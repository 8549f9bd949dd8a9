"""URL filtering with pattern rules indexed by their rarest literal token.

A rule has a ``host`` pattern, which matches that host and all its subdomains, and a ``path`` pattern, which must match
a prefix of the path and query. In both, ``*`` matches any characters and ``^`` matches a token boundary, where a token
is a sequence of ASCII letters and digits. A URL can only match a rule if it contains all of the rule's complete literal
tokens, so each rule is indexed by the one that occurs in the fewest URLs. Joining on token yields a few candidate rules
per URL, and only their regular expressions are evaluated. The rules are a DataFrame and may be of any size.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    struct,
    transform,
    translate,
    when,
)

from tidemark.llm.frames import (
    broadcast_if_small,
    temp_column_name,
    prepare_for_skew_join,
)
from tidemark.sources.workspace import materialize

RULE_SCHEMA = "host string, path string, verdict string, priority int"

_AFTER_SCHEME = r"://([^/?#]*)(([^?#]*)[^#]*)"
_TOKEN = "[A-Za-z0-9]+"
_WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
_ANY_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule``, ``priority`` and ``verdict`` of the best rule matching ``url``.

    Matches are ranked by highest priority, then longest rule, then "block" over "allow", then rule name descending. If
    no rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or has no host matches no rule
    and is blocked. Rules with a null host or verdict are ignored; a null path defaults to "" and a null priority to 0.
    """
    urls = (
        pages.select(_host().alias("host"), _url_part(2).alias("resource"))
        .filter("host != ''")
        .distinct()
    )
    tokens = array_append(_tokens(concat("host", "resource"), _TOKEN), _ANY_TOKEN)
    url_tokens = urls.withColumn("token", explode(tokens))
    rule_index = materialize(
        _index_by_rarest_token(_compile_rules(rules), url_tokens), "url-rules"
    )

    candidates = url_tokens.join(
        broadcast_if_small(rule_index, max_rows=200_000), "token"
    )
    matches = candidates.filter(
        rlike("host", "host_regex") & rlike("resource", "path_regex")
    )
    rank = struct("priority", length("rule").alias("length"), "verdict", "rule")
    join_key_col = temp_column_name("address")
    best_rule_col = temp_column_name("best")
    best_matches = matches.groupBy(concat("host", "resource").alias(join_key_col)).agg(
        F.max(rank).alias(best_rule_col)
    )

    joined = pages.join(
        prepare_for_skew_join(best_matches),
        concat(_host(), _url_part(2)) == col(join_key_col),
        "left",
    )
    columns = {
        "host": _host(),
        "path": _url_part(3),
        "rule": col(best_rule_col)["rule"],
        "priority": col(best_rule_col)["priority"],
        "verdict": coalesce(
            col(best_rule_col)["verdict"],
            when(_host() == "", "block").otherwise(default),
        ),
    }
    return joined.withColumns(columns).drop(join_key_col, best_rule_col)


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _AFTER_SCHEME, group)


def _host() -> Column:
    return _lower_ascii(_url_part(1))


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokens(text: Column, pattern: str) -> Column:
    return array_distinct(
        transform(regexp_extract_all(text, lit(pattern), 0), lambda token: lower(token))
    )


def _pattern_to_regex(pattern: Column) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return replace(
        replace(escaped, lit("*"), lit(".*")), lit("^"), lit(_TOKEN_BOUNDARY)
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Build each rule's name and regular expressions, with one row per candidate index ``token``."""
    host = _lower_ascii("host")
    path = coalesce("path", lit(""))
    tokens = _tokens(concat(host, lit("/"), path, lit("*")), _WHOLE_TOKEN)
    return rules.dropna(subset=["host", "verdict"]).select(
        concat(host, path).alias("rule"),
        "verdict",
        coalesce("priority", lit(0)).alias("priority"),
        concat(lit(r"(?s)(?:\A|\.)"), _pattern_to_regex(host), lit(r"\z")).alias(
            "host_regex"
        ),
        concat(lit(r"(?s)\A"), _pattern_to_regex(path)).alias("path_regex"),
        explode(array_append(tokens, _ANY_TOKEN)).alias("token"),
    )


def _index_by_rarest_token(rule_tokens: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return one row per rule with its rarest token. ``_ANY_TOKEN`` occurs in every URL, so it is only a fallback."""
    distinct_tokens = broadcast_if_small(rule_tokens.select("token").distinct())
    frequencies = (
        url_tokens.join(distinct_tokens, "token", "left_semi").groupBy("token").count()
    )
    rarest_token = min_by(
        "token", struct(coalesce("count", lit(0)), -length("token"), "token")
    )
    rule_columns = rule_tokens.drop("token").columns
    return (
        rule_tokens.join(frequencies, "token", "left")
        .groupBy(*rule_columns)
        .agg(rarest_token.alias("token"))
    )
