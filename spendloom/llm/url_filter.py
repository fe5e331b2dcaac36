"""URL filtering with allow and block rules, using an ad-blocker-style token index.

Each rule is indexed by its most selective literal token, the one that occurs in the fewest URLs. Joining on a URL's
tokens yields its candidate rules, and only their regular expressions are evaluated. Rules are a DataFrame, so this
scales to millions of them. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    when,
)

from spendloom.llm.rows import wrap_rows, unwrap_rows
from spendloom.llm.words import ascii_lower, null_to_empty
from spendloom.operators.joins import lookup
from spendloom.sources.scratch import stage

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Added to every URL as the join key for rules that have no literal token.
_WILDCARD_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url"
) -> DataFrame:
    """Add each page's URL ``host`` and ``path``, the highest-precedence matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs
    from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. ``*`` is a wildcard within the host or path, and a null or
    empty host or path matches everything. The longest rule takes precedence; ties go to block rules, then to the
    last rule in code point order. If no rule matches, ``rule`` is null and the verdict is ``default``. Duplicate
    pages are preserved, duplicate rules count once, and either DataFrame may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    parsed = wrap_rows(
        pages,
        host=ascii_lower(
            regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, 1)
        ),
        path=regexp_extract(null_to_empty(url_col), _HOST_AND_PATH_PATTERN, 2),
    )
    host_and_path = concat("host", "path")
    tokens = array_append(
        array_distinct(regexp_extract_all(host_and_path, lit("[A-Za-z0-9]+"), 0)),
        _WILDCARD_TOKEN,
    )
    url_tokens = parsed.select("host", "path", explode(tokens).alias("token"))

    rule_index = stage(index_rules(rules, url_tokens)).rows
    matches = lookup(url_tokens, rule_index, "token", "inner").filter(
        regexp_like(host_and_path, col("pattern"))
    )
    precedence = struct(length("rule"), "verdict", "rule")
    best_matches = matches.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )
    joined = lookup(parsed, best_matches, ["host", "path"])
    return unwrap_rows(
        joined,
        "host",
        "path",
        rule="winner.rule",
        verdict=coalesce("winner.verdict", lit(default)),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct ``rule``, ``verdict`` and ``pattern`` with its least frequent ``token`` in ``url_tokens``."""
    rule_tokens = (
        _compile_rules(rules)
        .distinct()
        .select("rule", "verdict", "pattern", explode("tokens").alias("token"))
    )
    matched_tokens = lookup(
        url_tokens.select("token"),
        rule_tokens.select("token").distinct(),
        "token",
        "semi",
    )
    rule_token_counts = lookup(
        rule_tokens, matched_tokens.groupBy("token").count(), "token"
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return rule_token_counts.groupBy("rule", "verdict", "pattern").agg(
        F.min(sort_key)["token"].alias("token")
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(null_to_empty("host"))
    path = null_to_empty("path")
    verdict = col("verdict")
    host_pattern = when(host == "", "[^/]*").otherwise(
        concat(lit(r"(?:[^/]*\.)?"), _glob_to_regex(host, "[^/]*"))
    )
    pattern = concat(
        lit(r"(?s)\A"), host_pattern, lit(r"(?=/|\z)"), _glob_to_regex(path, ".*")
    )

    # Skip tokens next to a wildcard or at the end of the path prefix, as they may match only part of a URL token.
    rule_glob = concat(host, lit(" "), path, lit("*"))
    tokens = regexp_extract_all(
        rule_glob, lit("(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"), 0
    )
    verdict_error = raise_error(
        concat(lit("neither allow nor block is the verdict of the rule "), host, path)
    )
    return rules.select(
        concat(host, path).alias("rule"),
        when(verdict.isin(*VERDICTS), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
        pattern.alias("pattern"),
        when(size(tokens) > 0, tokens)
        .otherwise(array(lit(_WILDCARD_TOKEN)))
        .alias("tokens"),
    )


def _glob_to_regex(glob: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
    return replace(escaped, lit("*"), lit(wildcard_regex))
