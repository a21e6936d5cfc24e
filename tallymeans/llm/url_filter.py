"""Match URLs against allow and block rules without a cross join.

Each rule is indexed by its literal token that is least frequent among the URLs. Joining a URL's
tokens to this index yields candidate rules, and only their regular expressions are evaluated.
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
    concat_ws,
    count_if,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from tallymeans.errors import BadInputError, require_choice
from tallymeans.operators.joins import lookup_join
from tallymeans.sources.workspace import materialize

VERDICTS = ("allow", "block")
URL_PATTERN = "://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = "[a-z0-9]+"
# Skip tokens next to a wildcard or at the end of a rule: they may match only part of a URL token.
WHOLE_TOKEN_PATTERN = "(?<![a-z0-9*])[a-z0-9]++(?=[^*])"
# Added to every URL, and used as the index key for rules without a literal token.
CATCH_ALL_TOKEN = ""


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_tokens(pattern: str) -> Column:
    url_text = _ascii_lower(concat_ws(" ", "host", "path"))
    tokens = regexp_extract_all(url_text, lit(pattern), 0)
    return array_append(array_distinct(tokens), CATCH_ALL_TOKEN)


def _wildcard_to_regex(col_name: str, wildcard_regex: str) -> Column:
    escaped = regexp_replace(col_name, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)


def parse_urls(pages: DataFrame) -> DataFrame:
    """Parse each row's ``url`` and return ``page_id``, ``host`` and ``path``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
    path extends from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), URL_PATTERN, group) for group in (1, 2)
    )
    return pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Return each distinct ``rule`` with its ``verdict``, ``pattern`` and rarest ``token``."""
    if invalid_rule := rules.filter(
        ~coalesce(col("verdict").isin(*VERDICTS), lit(False))
    ).first():
        raise BadInputError(f"a rule must allow or block: {invalid_rule}")
    host, path = (coalesce(name, lit("")) for name in ("host", "path"))
    rules = rules.select(
        _ascii_lower(host).alias("host"), path.alias("path"), "verdict"
    )
    host_regex = when(col("host") == "", "[^/]*").otherwise(
        _wildcard_to_regex("host", "[^/]*")
    )
    subdomain_regex = lit(r"(?s)^(?:[^/]*\.)?")
    host_boundary = lit("(?![^/])")
    pattern = concat(
        subdomain_regex, host_regex, host_boundary, _wildcard_to_regex("path", ".*")
    )
    rule_tokens = rules.select(
        concat("host", "path").alias("rule"),
        "verdict",
        pattern.alias("pattern"),
        explode(_extract_tokens(WHOLE_TOKEN_PATTERN)).alias("token"),
    )
    token_counts = (
        urls.select(explode(_extract_tokens(TOKEN_PATTERN)).alias("token"))
        .groupBy("token")
        .count()
    )
    sort_key = struct(zeroifnull("count"), -length("token"), "token")
    by_rule = rule_tokens.join(token_counts, "token", "left").groupBy(
        "rule", "verdict", "pattern"
    )
    return by_rule.agg(F.min(sort_key)["token"].alias("token"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or
    any subdomain whose path starts with the rule's path. ``*`` matches any characters, and a null
    or empty host or path matches everything. The longest matching rule takes precedence, with ties
    resolved to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Rows with null or duplicate ids are evaluated normally. See :func:`parse_urls` for how malformed
    URLs are handled. Extra columns are ignored. Empty ``pages`` produces no rows.
    """
    require_choice("default", default, VERDICTS)
    urls = parse_urls(pages)
    rule_index = materialize(index_rules(rules, urls))
    # A null sentinel token matches no rule and preserves every input row, including duplicates.
    url_tokens = urls.select(
        "*",
        xxhash64("page_id", "path").alias("spread"),
        explode(
            array_append(_extract_tokens(TOKEN_PATTERN), lit(None).cast("string"))
        ).alias("token"),
    )
    is_sentinel = col("token").isNull()
    candidates = lookup_join(url_tokens, rule_index, "token", "spread")
    matches = candidates.filter(
        is_sentinel | regexp_like(concat("host", "path"), "pattern")
    )
    best_rule = F.max(struct(length("rule"), "verdict", "rule"))
    resolved = matches.groupBy(*urls.columns).agg(
        best_rule.alias("best"), count_if(is_sentinel).alias("n")
    )
    return resolved.withColumn("copy", explode(sequence(lit(1), "n"))).select(
        *urls.columns,
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )
