"""Allow and block lists for URLs, matched by hash prefixes, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    flatten,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from cartlake.llm.corpus import ascii_lower, broadcast_if_small, deduplicate_by_id
from cartlake.operators.joins import skew_safe_join

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _extract_url_part(url: str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)


def _with_hashes(rows: DataFrame, expression: str, prefix_bytes: int) -> DataFrame:
    prefix = conv(substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("bigint")
    return rows.withColumn("digest", sha2(expression, 256)).withColumn("prefix", prefix)


def _build_lookup_expressions(rules: DataFrame) -> Column:
    """Every suffix of `host` followed by every prefix of `path`, in the shapes that some rule has.

    Going by the rules' shapes loses no match, and keeps a URL of thousands of labels or folders from multiplying.
    """
    path_length = F.length("path")
    label_counts, lengths, lengths_within_a_name = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(path_length),
        collect_set(when(~col("path").endswith("/"), path_length)),
    ).first()

    def numbers(values: list[int]) -> Column:
        return lit(sorted(values)).cast("array<int>")

    def may_be_a_rule(prefix: Column) -> Column:
        return prefix.endswith("/") | array_contains(
            numbers(lengths_within_a_name), F.length(prefix)
        )

    hosts = array(
        *(substring_index("host", ".", -count) for count in sorted(label_counts))
    ).cast("array<string>")
    prefixes = transform(numbers(lengths), lambda length: left("path", length))
    paths = F.filter(array_distinct(prefixes), may_be_a_rule)
    return flatten(
        transform(
            paths,
            lambda path: transform(array_distinct(hosts), lambda h: concat(h, path)),
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    key: str = "page_id",
    url: str = "url",
    prefix_bytes: int = 4,
) -> DataFrame:
    """`key`, `host`, `path`, the deciding `rule` and its `verdict` for every page.

    A rule (`host`, `path`, `verdict`) fits its host and all subdomains where the URL's path starts with its own,
    which is empty or begins with a slash. The longest rule wins, then the one with the longer host, then `block`.
    Only hash prefixes of `prefix_bytes` (1 to 7) are sent to the pages; the few hits are confirmed by full digest.

    The host is what follows the first `://`, with A to Z in lower case. A URL that is null or lacks `://` has an
    empty host and path. Without a fitting rule, `rule` is null and the verdict is `default`. Rules without a host
    or a verdict are ignored, and a null path is empty. URLs of any length are read whole. Pages without an id are
    left out, pages that share one count once, and other columns are ignored.
    """
    rules = rules.select(
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter((col("host") != "") & col("verdict").isNotNull())
    listed = _with_hashes(
        rules.withColumn("rule", concat("host", "path")), "rule", prefix_bytes
    )
    precedence = struct(
        F.length("rule"), F.length("host"), col("verdict") == BLOCK, "rule", "verdict"
    )

    urls = deduplicate_by_id(pages.select(key, url), key).select(
        key, _extract_url_part(url, 1).alias("host"), _extract_url_part(url, 2)
    )
    urls = urls.toDF(key, "host", "path").withColumn("host", ascii_lower(col("host")))
    expanded = urls.select(
        key, explode(_build_lookup_expressions(rules)).alias("expression")
    )
    prefixes = broadcast_if_small(listed.select("prefix").distinct())
    hits = skew_safe_join(
        _with_hashes(expanded, "expression", prefix_bytes),
        prefixes,
        "prefix",
        "left_semi",
    )
    confirmed = skew_safe_join(
        hits.select(key, "digest"),
        listed.select("digest", precedence.alias("best")),
        "digest",
        "inner",
    )
    decided = urls.join(
        confirmed.groupBy(key).agg(F.max("best").alias("best")), key, "left"
    )
    return decided.select(
        key,
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )
