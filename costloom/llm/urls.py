"""URL filtering by host and path rules, propagated to aliases through redirects and canonical links."""

import html
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.errors import RejectedRowsError
from costloom.llm.components import connected_components
from costloom.operators.joins import join_lookup, union_by_name
from costloom.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to be skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^[\s0-9.]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each row of `pages` (`page_id`, `url`, `html`) by its own rule, falling back to its aliases.

    A rule (`host`, `path`, `verdict`) matches URLs on its host or any subdomain by path prefix.
    The longest rule takes precedence; ties are broken by the longer host, then in favor of an allow.

    URLs are aliases if they normalize to the same `address`, or are connected by any chain of `extract_alias_links`
    edges and `redirects` (`url`, `target`), in either direction and including URLs that were never fetched. A page
    with no matching rule is blocked if a rule blocks one of its aliases and no rule allows one. An explicit allow
    takes precedence, so that nobody can get a site blocked by pointing a blocked page at it.

    Returns one row per page: `page_id`, `url`, `host`, `path`, `rule` (or null), `verdict`, and `blocked_alias`,
    the smallest URL from which a block was inherited.

    * A URL that is null or lacks `://` has an empty host and path, no rule and no alias, and is allowed.
    * Null or empty HTML yields no links, long HTML is scanned in full, and redirect cycles are handled.
    * Duplicate rows and null ids are preserved. Other columns are ignored. Empty input returns no rows.
    * A rule with a null path matches every path. A missing host or invalid verdict raises `RejectedRowsError`.
    """
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = materialize(links).rows
    all_urls = union_by_name(
        [pages.select("url"), links.selectExpr("explode(array(url, target)) AS url")]
    ).dropna()
    matched_urls = materialize(_match_best_rules(all_urls, rules)).rows
    aliases = connected_components(
        links.select(address("url"), address("target"))
    ).toDF("address", "class")

    def with_alias_class(df: DataFrame) -> DataFrame:
        joined = join_lookup(
            df.withColumn("address", address("url")), aliases, ["address"]
        )
        return joined.withColumn("class", F.coalesce("class", "address"))

    blocked_classes = (
        with_alias_class(matched_urls)
        .groupBy("class")
        .agg(
            F.min("url").alias("blocked_alias"),
            F.every(F.col("verdict") == BLOCK).alias("unopposed"),
        )
        .filter("unopposed")
    )
    pages_with_rules = join_lookup(
        pages.select("page_id", "url"), matched_urls, ["url"]
    )
    inherited_from = F.when(F.isnull("rule"), F.col("blocked_alias"))
    return join_lookup(
        with_alias_class(pages_with_rules), blocked_classes, ["class"]
    ).select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        F.coalesce(
            "verdict", F.when(inherited_from.isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        inherited_from.alias("blocked_alias"),
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return the `url` and absolute `target` of each canonical link and meta refresh redirect in the pages' HTML."""

    @F.arrow_udf("string")
    def resolve_urls(bases: pa.Array, targets: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_url, bases.to_pylist(), targets.to_pylist()), pa.string()
        )

    tags = pages.select(
        "url",
        F.explode(F.regexp_extract_all("html", F.lit(_TAG_PATTERN), 1)).alias("tag"),
    )
    is_canonical = F.col("tag").ilike("link%") & _extract_attribute("rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = F.col("tag").ilike("meta%") & _extract_attribute("http-equiv").ilike(
        "refresh"
    )
    refresh_target = F.regexp_extract(
        _extract_attribute("content"), _REFRESH_TARGET_PATTERN, 1
    )
    target = F.when(is_canonical, _extract_attribute("href")).when(
        is_refresh, refresh_target
    )
    raw_links = tags.select("url", target.alias("target")).filter(
        "url IS NOT NULL AND target <> ''"
    )
    return raw_links.select("url", resolve_urls("url", "target").alias("target"))


def extract_host(url_col: str) -> Column:
    """Extract the text from the first `://` to `/`, `?`, `#` or the end, lowercasing A-Z. Empty if there is none."""
    return F.translate(_extract_url_part(url_col, 1), _UPPER, _LOWER)


def extract_path(url_col: str) -> Column:
    """Extract the text after the host, up to `?`, `#` or the end."""
    return _extract_url_part(url_col, 2)


def address(url_col: str) -> Column:
    """Normalize a URL: drop the scheme, user info, port 80/443, trailing host dot and fragment. Null if no host."""
    host = F.regexp_replace(
        F.substring_index(extract_host(url_col), "@", -1), r"\.?(:80|:443)?\z", ""
    )
    path = F.coalesce(F.nullif(extract_path(url_col), F.lit("")), F.lit("/"))
    return F.concat(F.nullif(host, F.lit("")), path, _extract_url_part(url_col, 3))


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `verdict` for each distinct matching `url`. The rules table may be any size."""
    is_valid = F.coalesce(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK), F.lit(False)
    )
    RejectedRowsError.unless_empty(
        rules.filter(~is_valid),
        f"every rule needs a host and the verdict {ALLOW} or {BLOCK}",
    )
    rules = materialize(
        rules.select(
            F.translate("host", _UPPER, _LOWER).alias("domain"),
            F.coalesce("path", F.lit("")).alias("start"),
            "verdict",
        ),
        labels="coalesce(max(size(split(domain, '[.]'))), 1)",
    )
    domains = F.array(
        *(
            F.substring_index("host", ".", -n)
            for n in range(1, rules.tallies["labels"] + 1)
        )
    )
    parsed = urls.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    candidates = parsed.select(
        "url", "path", F.explode(F.array_distinct(domains)).alias("domain")
    )
    matches = join_lookup(
        candidates, rules.rows, ["domain"], "inner", also="startswith(path, start)"
    )
    rule = F.concat("domain", "start")
    priority = F.struct(
        F.length(rule),
        F.length("domain"),
        F.col("verdict") == ALLOW,
        rule.alias("rule"),
        "verdict",
    )
    return (
        matches.groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _extract_url_part(url_col: str, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url_col, F.lit("")), _URL_PARTS_PATTERN, group_index
    )


def _extract_attribute(name: str) -> Column:
    """Extract a double-quoted, single-quoted or unquoted attribute value from `tag`. Empty if it is missing."""
    pattern = rf"""(?is)\s{name}\s*=\s*(["']?)((?<=")[^"]*|(?<=')[^']*|[^\s"']*)\1"""
    return F.regexp_extract("tag", pattern, 2)


def _resolve_url(base: str, target: str) -> str | None:
    # In attributes, only unescape entities that end in a semicolon: `&copy=1` is a query parameter.
    first, *rest = target.strip().split("&")
    unescaped = (
        html.unescape(f"&{part}") if ";" in part.partition("=")[0] else f"&{part}"
        for part in rest
    )
    try:
        return urljoin(base, first + "".join(unescaped))
    except ValueError:
        return None
