"""URL classification by explicit rules, falling back to a per-host tree of path templates.

The tree is learnt from labelled URLs in three steps, each an aggregation that is joined back:

1. Variable segments become wildcards: ``{id}`` for long hexadecimal keys, ``{n}`` for numbers, and
   ``*`` for segments that are rare for their host and depth.
2. Sibling branches whose bad-page rate does not differ significantly from their parent's are
   merged into ``*``, along with their subtrees.
3. A template is blocked if its smoothed bad-page rate (``purity``) is high.

Identical paths are pre-aggregated and hot keys are salted, so the job tolerates any skew across
hosts and paths of any depth. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgeline.functions.columns import ColumnOrName, column, or_blank
from pledgeline.operators.joins import join_aggregate, skew_join
from pledgeline.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"(?i)(?<![a-z0-9-])(?=[a-f-]*+[0-9])[a-f0-9-]{16,}+(?![a-z])"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w{1,10};"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building and scoring the template tree.

    * ``min_support``: a segment with fewer URLs for its host and depth becomes a wildcard.
    * ``distinct_at``: the z-score above which a branch differs significantly from its parent.
    * ``smoothing``: the weight of the prior, as a pseudo-count of labels, when a template's bad-page
      rate is shrunk towards its host's rate, and a host's towards the global rate.
    * ``reject_at``: the purity at or above which a template is blocked.
    """

    min_support: int = 5
    distinct_at: float = 3.0
    smoothing: float = 4.0
    reject_at: float = 0.7


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    return F.translate(
        F.regexp_extract(or_blank(url), _URL_PATTERN, 1),
        _UPPER_CASE,
        _UPPER_CASE.lower(),
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(or_blank(url), _URL_PATTERN, 2)


def longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``; both are null if no rule matches.

    A rule such as ``example.com/en/`` matches that host and its subdomains when the path starts
    with the rule's path. Ties in length go to the rule with the longer host.
    """
    cases = []
    for rule in sorted(
        rules, key=lambda r: (len(r), len(r.partition("/")[0])), reverse=True
    ):
        domain, slash, path_prefix = rule.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )
        cases.append(F.when(is_match, F.struct(F.lit(rule), F.lit(rules[rule]))))
    return F.coalesce(*cases, F.lit(None)).cast("struct<rule: string, verdict: string>")


def looks_like_junk(html: ColumnOrName, max_noise_ratio: float = 0.12) -> Column:
    """Flag pages whose visible text has a high proportion of symbols and uppercase letters.

    This is a cheap heuristic label. It is null for a page with no visible text.
    """
    visible_text = F.regexp_replace(column(html), _MARKUP_PATTERN, "")
    noise_count = F.regexp_count(visible_text, F.lit(r"[\p{Lu}\p{S}#%&*!]"))
    return F.try_divide(noise_count, F.length(visible_text)) > max_noise_ratio


def _normalize_path(path: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _label_count_aggs(prefix: str) -> list[Column]:
    return [F.sum(name).alias(f"{prefix}_{name}") for name in ("labelled", "bad")]


def _build_path_tree(path_counts: DataFrame, min_support: int) -> DataFrame:
    """Explode normalized paths into one row per segment, with hashed ``node`` and ``parent`` IDs."""
    segments = path_counts.select(
        "shape_key",
        "host",
        "urls",
        "labelled",
        "bad",
        F.posexplode(F.split("shape", "/")).alias("depth", "segment"),
    )
    support_aggs = [F.sum("urls").alias("support")]
    with_support = join_aggregate(
        segments, segments, ["host", "depth", "segment"], support_aggs, segments
    )
    is_literal = (F.col("support") >= min_support) | (F.col("segment") == "")
    segment_hash = F.xxhash64("host", "depth", "segment")
    return (
        with_support.withColumn(
            "segment", F.when(is_literal, F.col("segment")).otherwise("*")
        )
        .withColumn(
            "node",
            F.bit_xor(segment_hash).over(
                Window.partitionBy("shape_key").orderBy("depth")
            ),
        )
        .withColumn("parent", F.col("node").bitwiseXOR(segment_hash))
        .drop("host", "urls", "support")
    )


def _merge_similar_branches(branches: DataFrame, z_threshold: float) -> DataFrame:
    """Build each path's ``template``, replacing branches similar to their siblings with ``*``."""
    nodes = materialize(
        branches.groupBy("parent", "node").agg(*_label_count_aggs("own")), "nodes"
    )
    parent_aggs = [
        F.sum("own_labelled").alias("all_labelled"),
        F.sum("own_bad").alias("all_bad"),
        F.count_if(F.col("own_labelled") > 0).alias("siblings"),
    ]
    node_count = F.col("own_labelled")
    total = F.col("all_labelled")
    parent_rate = F.try_divide("all_bad", total)
    # Hypergeometric variance of a branch's bad-page count if its labels were sampled from the parent's.
    variance = (
        node_count
        * parent_rate
        * (1 - parent_rate)
        * F.try_divide(total - node_count, total - 1)
    )
    is_similar = (
        F.pow(F.col("own_bad") - node_count * parent_rate, 2)
        <= z_threshold**2 * variance
    )
    should_merge = (node_count > 0) & (F.col("siblings") > 1) & is_similar
    with_parent_stats = join_aggregate(nodes, nodes, ["parent"], parent_aggs, nodes)
    merge_flags = with_parent_stats.select("node", should_merge.alias("merges"))
    segment = F.when(F.col("merges") & (F.col("segment") != ""), "*").otherwise(
        F.col("segment")
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("depth", segment.alias("segment")))
    )
    return (
        skew_join(branches, merge_flags, ["node"], salt_from=branches)
        .groupBy("shape_key")
        .agg(F.array_join(sorted_segments["segment"], "/").alias("template"))
    )


def _with_bad_page_rate(templates: DataFrame, smoothing: float) -> DataFrame:
    """Return each normalized path's template and that template's smoothed bad-page rate."""
    labelled, bad = templates.agg(*_label_count_aggs("all")).first()
    bad_rate = F.lit((bad or 0) / ((labelled or 0) + smoothing))
    with_counts = templates
    for level, keys in (("host", ["host"]), ("template", ["host", "template"])):
        with_counts = join_aggregate(
            with_counts, templates, keys, _label_count_aggs(level), templates
        )
        labelled = F.col(f"{level}_labelled")
        bad = F.col(f"{level}_bad")
        bad_rate = (bad + smoothing * bad_rate) / (labelled + smoothing)
    return with_counts.select("shape_key", "template", bad_rate.alias("purity"))


def classify_urls(
    pages: DataFrame,
    is_bad: ColumnOrName,
    rules: Mapping[str, str] | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Assign each (``page_id``, ``url``) row a ``verdict`` of ``allow`` or ``block``.

    ``rules`` maps a host and path prefix to a verdict (see ``longest_matching_rule``). A URL that
    matches no ``rule`` is classified by the ``purity`` of its ``template``. ``is_bad`` is the label,
    null where unknown. The result also includes the URL's ``host`` and ``path``.

    Null URLs and URLs without ``://`` get an empty host and path and are classified as one group.
    With no labels, no template is blocked. Null IDs and duplicate rows are counted and classified
    like any other row. Other columns are ignored, and empty input gives an empty result.
    """
    if not set((rules or {}).values()) <= {ALLOW, BLOCK} or settings.smoothing <= 0:
        raise ValueError(
            "A rule must allow or block, and the smoothing must be positive"
        )
    urls = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        column(is_bad).cast("boolean").alias("is_bad"),
    ).withColumn("shape", _normalize_path(F.col("path")))
    shape_key = F.unhex(F.md5(F.concat("host", "shape")))
    urls = materialize(urls.withColumn("shape_key", shape_key), "urls")
    path_counts = urls.groupBy("shape_key", "host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    path_counts = materialize(path_counts, "shapes")
    branches = materialize(
        _build_path_tree(path_counts, settings.min_support), "branches"
    )
    templates = path_counts.join(
        _merge_similar_branches(branches, settings.distinct_at), "shape_key"
    )
    bad_rates = _with_bad_page_rate(
        materialize(templates.drop("shape"), "templates"), settings.smoothing
    )

    rule_match = longest_matching_rule(F.col("host"), F.col("path"), rules or {})
    template_verdict = F.when(F.col("purity") >= settings.reject_at, BLOCK).otherwise(
        ALLOW
    )
    return skew_join(urls, bad_rates, ["shape_key"], salt_from=urls).select(
        "page_id",
        "host",
        "path",
        rule_match.rule.alias("rule"),
        F.coalesce(rule_match.verdict, template_verdict).alias("verdict"),
        "template",
        "purity",
    )
