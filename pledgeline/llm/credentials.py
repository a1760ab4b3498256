"""Credential detection and redaction using regex patterns and proximity matching.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
always reported. Weak ones, such as a short password or a host name, are reported only if a
complementary part occurs nearby in the same scope: a block of text delimited by blank lines or
``[section]`` headings. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgeline.functions.columns import or_blank, null_to_zero, quoted
from pledgeline.llm.frames import broadcast_if_small
from pledgeline.scratch import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex that detects one kind of credential part.

    Matches are leftmost and non-overlapping. The part is the capture ``group``, which must extend
    to the end of the match. Matches whose part is shorter than ``min_length`` are dropped.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    strong: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
        strong=True,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", strong=True),
    Detector("hex", SECRET, "[0-9a-f]{16,}", strong=True),
    Detector(
        "password",
        SECRET,
        rf"""(?i)(?:pass(?:word|wd|phrase)|pwd|secret(?:_key)?){_ASSIGNMENT_PATTERN}([^\s"',;]+)""",
        group=1,
        min_length=4,
    ),
    Detector(
        "url_password", SECRET, r"://[^\s/:@]{1,256}:([^\s/@]{1,256})(?=@)", group=1
    ),
    Detector(
        "random_key",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{32})(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])"
        r"(?=[A-Z0-9+/]*+[a-z])[A-Za-z0-9+/]++={0,2}",
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name|_?id)?|login|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}([\w.@-]+)",
        group=1,
    ),
    Detector(
        "address",
        ENDPOINT,
        rf"(?i)(?:://(?:[^\s/@]{{1,513}}@)?|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN})"
        r"([a-z0-9.-]++(?!://)(?::[0-9]+)?)",
        group=1,
    ),
)
_SCOPE_BREAK_DETECTOR = Detector(
    "scope", "break", r"\n[ \t\r]*+(?=\n|\[[^\]\n]{1,200}\][ \t\r]*\n)"
)


def _text_key() -> Column:
    """Return a join key that identifies a row's text even if ``doc_id`` is null or duplicated."""
    return F.struct(F.col("doc_id"), F.xxhash64(or_blank("text")).alias("text_hash"))


def _match_offsets(detector: Detector, detector_idx: int) -> Column:
    """Return each match's end offset relative to the previous match's end, length and part length."""
    text = F.col("text")
    pattern = F.lit(detector.pattern)
    segments = F.arrays_zip(
        F.split(text, detector.pattern).alias("before"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, detector.group).alias("part"),
    )
    return F.transform(
        F.filter(segments, lambda segment: segment.whole.isNotNull()),
        lambda segment, match_idx: F.struct(
            F.lit(detector_idx).alias("order"),
            match_idx.alias("number"),
            (F.length(segment.before) + F.length(segment.whole)).alias("advance"),
            F.length(segment.whole).alias("match_length"),
            F.length(segment.part).alias("length"),
        ),
    )


def _find_candidate_parts(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Extract all parts, with offsets and scope, from the texts that could produce a finding."""
    all_detectors = [*detectors, _SCOPE_BREAK_DETECTOR]
    # Every pair includes a secret, so texts with no secrets or strong parts can be skipped.
    prefilters = (
        F.col("text").rlike(d.pattern)
        for d in detectors
        if d.strong or d.role == SECRET
    )
    matches = F.concat(
        *(_match_offsets(detector, idx) for idx, detector in enumerate(all_detectors))
    )
    detector_columns = {
        name: F.array(*(F.lit(getattr(detector, name)) for detector in all_detectors))[
            F.col("order")
        ]
        for name in ("kind", "role", "strong", "min_length")
    }
    end = F.sum("advance").over(Window.partitionBy("key", "order").orderBy("number"))
    is_break = F.col("role") == _SCOPE_BREAK_DETECTOR.role
    scope = F.count_if(is_break).over(Window.partitionBy("key").orderBy("start"))
    return (
        docs.filter(reduce(or_, prefilters, F.lit(False)))
        .select(_text_key().alias("key"), matches.alias("matches"))
        .select("key", F.inline_outer("matches"))
        .distinct()
        .repartition("key")
        .withColumns({"end": end, **detector_columns})
        .filter(F.col("length") >= F.col("min_length"))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .withColumn("scope", scope)
        .filter(~is_break)
        .select(
            "key",
            "scope",
            "start",
            "end",
            "order",
            "kind",
            "role",
            "strong",
            "match_start",
        )
    )


def _pair_nearest_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Pair each part with its nearest complementary part and drop unpaired weak parts.

    The range join is rewritten as an equi-join on bins of ``reach`` characters. A part is compared
    only with parts that overlap the surrounding bins, so the cost scales with the number of parts.
    """

    def explode_bins(margin: int) -> Column:
        first_bin, last_bin = (
            F.floor(offset / reach)
            for offset in (parts.start - margin, parts.end + margin)
        )
        return F.explode(F.sequence(first_bin, last_bin)).alias("stretch")

    other_struct = F.struct("start", "end", "order", "kind", "role", "strong").alias(
        "other"
    )
    other_parts = parts.select("key", "scope", other_struct, explode_bins(0))
    pairs = parts.select("*", explode_bins(reach)).join(
        other_parts, ["key", "scope", "stretch"]
    )
    start = F.col("start")
    end = F.col("end")
    role = F.col("role")
    other = F.col("other")
    gap = F.greatest(other.start - end, start - other.end)
    is_complement = ((role == SECRET) != (other.role == SECRET)) & gap.between(0, reach)
    is_covered = other.strong & (other.start <= start) & (end <= other.end)
    nearest = F.min(F.when(is_complement, F.struct(gap.alias("gap"), other)))
    return (
        pairs.groupBy(*parts.columns)
        .agg(nearest["other"].alias("partner"), F.bool_or(is_covered).alias("covered"))
        .filter(F.col("strong") | (F.col("partner").isNotNull() & ~F.col("covered")))
        .select(
            *parts.columns,
            F.col("partner.kind").alias("partner_kind"),
            F.col("partner.start").alias("partner_start"),
        )
    )


def _with_findings(
    docs: DataFrame, detectors: Sequence[Detector], reach: int
) -> tuple[DataFrame, Column]:
    """Return ``docs`` left-joined to their findings, and the sorted findings array column."""
    if reach < 1:
        raise ValueError("The reach of a link must be positive")
    parts = materialize(_find_candidate_parts(docs, detectors), "parts")
    finding = F.struct(
        "start",
        "order",
        "end",
        "kind",
        "role",
        "partner_kind",
        "partner_start",
        "match_start",
    )
    sorted_findings = F.sort_array(F.collect_list(finding)).alias("findings")
    findings_df = materialize(
        _pair_nearest_parts(parts, reach).groupBy("key").agg(sorted_findings),
        "findings",
    )
    joined = docs.join(
        broadcast_if_small(findings_df, parts.count()),
        _text_key() == findings_df.key,
        "left",
    )
    return joined, F.coalesce(findings_df.findings, F.array())


def scan_credentials(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 200
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset, then detector order.

    A finding has a ``kind``, a ``role``, zero-based ``start`` and exclusive ``end`` offsets in code
    points, and the ``partner_kind`` and ``partner_start`` of its nearest complementary part. A
    secret complements an identifier or endpoint at most ``reach`` characters away in the same
    scope; ties go to the earlier part. Weak parts contained in a strong part are omitted.
    ``match_start`` is the offset of the full match, such as the name that a secret is assigned to.

    Texts are scanned in full. Null and empty texts have no findings. Rows with null or duplicate
    ids each get the findings for their own text. Other columns are ignored, and empty input
    produces empty output.
    """
    joined, findings = _with_findings(docs.select("doc_id", "text"), detectors, reach)
    return joined.select("doc_id", findings.alias("findings"))


def _mask_findings(text: Column, findings: Column, mask: str) -> Column:
    """Replace each run of overlapping or adjacent findings in ``text`` with ``mask``.

    With starts and ends sorted independently, the text between one end and the next start lies
    outside every finding.
    """
    ends = F.concat(F.array(F.lit(None)), F.sort_array(findings["end"]))
    candidate_gaps = F.arrays_zip(ends.alias("after"), findings["start"].alias("until"))
    gaps = F.filter(
        candidate_gaps, lambda gap: F.coalesce(gap.after < gap.until, F.lit(True))
    )

    def build_masked_text(characters: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            start = null_to_zero(gap.after)
            end = F.coalesce(gap.until, F.size(characters))
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        return F.array_join(F.transform(gaps, extract_gap_text), mask)

    # Each substring call is linear in the string length, so split into characters once instead.
    return F.transform(F.array(F.split(text, "")), build_masked_text)[0]


def redact_credentials(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 200,
) -> DataFrame:
    """Replace everything ``scan_credentials`` finds in ``text`` with ``mask``.

    All rows and columns are preserved. Overlapping or adjacent findings are merged into one mask.
    Texts without findings, including nulls, are unchanged.
    """
    joined, findings = _with_findings(docs, detectors, reach)
    redacted = F.when(
        F.size(findings) > 0, _mask_findings(docs.text, findings, mask)
    ).otherwise(docs.text)
    return joined.select(
        *(
            redacted.alias(name) if name == "text" else docs[quoted(name)]
            for name in docs.columns
        )
    )
