"""Tests that credential findings match a reference scan. All keys and passwords are fake."""

from __future__ import annotations

import random
import re
from bisect import bisect

import pytest

from pledgeline.llm.credentials import (
    DETECTORS,
    SECRET,
    redact_credentials,
    scan_credentials,
)
from pledgeline.llm.frames import BROADCAST_ROWS_SETTING
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_same_rows, configured, explain_plan

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef"
FAKE_SECRET_KEY = "MadeUp0Key/" * 4
FRAGMENTS = [
    *[
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:17],
        HEX,
        HEX[1:],
        FAKE_SECRET_KEY,
        "password=",
        "Token : '",
        'API_KEY" =',
        "pwd=abcd",
    ],
    *[
        "user=ann",
        "host=db.example:5432",
        "https://bob:opensesame@api.example/",
        "short",
        "é",
    ],
    *[
        "\N{SLIGHTLY SMILING FACE}",
        " ",
        " ",
        " ",
        "\n",
        "\n\n",
        "\n[other]\n",
        "filler " * 9,
    ],
]


def reference_scan(
    text: str, max_distance: int = 200, whole_matches: bool = False
) -> list[tuple]:
    boundaries = [
        m.start()
        for m in re.finditer(r"\n[ \t\r]*+(?=\n|\[[^\]\n]+\][ \t\r]*\n)", text)
    ]
    candidates = {
        (
            match.start(detector.group),
            detector_idx,
            match.end(),
            detector,
        ): match.start()
        for detector_idx, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[detector.group]) >= detector.min_length
    }
    findings = []
    for (start, detector_idx, end, detector), match_start in candidates.items():
        in_scope = [
            c
            for c in candidates
            if bisect(boundaries, c[0]) == bisect(boundaries, start)
        ]
        has_partner = any(
            (other.role == SECRET) != (detector.role == SECRET)
            and 0 <= max(other_start - end, start - other_end) <= max_distance
            for other_start, _, other_end, other in in_scope
        )
        is_covered = any(
            d.strong and other_start <= start and end <= other_end
            for other_start, _, other_end, d in in_scope
        )
        if detector.strong or (has_partner and not is_covered):
            findings.append(
                (
                    match_start if whole_matches and detector.strong else start,
                    detector_idx,
                    end,
                )
            )
    return [
        (DETECTORS[detector_idx].kind, start, end)
        for start, detector_idx, end in sorted(findings)
    ]


def to_spans(findings) -> list[tuple]:
    return [(finding.kind, finding.start, finding.end) for finding in findings]


@pytest.mark.usefixtures("as_if_large")
def test_scan_matches_reference_on_random_inputs(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(600)]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        *enumerate(texts[:30]),
        (1, FAKE_ACCESS_KEY_ID),
        (None, HEX),
    ]
    with configured(spark, {BROADCAST_ROWS_SETTING: 0}):
        result = scan_credentials(
            create_documents_df(spark, rows, "key", "findings"), reach=40
        )
        actual = [(row.doc_id, to_spans(row.findings)) for row in result.collect()]
    assert_same_rows(
        actual, [(doc_id, reference_scan(text or "", 40)) for doc_id, text in rows]
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        d.kind for d in DETECTORS
    }
    assert not re.search("Python|Arrow|Pandas|Broadcast", explain_plan(result))


def test_weak_matches_require_nearby_partner_in_same_scope(spark):
    cases = {
        "pwd=abcd": [],
        "user=ann host=db.example": [],
        "user=ann pwd=abcd": [("account", "password"), ("password", "account")],
        "user=ann\n\npwd=abcd": [],
        "user=ann\n[other]\npwd=abcd": [],
        f"user=ann{' ' * 200}pwd=abcd": [],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": [
            ("access", "random_key"),
            ("random_key", "access"),
        ],
        f"secret={HEX}": [("assign", None), ("hex", None)],
    }
    rows = sorted(
        scan_credentials(create_documents_df(spark, enumerate(cases))).collect()
    )
    assert [[(f.kind, f.partner_kind) for f in row.findings] for row in rows] == [
        *cases.values()
    ]


def test_redaction_masks_merged_spans_and_preserves_other_content(spark):
    cases = {
        HEX: "#",
        f"é\N{SLIGHTLY SMILING FACE} token='{HEX}' {FAKE_ACCESS_KEY_ID}{HEX} end": (
            "é\N{SLIGHTLY SMILING FACE} token='#' # end"
        ),
        f"token=xx{HEX}xx{HEX}xx, next": "token=#, next",
        "user=ann pwd=abcd\n" * 3_000: "user=# pwd=#\n" * 3_000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted = redact_credentials(
        create_documents_df(spark, enumerate(cases), "key", "findings"), "#"
    )
    expected = [
        (doc_id, text, "own", "own") for doc_id, text in enumerate(cases.values())
    ]
    assert_same_rows(redacted.collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert scan_credentials(create_documents_df(spark, [])).collect() == []
