"""Test that target encoding adds out-of-fold log-odds to the examples without sorting them."""

from __future__ import annotations

import math

import pytest

from pledgeline.models.probability import _target_encode
from pledgeline.operators.placement import LOOKUP_ROWS_SETTING
from tests.support import assert_same_rows, configured, frame, explain_plan


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("bound", [0, 100])
def test_target_encoding_looks_up_log_odds_without_sorting(spark, bound):
    examples = [
        ("a", 0, 1),
        ("a", 1, 0),
        ("a", 5, 1),
        ("b", 2, 1),
        ("c", 5, 1),
        (None, 0, 1),
    ]
    numbered_rows = [(n, *example) for n, example in enumerate(examples)]
    examples_df = frame(
        spark, "id int, team string, fold int, label int", numbered_rows
    )
    with configured(spark, {LOOKUP_ROWS_SETTING: bound}):
        encoded_df = _target_encode(examples_df, examples_df, "team", prior=0.5).select(
            "id", "team"
        )
        assert "Sort" not in explain_plan(encoded_df)
        expected = [math.log(10 / 11), math.log(11 / 10), 0.0, 0.0, 0.0, 0.0]
        assert_same_rows(encoded_df.collect(), enumerate(expected))
