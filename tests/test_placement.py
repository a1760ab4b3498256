"""Test that shuffle-avoiding operators return the same rows above and below their thresholds."""

from __future__ import annotations

import pytest

from pledgeline.operators.placement import LOOKUP_ROWS_SETTING, split_by_membership
from tests.support import assert_same_rows, configured, frame, explain_plan


@pytest.mark.parametrize(
    ("bound", "join"), [(100, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_split_by_membership_is_exact_across_bigint_range(spark, bound, join):
    members = [(n,) for n in (-(2**63), -65, -1, 0, 31, 63, 63, 64, 2**63 - 1)]
    non_members = [(n,) for n in (None, -64, -2, 1, 1, 32, 127, 2**40)]
    df = frame(spark, "n bigint", members + non_members)
    with configured(spark, {LOOKUP_ROWS_SETTING: bound}):
        matched_df, unmatched_df = split_by_membership(
            df, frame(spark, "n bigint", [*members, (None,)]), "n"
        )
        assert join in explain_plan(unmatched_df)
        assert_same_rows(matched_df.collect(), members)
        assert_same_rows(unmatched_df.collect(), non_members)
