"""Two-way effects model that separates recruiter and call agent effects on dropout."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeline.functions.outcomes import has_final_outcome, was_churned
from pledgeline.models.solver import solve_conjugate_gradient
from pledgeline.operators.filters import filter_not_null
from pledgeline.operators.joins import join_aggregate, skew_join
from pledgeline.operators.placement import kept_by_key
from pledgeline.operators.skew import split_hot_groups
from pledgeline.plans.dialer import join_last_call
from pledgeline.plans.recruitment import get_recruited_leads
from pledgeline.scratch import materialize
from pledgeline.settings import DEFAULT_RUN_SETTINGS, RunSettings
from pledgeline.sources.tables import Source, open_tables

# Maximum absolute error of any fitted effect, compared with the exact solution.
SOLVER_TOLERANCE = 1e-10


@contextmanager
def _prepare_pair_join(
    pairs: DataFrame, person: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function joining ``pairs`` to values on ``person``, shuffling only values and hot keys."""
    regular_pairs, hot_pairs = split_hot_groups(pairs, person)
    with kept_by_key(regular_pairs, person) as partitioned_pairs:

        def join_values(values: DataFrame) -> DataFrame:
            joined = partitioned_pairs.join(values, person)
            if hot_pairs is None:
                return joined
            return joined.unionByName(
                skew_join(hot_pairs, values, [person], salt_from=pairs)
            )

        yield join_values


def fit_two_way_effects(outcomes: DataFrame, penalty: float) -> DataFrame:
    """Fit a ridge regression of ``y`` with one effect per ``recruiter`` and one per ``agent_pk``.

    Leads are scanned once and aggregated per observed (recruiter, agent) pair. Given the recruiter
    effects, each agent effect is a shrunken mean of the residuals. Substituting this into the
    recruiter equations gives a system in the recruiter effects only (the Schur complement), which
    is solved iteratively. The system is diagonally dominant by ``penalty``, so its residual bounds
    the error in the effects. The pairs are shuffled once by recruiter and once by agent, then
    reused across all solver iterations.
    """
    pairs = materialize(
        outcomes.groupBy("recruiter", "agent_pk").agg(
            F.count("*").alias("leads"), F.sum("y").alias("y")
        ),
        "pairs",
    )
    lead_count = F.col("leads")
    global_mean = pairs.agg(F.sum("y") / F.sum(lead_count)).first()[0] or 0.0
    centered_y = F.col("y") - global_mean * lead_count

    def estimate_agent_effects(df: DataFrame, residual: Column) -> DataFrame:
        effect = (F.sum(residual) / (F.sum(lead_count) + penalty)).alias("effect")
        return df.groupBy("agent_pk").agg(F.sum(lead_count).alias("lead_count"), effect)

    with (
        _prepare_pair_join(pairs, "recruiter") as join_on_recruiter,
        _prepare_pair_join(pairs, "agent_pk") as join_on_agent,
    ):

        def apply_schur_correction(vector: DataFrame) -> DataFrame:
            effects = estimate_agent_effects(
                join_on_recruiter(vector), -lead_count * F.col("value")
            )
            return join_on_agent(effects).select(
                "recruiter", (lead_count * F.col("effect")).alias("value")
            )

        equations = materialize(
            join_on_agent(estimate_agent_effects(pairs, centered_y))
            .groupBy("recruiter")
            .agg(
                (F.sum(lead_count) + float(penalty)).alias("diagonal"),
                F.sum(centered_y - lead_count * F.col("effect")).alias("target"),
            ),
            "equations",
        )
        tolerance = SOLVER_TOLERANCE * penalty
        solution = solve_conjugate_gradient(
            equations, "recruiter", apply_schur_correction, tolerance
        )
    recruiter_effects = join_aggregate(
        solution, pairs, ["recruiter"], [F.sum(lead_count).alias("lead_count")]
    )
    agent_effects = estimate_agent_effects(
        skew_join(pairs, solution, ["recruiter"]),
        centered_y - lead_count * F.col("solution"),
    )

    def to_adjusted_rates(
        df: DataFrame, role: str, person_col: str, effect_col: str
    ) -> DataFrame:
        return df.select(
            F.lit(role).alias("person_role"),
            F.col(person_col).cast("string").alias("person"),
            "lead_count",
            (global_mean + F.col(effect_col)).alias("adjusted_rate"),
        )

    return to_adjusted_rates(
        recruiter_effects, "recruiter", "recruiter", "solution"
    ).union(to_adjusted_rates(agent_effects, "agent", "agent_pk", "effect"))


def recruiter_agent_effects(
    spark: SparkSession,
    source: Source,
    settings: RunSettings = DEFAULT_RUN_SETTINGS,
    penalty: float = 20.0,
) -> DataFrame:
    """Estimate dropout rates per recruiter and per agent, each controlling for the other's effect.

    ``penalty`` shrinks the rates of people with few leads towards the overall rate.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the effects are not determined")
    tables = open_tables(spark, source)
    resolved_leads = get_recruited_leads(tables["leads"], settings.rules).filter(
        has_final_outcome()
    )
    outcomes = resolved_leads.select(
        "recruiter", "last_call_pk", was_churned().cast("int").alias("y")
    )
    outcomes_with_call = join_last_call(
        outcomes, tables["calls"], salt_from=tables["leads"]
    )
    return fit_two_way_effects(
        filter_not_null(outcomes_with_call, ["agent_pk"]), penalty
    )
