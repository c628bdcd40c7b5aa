"""Ridge regression on two categorical factors for many independent problems, a few of which may be very large.

Each observation is modelled as a subject effect plus a context effect. Given the context effects, a subject's effect
is a simple mean, so subjects are eliminated from the normal equations. The reduced system has one unknown per context,
and an entry for two contexts only if they share a subject. It is sparse and positive definite, so it is solved with
Jacobi-preconditioned conjugate gradients. Each subject is assumed to have few contexts (e.g. a driver has few cars).
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast import settings
from gridcast.operators.groups import split_by_group_size
from gridcast.operators.joins import null_safe_join
from gridcast.scratch import Succession, materialize
from gridcast.shipping import register_module_by_value

register_module_by_value(__name__)

# No eigenvalue is below the penalty, so a residual of penalty * TOLERANCE bounds the error of every effect.
TOLERANCE = 1e-10
MAX_STEPS = 5000

_VARIABLE_KEY = ["problem", "context"]


def fit_subject_effects(
    df: DataFrame,
    problem_col: str,
    subject_col: str,
    context_col: str,
    value_col: str,
    penalty: float,
) -> DataFrame:
    """Return each subject's number of ``observations`` and its fitted ``effect``.

    The effects minimise the squared error plus ``penalty`` times the sum of squared effects. Subjects and contexts
    must be strings. Small reduced systems are solved within a single task, and larger ones with distributed joins.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive, or the effects are not unique.")
    cells = df.groupBy(problem_col, subject_col, context_col).agg(
        F.count("*"), F.sum(value_col)
    )
    cells = materialize(
        cells.toDF("problem", "subject", "context", "weight", "total"), "cells"
    )
    equations = materialize(_build_context_equations(cells, penalty), "equations")

    small_df, skewed_df = split_by_group_size(equations, ["problem"])
    schema = equations.select(*_VARIABLE_KEY).schema.add("effect", "double")
    context_effects = small_df.groupBy("problem").applyInPandas(
        lambda pdf: _solve_in_task(pdf, penalty * TOLERANCE), schema
    )
    if skewed_df is not None:
        context_effects = context_effects.unionByName(
            _solve_by_joins(skewed_df, penalty * TOLERANCE)
        )

    effect = F.sum(F.col("total") - F.col("weight") * F.col("effect")) / (
        F.sum("weight") + penalty
    )
    subject_effects = (
        null_safe_join(cells, context_effects, _VARIABLE_KEY)
        .groupBy("problem", "subject")
        .agg(F.sum("weight"), effect)
    )
    return subject_effects.toDF(problem_col, subject_col, "observations", "effect")


def _build_context_equations(cells: DataFrame, penalty: float) -> DataFrame:
    """Compute the symmetric ``coefficient`` per (``context``, ``other``), with the right-hand ``side`` on the diagonal."""
    subjects = cells.groupBy("problem", "subject").agg(
        F.collect_list(F.struct("context", "weight", "total")).alias("seen"),
        (F.sum("weight") + penalty).alias("divisor"),
        F.sum("total").alias("subject_total"),
    )
    pairs = subjects.select("*", F.inline("seen")).withColumn(
        "second", F.explode("seen")
    )
    weight_share = F.col("weight") / F.col("divisor")
    is_diagonal = F.col("context") == F.col("other")
    diagonal_weight = F.when(is_diagonal, F.sum("weight") + penalty).otherwise(0)
    return (
        pairs.withColumn("other", F.col("second.context"))
        .groupBy(*_VARIABLE_KEY, "other")
        .agg(
            (diagonal_weight - F.sum(weight_share * F.col("second.weight"))).alias(
                "coefficient"
            ),
            F.when(
                is_diagonal,
                F.sum(F.col("total") - weight_share * F.col("subject_total")),
            ).alias("side"),
        )
    )


def _solve_in_task(equations: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    unknowns = equations[equations["context"] == equations["other"]]
    row_idx, col_idx = (
        pd.Index(unknowns["context"]).get_indexer(equations[name])
        for name in ("context", "other")
    )
    coefficient = equations["coefficient"].to_numpy()
    diagonal = unknowns["coefficient"].to_numpy()

    effect = np.zeros_like(diagonal)
    residual = unknowns["side"].to_numpy()
    direction = residual / diagonal
    for _ in _solver_iterations():
        if np.linalg.norm(residual) <= tolerance:
            break
        matvec = np.bincount(row_idx, coefficient * direction[col_idx])
        rho = residual @ (residual / diagonal)
        alpha = rho / (direction @ matvec)
        effect = effect + alpha * direction
        residual = residual - alpha * matvec
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / rho * direction
        )
    return unknowns[_VARIABLE_KEY].assign(effect=effect)


def _solve_by_joins(equations: DataFrame, tolerance: float) -> DataFrame:
    """Run conjugate gradients on all problems as one block-diagonal system, storing the vectors in a DataFrame.

    The equations are shuffled once, with skewed contexts salted into slices; after that only the vectors are
    shuffled. The recurrences of Chronopoulos and Gear (1989) need one global reduction per iteration instead of two.
    """
    spark = equations.sparkSession
    is_diagonal = F.col("context") == F.col("other")
    checkpointer = Succession("gradient")
    salted_key = [*_VARIABLE_KEY, "slice"]
    initial_state = equations.groupBy(*_VARIABLE_KEY).agg(
        F.ceil(F.count("*") / settings.max_group_rows(spark)).alias("slices"),
        F.max(F.when(is_diagonal, F.col("coefficient"))).alias("diagonal"),
        F.max("side").alias("residual"),
        *(F.lit(0.0).alias(name) for name in ("effect", "direction", "image")),
    )
    salted = null_safe_join(
        equations, initial_state.select(*_VARIABLE_KEY, "slices"), _VARIABLE_KEY
    )
    salted = salted.select(
        *_VARIABLE_KEY,
        F.pmod(F.hash("other"), "slices").alias("slice"),
        "other",
        "coefficient",
    )
    coefficients = (
        salted.repartition(settings.compute_task_count(spark), *salted_key)
        .sortWithinPartitions(salted_key)
        .persist()
    )

    residual = F.col("residual")
    residual_matvec = F.col("pull")
    preconditioned = residual / F.col("diagonal")
    state = initial_state
    previous_rho = math.inf
    alpha = 1.0
    try:
        for _ in _solver_iterations():
            replicated_state = state.withColumn(
                "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
            )
            terms = coefficients.join(replicated_state, salted_key).groupBy(
                "problem", F.col("other").alias("context")
            )
            products = terms.agg(
                F.sum(F.col("coefficient") * preconditioned).alias("pull")
            )
            state = checkpointer.replace(state.join(products, _VARIABLE_KEY))
            squared_norm, rho, curvature = state.agg(
                *map(
                    F.sum,
                    (
                        residual**2,
                        residual * preconditioned,
                        residual_matvec * preconditioned,
                    ),
                )
            ).first()
            if math.sqrt(squared_norm) <= tolerance:
                return state.select(*_VARIABLE_KEY, "effect")
            beta = rho / previous_rho
            previous_rho, alpha = rho, rho / (curvature - beta * rho / alpha)
            direction, matvec = preconditioned + beta * F.col(
                "direction"
            ), residual_matvec + beta * F.col("image")
            updates = {
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
            state = state.withColumns(
                {"direction": direction, "image": matvec, **updates}
            ).drop("pull")
    finally:
        coefficients.unpersist()


def _solver_iterations() -> Iterator[int]:
    """Yield iteration numbers, raising after ``MAX_STEPS`` so that a solver never returns an unconverged result."""
    yield from range(MAX_STEPS)
    raise ArithmeticError(
        f"The effects did not converge in {MAX_STEPS} steps; are all values finite?"
    )
