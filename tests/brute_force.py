"""Brute-force reference implementations shared by several tests."""

import numpy as np


def solve_dense_effects(observations, penalty):
    """Solve the dense ridge normal equations and return (problem, subject, observation count, effect) tuples."""
    factors = [
        ((problem, "subject", subject), (problem, "context", context))
        for problem, subject, context, _ in observations
    ]
    levels = sorted({level for pair in factors for level in pair})
    design = np.array(
        [[level in pair for level in levels] for pair in factors], dtype=float
    )
    values = np.array([value for *_, value in observations])
    effects = np.linalg.solve(
        design.T @ design + penalty * np.eye(len(levels)), design.T @ values
    )
    return [
        (problem, name, int(count), float(effect))
        for (problem, factor, name), count, effect in zip(
            levels, design.sum(axis=0), effects
        )
        if factor == "subject"
    ]


def predict_with_exhaustive_tree(features, target, weight, depth):
    """Fit a regression tree by exhaustive split search and return each row's weighted leaf mean."""

    def weighted_sse(mask):
        return (
            weight[mask]
            @ (target[mask] - np.average(target[mask], weights=weight[mask])) ** 2
        )

    predictions = np.full(len(target), np.average(target, weights=weight))
    splits = [
        feature <= threshold
        for feature in features
        for threshold in np.unique(feature)[:-1]
    ]
    if depth and splits:
        left_mask = min(
            splits, key=lambda mask: weighted_sse(mask) + weighted_sse(~mask)
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = predict_with_exhaustive_tree(
                [feature[mask] for feature in features],
                target[mask],
                weight[mask],
                depth - 1,
            )
    return predictions
