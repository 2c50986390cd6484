"""Gradient-boosted trees, fitted on a bounded sample and applied as a SQL expression."""

from dataclasses import dataclass

import numpy as np

_CUTS_PER_FEATURE = 16
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class Split:
    """An internal tree node. Leaves are represented as plain floats."""

    feature: int
    threshold: float
    below: "Split | float"
    above: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.5,
) -> list[Tree]:
    """Fit trees whose outputs sum to the label's log odds, using Newton steps on the log loss."""
    quantiles = np.linspace(0, 1, _CUTS_PER_FEATURE, endpoint=False)
    splits = [
        (feature, float(threshold))
        for feature, values in enumerate(features.T)
        for threshold in np.unique(np.quantile(values, quantiles, method="lower"))
    ]
    is_below = np.column_stack(
        [features[:, feature] <= threshold for feature, threshold in splits]
    )

    def build_tree(rows: np.ndarray, grad_hess: np.ndarray, depth_left: int) -> Tree:
        total = grad_hess[:, rows].sum(axis=1)
        if depth_left:
            below = grad_hess[:, rows] @ is_below[rows]
            gains = (
                _structure_score(below)
                + _structure_score(total[:, None] - below)
                - _structure_score(total)
            )
            best = int(gains.round(9).argmax())
            if gains[best] > _MIN_GAIN:
                children = rows[is_below[rows, best]], rows[~is_below[rows, best]]
                return Split(
                    *splits[best],
                    *[
                        build_tree(child, grad_hess, depth_left - 1)
                        for child in children
                    ],
                )
        return float(learning_rate * total[0] / (total[1] + _L2_REGULARIZATION))

    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        grad_hess = np.stack([labels - probs, probs * (1 - probs)])
        trees.append(build_tree(np.arange(len(labels)), grad_hess, max_depth))
        log_odds += predict_margins(trees[-1:], features)
    return trees


def _structure_score(sums: np.ndarray) -> np.ndarray:
    gradient, hessian = sums
    return gradient**2 / (hessian + _L2_REGULARIZATION)


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the sum of the tree outputs for each row of features."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        is_below = features[:, tree.feature] <= tree.threshold
        return np.where(is_below, predict_tree(tree.below), predict_tree(tree.above))

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def margin_sql(trees: list[Tree], features: str) -> str:
    """Return the SQL equivalent of `predict_margins` for the array expression `features`."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        is_below = f"{features}[{tree.feature}] <= {tree.threshold!r}D"
        return f"if({is_below}, {tree_to_sql(tree.below)}, {tree_to_sql(tree.above)})"

    return f"aggregate(array({', '.join(map(tree_to_sql, [0.0, *trees]))}), 0D, (a, b) -> a + b)"


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out scores to calibrated log odds (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that meets `min_precision` on held-out rows, else 1.0."""
    for threshold in np.unique(np.append(probs[probs > 0.5], 0.5)):
        selected_labels = labels[probs > threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return 1.0
