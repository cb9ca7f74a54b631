"""NumPy reference implementations of the statistics and models, for checks that cannot be expressed in SQL."""

import numpy as np
import pandas as pd

from creditloom.sources.tables import table_path


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def labeled_customers(data_dir: str) -> pd.DataFrame:
    return (
        load(data_dir, "labeled_customers")
        .set_index("customer_id")
        .sort_index()
        .astype(float)
    )


def quantiles(values, num_bins: int) -> list[float]:
    ordered = sorted(
        float(value) for value in values if value is not None and value == value
    )
    positions = (
        [divmod((len(ordered) - 1) * i, num_bins) for i in range(num_bins + 1)]
        if ordered
        else []
    )
    return [
        ordered[j]
        + ((ordered[j + 1] - ordered[j]) * remainder / num_bins if remainder else 0)
        for j, remainder in positions
    ]


def bins(values: pd.Series, edges: list[float]) -> pd.Series:
    """Assign values to right-closed bins with unbounded outer edges; use -1 for missing values or no bins."""
    bin_indices = pd.Series(
        np.searchsorted(edges[1:-1], values, side="left"), values.index
    )
    return bin_indices.where(values.notna() & (len(edges) > 1), -1)


def compute_woe_table(
    values: pd.Series, label: pd.Series, edges: list[float]
) -> pd.DataFrame:
    """Compute weight of evidence (WoE) and the good-minus-bad share for each bin containing both classes."""
    counts = (
        pd.DataFrame({"bad": label, "good": 1 - label})
        .groupby(bins(values, edges))
        .sum()
    )
    shares = (
        (counts / counts.sum())
        .drop(index=-1, errors="ignore")
        .query("bad > 0 and good > 0")
    )
    return pd.DataFrame(
        {"woe": np.log(shares.good / shares.bad), "gap": shares.good - shares.bad}
    )


def information_value(values: pd.Series, label: pd.Series) -> float:
    woe_table = compute_woe_table(values, label, sorted(set(quantiles(values, 10))))
    return abs((woe_table.gap.abs() * woe_table.woe).sum())


def woe_encode(
    train_values: pd.Series, label: pd.Series, values: pd.Series
) -> pd.Series:
    edges = sorted(set(quantiles(train_values, 5)))
    return (
        bins(values, edges)
        .map(compute_woe_table(train_values, label, edges).woe)
        .fillna(0.0)
    )


def standardise(train_df: pd.DataFrame, df: pd.DataFrame) -> pd.DataFrame:
    medians = train_df.dropna(axis="columns", how="all").median()
    imputed_df = train_df.fillna(medians)
    std = imputed_df.std(ddof=0).where(imputed_df.nunique() > 1)
    return ((df.fillna(medians) - imputed_df.mean()) / std).fillna(0.0)[
        train_df.columns
    ]


def auc(label, score) -> float:
    label = np.asarray(label)
    ranks = pd.Series(np.asarray(score)).rank().to_numpy()
    positives = (label == 1).sum()
    negatives = (label == 0).sum()
    return (ranks[label == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def best_single_feature_auc(features: pd.DataFrame, label: pd.Series) -> float:
    return max(
        abs(auc(label, values) - 0.5) + 0.5
        for _, values in standardise(features, features).items()
    )


def _with_intercept(features) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _balanced_weights(label: np.ndarray) -> np.ndarray:
    return np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))


def logistic_probability(features, coefficients) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -_with_intercept(features) @ coefficients))


def logistic_objective(features, label, coefficients, c: float = 1.0) -> float:
    label = np.asarray(label)
    log_odds = _with_intercept(features) @ coefficients
    losses = np.logaddexp(0, log_odds) - label * log_odds
    return _balanced_weights(label) @ losses + (coefficients[:-1] ** 2).sum() / (2 * c)


def fit_logistic_newton(features, label, c: float = 1.0) -> np.ndarray:
    """Fit class-balanced, L2-regularised logistic regression by Newton's method. The intercept comes last."""
    design = _with_intercept(features)
    label = np.asarray(label)
    weights = _balanced_weights(label)
    coefficients = np.zeros(design.shape[1])
    penalty = np.diag([1 / c] * (design.shape[1] - 1) + [0.0])
    for _ in range(60):
        p = logistic_probability(features, coefficients)
        gradient = design.T @ (weights * (p - label)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (design.T * weights * p * (1 - p)) @ design + penalty, gradient
        )
    assert np.abs(gradient).max() < 1e-6
    return coefficients


def fit_predict_probabilities(
    train_df: pd.DataFrame, label: pd.Series, df: pd.DataFrame, c: float = 1.0
):
    coefficients = fit_logistic_newton(standardise(train_df, train_df), label, c)
    return logistic_probability(standardise(train_df, df), coefficients)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def median_k_means_cost(points: np.ndarray, k: int = 3, num_runs: int = 21) -> float:
    """Return the median cost over independent runs of Lloyd's algorithm with greedy k-means++ initialisation."""

    def compute_run_cost(seed: int) -> float:
        rng = np.random.default_rng(seed)
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            candidates = points[
                rng.choice(
                    len(points), size=3, p=min_sq_distances / min_sq_distances.sum()
                )
            ]
            costs = np.minimum(
                min_sq_distances[:, None], squared_distances(points, candidates)
            ).sum(axis=0)
            centroids = np.vstack([centroids, candidates[costs.argmin()]])
        for _ in range(300):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids, prev_centroids = (
                np.array(
                    [
                        points[assignments == i].mean(axis=0)
                        for i in np.unique(assignments)
                    ]
                ),
                centroids,
            )
            if np.array_equal(centroids, prev_centroids):
                break
        return squared_distances(points, centroids).min(axis=1).sum()

    return float(np.median([compute_run_cost(seed) for seed in range(num_runs)]))


def assert_is_stratified(label: pd.Series, split: pd.Series) -> None:
    """Assert that the test split has 20% of the rows, rounded up and allocated to classes by largest remainder."""
    num_rows = len(label)
    test_size = -(-num_rows // 5)
    (negatives, neg_remainder), (positives, pos_remainder) = (
        divmod(test_size * int((label == c).sum()), num_rows) for c in (0, 1)
    )
    if negatives + positives < test_size:
        negatives, positives = (
            (negatives + 1, positives)
            if neg_remainder >= pos_remainder
            else (negatives, positives + 1)
        )
    assert set(split) <= {"train", "test"}
    assert [((label == c) & (split == "test")).sum() for c in (0, 1)] == [
        negatives,
        positives,
    ]
