"""Single-machine reference implementations and helpers for building test input."""

from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallymeans.sources.tables import create_local_df
from tests.comparing import run_sql


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.stack(
        [((points - center) ** 2).sum(axis=1) for center in centers], axis=1
    )


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return squared_distances(points, centers).argmin(axis=1)


def inertia(points: np.ndarray, centers: np.ndarray) -> float:
    return squared_distances(points, centers).min(axis=1).sum()


def cluster_means(
    points: np.ndarray, assignments: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    groups = (points[assignments == j] for j in range(len(fallback)))
    return np.array(
        [g.mean(axis=0) if len(g) else default for g, default in zip(groups, fallback)]
    )


def lloyd_step(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return cluster_means(points, nearest(points, centers), centers)


def lloyd(points: np.ndarray, initial_centers: np.ndarray) -> list[np.ndarray]:
    """Return the initial centers and those after each Lloyd iteration, until convergence."""
    history = [np.asarray(initial_centers, dtype=float)]
    for _ in range(100):
        history.append(lloyd_step(points, history[-1]))
        if ((history[-1] - history[-2]) ** 2).sum() <= 1e-6:
            break
    return history


def converged_inertias(points: np.ndarray, k: int, n_runs: int = 10) -> list[float]:
    """Return the final inertia of each of ``n_runs`` fits with k-means++ initialization."""
    rng = np.random.default_rng(1)
    inertias = []
    for _ in range(n_runs):
        centers = []
        min_sq_dist = np.full(len(points), np.inf)
        while len(centers) < k:
            centers.append(
                rng.choice(
                    points, p=min_sq_dist / min_sq_dist.sum() if centers else None
                )
            )
            min_sq_dist = np.minimum(
                min_sq_dist, ((points - centers[-1]) ** 2).sum(axis=1)
            )
        inertias.append(inertia(points, lloyd(points, centers)[-1]))
    return inertias


def within_cluster_sse(points: np.ndarray, assignments: np.ndarray) -> float:
    """Return the sum of squared distances from each point to the mean of its assigned cluster."""
    groups = (points[assignments == j] for j in set(assignments))
    return sum(len(group) * group.var(axis=0).sum() for group in groups)


def load_points(
    relation: str, data_dir: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Load ids, vectors and labels from a SQL relation with ``id, f, label``, ordered by id."""
    table = run_sql(f"SELECT id, f, label FROM {relation} ORDER BY id", data_dir)
    ids, vectors, labels = (column.to_pylist() for column in table.columns)
    return np.array(ids), np.array(vectors), np.array(labels, dtype=object)


def rows_to_matrix(rows, prefix: str = "c") -> np.ndarray:
    """Build a matrix from four numbered columns, ``c1`` to ``c4`` by default."""
    return np.array([[row[f"{prefix}{i}"] for i in range(1, 5)] for row in rows])


def make_blobs(
    n_points: int, centers, cluster_std: float = 1.0, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = np.asarray(centers, dtype=float)
    noise = rng.normal(scale=cluster_std, size=(n_points, centers.shape[1]))
    return centers[rng.integers(len(centers), size=n_points)] + noise


def make_points_df(spark: SparkSession, points, labels=None) -> DataFrame:
    labels = [None] * len(points) if labels is None else labels
    rows = list(zip(range(len(points)), np.asarray(points, dtype=float), labels))
    return create_local_df(
        spark, "id BIGINT, features ARRAY<DOUBLE>, label STRING", rows
    )


def make_lines_df(spark: SparkSession, lines) -> DataFrame:
    return create_local_df(spark, "line_id BIGINT, line STRING", list(enumerate(lines)))


def write_text(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_text(path: Path) -> list[str]:
    """Read lines from a file, or from a directory's part files in name order."""
    files = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return [
        line
        for file in files
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )
