"""Per-ship anomaly detection on each fix's combination of speed, course change and speed change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.joins import Lookup

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27


def motion_scores(
    fixes: DataFrame, min_fixes: int = 20, ridge: float = 0.01
) -> DataFrame:
    """Score complete fixes against their own ship's distribution, for ships with at least `min_fixes` of them."""
    features = ["sog", "rot", "acceleration"]
    scored = mahalanobis_scores(
        fixes.dropna(subset=features), "ship_name", features, min_fixes, ridge
    )
    is_anomaly = (F.col("score") > ANOMALY_THRESHOLD).alias("unusual")
    return scored.select("ship_name", "time_ts", "score", is_anomaly)


def mahalanobis_scores(
    rows: DataFrame,
    group_key: str,
    features: Sequence[str],
    min_rows: int,
    ridge: float,
) -> DataFrame:
    """Add each row's squared Mahalanobis distance within its group, as `score`.

    `ridge` is added to every variance. Each group's covariance is Cholesky-factored (L L^T) once.
    A score is then a sum of squares from forward substitution, so it cannot be negative.
    """
    lower_triangle = [(i, j) for i in range(len(features)) for j in range(i + 1)]
    group_stats = (
        rows.groupBy(group_key)
        .agg(
            F.count("*").alias("n_rows"),
            *[F.avg(name).alias(f"mean_{i}") for i, name in enumerate(features)],
            *[
                F.covar_pop(features[i], features[j]).alias(f"l_{i}_{j}")
                for i, j in lower_triangle
            ],
        )
        .filter(F.col("n_rows") >= min_rows)
    )
    for i, j in lower_triangle:
        residual = F.col(f"l_{i}_{j}") - sum(
            F.expr(f"l_{i}_{k} * l_{j}_{k}") for k in range(j)
        )
        cholesky_entry = (
            F.sqrt(residual + ridge) if i == j else residual / F.col(f"l_{j}_{j}")
        )
        group_stats = group_stats.withColumn(f"l_{i}_{j}", cholesky_entry)

    whitened = Lookup(group_stats, [group_key]).join(rows)
    for i, name in enumerate(features):
        residual = F.expr(f"{name} - mean_{i}") - sum(
            F.expr(f"l_{i}_{k} * z_{k}") for k in range(i)
        )
        whitened = whitened.withColumn(f"z_{i}", residual / F.col(f"l_{i}_{i}"))
    score = sum(F.expr(f"z_{i} * z_{i}") for i in range(len(features)))
    return whitened.select(*rows.columns, score.alias("score"))
