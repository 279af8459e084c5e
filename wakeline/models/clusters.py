"""K-means clustering of fixes into motion states and of ships into behaviour groups."""

from collections.abc import Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.analytics.legs import is_resting
from wakeline.models.fitting import fit, formula_model, load_or_fit_model
from wakeline.session import run_concurrently
from wakeline.sources.scratch import checkpoint, checkpoint_with_metrics

MOTION_FEATURES = ("sog", "rot", "acceleration")
BEHAVIOUR_FEATURES = ("rest_share", "mean_sog", "std_sog")
CELLS_PER_DEVIATION = 16
RESTARTS = 3


def motion_states(fixes: DataFrame, model_folder: str, n_states: int = 4) -> DataFrame:
    """Assign a cluster label, `state_no`, to each fix that has a speed, course change and speed change."""
    complete_fixes = fixes.dropna(subset=MOTION_FEATURES)
    features = {name: f"log1p(abs({name}))" for name in MOTION_FEATURES}
    fit_model = partial(fit_groups, complete_fixes, features, n_states, "state_no")
    model = load_or_fit_model(fixes.sparkSession, model_folder, fit_model)
    return model.transform(complete_fixes).select("ship_name", "time_ts", "state_no")


def behaviour_groups(
    fixes: DataFrame, model_folder: str, n_groups: int = 4, min_speeds: int = 10
) -> DataFrame:
    """Return behaviour features and a cluster label, `group_no`, for each ship with enough non-null speeds."""
    ship_stats = checkpoint(
        fixes.groupBy("ship_name")
        .agg(
            F.count("sog").alias("n_speeds"),
            F.avg(is_resting().cast("int")).alias("rest_share"),
            F.avg("sog").alias("mean_sog"),
            F.stddev_pop("sog").alias("std_sog"),
        )
        .filter(F.col("n_speeds") >= min_speeds)
    )
    fit_model = partial(
        fit_groups,
        ship_stats,
        {name: name for name in BEHAVIOUR_FEATURES},
        n_groups,
        "group_no",
    )
    model = load_or_fit_model(fixes.sparkSession, model_folder, fit_model)
    return model.transform(ship_stats).select(
        "ship_name", *BEHAVIOUR_FEATURES, "group_no"
    )


def fit_groups(
    rows: DataFrame, features: Mapping[str, str], k: int, output: str
) -> PipelineModel:
    """Fit a pipeline that standardizes SQL feature expressions and assigns rows to one of `k` clusters.

    Rows are pre-aggregated on a fine grid, and k-means iterates over the weighted cell centroids.
    Every row contributes, but the table is read twice instead of once per iteration. That also
    makes it cheap to run several restarts and keep the model with the lowest training cost.
    """
    moments = rows.selectExpr(
        *[
            f"(avg({sql}), stddev_pop({sql})) AS {name}"
            for name, sql in features.items()
        ]
    ).first()
    z_scores = {
        f"{name}_score": _z_score_sql(sql, *moments[name])
        for name, sql in features.items()
    }
    scaler = formula_model(**z_scores)

    grid = [F.floor(F.col(name) * CELLS_PER_DEVIATION) for name in z_scores]
    centroids = [F.avg(name).alias(name) for name in z_scores]
    cells, metrics = checkpoint_with_metrics(
        scaler.transform(rows)
        .groupBy(*grid)
        .agg(F.count("*").alias("weight"), *centroids),
        n_cells=F.count("*"),
    )
    k = min(k, metrics["n_cells"])
    if k < 2:
        return formula_model(**{output: "0"})
    fit_tasks = [
        partial(_fit_k_means, cells, list(z_scores), k, output, seed)
        for seed in range(RESTARTS)
    ]
    models = run_concurrently(rows.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.stages[-1].summary.trainingCost)
    return PipelineModel([*scaler.stages, *best_model.stages])


def _fit_k_means(
    cells: DataFrame, features: list[str], k: int, output: str, seed: int
) -> PipelineModel:
    k_means = KMeans(
        k=k, initSteps=k, maxIter=100, tol=0.01, seed=seed, weightCol="weight"
    )
    return fit(k_means.setPredictionCol(output), cells, features)


def _z_score_sql(sql: str, mean: float | None, stddev: float | None) -> str:
    is_constant = stddev is None or stddev <= 1e-12 * abs(mean)
    return "0D" if is_constant else f"({sql} - {mean!r}D) / {stddev!r}D"
