"""Compare column profiles with NumPy for tables too large for a single task."""

import numpy as np
import pyarrow as pa
import pytest

from tests.sessions import session_conf
from wakeline.analytics.profiling import describe
from wakeline.operators import quantiles
from wakeline.operators.slices import Slices
from wakeline.session import TASK_ROWS_KEY

N_ROWS = 10_000


def assert_exact_profile(spark):
    rng = np.random.default_rng(0)
    columns = {
        "spread": rng.normal(size=N_ROWS),
        "tied": rng.integers(-1, 2, N_ROWS).astype(float),
        "halves": np.arange(N_ROWS) % 2.0,
        "sparse": np.where(np.arange(N_ROWS) % 1000, np.nan, rng.normal(size=N_ROWS)),
    }
    df = spark.createDataFrame(pa.table(columns | {"endless": np.full(N_ROWS, np.inf)}))
    with session_conf(spark, {TASK_ROWS_KEY: "1000"}):
        profile = {
            row.column_name: row[2:] for row in describe({"numbers": df}).collect()
        }
    assert profile["endless"] == (0, *[None] * 7)
    for name, values in columns.items():
        finite = values[np.isfinite(values)]
        expected = (
            len(finite),
            finite.mean(),
            finite.std(ddof=1),
            *np.quantile(finite, [0, 0.25, 0.5, 0.75, 1]),
        )
        assert profile[name] == pytest.approx(expected, rel=1e-9)


def test_only_values_near_quartiles_are_ranked(spark, monkeypatch):
    def spy_init(self, df, *args):
        ranked_counts.append(df.count())
        original_init(self, df, *args)

    ranked_counts, original_init = [], Slices.__init__
    monkeypatch.setattr(Slices, "__init__", spy_init)
    assert_exact_profile(spark)
    assert 0 < sum(ranked_counts) < N_ROWS / 10


def test_quartiles_are_exact_with_unrepresentative_sample(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SAMPLE_ROWS", 12)
    assert_exact_profile(spark)
