"""Features and scores of a stream with late and repeated rows and a restart, against the batch versions."""

import os

import numpy as np
import pandas as pd
import pytest
from tidemark.operators.windows import ema_values
from tidemark.streaming import features as sf


def test_exponential_means_go_on_after_gaps():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(90, 3))
    values[rng.random(values.shape) < 0.3] = np.nan
    spans = np.array([10, 30, 60])
    want = np.stack([ema_values(pd.Series(values[:, i]), int(s)) for i, s in enumerate(spans)], axis=1)
    mean, gap, parts = np.full(3, np.nan), np.zeros(3), []
    for start in range(0, 90, 7):
        means, gaps = sf.exponential_means(values[start : start + 7], spans, mean, gap)
        mean, gap = means[-1], gaps[-1]
        parts.append(means)
    np.testing.assert_allclose(np.concatenate(parts), want, rtol=1e-9)


@pytest.fixture(scope="module")
def feed(spark, small, tmp_path_factory):
    """The feed's rows in five files by arrival, which leaves late and repeated rows in later files."""
    folder = tmp_path_factory.mktemp("feed")
    rows = spark.read.parquet(os.path.join(small, "scoring_rows.parquet"))
    ordered = rows.toPandas().sort_values("arrived_at", kind="stable")
    late = ordered.iloc[[40]]  # a row that comes after all others of its file and the next one
    ordered = pd.concat([ordered.drop(late.index), late, ordered.iloc[[3]]])
    size = -(-len(ordered) // 5)
    order = np.r_[0 : len(ordered) - 2]
    cut = np.split(order, range(size, len(order), size))
    cut[2] = np.r_[cut[2], [len(ordered) - 2, len(ordered) - 1]]
    for i, part in enumerate(cut):
        spark.createDataFrame(ordered.iloc[part], rows.schema).coalesce(1).write.parquet(str(folder / f"part{i}"))
    return str(folder)
