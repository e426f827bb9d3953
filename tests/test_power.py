"""Test simulated power against a reference simulation that resamples individual units."""

import numpy as np
import pytest

from feedgauge.operators.power import power_simulation
from tests.support import assert_same_rows, sorted_tuples, make_units_df

# Two-sided Student's t critical value at alpha = 0.05 for about 600 degrees of freedom.
CRITICAL_T = 1.964


@pytest.mark.parametrize("cells_per_block", [10**6, 40])
def test_power_matches_reference_simulation(spark, cells_per_block):
    rng = np.random.default_rng(0)
    sample_size = 300
    replicates = 4000
    views = rng.geometric(0.1, 500)
    likes = rng.binomial(views, 0.2)
    units_df = make_units_df(spark, {1: [*zip(likes.tolist(), views.tolist()), (3, 0)]})
    simulation_args = ([sample_size], [0, 20], replicates, 1, cells_per_block)
    result = power_simulation(units_df, *simulation_args).toArrow()
    assert_same_rows(
        result, power_simulation(units_df.repartition(5), *simulation_args)
    )

    sample_indices = rng.integers(len(views), size=(2, replicates, sample_size))
    for lift, metric, actual_replicates, power in sorted_tuples(
        result, "lift_percent", "metric", "replicates", "power"
    ):
        y = likes[sample_indices]
        x = views[sample_indices]
        y[1] += rng.binomial(y[1], lift / 100)
        values = (
            y / x
            if metric == "ctr"
            else y - x * (y[0].sum(axis=1) / x[0].sum(axis=1))[:, None]
        )
        t_stats = np.diff(values.mean(axis=2), axis=0) / np.sqrt(
            values.var(axis=2, ddof=1).sum(axis=0) / sample_size
        )
        expected = np.mean(abs(t_stats) >= CRITICAL_T)
        assert actual_replicates == replicates
        assert power == pytest.approx(
            expected, abs=4 * np.sqrt(2 * expected * (1 - expected) / replicates)
        )
    assert result.num_rows == 4
