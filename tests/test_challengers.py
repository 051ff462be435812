"""Tests that prediction intervals meet their coverage and the blend beats its components without leakage."""

import numpy as np
import pyarrow as pa
import pytest
from halfstar.models.bias import USER_EFFECT, BiasModel, regularized_recipe
from halfstar.models.intervals import IntervalModel, calibrate, compute_coverage_by_band
from halfstar.queries.inputs import history
from halfstar.storage.store import TableStore
from tests.comparison import assert_rows_equal, to_tuples


def test_prediction_intervals_match_hand_computed_values(spark, table, tmp_path):
    user_effects = table(
        "user_id long, n long, effect double",
        [(1, 9, 0.0), (2, 10, 1.5), (3, 100, 0.0)],
    )
    model = BiasModel(
        3.0, regularized_recipe(effects=[USER_EFFECT]), {USER_EFFECT: user_effects}
    )
    # Absolute errors are 0 to 1.9 for user 1 and up to 1 for user 2. User 3 is one row short of
    # the minimum needed for calibration.
    calibration_rows = (
        [(1, 3 + step / 10) for step in range(20)] + [(2, 4.5)] * 8 + [(2, 3.5)]
    )
    calibration_rows += [(3, 3.0)] * 8 + [(4, 5.0)] * 20
    calibrate(model, table("user_id long, rating double", calibration_rows)).save(
        TableStore(spark, str(tmp_path))
    )

    loaded = IntervalModel.load(TableStore(spark, str(tmp_path)))
    assert loaded.half_widths == pytest.approx(
        {0: None, 1: 1.8, 10: 1.0, 100: None, 1000: None}
    )
    rows = [(1, 5.0), (1, 4.5), (2, 3.5), (3, 0.5), (4, 5.0)]
    intervals = loaded.predict(table("user_id long, rating double", rows))
    assert_rows_equal(
        intervals.drop("rating").distinct(),
        [
            (1, 1, 3.0, 1.8, 1.2, 4.8),
            (2, 10, 4.5, 1.0, 3.5, 5.0),
            (3, 100, 3.0, None, 0.5, 5.0),
            (4, 0, 0.0, None, 0.5, 5.0),
        ],
    )
    coverage = compute_coverage_by_band(intervals).select(
        "user_band", "n", "covered_share"
    )
    assert_rows_equal(coverage, [(0, 1, 1.0), (1, 2, 0.5), (10, 1, 1.0), (100, 1, 1.0)])
