"""Approximate jobs against exact answers computed from the same tables."""

import os

from pyspark.sql import functions as F

from skyloom.plans import selection
from skyloom.plans.common import table


def test_quantile_rank_within_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    row = selection.approx_cut_magnitude(spark, root, 0.215).first()
    mags = selection._object_mags(spark, root).where(F.col("mag").isNotNull())
    n = mags.count()
    rank = mags.where(F.col("mag") <= row.mag).count()
    assert abs(rank - 0.215 * n) <= 0.01 * n


def test_cell_estimates_within_two_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = {r.level: r.estimate for r in selection.approx_occupied_cells(spark, root).collect()}
    objects = table(spark, root, "deep_source")
    for level in (8, 11, 20):
        exact = objects.select(F.shiftright("htmId20", 2 * (20 - level))).distinct().count()
        assert abs(est[level] - exact) <= 0.02 * exact
