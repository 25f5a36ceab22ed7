from pyspark.sql import functions as F

from skyloom.functions.photometry import dn_to_ab_mag
from skyloom.operators import distribution as dist
from skyloom.operators import extract as ex
from skyloom.operators import footprint as fp


def test_histogram_running_total_and_threshold(spark):
    hist = spark.createDataFrame([(None, 5), (20.0, 1), (21.0, 2), (22.0, 4)], "mag double, num_sources long")
    cum = dist.cumulative_counts(hist)
    assert sorted((r.mag, r.num_sources) for r in cum.collect()) == [(20.0, 1), (21.0, 3), (22.0, 7)]
    for budget, want in [(8, [22.0]), (7, [21.0]), (1, [])]:
        assert [r.mag for r in dist.mag_threshold(cum, budget).collect()] == want


def test_buckets_round_half_to_even(spark):
    mags = spark.createDataFrame([(22.25,), (22.35,), (None,), (None,)], "mag double")
    got = {(r.mag, r.num_sources) for r in dist.mag_histogram(mags).collect()}
    assert got == {(22.2, 1), (22.4, 1), (None, 2)}


def test_magnitude_cut_edges(spark):
    # Zero point 1e12: magnitude 22.5 is a flux of 1000.
    rows = [(1, 1001.0), (2, 1000.0), (3, 999.0), (4, 0.0), (5, -1.0), (6, None), (7, float("nan"))]
    df = spark.createDataFrame(rows, "id long, flux double").withColumn("zp", F.lit(1e12))
    assert sorted(r.id for r in ex.magnitude_cut(df, "flux", "zp", 22.5).collect()) == [1, 2]
    bad_zp = spark.createDataFrame([(1, 1001.0, 0.0), (2, 1001.0, None)], "id long, flux double, zp double")
    assert bad_zp.select(dn_to_ab_mag("flux", "zp").alias("m")).where("m IS NOT NULL").count() == 0


def test_flux_cut(spark):
    df = spark.createDataFrame([(200000.0,), (200001.0,), (float("nan"),), (None,)], "flux_psf double")
    assert [r.flux_psf for r in ex.flux_cut(df, 200000.0).collect()] == [200001.0]


def test_coverage_needs_all_64_descendants(spark):
    full = [(1000 * 64 + k) << 18 for k in range(64)]
    partial = [(2000 * 64 + k) << 18 for k in range(63)]
    one_child = [((3000 * 64) << 18) + k for k in range(64)]
    ids = full + partial + one_child
    df = spark.createDataFrame([(i, h) for i, h in enumerate(ids)], "deepSourceId long, htmId20 long")
    assert [r.htmId8 for r in fp.covered_cells(df).collect()] == [1000]


def test_cell_range_boundaries(spark):
    h = 1000
    cells = spark.createDataFrame([(h,)], "htmId8 int")
    ids = [h * 4 ** 12, (h + 1) * 4 ** 12 - 1, (h + 1) * 4 ** 12]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "deepSourceId long, htmId20 long")
    assert sorted(r.deepSourceId for r in fp.select_in_cells(df, cells).collect()) == [0, 1]


def test_measurement_without_zero_point(spark):
    forced = spark.createDataFrame(
        [(1, 10, 2, 5000.0, 99)], "id long, objectId long, exposure_filter_id int, flux_psf double, exposure_id long")
    exposures = spark.createDataFrame([(1, 1e12)], "scienceCcdExposureId long, fluxMag0 double")
    assert ex.source_candidates(forced, exposures).count() == 0
