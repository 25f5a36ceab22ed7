"""Physical-plan checks: the rewrites that keep the jobs scalable stay in place."""

import os

from pyspark.sql import functions as F

from skyloom.functions.photometry import dn_to_ab_mag, dn_to_flux, dn_to_flux_sigma, register_sql_functions
from skyloom.operators import distribution as dist
from skyloom.operators import footprint as fp
from skyloom.operators import search
from skyloom.plans.common import table
from skyloom.operators.chunking import assign_chunks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_footprint_is_a_broadcast_equi_join(spark, data_dir):
    objects = table(spark, os.path.join(data_dir, "sf0.001"), "deep_source")
    plan = _plan(fp.select_footprint(objects))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_running_total_is_a_window_not_a_self_join(spark):
    hist = spark.createDataFrame([(None, 5), (20.0, 1), (21.0, 2)], "mag double, num_sources long")
    plan = _plan(dist.cumulative_counts(hist))
    assert "Window" in plan and "Join" not in plan


def test_neighbor_pairs_is_an_equi_join(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.001, 0.0)], "deepSourceId long, ra double, decl double")
    plan = _plan(search.neighbor_pairs(df, 0.01))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_photometry_stays_in_the_jvm(spark):
    df = spark.createDataFrame([(1000.0, 1.0, 1e12, 1e10)], "dn double, ds double, zp double, zs double")
    out = df.select(dn_to_flux("dn", "zp"), dn_to_flux_sigma("dn", "ds", "zp", "zs"), dn_to_ab_mag("dn", "zp"))
    plan = _plan(out)
    assert "Python" not in plan and "ArrowEval" not in plan
    register_sql_functions(spark)
    df.createOrReplaceTempView("photometry_input")
    row = spark.sql("SELECT dn_to_ab_mag(dn, zp) AS m, dn_to_flux(dn, zp) AS f FROM photometry_input").first()
    assert abs(row.m - 22.5) < 1e-12 and row.f == out.first()[0]


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    forced = table(spark, os.path.join(data_dir, "sf0.001"), "deep_forced_source")
    plan = _plan(forced.where(F.col("filterId") == 2).select("deepForcedSourceId"))
    assert "PushedFilters: [IsNotNull(filterId), EqualTo(filterId,2)]" in plan
    assert "ReadSchema: struct<deepForcedSourceId:bigint,filterId:int>" in plan


def test_chunk_assignment_has_no_python(spark):
    df = spark.createDataFrame([(10.0, 20.0)], "ra double, decl double")
    assert "Python" not in _plan(assign_chunks(df))


def test_source_copies_have_ids_of_their_own(spark, data_dir):
    from skyloom.plans import chunks

    copies = chunks.duplicate_sky_sources(spark, f"{data_dir}/sf0.001", box=(355.0, 5.0, -2.0, 2.0))
    found = copies.selectExpr("count(*) AS n", "count(DISTINCT id) AS ids", "count_if(id >> 32 = objectId >> 32) AS same").first()
    assert found.n > 0 and found.n == found.ids == found.same
