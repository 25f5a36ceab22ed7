"""Jobs that choose the subset and the cut: cells, footprint, zero points, magnitudes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyloom.operators import distribution as dist
from skyloom.operators import extract as ex
from skyloom.operators import footprint as fp
from skyloom.operators.chunking import assign_chunks
from skyloom.plans.common import store, stored_selection, table
from skyloom.schemas import CCD_EXPOSURE
from skyloom.functions.htm import htm_id20
from skyloom.functions.photometry import AB_ZERO_FLUX


def htm_index_objects(spark: SparkSession, root: str) -> DataFrame:
    """Level-20 and level-8 cells computed from positions; stored clustered by level-8 cell.

    The store is range-partitioned and sorted on (htmId8, htmId20), so each file covers a
    contiguous run of cells and readers of one cell touch few files.
    """
    objects = table(spark, root, "deep_source").select("deepSourceId", "ra", "decl")
    usable = objects.where(F.col("ra").isNotNull() & F.col("decl").isNotNull() & (F.abs("decl") <= 90.0))
    indexed = (
        usable.dropDuplicates(["deepSourceId"])
        .withColumn("htmId20", htm_id20("ra", "decl"))
        .select("deepSourceId", F.shiftright("htmId20", 24).alias("htmId8"), "htmId20")
    )
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clustered = indexed.repartitionByRange(n, "htmId8", "htmId20").sortWithinPartitions("htmId8", "htmId20")
    return store(clustered, "htm_index")


def cell_ancestors(spark: SparkSession, root: str) -> DataFrame:
    objects = table(spark, root, "deep_source").select("deepSourceId", "htmId20").dropDuplicates(["deepSourceId"])
    return fp.cell_ancestors(objects)


def occupied_cells(spark: SparkSession, root: str, level: int = 11) -> DataFrame:
    return fp.occupied_cells(table(spark, root, "deep_source"), level)


def covered_cells(spark: SparkSession, root: str) -> DataFrame:
    return store(fp.covered_cells(table(spark, root, "deep_source")), "covered_cells")


def cell_counts(spark: SparkSession, root: str) -> DataFrame:
    return fp.cell_counts(table(spark, root, "deep_source"))


def select_footprint_objects(spark: SparkSession, root: str) -> DataFrame:
    return stored_selection(spark, root)[1]


def build_zero_points(spark: SparkSession, root: str) -> DataFrame:
    """Zero-point table written sorted by exposure id (a range shuffle, then sorted files)."""
    zp = ex.zero_points(table(spark, root, "ccd_exposure"))
    return store(zp, "zero_points")


def _object_mags(spark, root):
    return dist.object_magnitudes(table(spark, root, "deep_source"), table(spark, root, "deep_coadd"))


def mag_histogram(spark: SparkSession, root: str) -> DataFrame:
    return dist.mag_histogram(_object_mags(spark, root))


def cumulative_counts(spark: SparkSession, root: str) -> DataFrame:
    return dist.cumulative_counts(dist.mag_histogram(_object_mags(spark, root)))


def choose_magnitude_cut(spark: SparkSession, root: str, budget: float = 3200000.0) -> DataFrame:
    """Stores the histogram (null bucket included), then picks the faintest bucket whose
    running total stays below the budget."""
    hist = store(dist.mag_histogram(_object_mags(spark, root)), "mag_histogram")
    return dist.mag_threshold(dist.cumulative_counts(hist), budget)


def choose_magnitude_cut_for_rate(spark: SparkSession, root: str, rate: float = 0.215) -> DataFrame:
    """The cut for a budget of `rate` times the number of objects."""
    objects = table(spark, root, "deep_source")
    n = objects.select(F.countDistinct("deepSourceId")).first()[0]
    return choose_magnitude_cut(spark, root, budget=rate * n)


def sampling_budget(spark: SparkSession, root: str, band: int = 2, target: float = 19.44) -> DataFrame:
    return dist.sampling_budget(table(spark, root, "deep_source"), table(spark, root, "deep_forced_source"),
                                band, target)


def approx_cut_magnitude(spark: SparkSession, root: str, fraction: float = 0.215) -> DataFrame:
    return dist.approx_quantile_mag(_object_mags(spark, root), fraction)


def approx_occupied_cells(spark: SparkSession, root: str) -> DataFrame:
    return dist.approx_cell_counts(table(spark, root, "deep_source"))


def _forced_mags(spark, root, band=2):
    forced = ex.band_filter(table(spark, root, "deep_forced_source"), band) \
        .select("deepForcedSourceId", "scienceCcdExposureId", "psfFlux").dropDuplicates(["deepForcedSourceId"])
    zp = table(spark, root, "ccd_exposure")
    joined = ex.attach_zero_point(forced, zp, "scienceCcdExposureId")
    from skyloom.functions.photometry import dn_to_ab_mag

    return joined.select(dn_to_ab_mag("psfFlux", "fluxMag0").alias("mag"))


def compare_mag_distributions(spark: SparkSession, root: str) -> DataFrame:
    return dist.histogram_comparison(
        dist.mag_histogram(_object_mags(spark, root)), dist.mag_histogram(_forced_mags(spark, root))
    )


def source_yield_by_cut(spark: SparkSession, root: str, band: int = 2) -> DataFrame:
    from skyloom.functions.photometry import dn_to_ab_mag

    _, selected = stored_selection(spark, root)
    cand = ex.source_candidates(table(spark, root, "run_forced_source"), table(spark, root, "ccd_exposure"), band)
    picked = cand.select("id", "objectId", "flux_psf", "_zp").join(
        selected.select(F.col("deepSourceId").alias("objectId")), "objectId", "left_semi"
    ).dropDuplicates(["id"])
    mags = picked.select(dn_to_ab_mag("flux_psf", "_zp").alias("mag"))
    return dist.yield_by_cut(mags, selected)


def calibrate_object_fluxes(spark: SparkSession, root: str) -> DataFrame:
    objects = table(spark, root, "deep_source")
    cols = ["deepSourceId", "deepCoaddId"] + [f"{m}{s}" for m in ("psfFlux", "apFlux", "modelFlux", "instFlux")
                                             for s in ("", "Sigma")]
    rows = objects.select(*cols).dropDuplicates(["deepSourceId"])
    joined = ex.attach_zero_point(rows, table(spark, root, "deep_coadd"), "deepCoaddId", prefix="_")
    out = ex.calibrate_fluxes(joined, "_fluxMag0", "_fluxMag0Sigma")
    return out.select(*[c for c in cols if c != "deepCoaddId"])


def measurement_magnitudes(spark: SparkSession, root: str) -> DataFrame:
    return ex.measurement_magnitudes(table(spark, root, "run_forced_source"), table(spark, root, "ccd_exposure"))


def band_filter(spark: SparkSession, root: str, band: int = 2) -> DataFrame:
    return ex.band_filter(table(spark, root, "deep_forced_source"), band)


def magnitude_cut(spark: SparkSession, root: str, limit: float = 22.5) -> DataFrame:
    from skyloom.functions.photometry import dn_to_ab_mag

    rows = table(spark, root, "run_forced_source").select("id", "objectId", "exposure_filter_id", "exposure_id",
                                                           "flux_psf")
    z = ex.attach_zero_point(rows, table(spark, root, "ccd_exposure"), "exposure_id", "scienceCcdExposureId")
    cut = ex.magnitude_cut(z, "flux_psf", "fluxMag0", limit)
    return cut.select("id", "objectId", "exposure_filter_id", dn_to_ab_mag("flux_psf", "fluxMag0").alias("mag")) \
        .dropDuplicates(["id"])


def attach_exposure_zero_point(spark: SparkSession, root: str) -> DataFrame:
    rows = table(spark, root, "run_forced_source").select("id", "exposure_id", "flux_psf")
    z = ex.attach_zero_point(rows, table(spark, root, "ccd_exposure"), "exposure_id", "scienceCcdExposureId")
    return z.select("id", "exposure_id", "flux_psf", "fluxMag0", "fluxMag0Sigma").dropDuplicates(["id"])


def attach_object_position(spark: SparkSession, root: str) -> DataFrame:
    from skyloom.operators.joins import director_join

    forced = table(spark, root, "deep_forced_source").select("deepForcedSourceId", "deepSourceId", "filterId") \
        .dropDuplicates(["deepForcedSourceId"])
    objects = table(spark, root, "deep_source").select("deepSourceId", "ra", "decl").dropDuplicates(["deepSourceId"])
    return director_join(forced, objects, "deepSourceId").select(
        "deepForcedSourceId", "deepSourceId", "filterId", "ra", "decl")


def cell_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct objects with their chunk and sub-chunk (used by several jobs)."""
    objects = table(spark, root, "deep_source").select("deepSourceId", "ra", "decl") \
        .where(F.col("ra").isNotNull() & F.col("decl").isNotNull()).dropDuplicates(["deepSourceId"])
    return assign_chunks(objects)


def materialize_zero_points(spark: SparkSession, root: str, mode: str = "create", name: str | None = None) -> DataFrame:
    """Stores the zero-point table under a catalog name ('create', 'insert' or 'replace')."""
    from skyloom.session import new_location
    from skyloom.sources.store import materialize, with_required

    path = new_location(spark, "zero_points")
    name = name or path.rsplit("/", 1)[1].replace("-", "_")
    rows = ex.zero_points(table(spark, root, "ccd_exposure"))
    declared = StructType([CCD_EXPOSURE[c] for c in rows.columns])
    return with_required(materialize(rows, name, mode, path=path), declared)


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Each constant states, over the upstream tables registered as views, what the job of the
# same name returns; tests compare the job with it.

_MAG = ("CASE WHEN {f} > 0 AND isfinite({f}) AND {z} > 0 AND isfinite({z}) "
        "THEN -2.5 * log10({f} / {z}) END")

_OBJECT_MAGS = f"""
objs AS (SELECT DISTINCT deepSourceId, deepCoaddId, psfFlux FROM deep_source),
mags AS (SELECT o.deepSourceId, {_MAG.format(f='o.psfFlux', z='c.fluxMag0')} AS mag
         FROM objs o JOIN deep_coadd c ON o.deepCoaddId = c.deepCoaddId)"""

MAG_HISTOGRAM_SQL = f"""
WITH {_OBJECT_MAGS}
SELECT round_even(mag * 10, 0) / 10 AS mag, count(*) AS num_sources FROM mags GROUP BY 1
"""

CUMULATIVE_COUNTS_SQL = f"""
WITH {_OBJECT_MAGS},
hist AS (SELECT round_even(mag * 10, 0) / 10 AS mag, count(*) AS n FROM mags GROUP BY 1)
SELECT mag, CAST(sum(n) OVER (ORDER BY mag ROWS UNBOUNDED PRECEDING) AS BIGINT) AS num_sources
FROM hist WHERE mag IS NOT NULL
"""

CHOOSE_MAGNITUDE_CUT_SQL = f"""
WITH {_OBJECT_MAGS},
hist AS (SELECT round_even(mag * 10, 0) / 10 AS mag, count(*) AS n FROM mags GROUP BY 1),
cum AS (SELECT mag, CAST(sum(n) OVER (ORDER BY mag) AS BIGINT) AS num_sources FROM hist WHERE mag IS NOT NULL)
SELECT mag, num_sources FROM cum WHERE num_sources < 3200000 ORDER BY num_sources DESC LIMIT 1
"""

OCCUPIED_CELLS_SQL = "SELECT DISTINCT htmId20 >> 18 AS htmId FROM deep_source"

COVERED_CELLS_SQL = """
SELECT CAST(cell AS INTEGER) AS htmId8
FROM (SELECT htmId >> 6 AS cell, count(*) AS n FROM (SELECT DISTINCT htmId20 >> 18 AS htmId FROM deep_source) GROUP BY 1)
WHERE n = 64
"""

CELL_COUNTS_SQL = """
SELECT htmId20 >> 24 AS htmId8, count(DISTINCT deepSourceId) AS objects FROM deep_source GROUP BY 1
"""

CELL_ANCESTORS_SQL = """
SELECT DISTINCT deepSourceId, htmId20 >> 18 AS htmId11, htmId20 >> 24 AS htmId8,
       (htmId20 >> 24) * 16777216 AS lo20, ((htmId20 >> 24) + 1) * 16777216 AS hi20
FROM deep_source
"""

COVERED_SUBQUERY = """
SELECT cell FROM (SELECT htmId >> 6 AS cell, count(*) AS n
                  FROM (SELECT DISTINCT htmId20 >> 18 AS htmId FROM deep_source) GROUP BY 1) WHERE n = 64
"""

SELECTED_SQL = f"""
SELECT DISTINCT deepSourceId, ra, decl FROM deep_source
WHERE ra IS NOT NULL AND decl IS NOT NULL AND (htmId20 >> 24) IN ({COVERED_SUBQUERY})
"""
SELECT_FOOTPRINT_OBJECTS_SQL = SELECTED_SQL

BUILD_ZERO_POINTS_SQL = """
SELECT scienceCcdExposureId, CAST(fluxMag0 AS FLOAT) AS fluxMag0, CAST(fluxMag0Sigma AS FLOAT) AS fluxMag0Sigma
FROM ccd_exposure ORDER BY scienceCcdExposureId
"""
MATERIALIZE_TABLE_SQL = BUILD_ZERO_POINTS_SQL

SAMPLING_BUDGET_SQL = """
WITH a AS (SELECT count(DISTINCT deepSourceId) AS objects FROM deep_source),
     b AS (SELECT count(DISTINCT deepForcedSourceId) AS measurements FROM deep_forced_source WHERE filterId = 2)
SELECT objects, measurements, measurements / objects AS per_object,
       19.44e0 / (measurements / objects) AS fraction, 19.44e0 / (measurements / objects) * objects AS budget
FROM a, b
"""

_K = repr(AB_ZERO_FLUX)


def _flux(dn: str, zp: str) -> str:
    return f"CASE WHEN isfinite({dn}) AND isfinite({zp}) AND {zp} > 0 THEN {_K} * {dn} / {zp} END"


def _sigma(dn: str, ds: str, zp: str, zs: str) -> str:
    return (f"CASE WHEN isfinite({dn}) AND isfinite({ds}) AND isfinite({zp}) AND isfinite({zs}) AND {zp} > 0 "
            f"THEN {_K} * sqrt({ds} * {ds} + ({dn} * {zs} / {zp}) * ({dn} * {zs} / {zp})) / {zp} END")


CALIBRATE_OBJECT_FLUXES_SQL = "SELECT DISTINCT o.deepSourceId, " + ", ".join(
    f"{_flux(f'o.{m}Flux', 'c.fluxMag0')} AS {m}Flux, "
    f"{_sigma(f'o.{m}Flux', f'o.{m}FluxSigma', 'c.fluxMag0', 'c.fluxMag0Sigma')} AS {m}FluxSigma"
    for m in ("psf", "ap", "model", "inst")
) + " FROM deep_source o JOIN deep_coadd c ON o.deepCoaddId = c.deepCoaddId"

MEASUREMENT_MAGNITUDES_SQL = f"""
WITH m AS (SELECT DISTINCT f.id, f.exposure_filter_id,
                  {_MAG.format(f='f.flux_psf', z='CAST(e.fluxMag0 AS DOUBLE)')} AS mag
           FROM run_forced_source f JOIN ccd_exposure e ON f.exposure_id = e.scienceCcdExposureId)
SELECT id, exposure_filter_id, mag, round_even(mag * 10, 0) / 10 AS mag_bucket FROM m
"""

BAND_FILTER_SQL = "SELECT * FROM deep_forced_source WHERE filterId = 2"

MAGNITUDE_CUT_SQL = f"""
SELECT DISTINCT id, objectId, exposure_filter_id, mag FROM (
  SELECT f.id, f.objectId, f.exposure_filter_id,
         {_MAG.format(f='f.flux_psf', z='CAST(e.fluxMag0 AS DOUBLE)')} AS mag
  FROM run_forced_source f JOIN ccd_exposure e ON f.exposure_id = e.scienceCcdExposureId)
WHERE mag <= 22.5
"""

ATTACH_EXPOSURE_ZERO_POINT_SQL = """
SELECT DISTINCT f.id, f.exposure_id, f.flux_psf, e.fluxMag0, e.fluxMag0Sigma
FROM run_forced_source f JOIN ccd_exposure e ON f.exposure_id = e.scienceCcdExposureId
"""

ATTACH_OBJECT_POSITION_SQL = """
SELECT f.deepForcedSourceId, f.deepSourceId, f.filterId, o.ra, o.decl
FROM (SELECT DISTINCT deepForcedSourceId, deepSourceId, filterId FROM deep_forced_source) f
JOIN (SELECT DISTINCT deepSourceId, ra, decl FROM deep_source) o ON f.deepSourceId = o.deepSourceId
"""

COMPARE_MAG_DISTRIBUTIONS_SQL = f"""
WITH {_OBJECT_MAGS},
oh AS (SELECT round_even(mag * 10, 0) / 10 AS mag, count(*) AS n FROM mags GROUP BY 1),
fm AS (SELECT {_MAG.format(f='CAST(f.psfFlux AS DOUBLE)', z='CAST(e.fluxMag0 AS DOUBLE)')} AS mag
       FROM (SELECT DISTINCT deepForcedSourceId, scienceCcdExposureId, psfFlux FROM deep_forced_source
             WHERE filterId = 2) f
       JOIN ccd_exposure e ON f.scienceCcdExposureId = e.scienceCcdExposureId),
mh AS (SELECT round_even(mag * 10, 0) / 10 AS mag, count(*) AS n FROM fm GROUP BY 1),
j AS (SELECT coalesce(oh.mag, mh.mag) AS mag, coalesce(oh.n, 0) AS objects, coalesce(mh.n, 0) AS measurements
      FROM oh FULL OUTER JOIN mh ON oh.mag IS NOT DISTINCT FROM mh.mag)
SELECT mag, objects, measurements, objects / sum(objects) OVER () AS object_share,
       measurements / sum(measurements) OVER () AS measurement_share FROM j
"""

SOURCE_YIELD_BY_CUT_SQL = f"""
WITH sel AS ({SELECTED_SQL}),
m AS (SELECT DISTINCT f.id, {_MAG.format(f='f.flux_psf', z='CAST(e.fluxMag0 AS DOUBLE)')} AS mag
      FROM run_forced_source f JOIN ccd_exposure e ON f.exposure_id = e.scienceCcdExposureId
      WHERE f.exposure_filter_id = 2 AND f.objectId IN (SELECT deepSourceId FROM sel)),
b AS (SELECT DISTINCT round_even(mag * 10, 0) / 10 AS mag FROM m WHERE mag IS NOT NULL)
SELECT b.mag, count(m.id) AS rows, count(m.id) / (SELECT count(*) FROM sel) AS per_object
FROM b LEFT JOIN m ON m.mag <= b.mag GROUP BY b.mag
"""
