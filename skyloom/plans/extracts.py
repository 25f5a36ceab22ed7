"""Extract jobs: the three dump tables, their variants, and the TSV interchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.operators import extract as ex
from skyloom.operators.chunking import assign_chunks
from skyloom.plans.common import store, stored_selection, table
from skyloom.plans.selection import CHOOSE_MAGNITUDE_CUT_SQL, _MAG, SELECTED_SQL, _flux, _sigma, choose_magnitude_cut_for_rate
from skyloom.schemas import DEEP_SOURCE as _DEEP_SOURCE
from skyloom.schemas import FORCED_SOURCE_EXTRACT, OBJECT_EXTRACT, SOURCE, SOURCE_EXTRACT, names
from skyloom.session import new_location
from skyloom.sources import tsv

SOURCE_SHOWN = ["ra", "decl", "id", "objectId", "exposure_id", "exposure_filter_id", "coord_ra", "coord_decl",
                "flux_psf", "flux_psf_err"]


def object_extract(spark: SparkSession, root: str, selected: DataFrame | None = None) -> DataFrame:
    if selected is None:
        selected = stored_selection(spark, root)[1]
    return ex.extract_objects(table(spark, root, "deep_source"), table(spark, root, "deep_coadd"), selected)


def source_extract(spark: SparkSession, root: str, selected: DataFrame | None = None) -> DataFrame:
    if selected is None:
        selected = stored_selection(spark, root)[1]
    return ex.extract_sources(table(spark, root, "run_forced_source"), table(spark, root, "ccd_exposure"), selected)


def forced_source_extract(spark: SparkSession, root: str, selected: DataFrame | None = None) -> DataFrame:
    if selected is None:
        selected = stored_selection(spark, root)[1]
    return ex.extract_forced_sources(table(spark, root, "deep_forced_source"), selected)


def _dump(df: DataFrame, name: str, schema) -> str:
    """Writes rows as a headerless dump-dialect TSV under a fresh folder; returns the folder."""
    spark = df.sparkSession
    path = new_location(spark, name)
    tsv.write_tsv(df, path, schema, "dump")
    return path


def dump_object_extract(spark: SparkSession, root: str) -> DataFrame:
    """Object extract written as a headerless TSV dump (NULL for null); returns the rows."""
    rows = store(object_extract(spark, root), "object_extract")
    _dump(rows, "object_dump", OBJECT_EXTRACT)
    return rows


def dump_source_extract(spark: SparkSession, root: str) -> DataFrame:
    rows = store(source_extract(spark, root), "source_extract")
    _dump(rows, "source_dump", SOURCE_EXTRACT)
    return rows.select(*SOURCE_SHOWN)


def dump_forced_source_extract(spark: SparkSession, root: str) -> DataFrame:
    rows = store(forced_source_extract(spark, root), "forced_source_extract")
    _dump(rows, "forced_source_dump", FORCED_SOURCE_EXTRACT)
    return rows


def dump_test_subset(spark: SparkSession, root: str, fraction: float = 0.215) -> DataFrame:
    """Writes the Object, Source and ForcedSource dumps of the completely covered sky; one row for each dump.

    Source goes down to the faintest magnitude at which fewer than `fraction` of all objects are brighter.
    It is empty if there is no such magnitude.
    """
    cut = choose_magnitude_cut_for_rate(spark, root, fraction).first()
    limit = cut.mag if cut else None
    _, selected = stored_selection(spark, root)
    sources = ex.extract_sources(table(spark, root, "run_forced_source"), table(spark, root, "ccd_exposure"), selected,
                                 limit=float("-inf") if limit is None else limit)
    found = None
    for name, rows, schema, key, mag in (
        ("Object", object_extract(spark, root, selected), OBJECT_EXTRACT, "deepSourceId", None),
        ("Source", sources, SOURCE_EXTRACT, "objectId", limit),
        ("ForcedSource", forced_source_extract(spark, root, selected), FORCED_SOURCE_EXTRACT, "deepSourceId", None),
    ):
        rows = store(rows, f"{name.lower()}_subset")
        _dump(rows, f"{name.lower()}_subset_dump", schema)
        part = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("objects")).select(
            F.lit(name).alias("table_name"), "rows", "objects", F.lit(len(schema)).alias("fields"),
            F.lit(mag).cast("double").alias("mag_limit"))
        found = part if found is None else found.unionByName(part)
    return found


def derive_source_by_flux(spark: SparkSession, root: str, limit: float = 200000.0) -> DataFrame:
    """Source as every measurement with raw flux_psf above `limit`; the 87-column table is stored."""
    rows = ex.flux_cut(table(spark, root, "run_forced_source"), limit).dropDuplicates(["id"])
    stored = store(rows.select(*names(SOURCE)), "source_by_flux")
    return stored.select(*SOURCE_SHOWN[2:])


def derive_object_variant(spark: SparkSession, root: str) -> DataFrame:
    wide = ex.object_variant(table(spark, root, "deep_source").dropDuplicates(["deepSourceId"]))
    stored = store(wide, "object_variant")
    return stored.select("deepSourceId", "parentDeepSourceId", "filterId", "htmId20", "ra", "decl", "psfFlux",
                         "psfFluxSigma", *[f"{b}_psfFlux" for b in "ugrizy"])


def derive_narrow_forced_source(spark: SparkSession, root: str) -> DataFrame:
    rows = ex.narrow_forced(table(spark, root, "run_forced_source").dropDuplicates(["id"]))
    return store(rows, "narrow_forced_source")


def widen_bands(spark: SparkSession, root: str) -> DataFrame:
    """The 236-column Object table, stored; returns the leading columns and six psfFlux copies."""
    rows = assign_chunks(object_extract(spark, root))
    stored = store(ex.wide_object(rows), "object_wide")
    return stored.select("deepSourceId", "ra", "decl", "raVar", "declVar", "radeclCov", "chunkId", "subChunkId",
                         *[f"{b}_psfFlux" for b in "ugrizy"])


def project_output(spark: SparkSession, root: str) -> DataFrame:
    rows = assign_chunks(forced_source_extract(spark, root))
    return ex.project_output(rows)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    stored = store(ex.conform_schema(table(spark, root, "run_forced_source")), "source_conformed")
    return stored.select("id", "objectId", "exposure_id", "exposure_filter_id", "coord_ra", "coord_decl", "flux_psf",
                         "flux_psf_psffactor", "exposure_time", "flags_badcentroid")


def read_upstream_table(spark: SparkSession, root: str, name: str = "deep_source") -> DataFrame:
    return table(spark, root, name, nan_as_null=True)


# ---------------------------------------------------------------- TSV interchange

def ingest_object_dump(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the good dump lines; rejected lines are reported by `load_warnings`."""
    lines = table(spark, root, "object_dump_lines")
    store(tsv.load_warnings(lines), "object_load_warnings")
    return tsv.parse_lines(lines)


def load_warnings(spark: SparkSession, root: str) -> DataFrame:
    return tsv.load_warnings(table(spark, root, "object_dump_lines"))


def ingest_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of the good lines of Object dump files at `path`, with their file and line number."""
    lines = tsv.read_lines(spark, path)
    store(tsv.load_warnings(lines), "object_load_warnings")
    return tsv.parse_lines(lines)


def reload_object_dump(spark: SparkSession, root: str) -> DataFrame:
    """Dumps the Object extract to TSV files and loads these back, to show that nothing is lost on the way."""
    return ingest_dump_files(spark, tsv.write_tsv(object_extract(spark, root), new_location(spark, "object_dump"), OBJECT_EXTRACT))


def tsv_export(spark: SparkSession, root: str, dialect: str = "dump") -> DataFrame:
    """Object extract rows as dump-dialect lines, also written as text files."""
    rows = object_extract(spark, root)
    out = store(tsv.export_lines(rows, OBJECT_EXTRACT, dialect), "object_lines")
    out.select("line").write.text(new_location(spark, "object_tsv"))
    return out


def tsv_dialect_convert(spark: SparkSession, root: str) -> DataFrame:
    return tsv.convert_dialect(table(spark, root, "object_dump_lines"))


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Each constant states, over the upstream tables registered as views, what the job of the
# same name returns; tests compare the job with it.

_CALIBRATED = {f"{m}{s}" for m in ("psfFlux", "apFlux", "modelFlux", "instFlux") for s in ("", "Sigma")}
_BLOCK_RAW = [c for c in names(OBJECT_EXTRACT)[6:] if c not in _CALIBRATED]

DUMP_OBJECT_EXTRACT_SQL = (
    "SELECT DISTINCT o.deepSourceId, o.ra, o.decl, o.raVar, o.declVar, o.radeclCov, "
    + ", ".join(
        f"{_flux(f'o.{m}Flux', 'c.fluxMag0')} AS {m}Flux, "
        f"{_sigma(f'o.{m}Flux', f'o.{m}FluxSigma', 'c.fluxMag0', 'c.fluxMag0Sigma')} AS {m}FluxSigma"
        for m in ("psf", "ap", "model", "inst")
    )
    + ", " + ", ".join(f"o.{c}" for c in _BLOCK_RAW)
    + " FROM deep_source o JOIN deep_coadd c ON o.deepCoaddId = c.deepCoaddId"
    + f" WHERE o.deepSourceId IN (SELECT deepSourceId FROM ({SELECTED_SQL}))"
)

DUMP_SOURCE_EXTRACT_SQL = f"""
WITH sel AS ({SELECTED_SQL})
SELECT DISTINCT s.ra, s.decl, f.id, f.objectId, f.exposure_id, f.exposure_filter_id, f.coord_ra, f.coord_decl,
       f.flux_psf, f.flux_psf_err
FROM run_forced_source f
JOIN ccd_exposure e ON f.exposure_id = e.scienceCcdExposureId
JOIN sel s ON f.objectId = s.deepSourceId
WHERE f.exposure_filter_id = 2 AND {_MAG.format(f='f.flux_psf', z='CAST(e.fluxMag0 AS DOUBLE)')} <= 22.5
"""

DUMP_FORCED_SOURCE_EXTRACT_SQL = f"""
WITH sel AS ({SELECTED_SQL})
SELECT DISTINCT f.deepForcedSourceId, s.ra, s.decl, f.deepSourceId, f.scienceCcdExposureId,
       CASE WHEN isnan(f.psfFlux) THEN NULL ELSE f.psfFlux END AS psfFlux,
       CASE WHEN isnan(f.psfFluxSigma) THEN NULL ELSE f.psfFluxSigma END AS psfFluxSigma,
       f.flagBadMeasCentroid, f.flagPixEdge, f.flagPixInterpAny, f.flagPixInterpCen, f.flagPixSaturAny,
       f.flagPixSaturCen, f.flagBadPsfFlux
FROM deep_forced_source f JOIN sel s ON f.deepSourceId = s.deepSourceId
WHERE f.filterId = 2
"""

_SUBSET_CUT = "SELECT mag FROM (" + CHOOSE_MAGNITUDE_CUT_SQL.replace(
    "3200000", "(SELECT 0.215 * count(DISTINCT deepSourceId) FROM deep_source)") + ")"

DUMP_TEST_SUBSET_SQL = f"""
SELECT 'Object' AS table_name, count(*) AS rows, count(DISTINCT deepSourceId) AS objects, 44 AS fields,
       CAST(NULL AS DOUBLE) AS mag_limit FROM ({DUMP_OBJECT_EXTRACT_SQL})
UNION ALL SELECT 'Source', count(*), count(DISTINCT objectId), 89, ({_SUBSET_CUT})
FROM ({DUMP_SOURCE_EXTRACT_SQL.replace("22.5", f"({_SUBSET_CUT})")})
UNION ALL SELECT 'ForcedSource', count(*), count(DISTINCT deepSourceId), 14, NULL FROM ({DUMP_FORCED_SOURCE_EXTRACT_SQL})
"""

DERIVE_SOURCE_BY_FLUX_SQL = """
SELECT DISTINCT id, objectId, exposure_id, exposure_filter_id, coord_ra, coord_decl, flux_psf, flux_psf_err
FROM run_forced_source WHERE NOT isnan(flux_psf) AND flux_psf > 200000
"""

DERIVE_NARROW_FORCED_SOURCE_SQL = """
SELECT DISTINCT id, parent, coord_htmId20,
       CAST(CASE WHEN isnan(flux_psf) THEN NULL ELSE flux_psf END AS FLOAT) AS flux_psf,
       CAST(CASE WHEN isnan(flux_psf_err) THEN NULL ELSE flux_psf_err END AS FLOAT) AS flux_psf_err,
       CAST(flux_psf_flags AS TINYINT) AS flux_psf_flags
FROM run_forced_source
"""

DERIVE_OBJECT_VARIANT_SQL = """
SELECT DISTINCT deepSourceId, parentDeepSourceId, filterId, htmId20, ra, decl, psfFlux, psfFluxSigma,
       psfFlux AS u_psfFlux, psfFlux AS g_psfFlux, psfFlux AS r_psfFlux, psfFlux AS i_psfFlux,
       psfFlux AS z_psfFlux, psfFlux AS y_psfFlux
FROM deep_source
"""


def _nan_null(schema) -> str:
    from pyspark.sql.types import DoubleType, FloatType

    return ", ".join(
        f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}"
        if isinstance(f.dataType, (DoubleType, FloatType)) else f.name
        for f in schema.fields
    )


READ_UPSTREAM_TABLE_SQL = f"SELECT {_nan_null(_DEEP_SOURCE)} FROM deep_source"

_REQUIRED = [f.name for f in SOURCE.fields if not f.nullable or f.dataType.typeName() == "boolean"]

CONFORM_SCHEMA_SQL = f"""
SELECT id, objectId, exposure_id, exposure_filter_id,
       CASE WHEN isnan(coord_ra) THEN NULL ELSE coord_ra END AS coord_ra,
       CASE WHEN isnan(coord_decl) THEN NULL ELSE coord_decl END AS coord_decl,
       CASE WHEN isnan(flux_psf) THEN NULL ELSE flux_psf END AS flux_psf,
       CASE WHEN isnan(flux_psf_psffactor) THEN NULL ELSE flux_psf_psffactor END AS flux_psf_psffactor,
       CASE WHEN isnan(exposure_time) THEN NULL ELSE exposure_time END AS exposure_time,
       flags_badcentroid
FROM run_forced_source WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _REQUIRED)}
"""
