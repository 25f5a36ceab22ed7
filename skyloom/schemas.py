"""Declared schemas of the upstream inputs, the extracts and the catalog tables.

Schemas are fixed and never inferred from data.  Column groups are written once and
expanded in order, so the 236-column Object table and the 87-column Source table are
built from the same building blocks as the extracts that feed them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

L, I, D, F, B, S, Y = LongType(), IntegerType(), DoubleType(), FloatType(), BooleanType(), StringType(), ByteType()

# Band names used as column prefixes of the wide Object table.
BANDS = ("u", "g", "r", "i", "z", "y")

# Per-band measurement block of an object: 25 doubles then 13 flags.
BAND_DOUBLES = [
    "psfFlux", "psfFluxSigma", "apFlux", "apFluxSigma", "modelFlux", "modelFluxSigma",
    "instFlux", "instFluxSigma", "apCorrection", "apCorrectionSigma",
    "shapeIx", "shapeIy", "shapeIxVar", "shapeIyVar", "shapeIxIyCov",
    "shapeIxx", "shapeIyy", "shapeIxy", "shapeIxxVar", "shapeIyyVar", "shapeIxyVar",
    "shapeIxxIyyCov", "shapeIxxIxyCov", "shapeIyyIxyCov", "extendedness",
]
BAND_FLAGS = [
    "flagNegative", "flagBadMeasCentroid", "flagPixEdge", "flagPixInterpAny", "flagPixInterpCen",
    "flagPixSaturAny", "flagPixSaturCen", "flagBadPsfFlux", "flagBadApFlux", "flagBadModelFlux",
    "flagBadInstFlux", "flagBadCentroid", "flagBadShape",
]
BAND_BLOCK = BAND_DOUBLES + BAND_FLAGS
# The four measures whose flux and sigma are calibrated.
FLUX_MEASURES = ("psf", "ap", "model", "inst")

POSITION = ["ra", "decl", "raVar", "declVar", "radeclCov"]


def _fields(pairs) -> list[StructField]:
    return [StructField(n, t, nullable) for n, t, nullable in pairs]


def struct(pairs) -> StructType:
    return StructType(_fields(pairs))


def names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]


# ---------------------------------------------------------------- upstream inputs

DEEP_SOURCE = struct(
    [("deepSourceId", L, False), ("parentDeepSourceId", L, True), ("deepCoaddId", L, False),
     ("filterId", I, False), ("htmId20", L, False), ("ra", D, False), ("decl", D, False),
     ("raVar", D, True), ("declVar", D, True), ("radeclCov", D, True),
     ("x", D, True), ("y", D, True), ("xVar", D, True), ("yVar", D, True), ("xyCov", D, True)]
    + [(c, D, True) for c in BAND_DOUBLES]
    + [(c, B, True) for c in BAND_FLAGS]
)

DEEP_COADD = struct(
    [("deepCoaddId", L, False), ("tract", I, False), ("patch", S, False), ("filterId", I, False),
     ("filterName", S, False), ("ra", D, False), ("decl", D, False),
     ("fluxMag0", D, True), ("fluxMag0Sigma", D, True)]
)

CCD_EXPOSURE = struct(
    [("scienceCcdExposureId", L, False), ("run", I, False), ("camcol", I, False),
     ("filterId", I, False), ("field", I, False), ("filterName", S, False),
     ("ra", D, True), ("decl", D, True), ("taiMidPoint", D, True), ("expTime", F, True),
     ("fluxMag0", F, False), ("fluxMag0Sigma", F, False)]
)


def _xyz(prefix: str, parts) -> list[str]:
    return [f"{prefix}{p}" for p in parts]


_CENTROID = ["x", "y", "xVar", "xyCov", "yVar"]

# The 87 measurement columns of the Source table, in table order, with nullability.
SOURCE = struct(
    [("id", L, False), ("coord_ra", D, True), ("coord_decl", D, True), ("coord_htmId20", L, True),
     ("parent", L, True), ("flags_badcentroid", B, False)]
    + [(c, D, True) for c in _xyz("centroid_sdss_", _CENTROID)]
    + [(c, B, False) for c in ["centroid_sdss_flags", "flags_pixel_edge",
                               "flags_pixel_interpolated_any", "flags_pixel_interpolated_center",
                               "flags_pixel_saturated_any", "flags_pixel_saturated_center",
                               "flags_pixel_cr_any", "flags_pixel_cr_center"]]
    + [(c, D, True) for c in _xyz("centroid_naive_", _CENTROID)]
    + [("centroid_naive_flags", B, False)]
    + [(c, D, True) for c in _xyz("centroid_gaussian_", _CENTROID)]
    + [("centroid_gaussian_flags", B, False)]
    + [(c, D, True) for c in _xyz("shape_sdss_", ["Ixx", "Iyy", "Ixy", "IxxVar", "IxxIyyCov",
                                                  "IxxIxyCov", "IyyVar", "IyyIxyCov", "IxyVar"])]
    + [("shape_sdss_flags", B, False)]
    + [(c, D, True) for c in _xyz("shape_sdss_centroid_", _CENTROID)]
    + [(c, B, False) for c in ["shape_sdss_centroid_flags", "shape_sdss_flags_unweightedbad",
                               "shape_sdss_flags_unweighted", "shape_sdss_flags_shift",
                               "shape_sdss_flags_maxiter"]]
    + [("flux_psf", D, True), ("flux_psf_err", D, True), ("flux_psf_flags", B, False),
       ("flux_psf_psffactor", F, True), ("flux_psf_flags_psffactor", B, False),
       ("flux_psf_flags_badcorr", B, False),
       ("flux_naive", D, True), ("flux_naive_err", D, True), ("flux_naive_flags", B, False),
       ("flux_gaussian", D, True), ("flux_gaussian_err", D, True), ("flux_gaussian_flags", B, False),
       ("flux_gaussian_psffactor", F, True), ("flux_gaussian_flags_psffactor", B, False),
       ("flux_gaussian_flags_badcorr", B, False),
       ("flux_sinc", D, True), ("flux_sinc_err", D, True), ("flux_sinc_flags", B, False)]
    + [(c, D, True) for c in ["centroid_record_x", "centroid_record_y", "classification_extendedness",
                              "aperturecorrection", "aperturecorrection_err", "refFlux", "refFlux_err"]]
    + [("objectId", L, False), ("coord_raVar", D, True), ("coord_radeclCov", D, True),
       ("coord_declVar", D, True), ("exposure_id", L, False), ("exposure_filter_id", I, False),
       ("exposure_time", F, True), ("exposure_time_mid", D, True), ("cluster_id", L, True),
       ("cluster_coord_ra", D, True), ("cluster_coord_decl", D, True)]
)
RUN_FORCED_SOURCE = SOURCE

FORCED_FLAGS = ["flagBadMeasCentroid", "flagPixEdge", "flagPixInterpAny", "flagPixInterpCen",
                "flagPixSaturAny", "flagPixSaturCen", "flagBadPsfFlux"]

DEEP_FORCED_SOURCE = struct(
    [("deepForcedSourceId", L, False), ("deepSourceId", L, False), ("scienceCcdExposureId", L, False),
     ("filterId", I, False), ("psfFlux", F, True), ("psfFluxSigma", F, True)]
    + [(c, B, False) for c in FORCED_FLAGS]
)

OBJECT_DUMP_LINES = struct([("file_name", S, False), ("line_no", L, False), ("line", S, False)])

UPSTREAM = {
    "deep_source": DEEP_SOURCE,
    "deep_coadd": DEEP_COADD,
    "ccd_exposure": CCD_EXPOSURE,
    "run_forced_source": RUN_FORCED_SOURCE,
    "deep_forced_source": DEEP_FORCED_SOURCE,
    "object_dump_lines": OBJECT_DUMP_LINES,
}

# ---------------------------------------------------------------- extracts and targets

# Object extract: id, position, one calibrated band block (44 columns).
OBJECT_EXTRACT = struct(
    [("deepSourceId", L, False), ("ra", D, False), ("decl", D, False),
     ("raVar", D, True), ("declVar", D, True), ("radeclCov", D, True)]
    + [(c, D, True) for c in BAND_DOUBLES]
    + [(c, B, True) for c in BAND_FLAGS]
)

# Source extract: the director's position, then the 87 Source columns.
SOURCE_EXTRACT = struct([("ra", D, False), ("decl", D, False)] + [(f.name, f.dataType, f.nullable) for f in SOURCE.fields])

# ForcedSource table: 13 columns.
FORCED_SOURCE = struct(
    [("deepSourceId", L, False), ("scienceCcdExposureId", L, False), ("psfFlux", F, True),
     ("psfFluxSigma", F, True)]
    + [(c, B, False) for c in FORCED_FLAGS]
    + [("chunkId", I, False), ("subChunkId", I, False)]
)

# ForcedSource extract: measurement id, the director's position, ForcedSource without chunks.
FORCED_SOURCE_EXTRACT = struct(
    [("deepForcedSourceId", L, False), ("ra", D, False), ("decl", D, False)]
    + [(f.name, f.dataType, f.nullable) for f in FORCED_SOURCE.fields[:-2]]
)

# The wide Object table: 8 leading columns, then the band block under six prefixes (236).
OBJECT = struct(
    [("deepSourceId", L, False), ("ra", D, False), ("decl", D, False), ("raVar", D, True),
     ("declVar", D, True), ("radeclCov", D, True), ("chunkId", I, False), ("subChunkId", I, False)]
    + [(f"{b}_{c}", D if c in BAND_DOUBLES else B, True) for b in BANDS for c in BAND_BLOCK]
)

ID_INDEX = struct([("deepSourceId", L, False), ("chunkId", I, False), ("subChunkId", I, False)])

NARROW_FORCED_SOURCE = struct(
    [("id", L, False), ("parent", L, True), ("coord_htmId20", L, True), ("flux_psf", F, True),
     ("flux_psf_err", F, True), ("flux_psf_flags", Y, False)]
)


@dataclass(frozen=True)
class TableSpec:
    """What the catalog needs to know about one stored table."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    director_key: str | None = None  # foreign key to the director, for child tables
    overlap: bool = False  # whether margin rows are stored beside the chunks
    position: tuple[str, str] = ("ra", "decl")
    extra: dict = field(default_factory=dict)

    @property
    def is_director(self) -> bool:
        return self.director_key is None


OBJECT_SPEC = TableSpec("Object", OBJECT, ("deepSourceId",), None, True)
SOURCE_SPEC = TableSpec(
    "Source",
    StructType(SOURCE.fields + [StructField("chunkId", I, False), StructField("subChunkId", I, False)]),
    ("id",), "objectId", False,
)
FORCED_SOURCE_SPEC = TableSpec(
    "ForcedSource", FORCED_SOURCE, ("deepSourceId", "scienceCcdExposureId"), "deepSourceId", False
)


def floating_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def type_of(schema: StructType, name: str) -> DataType:
    return schema[name].dataType
