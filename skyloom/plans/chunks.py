"""Chunk-layout jobs: placement, regions, margins, replication and the chunk stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.layout import DEFAULT_BOX, DEFAULT_LAYOUT, Layout
from skyloom.operators import chunking as ch
from skyloom.operators import duplicate as dup
from skyloom.operators import footprint as fp
from skyloom.operators import generation as gen
from skyloom.operators import search
from skyloom.operators.integrity import chunk_fingerprints as _fingerprints
from skyloom.plans.common import store, stored_selection, table
from skyloom.plans.extracts import forced_source_extract
from skyloom.schemas import DEEP_SOURCE, ID_INDEX, OBJECT_SPEC, names
from skyloom.session import new_location
from skyloom.sources import store as st


def objects_with_chunks(spark: SparkSession, root: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    objects = (
        table(spark, root, "deep_source").select("deepSourceId", "ra", "decl")
        .where(F.col("ra").isNotNull() & F.col("decl").isNotNull())
        .dropDuplicates(["deepSourceId"])
    )
    return ch.assign_chunks(objects, layout)


def assign_chunks(spark: SparkSession, root: str) -> DataFrame:
    return objects_with_chunks(spark, root)


def region_chunks(spark: SparkSession, root: str, box=DEFAULT_BOX) -> DataFrame:
    return ch.region_chunks(table(spark, root, "deep_source"), box)


def estimate_chunks(spark: SparkSession, root: str, box=DEFAULT_BOX) -> DataFrame:
    """Predicted chunk populations after replication, stored as the loaders' chunk statistics."""
    counts = fp.cell_counts(table(spark, root, "deep_source"))
    chunks = ch.chunks_in_box(spark, box)
    return store(ch.estimate_chunks(counts, chunks), "chunk_statistics")


def duplicate_sky_objects(spark: SparkSession, root: str, box=DEFAULT_BOX) -> DataFrame:
    chunks = ch.chunks_in_box(spark, box)
    return dup.duplicate_objects(table(spark, root, "deep_source"), chunks)


def duplicate_sky_children(spark: SparkSession, root: str, box=DEFAULT_BOX) -> DataFrame:
    chunks = ch.chunks_in_box(spark, box)
    children = forced_source_extract(spark, root)
    from skyloom.schemas import FORCED_SOURCE

    out = dup.duplicate_children(children.drop("deepForcedSourceId"), table(spark, root, "deep_source"), chunks)
    return out.select(*names(FORCED_SOURCE))


def duplicate_sky_sources(spark: SparkSession, root: str, box=DEFAULT_BOX) -> DataFrame:
    """Source rows replicated with their objects; every copy has an id of its own and its object copy's id.

    All Source columns are stored per chunk; the keys, exposure and flux are returned.
    """
    from skyloom.plans.catalog import SOURCE_POSITIONS, SOURCE_STORED
    from skyloom.plans.extracts import source_extract

    _, selected = stored_selection(spark, root)
    objects = store(dup.index_objects(table(spark, root, "deep_source")), "indexed_objects")
    rows = store(gen.numbered(dup.attach_children(source_extract(spark, root, selected), objects, "objectId", own_key="id")), "source_rows")
    places = store(gen.cell_places(objects, ch.chunks_in_box(spark, box)), "places")
    path = gen.write_copies(places, rows, new_location(spark, "source_copies"), moved=SOURCE_POSITIONS,
                            finish=lambda copies: dup.child_copies(copies, "objectId", SOURCE_STORED, "id"))
    return spark.read.parquet(path).select(
        "id", "sourceId", "objectId", "exposure_id", "exposure_filter_id", "flux_psf", "flux_psf_err", "chunkId", "subChunkId")


def neighbor_pairs_stored(spark: SparkSession, root: str, radius: float = DEFAULT_LAYOUT.overlap) -> DataFrame:
    """Pairs of objects within `radius` degrees, each chunk read with its own stored margin rows only."""
    path, rows = _object_store(spark, root)
    margin = new_location(spark, "object_overlap")
    st.write_overlap(ch.overlap_rows(rows), margin, key="deepSourceId")
    st.register_table(spark, margin.rsplit("/", 1)[1].replace("-", "_"), margin, OBJECT_SPEC)
    stored = spark.read.parquet(path)
    pairs = search.neighbor_join_stored(stored, spark.read.parquet(margin), radius)
    return pairs.select("left_id", "right_id", "distance", F.col("chunkId").cast("int"), "subChunkId")


def overlap_rows(spark: SparkSession, root: str, radius: float = DEFAULT_LAYOUT.overlap) -> DataFrame:
    return ch.overlap_rows(objects_with_chunks(spark, root), radius=radius)


def empty_chunks(spark: SparkSession, root: str) -> DataFrame:
    populated = objects_with_chunks(spark, root).select("chunkId").distinct()
    return store(ch.empty_chunks(populated), "empty_chunks")


def chunk_batches(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    populated = objects_with_chunks(spark, root).select("chunkId").distinct()
    return store(ch.chunk_batches(populated, n), "chunk_batches")


def neighbor_pairs(spark: SparkSession, root: str, radius: float = DEFAULT_LAYOUT.overlap,
                   overlap: float = DEFAULT_LAYOUT.overlap) -> DataFrame:
    return search.neighbor_pairs(table(spark, root, "deep_source"), radius, overlap)


def object_measurement_join(spark: SparkSession, root: str) -> DataFrame:
    objects = objects_with_chunks(spark, root)
    forced = table(spark, root, "deep_forced_source").select(
        "deepSourceId", "deepForcedSourceId", "scienceCcdExposureId", "filterId", "psfFlux"
    ).dropDuplicates(["deepForcedSourceId"])
    return search.object_measurement_join(objects, forced)


def cone_search(spark: SparkSession, root: str, ra0: float = 0.0, decl0: float = 0.0, radius: float = 1.0) -> DataFrame:
    return search.cone_search(table(spark, root, "deep_source"), ra0, decl0, radius)


def box_search(spark: SparkSession, root: str, lon_min: float = 359.0, lon_max: float = 1.0,
               lat_min: float = -1.0, lat_max: float = 1.0) -> DataFrame:
    return search.box_search(table(spark, root, "deep_source"), lon_min, lon_max, lat_min, lat_max)


def _object_store(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    rows = objects_with_chunks(spark, root)
    path = new_location(spark, "object_chunks")
    st.write_chunks(rows, path, key="deepSourceId")
    return path, rows


def write_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct objects with their chunks, stored one partition per chunk; rows per chunk."""
    path, _ = _object_store(spark, root)
    return st.chunk_row_counts(spark, path)


def write_overlap(spark: SparkSession, root: str) -> DataFrame:
    rows = ch.overlap_rows(objects_with_chunks(spark, root))
    path = new_location(spark, "object_overlap")
    st.write_overlap(rows, path, key="deepSourceId")
    return st.chunk_row_counts(spark, path)


def register_table(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    path, _ = _object_store(spark, root)
    name = name or f"object_{spark.sparkContext.applicationId.replace('-', '_')}_{abs(hash(path)) % 10**8}"
    return st.register_table(spark, name, path, OBJECT_SPEC)


def union_batches(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Pieces of the forced measurements split by chunk batch, then combined again."""
    from skyloom.schemas import DEEP_FORCED_SOURCE

    forced = table(spark, root, "deep_forced_source")
    objects = objects_with_chunks(spark, root)
    batches = ch.chunk_batches(objects.select("chunkId").distinct(), n)
    from skyloom.operators.joins import director_join

    placed = director_join(forced, objects.select("deepSourceId", "chunkId"), "deepSourceId", how="left") \
        .join(F.broadcast(batches), "chunkId", "left")
    placed = store(placed, "placed_measurements")
    pieces = [placed.where(F.col("batch") == b) for b in range(1, n + 1)]
    pieces.append(placed.where(F.col("batch").isNull()))  # measurements of unknown objects
    out = st.union_batches(pieces, DEEP_FORCED_SOURCE)
    cols = [c for c in names(DEEP_FORCED_SOURCE) if c != "filterId"] + ["filterId"]
    return out.select(*cols)


def build_id_index(spark: SparkSession, root: str) -> DataFrame:
    """(deepSourceId, chunkId, subChunkId) stored globally sorted by id (range shuffle)."""
    rows = objects_with_chunks(spark, root).select(*names(ID_INDEX))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return store(rows.repartitionByRange(n, "deepSourceId").sortWithinPartitions("deepSourceId"), "id_index")


def lookup_objects_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Looks up every object id of the table (plus absent and null ids) through the id index
    and the chunked store."""
    path, rows = _object_store(spark, root)
    index = store(rows.select(*names(ID_INDEX)), "id_index")
    ids = table(spark, root, "deep_source").select("deepSourceId")
    stored = st.read_chunks(spark, path, rows.schema)
    return search.lookup_by_id(stored, index, ids)


def file_checksums(spark: SparkSession, root: str) -> DataFrame:
    path, _ = _object_store(spark, root)
    return st.file_checksums(spark, path)


def chunk_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    rows = table(spark, root, "deep_source").dropDuplicates(["deepSourceId"]) \
        .where(F.col("ra").isNotNull() & F.col("decl").isNotNull())
    return _fingerprints(ch.assign_chunks(rows).select(*names(DEEP_SOURCE), "chunkId", "subChunkId"))


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Each constant states, over the upstream tables registered as views, what the job of the
# same name returns; tests compare the job with it.

CONE_SEARCH_SQL = """
WITH p AS (SELECT DISTINCT deepSourceId, ra, decl FROM deep_source),
d AS (SELECT deepSourceId, ra, decl,
             degrees(2 * asin(least(1, sqrt(pow(sin(radians(decl - 0.0) / 2), 2)
               + cos(radians(decl)) * cos(radians(0.0)) * pow(sin(radians(ra - 0.0) / 2), 2))))) AS distance
      FROM p)
SELECT * FROM d WHERE distance <= 1.0
"""

UNION_BATCHES_SQL = """
SELECT deepForcedSourceId, deepSourceId, scienceCcdExposureId, psfFlux, psfFluxSigma, flagBadMeasCentroid,
       flagPixEdge, flagPixInterpAny, flagPixInterpCen, flagPixSaturAny, flagPixSaturCen, flagBadPsfFlux, filterId
FROM deep_forced_source
"""
