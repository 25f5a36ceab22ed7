"""Jobs compared with their reference SQL over the smallest table folder."""

import os

import pytest

from skyloom.plans import checks, chunks, extracts, measurements, selection, stored
from tests.helpers import assert_same

CASES = [
    (selection.mag_histogram, selection.MAG_HISTOGRAM_SQL),
    (selection.cumulative_counts, selection.CUMULATIVE_COUNTS_SQL),
    (selection.choose_magnitude_cut, selection.CHOOSE_MAGNITUDE_CUT_SQL),
    (selection.occupied_cells, selection.OCCUPIED_CELLS_SQL),
    (selection.covered_cells, selection.COVERED_CELLS_SQL),
    (selection.cell_counts, selection.CELL_COUNTS_SQL),
    (selection.cell_ancestors, selection.CELL_ANCESTORS_SQL),
    (selection.select_footprint_objects, selection.SELECT_FOOTPRINT_OBJECTS_SQL),
    (selection.build_zero_points, selection.BUILD_ZERO_POINTS_SQL),
    (selection.sampling_budget, selection.SAMPLING_BUDGET_SQL),
    (selection.calibrate_object_fluxes, selection.CALIBRATE_OBJECT_FLUXES_SQL),
    (selection.measurement_magnitudes, selection.MEASUREMENT_MAGNITUDES_SQL),
    (selection.band_filter, selection.BAND_FILTER_SQL),
    (selection.magnitude_cut, selection.MAGNITUDE_CUT_SQL),
    (selection.attach_exposure_zero_point, selection.ATTACH_EXPOSURE_ZERO_POINT_SQL),
    (selection.attach_object_position, selection.ATTACH_OBJECT_POSITION_SQL),
    (selection.compare_mag_distributions, selection.COMPARE_MAG_DISTRIBUTIONS_SQL),
    (selection.source_yield_by_cut, selection.SOURCE_YIELD_BY_CUT_SQL),
    (extracts.dump_object_extract, extracts.DUMP_OBJECT_EXTRACT_SQL),
    (extracts.dump_source_extract, extracts.DUMP_SOURCE_EXTRACT_SQL),
    (extracts.dump_forced_source_extract, extracts.DUMP_FORCED_SOURCE_EXTRACT_SQL),
    (extracts.derive_source_by_flux, extracts.DERIVE_SOURCE_BY_FLUX_SQL),
    (extracts.derive_narrow_forced_source, extracts.DERIVE_NARROW_FORCED_SOURCE_SQL),
    (extracts.derive_object_variant, extracts.DERIVE_OBJECT_VARIANT_SQL),
    (extracts.read_upstream_table, extracts.READ_UPSTREAM_TABLE_SQL),
    (extracts.conform_schema, extracts.CONFORM_SCHEMA_SQL),
    (checks.key_violations, checks.KEY_VIOLATIONS_SQL),
    (checks.orphan_measurements, checks.ORPHAN_MEASUREMENTS_SQL),
    (checks.exposures_without_zero_point, checks.EXPOSURES_WITHOUT_ZERO_POINT_SQL),
    (checks.busiest_objects, checks.BUSIEST_OBJECTS_SQL),
    (chunks.cone_search, chunks.CONE_SEARCH_SQL),
    (chunks.union_batches, chunks.UNION_BATCHES_SQL),
    (measurements.build_light_curves, measurements.BUILD_LIGHT_CURVES_SQL),
    (measurements.recover_zero_points, measurements.RECOVER_ZERO_POINTS_SQL),
    (measurements.reconcile_measurements, measurements.RECONCILE_MEASUREMENTS_SQL),
    (extracts.dump_test_subset, extracts.DUMP_TEST_SUBSET_SQL),
    (stored.coverage_map, stored.COVERAGE_MAP_SQL),
    (stored.source_completeness, stored.SOURCE_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    root = os.path.join(data_dir, "sf0.001")
    assert_same(job(spark, root), sql, root)
