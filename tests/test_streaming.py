from pyspark.sql import functions as F

from skyloom.schemas import OBJECT_DUMP_LINES, SOURCE
from skyloom.streaming.extracts import source_extract_stream
from skyloom.streaming.ingest import object_dump_ingest_stream, read_batches


def _measurements(spark, ids, flux):
    row = {f.name: None for f in SOURCE.fields}
    out = []
    for i in ids:
        r = dict(row)
        r.update({f.name: False for f in SOURCE.fields if f.dataType.typeName() == "boolean"})
        r.update(id=i, objectId=1, exposure_id=10, exposure_filter_id=2, flux_psf=flux)
        out.append(tuple(r[f.name] for f in SOURCE.fields))
    return spark.createDataFrame(out, SOURCE)


def test_source_stream_survives_restart_and_repeats(spark, tmp_path):
    land, out, ck = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ck")
    exposures = spark.createDataFrame([(10, 1e12)], "scienceCcdExposureId long, fluxMag0 double")
    selected = spark.createDataFrame([(1, 3.0, 4.0)], "deepSourceId long, ra double, decl double")
    _measurements(spark, [1, 2], 5000.0).write.parquet(f"{land}/a")
    source_extract_stream(spark, land + "/*", exposures, selected, out, ck).awaitTermination()
    _measurements(spark, [2, 3], 5000.0).write.parquet(f"{land}/b")  # id 2 arrives again
    _measurements(spark, [4], 10.0).write.parquet(f"{land}/c")  # too faint
    source_extract_stream(spark, land + "/*", exposures, selected, out, ck).awaitTermination()
    got = sorted(r.id for r in spark.read.parquet(out).collect())
    assert got == [1, 2, 3]


def test_dump_ingest_stream_splits_good_and_bad(spark, tmp_path):
    land, out, bad, ck = (str(tmp_path / n) for n in ("land", "out", "bad", "ck"))
    good = "\t".join(["5", "1.0", "2.0"] + ["NULL"] * 28 + ["\\0"] * 13)
    # Made-up dump lines: one good, one truncated.
    spark.createDataFrame([("f", 1, good), ("f", 2, "5\t1.0")], OBJECT_DUMP_LINES).write.parquet(f"{land}/a")
    object_dump_ingest_stream(spark, land + "/*", out, bad, ck).awaitTermination()
    spark.createDataFrame([("g", 1, good)], OBJECT_DUMP_LINES).write.parquet(f"{land}/b")
    object_dump_ingest_stream(spark, land + "/*", out, bad, ck).awaitTermination()
    assert sorted((r.file_name, r.line_no) for r in read_batches(spark, out).collect()) == [("f", 1), ("g", 1)]
    assert [(r.line_no, r.reason) for r in read_batches(spark, bad).collect()] == [(2, "field_count")]
