from pyspark.sql import functions as F

from skyloom.schemas import OBJECT_EXTRACT, names
from skyloom.sources import tsv


def _line(values):
    return "\t".join(values)


def _good(dsid="12", ra="1.5", decl="-0.25"):
    fields = [dsid, ra, decl] + ["NULL", "1e-3", "-2.5E+2"] + ["3.14"] * 25 + ["\\0", "\x01"] * 6 + ["\\0"]
    return fields


def test_judge_reasons(spark):
    # Made-up dump lines for the test, one per rejection rule.
    good = _good()
    lines = [
        ("f", 1, _line(good)),
        ("f", 2, _line(good) + "\r"),
        ("f", 3, ""),
        ("f", 4, _line(good[:40])),
        ("f", 5, _line(good[:7] + ["nan"] + good[8:])),
        ("f", 6, _line(good[:7] + ["9e999"] + good[8:])),
        ("f", 7, _line(good[:7] + ["1.2.3"] + good[8:])),
        ("f", 8, _line(good[:31] + ["0"] + good[32:])),
        ("f", 9, _line(_good(ra="NULL"))),
        ("f", 10, _line(_good(dsid="99999999999999999999"))),
        ("f", 11, _line(good[:7] + ["-"] + good[8:])),
        ("f", 12, _line(good[:7] + [""] + good[8:])),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    warn = {r.line_no: (r.reason, r.field) for r in tsv.load_warnings(df).collect()}
    assert warn == {3: ("blank", None), 4: ("field_count", None), 5: ("bad_value", 8), 6: ("bad_value", 8),
                    7: ("bad_value", 8), 8: ("bad_value", 32), 9: ("null_required", 2), 10: ("bad_value", 1),
                    11: ("bad_value", 8), 12: ("bad_value", 8)}
    rows = tsv.parse_lines(df).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2]
    assert rows[0].raVar is None and rows[0].declVar == 1e-3 and rows[0].flagNegative is False
    assert rows[0].flagBadMeasCentroid is True


def test_round_trip_both_dialects(spark):
    good = _good()
    df = spark.createDataFrame([("f", 1, _line(good)), ("f", 2, _line(_good(dsid="-7", ra="359.999999999")))],
                               "file_name string, line_no long, line string")
    rows = tsv.parse_lines(df, keep=())
    odd = spark.createDataFrame(
        [tuple([5, 0.1, -0.2] + [None, 1e-300, 1.7976931348623157e308] + [-0.0] * 25 + [True, None] * 6 + [False])],
        OBJECT_EXTRACT)
    rows = rows.unionByName(odd)
    for dialect in ("dump", "load"):
        lines = tsv.export_lines(rows, OBJECT_EXTRACT, dialect, key=None).withColumn("file_name", F.lit("x")) \
            .withColumn("line_no", F.monotonically_increasing_id())
        back = tsv.parse_lines(lines, OBJECT_EXTRACT, dialect, keep=())
        a = sorted(map(tuple, rows.collect()), key=str)
        b = sorted(map(tuple, back.collect()), key=str)
        assert a == b


def test_dialect_conversion_changes_only_null_token(spark):
    good = _good()
    df = spark.createDataFrame([("f", 1, _line(good) + "\r")], "file_name string, line_no long, line string")
    out = tsv.convert_dialect(df).first().line
    assert out == _line(good).replace("NULL", "\\N")
    again = spark.createDataFrame([("f", 1, out)], "file_name string, line_no long, line string")
    assert tsv.parse_lines(again, dialect="load").collect() == tsv.parse_lines(df).collect()


def test_write_tsv_keeps_flag_bytes(spark, tmp_path):
    df = spark.createDataFrame([tuple([1, 0.0, 0.0] + [None] * 28 + [True] * 13)], OBJECT_EXTRACT)
    path = str(tmp_path / "dump")
    tsv.write_tsv(df, path, OBJECT_EXTRACT)
    text = spark.read.text(path).first().value
    assert text.endswith("\t\x01") and text.count("NULL") == 28 and len(text.split("\t")) == len(names(OBJECT_EXTRACT))


def test_lines_keep_their_numbers_in_files_of_many_splits(spark, tmp_path):
    # Made-up lines of uneven length, some of them empty or with a carriage return.
    texts = {f"dump-{n}.tsv": [f"{i}" + "x" * (i * 7 % 90) + "\r" * (i % 5 == 0) if i % 11 else "" for i in range(n)] for n in (1, 40, 3000)}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(line + "\n" for line in lines), newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        read = tsv.read_lines(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 1
        got = {(r.file_name, r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, 1)}


def test_a_dump_reads_back_to_the_same_rows(spark, data_dir):
    from skyloom.plans import extracts

    root = f"{data_dir}/sf0.001"
    finite = lambda rows: sorted(tuple(None if isinstance(v, float) and v != v else v for v in r) for r in rows)
    back = extracts.reload_object_dump(spark, root).select(*names(OBJECT_EXTRACT)).collect()
    assert back and finite(back) == finite(extracts.object_extract(spark, root).select(*names(OBJECT_EXTRACT)).collect())
