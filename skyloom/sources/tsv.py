"""Headerless tab-separated dumps, in two dialects.

The *dump* dialect writes null as `NULL`; the *load* dialect writes null as `\\N`.
Flags are the two characters backslash-zero for false and the single byte 0x01 for
true.  Lines are parsed by position entirely in JVM expressions (split, regex checks,
`try_cast`), so each line is judged on its own and bad lines are reported with the
reason and the first offending field rather than silently becoming nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, IntegerType, LongType, StructType

from skyloom.schemas import OBJECT_EXTRACT

DIALECT_NULL = {"dump": "NULL", "load": "\\N"}
FLAG_FALSE = "\\0"
FLAG_TRUE = "\x01"

_LONG_RE = r"^[+-]?[0-9]+\z"
_DOUBLE_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _field_ok(raw: Column, dtype, null_token: str) -> Column:
    """True when a raw field is the null token or a valid value of `dtype`."""
    is_null = raw == F.lit(null_token)
    if isinstance(dtype, BooleanType):
        valid = raw.isin(FLAG_FALSE, FLAG_TRUE)
    elif isinstance(dtype, (LongType, IntegerType)):
        valid = raw.rlike(_LONG_RE) & raw.try_cast(dtype).isNotNull()
    else:
        v = raw.try_cast("double")
        valid = raw.rlike(_DOUBLE_RE) & v.isNotNull() & (F.abs(v) < F.lit(float("inf")))
    return is_null | F.coalesce(valid, F.lit(False))


def _field_value(raw: Column, dtype, null_token: str) -> Column:
    if isinstance(dtype, BooleanType):
        v = F.when(raw == F.lit(FLAG_TRUE), F.lit(True)).when(raw == F.lit(FLAG_FALSE), F.lit(False))
    elif isinstance(dtype, (LongType, IntegerType)):
        v = raw.try_cast(dtype)
    else:
        v = raw.try_cast("double").cast(dtype)
    return F.when(raw != F.lit(null_token), v)


def judge_lines(
    lines: DataFrame,
    schema: StructType = OBJECT_EXTRACT,
    dialect: str = "dump",
    line_col: str = "line",
) -> DataFrame:
    """Adds `_fields` (the split line), `reason` and `field` (1-based) to every line.

    `reason` is null for a good line; otherwise 'blank', 'field_count', 'bad_value' or
    'null_required' (a non-nullable column holding the null token).  Each field is
    validated once, into an array of flags, and the first offending position is read
    from that array.
    """
    null_token = DIALECT_NULL[dialect]
    width = len(schema.fields)
    # Each derived array is produced by a one-row explode (a Generate node): predicates on
    # it cannot be pushed below it, so the line is split, and each field validated, once.
    split = F.split(_strip_cr(F.col(line_col)), "\t", -1)
    df = lines.select(*lines.columns, F.explode(F.array(split)).alias("_fields"))
    right_width = F.size("_fields") == width
    blank = (F.size("_fields") == 1) & (F.col("_fields")[0] == "")
    oks = F.array(*[_field_ok(F.col("_fields")[i], f.dataType, null_token) for i, f in enumerate(schema.fields)])
    required = [i for i, f in enumerate(schema.fields) if not f.nullable]
    nulls = F.array(*[F.col("_fields")[i] == F.lit(null_token) for i in required]) if required \
        else F.array().cast("array<boolean>")
    checks = F.struct(F.when(right_width, oks).alias("ok"), F.when(right_width, nulls).alias("nulls"))
    df = df.select(*df.columns, F.explode(F.array(checks)).alias("_chk"))
    bad_value = F.array_position("_chk.ok", False).cast("int")
    pos = F.array_position("_chk.nulls", True).cast("int")
    null_required = F.when(pos > 0, F.element_at(F.array(*[F.lit(i + 1) for i in required] or [F.lit(0)]), pos))
    reason = (
        F.when(blank, F.lit("blank"))
        .when(~right_width, F.lit("field_count"))
        .when(bad_value > 0, F.lit("bad_value"))
        .when(null_required.isNotNull(), F.lit("null_required"))
    )
    field = (
        F.when(blank | ~right_width, F.lit(None))
        .when(bad_value > 0, bad_value)
        .otherwise(null_required)
    ).cast("int")
    return df.withColumn("reason", reason).withColumn("field", field).drop("_chk")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) of all text files at `path`; numbers start at 1 in each file.

    Large files are read in splits by several tasks.  Lines are numbered within their split, and the counts of
    the splits before it, of which there is one row for each, give the number of its first line.  Only line
    feeds end a line, so a carriage return stays for `judge_lines` to see.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"))
    splits = lines.groupBy("file", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(starts, ["file", "split"]).select(
        F.element_at(F.split("file", "/"), -1).alias("file_name"), (F.col("at") + F.col("shift")).alias("line_no"), "line")


def typed_rows(
    judged: DataFrame,
    schema: StructType = OBJECT_EXTRACT,
    dialect: str = "dump",
    keep: tuple[str, ...] = ("file_name", "line_no"),
) -> DataFrame:
    """Typed rows of the good lines of an already judged frame."""
    null_token = DIALECT_NULL[dialect]
    cols = [F.col(k) for k in keep] + [
        _field_value(F.col("_fields")[i], f.dataType, null_token).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return judged.where(F.col("reason").isNull()).select(*cols)


def parse_lines(
    lines: DataFrame,
    schema: StructType = OBJECT_EXTRACT,
    dialect: str = "dump",
    keep: tuple[str, ...] = ("file_name", "line_no"),
) -> DataFrame:
    """Typed rows of the good lines, by position; bad and blank lines give no row."""
    return typed_rows(judge_lines(lines, schema, dialect), schema, dialect, keep)


def load_warnings(lines: DataFrame, schema: StructType = OBJECT_EXTRACT, dialect: str = "dump") -> DataFrame:
    """One row per rejected line: file_name, line_no, reason, field."""
    return (
        judge_lines(lines, schema, dialect)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "reason", "field")
    )


def convert_dialect(lines: DataFrame, schema: StructType = OBJECT_EXTRACT,
                    source: str = "dump", target: str = "load") -> DataFrame:
    """Good lines re-written with the target dialect's null token; nothing else changes."""
    src, dst = DIALECT_NULL[source], DIALECT_NULL[target]
    judged = judge_lines(lines, schema, source).where(F.col("reason").isNull())
    swapped = F.transform("_fields", lambda x: F.when(x == F.lit(src), F.lit(dst)).otherwise(x))
    return judged.select("file_name", "line_no", F.array_join(swapped, "\t").alias("line"))


def _format_value(c: Column, dtype, null_token: str) -> Column:
    if isinstance(dtype, BooleanType):
        text = F.when(c, F.lit(FLAG_TRUE)).otherwise(F.lit(FLAG_FALSE))
    elif isinstance(dtype, (DoubleType, FloatType)):
        # Spark's double-to-string is the shortest text that reads back to the same double.
        text = c.cast("double").cast("string")
    else:
        text = c.cast("string")
    return F.coalesce(F.when(c.isNotNull(), text), F.lit(null_token))


def to_lines(df: DataFrame, schema: StructType | None = None, dialect: str = "dump") -> Column:
    """Expression of the headerless, unquoted line of a row, in schema order."""
    schema = schema or df.schema
    null_token = DIALECT_NULL[dialect]
    return F.concat_ws("\t", *[_format_value(F.col(f.name), f.dataType, null_token) for f in schema.fields])


def export_lines(df: DataFrame, schema: StructType | None = None, dialect: str = "dump",
                 key: str | None = "deepSourceId") -> DataFrame:
    """(key, line) rows of a table rendered in a dialect."""
    line = to_lines(df, schema, dialect).alias("line")
    return df.select(F.col(key), line) if key else df.select(line)


def write_tsv(df: DataFrame, path: str, schema: StructType | None = None, dialect: str = "dump") -> str:
    """Writes headerless, unquoted TSV text files under `path`.

    Lines are built as strings first and written with the text writer, so no CSV
    quoting, escaping or whitespace trimming can alter a flag byte.
    """
    export_lines(df, schema, dialect, key=None).write.mode("errorifexists").text(path)
    return path
