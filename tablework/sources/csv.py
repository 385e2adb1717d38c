"""Comma-separated import and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field separator, quote and escape of the exports: RFC 4180 style, a quote
# inside a quoted field is doubled. Leading and trailing spaces are data and
# are kept both ways (Spark's writer strips them by default). Quoted fields may
# hold line breaks, so a file is read by one task: keep large exports in many files.
CSV_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header row below ``path``."""
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header, inferring column types.

    Whole numbers become 32-bit integers when every value fits (else 64-bit),
    other numbers doubles and the rest text. Missing or NaN numbers and empty
    text come back as NULL.
    """
    df = spark.read.options(**CSV_OPTIONS, inferSchema="true").csv(path)
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.nanvl(c, F.lit(None).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(F.when(c != "", c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType, **options: str) -> DataFrame:
    """Read CSV with a declared schema; columns are taken by position."""
    opts = {**CSV_OPTIONS, **options}
    return spark.read.schema(schema).options(**opts).csv(path)


def load_csv(
    spark: SparkSession,
    path: str,
    schema: str | T.StructType,
    sep: str = ",",
    quote: str = '"',
    line_sep: str = "\n",
    header: bool = True,
) -> DataFrame:
    """Bulk-read delimited text by column position into a declared schema.

    Fields end at ``sep``, may be enclosed in ``quote`` (a doubled quote
    inside stands for one), records end at ``line_sep`` and the first record
    is skipped as a header. Each file is read by one task. A record that doesn't
    fit the schema stops the job; ``read_checked_csv`` keeps such records instead.
    """
    return read_csv(
        spark, path, schema, sep=sep, quote=quote, escape=quote, lineSep=line_sep,
        header=str(header).lower(), enforceSchema="true", mode="FAILFAST",
    )


# What a bare empty field is read as, to tell it from an empty text in quotes. No real text is this one character.
BARE = "\0"
# How values are written as text. Casts alone would also take "2020" for a date and round 1.239 to cents.
WRITTEN = {T.DateType: r"^\d{4}-\d{2}-\d{2}$", T.DecimalType: r"^[+-]?\d*(\.\d{0,%d}0*)?$", T.IntegralType: r"^[+-]?\d+$"}


def _read_as(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of type ``kind``, or NULL if that can't hold exactly what it says."""
    value = text.try_cast(kind)
    for family, pattern in WRITTEN.items():
        if isinstance(kind, family):
            return F.when(text.rlike(pattern % kind.scale if family is T.DecimalType else pattern), value)
    return value


def read_checked_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read CSV by column position, keeping what doesn't fit ``schema``.

    Returns the typed columns, ``delivered`` (a struct of all fields as text) and
    ``unreadable``: the columns whose text their type can't represent, led by
    ``record`` if the number of fields is wrong. Such a column is NULL. An empty field
    is missing, and one in quotes is an empty text. The first record of each file is a
    header.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    texts = T.StructType([*[T.StructField(f.name, T.StringType()) for f in schema], T.StructField("__malformed", T.StringType())])
    fields = read_csv(
        spark, path, texts, lineSep="\n", enforceSchema="true", nullValue=BARE, emptyValue="", columnNameOfCorruptRecord="__malformed"
    )
    values = {f.name: _read_as(F.col(f.name), f.dataType) for f in schema}
    unread = [F.when(F.col(c).isNotNull() & v.isNull(), F.lit(c)) for c, v in values.items()]
    return fields.select(
        *[v.alias(c) for c, v in values.items()],
        F.struct(*schema.names).alias("delivered"),
        F.array_compact(F.array(F.when(F.col("__malformed").isNotNull(), F.lit("record")), *unread)).alias("unreadable"),
    )
