"""Headed CSV exports of a feed, read back into typed columns by header name.

Exports may come as several files whose columns are in different orders,
with fields padded by spaces and missing values written as ``NA`` or left
empty. Spark's CSV reader binds columns by position, so each file's header is read
first, and every record takes its columns by the position its own file's header
gives them. Then values are trimmed, ``NA`` and empty fields become NULL, and each
column is cast to its declared type (counts through a double, so ``1e5`` reads as
100000).

Large files are split at line ends and read by many tasks. That cannot work where
quoted fields hold line breaks; ``multi_line`` reads such records whole, with each
file in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions.text import trim_to_null

MISSING = ("NA",)
# A field after its comma: quoted, with doubled quotes inside, or plain.
_FIELD = r',[ \t]*"(?:[^"]|"")*"[ \t]*(?=,|$)|,[^,]*'


def _fields(line: Column) -> Column:
    """The fields of a CSV line, as many as it has, trimmed and unquoted; empty ones are NULL."""

    def plain(field: Column) -> Column:
        text = F.trim(F.substring(field, 2, 2**31 - 1))
        quoted = text.startswith('"') & text.endswith('"') & (F.length(text) > 1)
        inner = F.replace(F.regexp_replace(text, r'^"|"$', ""), F.lit('""'), F.lit('"'))
        return trim_to_null(F.when(quoted, inner).otherwise(text))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(0)), plain)


def _whole_records(spark: SparkSession, path: str | list[str], width: int) -> DataFrame:
    """Each file's path and the fields of its records after the header, line breaks inside quotes included."""
    names = [f"_{k}" for k in range(width)]
    return (
        spark.read.schema(", ".join(f"{name} string" for name in names))
        .options(header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True, recursiveFileLookup=True)
        .csv(path)
        .select(F.col("_metadata.file_path").alias("_file"), F.array(*map(trim_to_null, names)).alias("_fields"))
    )


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType)):
        as_double = text.try_cast("double")
        whole = F.when(as_double == F.floor(as_double), as_double)
        return F.coalesce(text.try_cast(data_type), whole.try_cast(data_type))
    if isinstance(data_type, T.TimestampType):
        return text.try_cast("timestamp")
    if isinstance(data_type, T.StringType):
        return text
    return text.try_cast(data_type)


def read_feed_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    missing: Sequence[str] = MISSING,
    file_column: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read headed CSV files under ``path``; one row per record, columns by header name.

    The first line of each file is its header. Columns that the schema does not
    name are ignored, and named ones that a file lacks are NULL in its records. A
    file whose header has none of the names raises an error. With ``file_column``,
    a last column of that name holds the path of the record's file. With
    ``multi_line``, a quoted field may hold line breaks (the header may not).
    """
    names = [f.name for f in schema.fields]
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_line"),
            F.regexp_replace("value", "^\ufeff", "").alias("value"),
        )
        .where(F.length("value") > 0)
    )
    first = lines.where("_start = 0").groupBy("_file").agg(F.min(F.struct("_line", "value")).alias("_first"))
    header = _fields(F.col("_first.value"))
    known = F.arrays_overlap(F.array_compact(header), F.array(*map(F.lit, names)))
    unknown = F.raise_error(F.concat(F.lit("no known column in the header of "), F.col("_file")))
    headers = first.select("_file", F.when(known, header).otherwise(unknown.cast("array<string>")).alias("_header"))
    if multi_line:
        records = _whole_records(spark, path, headers.agg(F.max(F.size("_header"))).first()[0] or 1)
    else:
        records = lines.select("_file", _fields(F.col("value")).alias("_fields"))
    # One short row per file: adaptive execution broadcasts it or splits a large file's side.
    data = records.join(headers, "_file").where("_fields != _header")
    values = {}
    for field in schema.fields:
        position = F.array_position(F.col("_header"), field.name).cast("int")
        raw = F.when(position > 0, F.get(F.col("_fields"), position - 1))
        raw = F.when(~raw.isin(*missing), raw)
        values[field.name] = _typed(raw, field.dataType).alias(field.name)
    files = [F.col("_file").alias(file_column)] if file_column else []
    return data.select(*[values[n] for n in names], *files)
