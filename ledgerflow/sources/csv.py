"""Fixed-schema CSV exports.

Columns bind by position: the header line, if any, is skipped and never matched by name.
Every field is read as text first and then converted, so that a field that does not
parse fails the read with the column, the text and the reason, instead of turning
into NULL.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.amounts import FITS_38_DIGITS


#: Columns that :func:`read_csv_lines` adds: the fields as given, and what could not be read.
GIVEN, UNREADABLE = "_given", "_unreadable"


def _convert(dtype: T.DataType, raw: Column, timestamp_format: str, time_zone: str) -> Column:
    """The field as ``dtype``, NULL if it cannot be read."""
    if isinstance(dtype, T.StringType):
        return raw
    if isinstance(dtype, T.TimestampType):
        # Export tools write either text times or epoch seconds; both give the same instant.
        # Text times carry no zone, so the zone is appended before parsing.
        zoned = F.try_to_timestamp(F.concat(raw, F.lit(" " + time_zone)), F.lit(timestamp_format + " VV"))
        return F.when(raw.rlike(r"^[0-9]+$"), F.timestamp_seconds(raw.try_cast("long"))).otherwise(zoned)
    if isinstance(dtype, T.DecimalType):
        return F.when(raw.rlike(FITS_38_DIGITS), raw.cast(dtype))
    return raw.try_cast(dtype)


def _reason(field: T.StructField, raw: Column) -> Column:
    return F.concat(F.lit(f"column {field.name}: cannot parse '"), raw, F.lit(f"' as {field.dataType.simpleString()}"))


def reasons(failures: list[tuple[Column, Column]]) -> Column:
    """The reasons of all failures that are true, joined by '; '; NULL if there are none.

    Each failure is tested once, and texts are put together only where there is one: filters
    on the result are evaluated for every row, below the columns that they are made from.
    """
    return F.when(reduce(or_, (failed for failed, _ in failures)), F.concat_ws("; ", *(F.when(*failure) for failure in failures)))


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    delimiter: str = ",",
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    time_zone: str = "UTC",
) -> DataFrame:
    """Read a delimited export with a fixed schema, binding columns by position.

    Empty fields are NULL. Lines with the wrong number of fields fail the read.
    Times without a zone are read in ``time_zone``.
    """
    raw = (
        spark.read.option("header", header)
        .option("sep", delimiter)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .schema(_text_schema(schema))
        .csv(path)
    )
    columns = []
    for f in schema.fields:
        text = F.col(f.name)
        value = _convert(f.dataType, text, timestamp_format, time_zone)
        failed = text.isNotNull() & value.isNull()
        columns.append(F.when(failed, F.raise_error(_reason(f, text)).cast(f.dataType)).otherwise(value).alias(f.name))
    return raw.select(columns)


def read_csv_lines(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    delimiter: str = ",",
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    time_zone: str = "UTC",
) -> DataFrame:
    """Like :func:`read_csv`, but goes on past damaged lines and tells what is wrong with them.

    Fields that cannot be read are NULL. ``_unreadable`` names them, or says that the line has
    the wrong number of fields; it is NULL for a sound line. ``_given`` has the fields as text.
    """
    whole = "_line"
    raw = (
        spark.read.option("header", header)
        .option("sep", delimiter)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", whole)
        .schema(_text_schema(schema).add(whole, T.StringType()))
        .csv(path)
    )
    values, damages = [], [(F.col(whole).isNotNull(), F.lit("wrong number of fields"))]
    for f in schema.fields:
        text = F.col(f.name)
        value = _convert(f.dataType, text, timestamp_format, time_zone)
        values.append(value.alias(f.name))
        if not isinstance(f.dataType, T.StringType):
            damages.append((text.isNotNull() & value.isNull(), _reason(f, text)))
    given = F.struct(*schema.names, F.col(whole).alias("line"))
    return raw.select(*values, given.alias(GIVEN), reasons(damages).alias(UNREADABLE))
