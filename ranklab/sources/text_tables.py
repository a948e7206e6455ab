"""Tables kept as text: headerless files with a separator, and CSV files with line breaks in quotes.

Both readers take a declared schema.  Lines that don't fit it are set aside; good and bad ones are
written once, apart, so that neither is read twice.
"""

from __future__ import annotations

import csv

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklab.operators.ordering import running_totals
from ranklab.session import materialize, work_path

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"


def _apart(lines: DataFrame, cells: Column, row: Column, fits: Column, name: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, lines set aside) of ``lines``, stored apart by whether ``cells`` fit."""
    path = work_path(lines.sparkSession, name)
    stored = lines.withColumn("_cells", cells).withColumn("_fits", F.coalesce(fits, F.lit(False)))
    stored.select(F.when(F.col("_fits"), row).alias("row"), F.when(~F.col("_fits"), F.col("line")).alias("line"), "_fits") \
        .write.partitionBy("_fits").parquet(path)
    stored = lines.sparkSession.read.schema(T.StructType([
        T.StructField("row", stored.select(row.alias("row")).schema["row"].dataType), lines.schema["line"],
        T.StructField("_fits", T.BooleanType())])).parquet(path)
    return stored.where("_fits").select("row.*"), stored.where("NOT _fits").select("line")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, separator: str = "::") -> tuple[DataFrame, DataFrame]:
    """(rows, malformed lines) of headerless text files of numbers and text.

    Lines are split at each ``separator`` from the left.  A line is malformed if it has another number of
    fields than ``schema``, or anything but a whole number that fits where one belongs.  Text stays as it is.
    """
    cells = F.split("value", "\\Q" + separator + "\\E", -1)
    whole = [isinstance(f.dataType, T.IntegralType) for f in schema]
    typed = [F.get("_cells", F.lit(i)) for i in range(len(schema))]
    fits = F.size("_cells") == len(schema)
    for cell, number, field in zip(typed, whole, schema, strict=True):
        if number:
            fits &= cell.rlike(WHOLE_NUMBER) & cell.try_cast(field.dataType).isNotNull()
    row = F.struct(*[c.try_cast(f.dataType).alias(f.name) for c, f in zip(typed, schema, strict=True)])
    lines = spark.read.text(path).select("value", F.col("value").alias("line"))
    return _apart(lines, cells, row, fits, "delimited_rows")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as bytes in the column ``line``, headers left out.

    Files are split over tasks at their line breaks.  The number of quotes before a line tells whether it
    goes on with a record; only such lines are put together.  It serves every encoding in which the bytes
    of a quote and a line break stand for nothing else, such as UTF-8, GB2312, GBK and GB18030.
    """
    text = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("n"), text.cast("binary").alias("line"),
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"'), F.lit("")))).alias("quotes"))
    lines = running_totals(materialize(lines, spark, "csv_lines"), [F.col("block").asc(), F.col("n").asc()], ["file"], ["quotes"])
    after, own = F.col("cum_quotes") % 2, F.col("quotes") % 2
    lines = materialize(lines.select("file", "position", "line", (after == 1).alias("open"), (after == own).alias("first")),
                        spark, "csv_places")
    whole = lines.where("first AND NOT open").select("file", "position", "line")
    parts = running_totals(lines.where("open OR NOT first").withColumn("start", F.col("first").cast("int")),
                           [F.col("position").asc()], ["file"], ["start"], position_col="place")
    joined = parts.groupBy("file", "cum_start").agg(F.array_sort(F.collect_list(F.struct("position", "line"))).alias("own")) \
        .select("file", F.col("own")[0]["position"].alias("position"), F.aggregate(
            F.slice("own", F.lit(2), F.size("own")), F.col("own")[0]["line"], lambda a, b: F.concat(a, F.lit(b"\n"), b["line"])).alias("line"))
    return whole.unionByName(joined).where("position > 1 AND octet_length(line) > 0").select("line")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "utf-8") -> tuple[DataFrame, DataFrame]:
    """(rows, malformed records as bytes) of CSV files with a header and text in double quotes.

    An empty cell is NULL; other text stays as it is, with white space and line breaks.  A record is
    malformed if it can't be decoded, has another number of cells, or has one that its type can't hold.
    """
    def split(batches):
        csv.field_size_limit(1 << 30)
        for batch in batches:
            cells = []
            for line in batch.column("line").to_pylist():
                try:
                    cells.append(next(csv.reader([line.removesuffix(b"\r").decode(encoding)], strict=True)))
                except (UnicodeDecodeError, csv.Error):
                    cells.append(None)
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.string())))

    rows = csv_records(spark, path).mapInArrow(split, "line binary, cells array<string>")
    cells = [F.nullif(F.get("_cells", F.lit(i)), F.lit("")) for i in range(len(schema))]
    fits = F.size("_cells") == len(schema)
    for cell, field in zip(cells, schema, strict=True):
        fits &= cell.isNull() | cell.try_cast(field.dataType).isNotNull()
    row = F.struct(*[c.try_cast(f.dataType).alias(f.name) for c, f in zip(cells, schema, strict=True)])
    return _apart(rows, F.col("cells"), row, fits, "csv_rows")
