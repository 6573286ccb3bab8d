"""CSV files on disk: a sink that round-trips exactly and a reader with a declared
schema.

The writer quotes fields that hold the separator, a quote, a line break or edge spaces,
doubles inner quotes, and writes null as an empty field and an empty string as ``""``.
The reader takes an unquoted empty field as null and ``""`` as an empty string."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

# Text that must be quoted: empty, with edge white space, or with a comma, quote or break.
_QUOTED = r'^$|^\s|\s$|[,"\r\n]'


def _quoted(text: Column) -> Column:
    marked = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(_QUOTED), marked).otherwise(text)


def write_csv(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ``df`` as CSV files with a header line each, replacing the folder.  An empty
    table leaves a folder without data files.

    Spark's own CSV writer can't quote fields for their edge spaces, so the records are
    built as text.  Each task writes one file, and its first row brings the header."""
    out = df if partitions is None else df.repartition(partitions)
    fields = [_quoted(F.col(f"`{f.name}`")) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`").cast("string") for f in df.schema.fields]
    record = F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])
    header = df.sparkSession.range(1).select(F.concat_ws(",", *[_quoted(F.lit(c)) for c in df.columns])).first()[0]
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    lines = out.select(F.when(row_in_task == 0, F.concat(F.lit(header + "\n"), record)).otherwise(record).alias("value"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with a declared schema (no
    inference).  Each file is read by one task, as its fields can hold line breaks.  Malformed records fail the read instead of turning into nulls."""
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
