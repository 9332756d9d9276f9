"""The raw exchange format: ';'-separated text with one header line.

Writer and reader use the same options so that text survives unchanged:
leading/trailing spaces are kept, quotes are doubled inside quoted fields,
nulls are written as ``\\N`` and so differ from empty strings, and fields may
span lines.  Reading uses the declared schema and fails on any
malformed line (``FAILFAST``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fadewatch.config import SOURCE_TABLES
from fadewatch.sources.schemas import SCHEMAS
from fadewatch.sources.store import TableStore
from fadewatch.sources.tables import BankTables

#: Stands for a missing value; text that begins with a backslash gets another one in front.
NULL = "\\N"

_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL,
    "emptyValue": '""',
    "multiLine": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_delimited(df: DataFrame, path: str) -> None:
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    df = df.withColumns({c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in texts})
    df.write.options(**_OPTIONS).option("quoteAll", "false").csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    found = spark.read.schema(schema).options(**dict(_OPTIONS, emptyValue="")).option("mode", "FAILFAST").option("enforceSchema", "false").csv(path)
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return found.withColumns({c: F.when(F.col(c).startswith("\\"), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)) for c in texts})


def multiset_comparison(original: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: rows of each side and rows present in only one of the two
    multisets of full rows.  Both sides are grouped together by the full row
    (null equals null), so the comparison is one shuffle."""
    cols = original.columns
    tagged = original.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        copy.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_a").alias("a"), F.sum("_b").alias("b"))
    return per_row.agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.abs(F.col("a") - F.col("b"))), F.lit(0)).cast("bigint").alias("mismatched_rows"),
    )


def delimited_roundtrip_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each source table as delimited text, read it back with its declared
    schema and count rows that differ between original and copy."""
    tables = BankTables(spark, data_dir)
    root = out_dir or TableStore(spark, data_dir).new_version("delimited")
    parts = []
    for name in SOURCE_TABLES:
        original = tables[name]
        path = f"{root}/{name}.csv"
        write_delimited(original, path)
        back = read_delimited(spark, path, SCHEMAS[name])
        parts.append(multiset_comparison(original, back).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
