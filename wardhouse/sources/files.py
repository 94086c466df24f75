"""Delimited source files: comma and tab files with a header, and the completion feed.

Files are read with a declared all-text schema (nothing is inferred), empty fields stay empty text
instead of NULL, and every row keeps its position: ``source_file`` (the file name) and
``line_no`` (its line in the file, the header being line 1). Positions decide which line wins
when several describe the same key, so they are computed exactly and without moving data to the
driver: each split of a file numbers its rows locally, and a running total of the split sizes per
file (one small row per split, broadcast) turns those into line numbers. This assumes one record
per line, which holds for the sources (no quoted line breaks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardhouse.session import checkpoint_root


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def with_positions(df: DataFrame, header: bool = True) -> DataFrame:
    """Add source_file and line_no to rows read from text files, in file order.

    The rows are checkpointed once positions are drawn, so the numbering is fixed even if a task
    is run again.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    part = F.spark_partition_id()
    located = (
        df.withColumn("source_file", F.col("_metadata.file_name"))
        .withColumn("_block", F.col("_metadata.file_block_start"))
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
        .withColumn("_split", part)
        .checkpoint(eager=True)
    )
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        located.groupBy("source_file", "_block", "_split")
        .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    )
    first_line = 2 if header else 1
    numbered = located.join(splits, ["source_file", "_block", "_split"])
    line = F.col("_offset") + F.col("_pos") - F.col("_first") + first_line
    return numbered.withColumn("line_no", line.cast("long")).drop("_block", "_pos", "_split", "_first", "_rows", "_offset")


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: list[str],
    sep: str = ",",
    quote: str = '"',
    encoding: str = "UTF-8",
    header: bool = True,
) -> DataFrame:
    """Read delimited text files as all-text columns, keeping empty fields as empty text.

    The header line is skipped, never used to name columns; a leading byte-order mark is dropped.
    Rows that do not parse fail the read (FAILFAST), as a load must not silently lose lines.
    """
    reader = (
        spark.read.schema(text_schema(columns))
        .option("header", header)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("mode", "FAILFAST")
    )
    reader = reader.option("quote", quote).option("escape", quote) if quote else reader.option("quote", "")
    # The reader turns empty fields into NULL; a text file holds no NULLs, so they become "" again.
    df = reader.csv(path).na.fill("", columns)
    first = columns[0]
    df = df.withColumn(first, F.regexp_replace(F.col(first), "^\ufeff", ""))
    return with_positions(df, header)


def read_csv(spark: SparkSession, path: str, columns: list[str], encoding: str = "UTF-8") -> DataFrame:
    """Comma-separated files with a header and double-quote quoting (medications, procedures, payers)."""
    return read_delimited(spark, path, columns, ",", '"', encoding)


def read_tsv(spark: SparkSession, path: str, columns: list[str], encoding: str = "UTF-8") -> DataFrame:
    """Tab-separated files with a header (conditions)."""
    return read_delimited(spark, path, columns, "\t", '"', encoding)


def read_completions(spark: SparkSession, path: str) -> DataFrame:
    """The completion feed: two comma-separated columns, no quoting, header with a byte-order mark."""
    return read_delimited(spark, path, ["txn_id", "accm_txn_complete_time"], ",", "", "UTF-8")


def read_source_table(spark: SparkSession, url: str, table: str, properties: dict[str, str], partition_column: str | None = None,
                      lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A database table read in parallel over JDBC, split on a numeric column when one is given."""
    if partition_column:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions, properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)
