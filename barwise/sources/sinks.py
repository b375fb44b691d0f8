"""Writers and readers of the files the pipeline exchanges: daily bar files, the
training matrix, experiment results and the ingested bar table."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators.metrics import METRICS

DAILY_FILE_COLUMNS = ("date_time", "open", "high", "low", "close", "volume")


def write_daily_bars(bars: DataFrame, path: str) -> None:
    """One headed CSV per symbol and day under ``symbol=/date=`` folders, rows in time order.

    The write is a dynamic partition overwrite: days in the input replace their
    files and every other day is left untouched. Each (symbol, date) goes to one
    task, so it becomes exactly one file.
    """
    out = bars.select(
        "symbol",
        F.to_date("date_time").alias("date"),
        F.date_format("date_time", "yyyy-MM-dd HH:mm:ss").alias("date_time"),
        F.col("date_time").alias("_t"),
        *DAILY_FILE_COLUMNS[1:],
    )
    (
        out.repartition("symbol", "date")
        .sortWithinPartitions("symbol", "date", "_t")
        .drop("_t")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("symbol", "date")
        .csv(path)
    )


DAILY_READ_SCHEMA = T.StructType(
    [
        T.StructField("date_time", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)


def read_daily_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read daily bar files written by ``write_daily_bars`` back as typed bars."""
    df = spark.read.schema(DAILY_READ_SCHEMA).option("header", True).csv(path)
    return df.select(
        "symbol",
        F.to_timestamp_ntz(F.col("date_time"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("date_time"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "date",
    )


def write_bar_table(bars: DataFrame, path: str) -> None:
    """The typed bar table as Parquet partitioned by symbol and date; only touched days are replaced."""
    (
        bars.repartition("symbol", "date")
        .sortWithinPartitions("symbol", "date", "date_time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("symbol", "date")
        .parquet(path)
    )


def write_training_matrix(df: DataFrame, path: str, label: str, features: Sequence[str], force: bool = False) -> None:
    """Headerless CSV: label first, then the features in the given order; no time or key column.

    Without ``force`` an existing output is kept as it is (write mode ``ignore``).
    """
    (
        df.select(F.col(label).alias("label"), *[F.col(f) for f in features])
        .write.mode("overwrite" if force else "ignore")
        .option("header", False)
        .csv(path)
    )


def read_training_matrix(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """Read a headerless matrix: column 1 is the label, the rest the features. Every line is data."""
    schema = T.StructType(
        [T.StructField("label", T.DoubleType())] + [T.StructField(f"f{i}", T.DoubleType()) for i in range(1, n_features + 1)]
    )
    return spark.read.schema(schema).option("header", False).csv(path)


def matrix_as_vectors(matrix: DataFrame, n_features: int) -> DataFrame:
    """(label, features array<double>) from a read matrix."""
    return matrix.select("label", F.array(*[F.col(f"f{i}") for i in range(1, n_features + 1)]).alias("features"))


RESULT_FIELDS = [f"{s}_{m}" for s in ("train", "test") for m in METRICS]
RESULT_STRUCT = T.StructType(
    [T.StructField(n, T.LongType() if n.endswith("count") else T.DoubleType()) for n in RESULT_FIELDS]
)


def write_results(results: DataFrame, path: str, id_col: str = "experiment", under: str | None = None) -> None:
    """One JSON object from ``id_col`` to its eight metrics, written as a single text line.

    With ``under``, that object is the value of this one key.
    """
    doc = results.select(F.struct(F.col(id_col).alias("key"), F.struct(*RESULT_FIELDS).alias("value")).alias("_e")).agg(
        F.map_from_entries(F.collect_list("_e")).alias("value")
    )
    doc = doc.select(F.to_json("value" if under is None else F.create_map(F.lit(under), "value")).alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)


def read_results(spark: SparkSession, path: str, id_col: str = "experiment") -> DataFrame:
    """Read a results document back as one row per experiment."""
    parsed = spark.read.text(path).select(F.from_json("value", T.MapType(T.StringType(), RESULT_STRUCT)).alias("m"))
    return parsed.select(F.explode("m").alias(id_col, "_r")).select(id_col, *[F.col(f"_r.{n}").alias(n) for n in RESULT_FIELDS])
