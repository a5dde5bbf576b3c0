"""Reading the raw export tables from a folder of Parquet files."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


@dataclass(frozen=True)
class RawTables:
    """The four raw exports; flights and hotels are optional."""

    users: DataFrame
    sessions: DataFrame
    flights: DataFrame | None = None
    hotels: DataFrame | None = None


def read_raw_tables(spark: SparkSession, folder: str, optional: bool = True) -> RawTables:
    """Read app_users, web_sessions, flight_bookings and hotel_stays from ``folder``.

    With ``optional`` set, a missing flights or hotels table is read as absent.
    """

    def maybe(name: str) -> DataFrame | None:
        if optional and not table_exists(spark, folder, name):
            return None
        return read_table(spark, folder, name)

    return RawTables(
        users=read_table(spark, folder, "app_users"),
        sessions=read_table(spark, folder, "web_sessions"),
        flights=maybe("flight_bookings"),
        hotels=maybe("hotel_stays"),
    )
