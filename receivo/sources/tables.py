"""Readers for the input tables, each with its fixed schema.

Parquet is read with an explicit schema so a drifting file fails loudly
instead of changing types, and so column pruning and filter pushdown reach
the scan. Paths are always arguments; nothing here knows where data lives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from receivo.sources import schemas

TABLES = {
    "payers": schemas.PAYERS,
    "payers_next": schemas.PAYERS,
    "slips": schemas.SLIPS,
    "candidates": schemas.CANDIDATES,
    "upload_lines": schemas.UPLOAD_LINES,
    "industry_names": schemas.INDUSTRY_NAMES,
    "macro_payloads": schemas.MACRO_PAYLOADS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` in a folder that holds one `<name>.parquet` per table."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(path)


def read_payers(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "payers")


def read_slips(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "slips")


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "candidates")


def read_upload_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "upload_lines")


def read_industry_names(spark: SparkSession, path: str | None) -> DataFrame:
    """The industry lookup; a missing file gives an empty lookup, not an error."""
    if path is None or not _exists(spark, path):
        return spark.createDataFrame([], schemas.INDUSTRY_NAMES)
    return read_table(spark, path, "industry_names")


def read_macro_payloads(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "macro_payloads")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


class Inputs:
    """Lazily read input tables of one folder (`<name>.parquet` per table)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        if name == "industry_names":
            return read_industry_names(self.spark, self.path(name))
        return read_table(self.spark, self.path(name), name)
