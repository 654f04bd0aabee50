"""Tables of a corpus folder, and tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import scratch_dir
from linkrank.tables import load

# A word is a run of characters other than the space and the ASCII controls
# tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "documents")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read
    back: later steps start from the files, also after an executor is lost."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
