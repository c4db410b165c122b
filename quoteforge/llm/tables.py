"""Storing tables between steps, and carrying a document's other columns past a step that rewrites its text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteforge.session import scratch_root


def stored(frame: DataFrame) -> DataFrame:
    """The table written to the cluster's shared folder and read back.

    Later steps read it and do not compute it again, also when executors are lost.
    """
    path = scratch_root(frame.sparkSession, "llm")
    frame.write.parquet(path)
    made = frame.sparkSession.read.parquet(path)
    made._stored_at = path
    return made


def discard(table: DataFrame) -> None:
    """Remove the folder that ``stored`` made for this table, once nothing reads it any more."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(table._stored_at)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def carried(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, and all other columns together in ``rest``, where their names cannot clash."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("_given"), *others).alias("rest"))


def restored(frame: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from a frame made from ``carried(docs)``."""
    return frame.select(*[F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in docs.columns])


def schema_with(frame: DataFrame, columns: list[str], added: str) -> T.StructType:
    """Schema of some columns of ``frame`` and of added ones, given as DDL."""
    return T.StructType([*frame.select(*columns).schema.fields, *T.StructType.fromDDL(added).fields])
