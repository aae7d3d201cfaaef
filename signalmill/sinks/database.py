"""Copying the post and profile tables into a relational database over JDBC.

Arrays go to text-array columns and maps to JSON documents. The JDBC driver of the
target database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def database_rows(df: DataFrame) -> DataFrame:
    """The table as the database receives it: map columns become JSON text."""
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.MapType) else F.col(f.name)
        for f in df.schema.fields
    ])


def copy_to_database(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append") -> None:
    """Write ``df`` to ``table`` at ``url``; JSON columns are typed as documents
    through ``stringtype=unspecified`` when the database supports it."""
    props = {"stringtype": "unspecified", **properties}
    database_rows(df).write.jdbc(url, table, mode=mode, properties=props)
