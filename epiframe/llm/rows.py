"""Give documents a key that holds for null, repeated and reordered rows alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a null id, so that keys are never null and null ids sort first.
NO_ID = -(2 ** 63)


def keyed(docs: DataFrame, *columns: str, whole_row: bool = False) -> DataFrame:
    """The named columns beside ``_id`` and ``_hash``, and all of the row as struct ``row`` if asked.

    The id alone tells documents apart; the hash of the other columns does it
    where an id is repeated. Rows equal in all of them share a key and are
    treated as one document.
    """
    parts = []
    for c in columns:
        parts += [F.col(f"`{c}`").isNull(), F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))]
    own = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")] if whole_row else []
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("_id"), F.xxhash64(*parts).alias("_hash"),
        F.col("doc_id").cast("bigint").alias("doc_id"), *[F.col(f"`{c}`") for c in columns], *own)
