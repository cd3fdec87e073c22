"""Document ids of any type as numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def numbered(docs: DataFrame) -> DataFrame:
    """(doc struct, doc_id long): each row, and a number that orders the rows
    like their doc_id, which may have any type that can be ordered. Whole numbers
    stay as they are; others are sorted over the cluster and numbered in order,
    which needs a shared checkpoint folder."""
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"))
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        return rows.select("doc", F.col("id").cast("long").alias("doc_id"))
    ids = rows.where("id IS NOT NULL").select("id").distinct()
    ids = ids.repartitionByRange("id").sortWithinPartitions("id").select("id", F.monotonically_increasing_id().alias("doc_id")).checkpoint()
    return rows.join(ids, "id", "left").select("doc", "doc_id")
