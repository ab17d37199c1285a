"""Running maximum over arrival order, computed without one global task.

The event-time watermark a stream would have had when a message arrived is
the highest event time among messages that arrived strictly earlier. A
window function over the whole feed would put every row in one task; here
the feed is cut into arrival buckets (fixed slices of broker time):

1. rows are reduced to one per distinct arrival position;
2. each bucket computes its own running maximum with a window partitioned
   by bucket;
3. the maximum of every earlier bucket is carried in on two levels: within
   a block of buckets, then from one row per block, so no task meets more
   than one block's buckets or one row for each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets of one block: a day, where buckets are seconds.
BLOCK_BUCKETS = 86_400


def max_before(df: DataFrame, order: list[str], value: str, bucket: Column, out: str = "max_before") -> DataFrame:
    """Per distinct ``order`` tuple: the max of ``value`` over rows strictly earlier in ``order``.

    ``bucket`` must be non-decreasing along ``order`` (a coarse slice of its
    first column). Returns the distinct ``order`` tuples with ``out`` (NULL
    for the very first).
    """
    positions = df.groupBy(*order).agg(F.max(value).alias("_v")).withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy("_bucket").orderBy(*order)
    local = positions.withColumn("_local", F.max("_v").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    per_bucket = positions.groupBy("_bucket").agg(F.max("_v").alias("_bmax"))
    per_bucket = per_bucket.withColumn("_block", F.floor(F.col("_bucket") / BLOCK_BUCKETS))
    in_block = Window.partitionBy("_block").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_bucket.groupBy("_block").agg(F.max("_bmax").alias("_top"))
    carried = (per_bucket.withColumn("_near", F.max("_bmax").over(in_block))
               .join(per_block.select("_block", F.max("_top").over(earlier_blocks).alias("_far")), "_block")
               .withColumn("_carry", F.greatest("_near", "_far")))
    joined = local.join(carried.select("_bucket", "_carry"), "_bucket")
    return joined.select(*order, F.greatest("_local", "_carry").alias(out))
