"""Bounded-size sketches for approximate latency percentiles and frequent keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    spark_partition_id,
    struct,
    when,
)

from streamgauge.functions.clock import WINDOW_SECONDS, window_start
from streamgauge.operators.percentiles import REPORTED_PERCENTILES, Distribution
from streamgauge.storage import materialize

# Bucket b > 0 holds latencies in (GROWTH^(b-2), GROWTH^(b-1)] and bucket 0 holds zeros. A bucket's
# representative value is within 1% of every latency in it, and 64-bit latencies need at most 2,186
# buckets. See Masson, Rim and Lee, "DDSketch", VLDB 2019.
RELATIVE_ERROR = 0.01
GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

GRAINS = {
    "region_minute": ("region", "minute_start"),
    "region": ("region",),
    "minute": ("minute_start",),
    "all": (),
}
_MERGE_GROUPS = 256


def latency_summaries(sales: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Compute the sale count, maximum latency and latency bucket counts per region and window."""
    latency = col("latency_ms")
    bucket = when(latency > 0, ceil(log(GROWTH, latency)) + 1).otherwise(0).cast("int")
    window = window_start("read_time", seconds).alias("window_start")
    return (
        sales.groupBy("region", window, bucket.alias("bucket"))
        .agg(count("*").alias("records"), F.max(latency).alias("max_ms"))
        .groupBy("region", "window_start")
        .agg(
            F.sum("records").alias("records"),
            F.max("max_ms").alias("max_ms"),
            map_from_entries(collect_list(struct("bucket", "records"))).alias(
                "buckets"
            ),
        )
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up to each of the ``GRAINS``, with exact counts and maxima and percentiles within 1%."""
    dimensions = GRAINS["region_minute"]
    grouping_sets = [
        struct(
            lit(grain).alias("grain"),
            *(
                when(lit(name in group_cols), col(name)).alias(name)
                for name in dimensions
            ),
        )
        for grain, group_cols in GRAINS.items()
    ]
    keys = ["grain", *dimensions]
    buckets = (
        summaries.withColumn("minute_start", window_start("window_start", 60))
        .select(*dimensions, "max_ms", explode("buckets").alias("bucket", "records"))
        .groupBy(*dimensions, "bucket")
        .agg(F.sum("records").alias("records"), F.max("max_ms").alias("max_ms"))
        .select(inline(array(*grouping_sets)), "bucket", "records", "max_ms")
        .groupBy(*keys, "bucket")
        .agg(F.sum("records").alias("records"), F.max("max_ms").alias("max_ms"))
    )
    merged = Distribution(materialize(buckets), keys, "bucket", "records")

    def estimate_percentile(percent: int) -> Column:
        bucket = merged.percentile(percent)
        value = when(
            bucket > 0, F.pow(GROWTH, bucket - 1) * (1 - RELATIVE_ERROR)
        ).otherwise(0.0)
        return least(value, F.max("max_ms").cast("double"))

    estimates = {
        f"p{percent}_ms": estimate_percentile(percent)
        for percent in REPORTED_PERCENTILES
    }
    return merged.summarize(records=merged.count(), max_ms=F.max("max_ms"), **estimates)


def hot_keys(pairs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the keys that account for at least ``min_share`` of the pairs.

    Each task builds a frequent-items sketch, so the long tail of keys is never shuffled, and the
    sketches are merged in two stages. The estimation error is below 5% of ``min_share``, and keys
    below 80% of ``min_share`` are never returned.
    """
    threshold = 0.9 * min_share
    max_tracked = math.ceil(100 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        pairs.filter(col("pair_key").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(pair_key, {max_tracked})").alias("sketch"),
            count("*").alias("pairs"),
        )
        # Without a grouping key, an idle task would emit an empty sketch, which Spark cannot merge.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("pairs").alias("total_pairs"),
        )
        .select(expr(f"inline(approx_top_k_estimate(sketch, {top_k}))"), "total_pairs")
        .toDF("pair_key", "estimated_pairs", "total_pairs")
        .filter(col("estimated_pairs") >= threshold * col("total_pairs"))
    )
