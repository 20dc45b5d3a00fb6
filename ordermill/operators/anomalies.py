"""Store-days whose revenue departs from the store's usual level for that weekday.

The usual level of a store-day is the mean revenue of the same store on the other days with the
same weekday (leave-one-out), with their standard deviation.  A day is flagged when at least
``min_days`` other days exist and its revenue lies ``z`` deviations or more from that mean (or
differs at all when the other days never vary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_store_revenue(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Revenue per (store, day) over both order types; a fresh total replaces that of its own
    store, type and day, so a partly delivered day keeps the history of the other stores."""
    old = history.join(fresh, ["store_id", "order_type", "order_date"], "left_anti")
    both = old.select("store_id", "order_date", "order_amount").unionByName(
        fresh.select("store_id", "order_date", "order_amount"))
    return both.groupBy("store_id", "order_date").agg(
        F.sum("order_amount").cast("decimal(28,2)").alias("revenue"))


def revenue_anomalies(daily: DataFrame, z: float = 3.0, min_days: int = 3) -> DataFrame:
    """Flagged store-days with revenue, usual revenue, deviation in standard deviations."""
    weekday = F.dayofweek(F.to_date("order_date", "yyyyMMdd"))
    rev = F.col("revenue").cast("double")
    w = Window.partitionBy("store_id", "weekday")
    scored = (daily.withColumn("weekday", weekday)
              .withColumn("_n", F.count(F.lit(1)).over(w) - 1)
              .withColumn("_s", F.sum(rev).over(w) - rev)
              .withColumn("_q", F.sum(rev * rev).over(w) - rev * rev))
    mean = F.col("_s") / F.col("_n")
    var = F.greatest(F.col("_q") / F.col("_n") - mean * mean, F.lit(0.0))
    std = F.sqrt(var)
    dev = F.when(std > 1e-9, (rev - mean) / std)
    flagged = scored.select(
        "store_id", "order_date", "weekday", "revenue",
        F.col("_n").alias("days_compared"), mean.alias("usual_revenue"), std.alias("usual_stddev"),
        dev.alias("deviation"),
        ((F.col("_n") >= min_days) & F.when(std > 1e-9, F.abs(dev) >= z)
         .otherwise(F.abs(rev - mean) > 0.005)).alias("anomaly"))
    return flagged.where("anomaly").drop("anomaly")
