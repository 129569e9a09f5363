"""How far the values of each month differ from those of the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.contract import TRIP_CONTRACT
from triplake.operators.running import with_running_total

PERIOD = ["dataset_year", "dataset_month"]
COMPARED = [(name, kind) for name, kind in TRIP_CONTRACT if kind != "timestamp"]


def period_drift(bronze: DataFrame) -> DataFrame:
    """Distance between each column's values in a file period and in the latest one before.

    A share is a part of all rows of its period.  Codes and texts: half the sum of
    the differences between a value's two shares, NULL being a value.  Amounts: the
    greatest difference between the shares of rows up to any one value, NULL coming
    first and NaN last.  Both run from 0 (alike) to 1.

    One pass over the rows counts all columns' values; everything after works on
    those counts.
    """
    entries = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(kind == "double").alias("is_amount"),
                 F.col(name).cast("double").alias("amount") if kind == "double" else F.lit(None).cast("double").alias("amount"),
                 F.lit(None).cast("string").alias("code") if kind == "double" else F.col(name).cast("string").alias("code"))
        for name, kind in COMPARED]))
    value = ["column_name", "is_amount", "amount", "code"]
    counts = bronze.select(*PERIOD, entries.alias("e")).select(*PERIOD, "e.*").groupBy(*PERIOD, *value).agg(F.count(F.lit(1)).alias("n"))

    # One row per period: its rows, and the periods before and after it.
    sizes = counts.where(F.col("column_name") == COMPARED[0][0]).groupBy(*PERIOD).agg(F.sum("n").alias("rows"))
    in_order, this = Window.orderBy(*PERIOD), F.struct(*PERIOD, "rows")
    periods = sizes.select(*PERIOD, "rows", F.lag(this).over(in_order).alias("previous"), F.lead(this).over(in_order).alias("next"))

    # Each count adds to its own period's comparison and takes away from the next one's.
    share = F.col("n") / F.col("rows")
    sides = F.explode(F.array_compact(F.array(
        F.when(F.col("previous").isNotNull(), F.struct(*PERIOD, share.alias("share"))),
        F.when(F.col("next").isNotNull(), F.struct("next.dataset_year", "next.dataset_month", (-share).alias("share"))))))
    gaps = counts.join(F.broadcast(periods), PERIOD).select(*value, sides.alias("s")).select(*value, "s.*").groupBy(*PERIOD, *value).agg(
        F.sum("share").alias("gap"))

    codes = gaps.where(~F.col("is_amount")).groupBy(*PERIOD, "column_name").agg((F.sum(F.abs("gap")) / 2).alias("drift"))
    # Whole numbers as buckets; NULL stays first and NaN last.
    whole = F.when(F.isnan("amount"), F.col("amount")).otherwise(F.floor("amount").cast("double"))
    amounts = gaps.where("is_amount").select(*PERIOD, "column_name", "amount", "gap", whole.alias("whole"))
    amounts = with_running_total(amounts, [*PERIOD, "column_name"], "whole", "amount", "gap", "up_to")
    amounts = amounts.groupBy(*PERIOD, "column_name").agg(F.max(F.abs("up_to")).alias("drift"))
    return codes.unionByName(amounts).join(F.broadcast(periods), PERIOD).select(
        *PERIOD, "column_name", F.col("previous.dataset_year").alias("previous_year"), F.col("previous.dataset_month").alias("previous_month"),
        "rows", F.col("previous.rows").alias("previous_rows"), "drift")
