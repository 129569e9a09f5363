"""Bronze to silver and the reject quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions import labels, rules
from triplake.functions.contract import (
    LABEL_COLUMNS,
    OUTCOME,
    REJECT_COLUMNS,
    REJECTED_OUTCOME,
    SILVER_COLUMNS,
    VALID_OUTCOME,
)


def classify(bronze: DataFrame) -> DataFrame:
    """Defaults, the outside-period flag and ``reject_reasons`` on every row."""
    return rules.with_defaults(bronze).withColumn("reject_reasons", rules.reject_reasons())


def silver(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid trips after defaults, with readable labels; columns named in ``keep`` ride along."""
    defaulted = rules.with_defaults(bronze).where(rules.is_valid())
    return labels.with_labels(defaulted).select(*SILVER_COLUMNS, *keep)


def rejects(bronze: DataFrame) -> DataFrame:
    """Every bronze row that is not valid, with all the reasons it fails."""
    return classify(bronze).where(F.size("reject_reasons") > 0).select(*REJECT_COLUMNS)


def split(bronze: DataFrame) -> DataFrame:
    """Every bronze row exactly once, as a valid trip or a rejected one.

    One projection computes both sides: valid rows carry their labels,
    rejected rows all their reasons, and ``outcome`` says which is which, so
    silver and the quarantine are written from a single scan of bronze.
    The outcome is the valid-trip predicate and its negation, so no row can
    land on both sides or on neither.
    """
    valid = rules.is_valid()
    labelled = labels.with_labels(classify(bronze))
    return labelled.select(
        *[c for c in SILVER_COLUMNS if c not in LABEL_COLUMNS],
        *[F.when(valid, F.col(c)).alias(c) for c in LABEL_COLUMNS],
        F.when(~valid, F.col("reject_reasons")).alias("reject_reasons"),
        F.when(valid, F.lit(VALID_OUTCOME)).otherwise(F.lit(REJECTED_OUTCOME)).alias(OUTCOME),
    )


def flag_cleaning_summary(bronze: DataFrame) -> DataFrame:
    """How each raw store-and-forward flag value maps to its cleaned value."""
    return (
        bronze.groupBy(F.col("store_and_fwd_flag").alias("raw_flag"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_flag", rules.clean_flag("raw_flag").alias("clean_flag"), "rows")
    )


def code_label_coverage(silver_rows: DataFrame) -> DataFrame:
    """Vendor, rate and payment codes of valid trips, their labels and counts.

    One scan: each row is exploded into its three (column, code, label)
    entries before a single aggregation.
    """
    entries = F.explode(
        F.array(
            F.struct(F.lit("vendorid").alias("code_column"), F.col("vendorid").alias("code"),
                     F.col("vendor_desc").alias("label")),
            F.struct(F.lit("ratecodeid").alias("code_column"), F.col("ratecodeid").alias("code"),
                     F.col("ratecode_desc").alias("label")),
            F.struct(F.lit("payment_type").alias("code_column"), F.col("payment_type").alias("code"),
                     F.col("payment_desc").alias("label")),
        )
    )
    return (
        silver_rows.select(entries.alias("e"))
        .select("e.code_column", "e.code", "e.label")
        .groupBy("code_column", "code", "label")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
