"""Cross-product customer analytics: profiles, adoption, retention and recurring bills.

Each analysis aggregates events first, so partial aggregation reduces a customer with billions of
payments to a few rows per task before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payloom.analytics.selections import (
    completed,
    filter_completed_customer_events,
    with_counterparty,
)
from payloom.functions.amounts import money_sum
from payloom.functions.text import weighted_mode, is_non_empty
from payloom.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    month_index,
    utc_month,
)

_SPEND_COLUMN_BY_PAYMENT_TYPE = {
    "card_transaction": "card_spend",
    "transfer": "transfer_spend",
    "bill_payment": "bill_spend",
}


def customer_360(events: DataFrame) -> DataFrame:
    """Build one profile row per customer.

    Event counts and first/last timestamps cover all events. Product count, currency count, spend and
    the most frequent counterparty cover completed events only.
    """
    pre_aggregated = (
        events.filter(is_non_empty("customer_id"))
        .groupBy("customer_id", "status", "payment_type", "currency")
        .agg(
            F.count("*").alias("events"),
            F.sum("amount").alias("amount"),
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
        )
    )
    status = F.col("status")
    payment_type = F.col("payment_type")
    is_completed = status == "completed"
    profiles = pre_aggregated.groupBy("customer_id").agg(
        F.sum("events").alias("event_count"),
        F.sum(F.when(status == "failed", F.col("events")).otherwise(0)).alias(
            "failed_count"
        ),
        F.min("first_at").alias("first_event_at"),
        F.max("last_at").alias("last_event_at"),
        F.size(F.collect_set(F.when(is_completed, payment_type)))
        .cast("long")
        .alias("product_count"),
        F.size(F.collect_set(F.when(is_completed, F.col("currency"))))
        .cast("long")
        .alias("currency_count"),
        *(
            money_sum(
                F.when(is_completed & (payment_type == product), F.col("amount"))
            ).alias(spend_column)
            for product, spend_column in _SPEND_COLUMN_BY_PAYMENT_TYPE.items()
        ),
    )
    counterparty_counts = (
        with_counterparty(filter_completed_customer_events(events))
        .groupBy("customer_id", "counterparty")
        .count()
    )
    top_counterparty = weighted_mode("counterparty", "count")
    return profiles.join(
        counterparty_counts.groupBy("customer_id").agg(
            top_counterparty.alias("top_counterparty")
        ),
        "customer_id",
        "left",
    )


def product_adoption_paths(events: DataFrame) -> DataFrame:
    """Count customers by product adoption order, with the average days to adopt a second product."""
    by_customer_product = filter_completed_customer_events(events).groupBy(
        "customer_id", "payment_type"
    )
    adoptions = by_customer_product.agg(F.min("event_timestamp").alias("at")).groupBy(
        "customer_id"
    )
    histories = adoptions.agg(
        F.sort_array(F.collect_list(F.struct("at", "payment_type"))).alias("steps")
    )
    micros_to_second_product = micros_between(
        F.get("steps.at", 0), F.get("steps.at", 1)
    ).cast("decimal(20,0)")
    paths = histories.groupBy(
        F.array_join("steps.payment_type", ">").alias("path")
    ).agg(
        F.count("*").alias("customer_count"),
        (
            F.sum(micros_to_second_product).cast("double")
            / F.count("*")
            / MICROS_PER_DAY
        ).alias("days"),
    )
    # There is only one row per product ordering, so it is safe to collect all paths into one row with the total.
    paths_with_total = paths.agg(
        F.collect_list(F.struct("*")).alias("paths"),
        F.sum("customer_count").alias("everyone"),
    )
    return paths_with_total.select(F.inline("paths"), "everyone").select(
        "path",
        "customer_count",
        (F.col("customer_count") / F.col("everyone")).alias("customer_share"),
        F.col("days").alias("avg_days_to_second"),
    )


def monthly_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention, with cohorts defined by the month of each customer's first completed payment."""
    by_customer = filter_completed_customer_events(events).groupBy("customer_id")
    active_months = by_customer.agg(
        F.collect_set(utc_month("event_timestamp")).alias("months")
    )
    cohort_activity = active_months.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    months_since = month_index("month") - month_index("cohort_month")
    return (
        cohort_activity.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def recurring_bills(events: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive calendar months in which a customer paid the same bill."""
    bill_keys = ["customer_id", "counterparty_id", "metadata__account_number"]
    payments = completed(events).filter(F.col("payment_type") == "bill_payment")
    for column in bill_keys:
        payments = payments.filter(is_non_empty(column))

    charge = F.struct("amount", "currency")
    monthly = payments.groupBy(
        *bill_keys, utc_month("event_timestamp").alias("month")
    ).agg(
        F.count("*").alias("payments"),
        F.sum("amount").alias("amount"),
        F.min(charge).alias("lowest"),
        F.max(charge).alias("highest"),
    )
    # Gaps and islands: month index minus row number is constant across consecutive months, so it identifies the streak.
    streak_id = month_index("month") - F.row_number().over(
        Window.partitionBy(*bill_keys).orderBy("month")
    )
    return (
        monthly.withColumn("streak", streak_id)
        .groupBy(*bill_keys, "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("payments").alias("payment_count"),
            (money_sum() / F.sum("payments")).alias("avg_amount"),
            (F.min("lowest") == F.max("highest")).alias("fixed_amount"),
        )
        .filter(F.col("month_count") >= min_months)
        .drop("streak")
    )
