"""Subscription term reports: revenue, subscriber movement, renewal chains and unentitled playbacks.

A term is active from ``start_date`` to ``end_date``, inclusive. A null ``end_date`` means it is open-ended.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from viewlake.functions.numbers import MONEY_TYPE, total
from viewlake.functions.times import (
    to_calendar_date,
    truncate_to_month,
    calendar_months_between,
    format_year_month,
)
from viewlake.operators import calendars
from viewlake.operators.graphs import trace_to_roots
from viewlake.operators.intervals import join_aggregates_as_of, merge_intervals
from viewlake.operators.joins import find_duplicates, lookup, with_group_share


def filter_effective_terms(terms: DataFrame) -> DataFrame:
    """Keep terms that have a user and are active for at least one day."""
    has_valid_end_date = col("end_date").isNull() | (
        col("end_date") >= col("start_date")
    )
    return terms.dropna(subset=["user_id", "start_date"]).filter(has_valid_end_date)


def monthly_revenue_by_plan(terms: DataFrame) -> DataFrame:
    """Aggregate terms, renewals, payers and exact gross, refund and net amounts by purchase month and plan."""
    amount = col("amount")
    sales_df = (
        terms.dropna(subset="created_at")
        .groupBy(truncate_to_month("created_at").alias("period"), "subscription_id")
        .agg(
            count("*").alias("terms"),
            count("previous_id").alias("renewals"),
            count_distinct(when(amount > 0, col("user_id"))).alias("payers"),
            total(when(amount > 0, amount)).cast(MONEY_TYPE).alias("gross"),
            total(when(amount < 0, -amount)).cast(MONEY_TYPE).alias("refunds"),
            total(amount).cast(MONEY_TYPE).alias("net"),
        )
    )
    net_to_date = F.sum("net").over(
        Window.partitionBy("subscription_id").orderBy("period")
    )
    return sales_df.withColumns(
        {
            "net_to_date": net_to_date.cast(MONEY_TYPE),
            "period": format_year_month("period"),
        }
    )


def revenue_by_program(
    terms: DataFrame, watchings: DataFrame, contents: DataFrame
) -> DataFrame:
    """Attribute each purchase month's payments and refunds to programs, weighted by seconds watched during the term.

    A term with no program watched is attributed entirely to a null ``program_id``. Playbacks are pre-aggregated by
    day and terms by date range, so even the most active account contributes few rows to the join.
    """
    term_keys = ("user_id", "start_date", "end_date")
    amount = col("amount")
    paid_terms_df = terms.dropna(subset=["amount", "created_at"])
    payments_df = paid_terms_df.groupBy(
        *term_keys, format_year_month("created_at").alias("period")
    ).agg(
        count("*").alias("terms"),
        total(when(amount > 0, amount)).alias("gross"),
        total(when(amount < 0, -amount)).alias("refunds"),
    )

    programs_df = contents.select(col("id").alias("content_id"), "program_id").dropna()
    playbacks_df = watchings.dropna(subset=["user_id", "created_at"]).filter(
        col("watched_s") > 0
    )
    daily_watch_time_df = (
        lookup(playbacks_df, programs_df, ["content_id"], "inner")
        .groupBy("user_id", to_calendar_date("created_at").alias("day"), "program_id")
        .agg(F.sum("watched_s").alias("seconds"))
    )
    is_within_term = col("day").between(col("start_date"), coalesce("end_date", "day"))
    term_watch_time_df = (
        lookup(
            daily_watch_time_df,
            filter_effective_terms(paid_terms_df).select(*term_keys).distinct(),
            ["user_id"],
            "inner",
            where=is_within_term,
        )
        .groupBy(*term_keys, "program_id")
        .agg(F.sum("seconds").alias("seconds"))
    )

    share = coalesce("share", lit(1.0))
    return (
        lookup(
            payments_df,
            with_group_share(term_watch_time_df, term_keys, "seconds", "share"),
            term_keys,
            nulls_match=True,
        )
        .groupBy("period", "program_id")
        .agg(
            F.sum("terms").alias("terms"),
            *(F.sum(share * col(name)).alias(name) for name in ("gross", "refunds"))
        )
    )


def find_double_charges(terms: DataFrame) -> DataFrame:
    """Return duplicate payments (same user, plan, dates and amount) with the earlier payment's id as ``original_id``."""
    purchase_keys = ("user_id", "subscription_id", "start_date", "end_date", "amount")
    paid_terms_df = terms.dropna(subset=["user_id", "start_date"]).filter(
        col("amount") > 0
    )
    return find_duplicates(paid_terms_df, purchase_keys).select(
        "id", "original_id", *purchase_keys, "created_at"
    )


def subscriber_movement(
    terms: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute month-end subscribers, first-time, reactivated and churned users, and the churn rate for each month.

    Each user's terms are merged into intervals of consecutive month ends. Intervals are counted by their
    first and last month, so only the aggregated counts are exploded into one row per month.
    """

    def to_month_index(day: Column | str) -> Column:
        return calendar_months_between(lit(first_month), day)

    last_month_index = to_month_index(lit(last_month))
    month_ranges_df = (
        filter_effective_terms(terms)
        .groupBy("user_id", to_month_index("start_date").alias("first"))
        .agg(
            F.max(
                least(to_month_index(date_add("end_date", 1)) - 1, last_month_index)
            ).alias("last")
        )
        .filter(col("first") <= col("last"))
    )
    interval_counts_df = (
        merge_intervals(month_ranges_df, ["user_id"], "first", "last", lit(1))
        .withColumn(
            "is_return",
            col("first") > F.min("first").over(Window.partitionBy("user_id")),
        )
        .groupBy("first", "last", "is_return")
        .count()
    )

    def count_users_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    month_index = col("month_no")
    is_interval_start = month_index == col("first")
    monthly_counts_df = (
        interval_counts_df.filter(col("last") >= -1)
        .withColumn(
            "month_no", explode(sequence(greatest("first", lit(0)), col("last") + 1))
        )
        .groupBy(
            add_months(lit(first_month.replace(day=1)), month_index).alias("month")
        )
        .agg(
            count_users_where(month_index <= col("last")).alias("subscribers"),
            count_users_where(is_interval_start & ~col("is_return")).alias(
                "first_time"
            ),
            count_users_where(is_interval_start & col("is_return")).alias("regained"),
            count_users_where(month_index > col("last")).alias("lost"),
        )
    )
    return (
        calendars.generate_months(terms.sparkSession, first_month, last_month)
        .join(monthly_counts_df, "month", "left")
        .fillna(0)
        .withColumn(
            "churn_rate",
            try_divide("lost", expr("subscribers - first_time - regained + lost")),
        )
        .withColumn("month", format_year_month("month"))
        .withColumnRenamed("month", "period")
    )


def build_renewal_chains(terms: DataFrame) -> DataFrame:
    """Return each term's original purchase, its position in the renewal chain and the cumulative amount paid.

    A chain is broken if its earliest term renews a missing term, or if it has no root because of a cycle.
    """
    amount = coalesce("amount", lit(0)).cast(MONEY_TYPE)
    paths_df = trace_to_roots(
        terms.select("id", "previous_id", amount).toDF("node", "parent", "weight")
    )
    return paths_df.select(
        col("node").alias("id"),
        col("root").alias("first_id"),
        col("length").cast("int").alias("term_no"),
        col("weight").alias("paid_to_date"),
        coalesce("dangling", lit(True)).alias("is_broken"),
    )


def find_unentitled_watchings(
    watchings: DataFrame, contents: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return premium playbacks on days when the viewer had no active term, with the ``reason``.

    An as-of join finds the latest end date among terms started on or before the playback day. That date
    determines both whether the viewer was entitled and, if not, how long ago the subscription lapsed.
    """
    premium_content_df = contents.filter("is_premium").select(
        col("id").alias("content_id")
    )
    playbacks_df = lookup(
        watchings.dropna(subset="created_at"),
        premium_content_df,
        ["content_id"],
        "semi",
    ).select(
        "id",
        "user_id",
        "content_id",
        "created_at",
        to_calendar_date("created_at").alias("day"),
    )
    term_starts_df = (
        filter_effective_terms(terms)
        .groupBy("user_id", col("start_date").alias("day"))
        .agg(F.max(coalesce("end_date", lit(date.max))).alias("end_date"))
    )
    joined_df = join_aggregates_as_of(
        playbacks_df,
        term_starts_df,
        "user_id",
        "day",
        {"covered_until": F.max("end_date")},
    )
    reason = (
        when(col("user_id").isNull(), "anonymous")
        .when(col("covered_until").isNotNull(), "lapsed")
        .otherwise("not_subscribed")
    )
    return (
        joined_df.filter(
            col("covered_until").isNull() | (col("covered_until") < col("day"))
        )
        .withColumns(
            {"reason": reason, "days_lapsed": datediff("day", "covered_until")}
        )
        .drop("day", "covered_until")
    )
