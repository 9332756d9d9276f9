"""Monthly account statements, checked against the balances that the source reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fadewatch.config import CREDIT_TYPE, DEBIT_TYPES, DEFAULTS, Settings
from fadewatch.plans.bookings import distinct_booking_rows
from fadewatch.sources.buckets import bookings_by_account, store_by_account
from fadewatch.sources.store import TableStore
from fadewatch.sources.tables import BankTables

TABLE = "bookings_by_account"
MONEY = "decimal(28, 6)"


def account_months(bookings: DataFrame) -> DataFrame:
    """``account_id, month, bookings, credits, debits, reported`` per account and month with bookings.

    ``reported`` is the last balance that the source reports in the month, plus what
    was booked after it.  On bookings in buckets by account and month, no row is shuffled.
    """
    amount = F.col("amount").cast(MONEY)
    credit = F.when(F.col("type") == CREDIT_TYPE, amount).otherwise(0)
    debit = F.when(F.col("type").isin(*DEBIT_TYPES), amount).otherwise(0)
    place = F.struct("booking_date", "trans_id")
    so_far = Window.partitionBy("account_id", "month").orderBy("booking_date", "trans_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = bookings.select("account_id", "month", place.alias("place"), credit.alias("credit"), debit.alias("debit"),
                           F.col("balance").cast(MONEY).alias("balance"), F.sum(credit - debit).over(so_far).alias("booked"))
    last = F.max_by(F.col("balance") - F.col("booked"), F.when(F.col("balance").isNotNull(), F.col("place")))
    return rows.groupBy("account_id", "month").agg(
        F.count("*").alias("bookings"), F.sum("credit").alias("credits"), F.sum("debit").alias("debits"), last.alias("before"),
    ).select("account_id", "month", "bookings", "credits", "debits", (F.col("before") + F.col("credits") - F.col("debits")).alias("reported"))


def statements(months: DataFrame) -> DataFrame:
    """One statement per account and calendar month, from its first to its last month with bookings."""
    account = Window.partitionBy("account_id").orderBy("month")
    so_far = account.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("month").over(account), -1), F.col("month"))
    all_months = months.withColumn("until", until).withColumn("shown", F.explode(F.expr("sequence(month, until, interval 1 month)")))
    booked = F.col("shown") == F.col("month")

    def shown(name: str) -> Column:
        return F.when(booked, F.col(name)).otherwise(0).alias(name)

    rows = all_months.select("account_id", F.col("shown").alias("month"), *map(shown, ("bookings", "credits", "debits")),
                             F.when(booked, F.col("reported")).alias("reported"))
    rows = rows.withColumn("net", F.sum(F.col("credits") - F.col("debits")).over(so_far))
    closing = F.last(F.col("reported") - F.col("net"), ignorenulls=True).over(so_far) + F.col("net")
    rows = rows.withColumn("closing", closing).withColumn("opening", F.lag("closing").over(account))

    def money(value: Column) -> Column:
        return F.round(value, 2).cast("double")

    return rows.select(
        "account_id", "month", F.col("bookings").cast("long").alias("bookings"), money(F.col("credits")).alias("credits"),
        money(F.col("debits")).alias("debits"), money(F.col("opening")).alias("opening_balance"), money(F.col("closing")).alias("closing_balance"),
        money(F.col("closing") - F.col("opening") - F.col("credits") + F.col("debits")).alias("unexplained"),
    )


def stored_bookings(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The distinct bookings in buckets by account and month, stored first if they aren't yet."""
    store = TableStore(spark, data_dir, settings)
    found = bookings_by_account(store, TABLE)
    if found is not None:
        return found
    trans = BankTables(spark, data_dir, settings.source_format).trans
    return store_by_account(store, distinct_booking_rows(trans, ("trans_id", "account_id", "type", "operation", "amount", "balance")), TABLE)


def monthly_account_statements_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Every account's monthly statement; ``unexplained`` shows where reported balances don't match the bookings."""
    return statements(account_months(stored_bookings(spark, data_dir, settings)))
