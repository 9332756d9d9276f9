"""Source profiling: counts, coverage, operation mix and customer activity.

These are the first look at a new delivery of the bank tables: how many rows
each table holds, which period the bookings cover, which operation codes
appear (including malformed spellings) and how active accounts are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fadewatch.config import KNOWN_OPERATIONS, SOURCE_TABLES
from fadewatch.functions.dates import decode_compact_date
from fadewatch.plans.bookings import distinct_booking_rows, distinct_bookings, is_customer_operation
from fadewatch.sources.store import TableStore
from fadewatch.sources.tables import BankTables


def table_counts(tables: BankTables, names=SOURCE_TABLES) -> DataFrame:
    parts = [tables[n].select(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def source_table_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every source table, copies included, ordered by name."""
    return table_counts(BankTables(spark, data_dir))


def tx_coverage(trans: DataFrame) -> DataFrame:
    d = decode_compact_date("date", "booking date")
    return trans.agg(
        F.count(F.lit(1)).alias("transaction_rows"),
        F.countDistinct("account_id").alias("accounts_with_transactions"),
        F.min(d).alias("first_transaction_date"),
        F.max(d).alias("last_transaction_date"),
    )


def source_tx_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, accounts with bookings and first/last booking date of ``trans`` as stored."""
    return tx_coverage(BankTables(spark, data_dir).trans)


def operation_mix(trans: DataFrame) -> DataFrame:
    """Rows per verbatim operation value (null labelled 'NULL') and share of all rows.

    The grouped result has one row per distinct code, so the grand total is a
    window over that small result rather than over the bookings."""
    grouped = trans.groupBy(F.coalesce("operation", F.lit("NULL")).alias("operation")).agg(
        F.count(F.lit(1)).alias("transaction_count")
    )
    total = F.sum("transaction_count").over(Window.partitionBy())
    return grouped.select(
        "operation",
        "transaction_count",
        F.round(F.lit(100.0) * F.col("transaction_count") / total, 2).alias("pct_of_transactions"),
    ).orderBy(F.col("transaction_count").desc(), F.col("operation"))


def source_operation_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of bookings (as stored) over operation codes."""
    return operation_mix(BankTables(spark, data_dir).trans)


def customer_activity(trans: DataFrame) -> DataFrame:
    """Average customer activity per active account, over rows as stored."""
    per_account = (
        trans.where(is_customer_operation())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("amount"),
            F.size(F.collect_set("date")).alias("days"),
        )
    )
    return per_account.agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.round(F.avg("n"), 2).alias("avg_customer_tx_count"),
        F.round(F.avg("amount"), 2).alias("avg_customer_tx_amount"),
        F.round(F.avg("days"), 2).alias("avg_active_days"),
    )


def source_customer_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average customer-initiated activity per active account over the whole period."""
    return customer_activity(BankTables(spark, data_dir).trans)


def account_activity(trans: DataFrame) -> DataFrame:
    """Per-account customer activity over distinct bookings."""
    b = distinct_booking_rows(trans, ("account_id", "operation", "amount")).where(is_customer_operation())
    return b.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("customer_tx_count"),
        F.sum("amount").alias("customer_tx_amount"),
        F.size(F.collect_set("booking_date")).cast("bigint").alias("active_days"),
        F.min("booking_date").alias("first_customer_date"),
        F.max("booking_date").alias("last_customer_date"),
    )


def account_activity_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account customer activity: the detail behind the activity profile."""
    return account_activity(BankTables(spark, data_dir).trans)


_CODE_SPACE = r"[\s\p{Z}]+"


def nearest_operation_code(col: str = "operation"):
    """The known code a malformed value means after trimming, collapsing inner
    white space (no-break space included) and upper-casing; else null."""
    norm = F.upper(F.regexp_replace(F.regexp_replace(F.col(col), _CODE_SPACE, " "), r"^ | $", ""))
    return F.when(norm.isin(*KNOWN_OPERATIONS), norm)


def unknown_operations(bookings: DataFrame) -> DataFrame:
    """Distinct bookings whose operation is set but not a known code."""
    return bookings.where(F.col("operation").isNotNull() & ~F.col("operation").isin(*KNOWN_OPERATIONS))


def unknown_operation_report(offending: DataFrame) -> DataFrame:
    return offending.groupBy("operation").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.countDistinct("account_id").alias("accounts"),
    ).select("operation", "bookings", "accounts", nearest_operation_code().alias("nearest_code"))


def unknown_operation_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of malformed operation codes; the offending bookings
    are kept in the ``quarantined_bookings`` table for inspection."""
    tables = BankTables(spark, data_dir)
    offending = unknown_operations(distinct_bookings(tables.trans))
    stored = TableStore(spark, data_dir).write(offending, "quarantined_bookings")
    return unknown_operation_report(stored)


def distinct_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per booking id with decoded date and delivery count, stored as
    the ``distinct_bookings`` table laid out for account / date-range reads."""
    from fadewatch.sources.layout import write_booking_layout

    tables = BankTables(spark, data_dir)
    return write_booking_layout(TableStore(spark, data_dir), distinct_bookings(tables.trans), "distinct_bookings")


def parsed_compact_dates(tables: BankTables) -> DataFrame:
    from fadewatch.functions.dates import decode_compact_time

    acc = tables.account.select(
        F.lit("account").alias("source"), F.col("account_id").alias("id"),
        decode_compact_date("date", "account opening date").alias("event_date"),
    )
    loan = tables.loan.select(
        F.lit("loan").alias("source"), F.col("loan_id").alias("id"),
        decode_compact_date("date", "loan grant date").alias("event_date"),
    )
    days = acc.unionByName(loan).withColumn("event_time", F.col("event_date").cast("timestamp_ntz"))
    card = tables.card.select(
        F.lit("card").alias("source"), F.col("card_id").alias("id"),
        decode_compact_time("issued", "card issue time").alias("event_time"),
    ).withColumn("event_date", F.to_date("event_time"))
    return days.unionByName(card).select("source", "id", "event_date", "event_time")


def parse_compact_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded calendar values of account, loan and card dates."""
    return parsed_compact_dates(BankTables(spark, data_dir))



def house_account(trans: DataFrame) -> int | None:
    """The account with the most stored bookings (ties: smaller id)."""
    row = trans.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc(), F.col("account_id")).first()
    return None if row is None else row["account_id"]


def account_bookings_lookup_job(spark: SparkSession, data_dir: str, account_id: int | None = None,
                                from_date=None, to_date=None) -> DataFrame:
    """Bookings of one account in ``[from_date, to_date)`` read through the stored
    lookup layout (default: the house account, first quarter of 1998)."""
    import datetime as dt

    from fadewatch.sources.layout import lookup_bookings

    store = TableStore(spark, data_dir)
    if not store.exists("distinct_bookings"):
        distinct_bookings_job(spark, data_dir)
    if account_id is None:
        account_id = house_account(BankTables(spark, data_dir).trans)
    from_date = from_date or dt.date(1998, 1, 1)
    to_date = to_date or dt.date(1998, 4, 1)
    rows = lookup_bookings(store, "distinct_bookings", -1 if account_id is None else account_id, from_date, to_date,
                           producer="distinct_bookings")
    return rows.select("trans_id", "booking_date", "type", "operation", "amount", "balance", "k_symbol")
