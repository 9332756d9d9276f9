"""How long accounts stay active: survival after the first eligible month, and returns from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fadewatch.config import DEFAULTS, Settings
from fadewatch.functions.dates import decode_compact_date
from fadewatch.plans.bookings import is_customer_operation
from fadewatch.plans.features import feature_plan
from fadewatch.sources.store import TableStore
from fadewatch.sources.tables import BankTables

#: Sketches hold 2^16 hashes: a standard error of 0.4 %, and exact counts below that number.
SKETCH_SIZE = 16


def followed_accounts(windows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``account_id, months, inactive`` per account that was ever eligible.

    An account is followed from its first eligible snapshot on.  It becomes inactive
    ``months`` later, at the first snapshot whose outcome window has no customer
    operation, or else is followed to the last snapshot.
    """
    snapshot = F.col("snapshot_date")
    accounts = windows.groupBy("account_id").agg(
        F.min(F.when(F.col("customer_tx_count_90d") >= settings.min_customer_tx, snapshot)).alias("entry"),
        F.collect_set(F.when(F.col("future_customer_tx_count") > 0, snapshot)).alias("active"),
    ).where("entry is not null")
    last = F.lit(settings.last_snapshot)
    silent = F.array_min(F.array_except(F.sequence("entry", last, F.expr("interval 1 month")), "active"))
    return accounts.select("account_id", F.months_between(F.coalesce(silent, last), "entry").cast("int").alias("months"), silent.isNotNull().alias("inactive"))


def survival(followed: DataFrame, group: str) -> DataFrame:
    """Share of accounts that are still active ``month`` months after entry, per ``group``.

    Accounts that are followed to the end without becoming inactive count as at risk up to there.
    """
    ends = followed.groupBy(group, "months").agg(F.count("*").alias("accounts"), F.count_if("inactive").alias("inactive"))
    month = F.explode(F.sequence(F.lit(0), "months"))
    risks = ends.withColumn("month", month).groupBy(group, "month").agg(
        F.sum("accounts").alias("at_risk"), F.sum(F.when(F.col("month") == F.col("months"), F.col("inactive")).otherwise(0)).alias("became_inactive"),
    )
    stay = 1 - F.col("became_inactive") / F.col("at_risk")
    return risks.withColumn("survival", F.product(stay).over(Window.partitionBy(group).orderBy("month")))


def time_to_inactivity_by_region_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Survival curve per branch region: how many months accounts stay active after they first become eligible."""
    t = BankTables(spark, data_dir, settings.source_format)
    regions = t.account.select("account_id", "district_id").join(t.district.select("district_id", "region"), "district_id", "left")
    followed = followed_accounts(feature_plan(spark, data_dir, settings).windows, settings)
    return survival(followed.join(regions, "account_id", "left"), "region")


def monthly_sketches(operations: DataFrame) -> DataFrame:
    """``month, accounts``: a sketch of the accounts with customer operations in each calendar month."""
    month = F.trunc("booking_date", "month")
    return operations.groupBy(month.alias("month")).agg(F.theta_sketch_agg("account_id", SKETCH_SIZE).alias("accounts"))


def retention(sketches: DataFrame) -> DataFrame:
    """Accounts active in each month, and how many of them are active again in each later one."""
    last = sketches.agg(F.max("month").alias("last"))  # one row
    pairs = sketches.join(F.broadcast(last), F.col("month") < F.col("last")).withColumn(
        "later_month", F.explode(F.expr("sequence(add_months(month, 1), last, interval 1 month)"))
    )
    later = sketches.select(F.col("month").alias("later_month"), F.col("accounts").alias("later"))
    return pairs.join(later, "later_month").select(
        "month", "later_month", F.theta_sketch_estimate("accounts").alias("active_accounts"),
        F.theta_sketch_estimate(F.theta_intersection("accounts", "later")).alias("retained_accounts"),
    )


def monthly_account_retention_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimated number of accounts that are active in one month and in a later one, from one stored summary per month."""
    trans = BankTables(spark, data_dir, settings.source_format).trans
    # Repeated deliveries of a booking don't change a set of accounts.
    operations = trans.where(is_customer_operation()).select("account_id", decode_compact_date("date", "booking date").alias("booking_date"))
    return retention(TableStore(spark, data_dir, settings).cached("monthly_account_sketches", lambda: monthly_sketches(operations)))
