"""Bookings seen together with the cards and loans of their accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.config import DEFAULTS, OWNER_DISPOSITION, Settings
from fadewatch.functions.dates import decode_compact_date, decode_compact_time
from fadewatch.operators.asof import running_max
from fadewatch.operators.intervals import interval_join
from fadewatch.plans.bookings import distinct_booking_rows, is_customer_operation
from fadewatch.sources.tables import BankTables


def owner_cards(disp: DataFrame, card: DataFrame) -> DataFrame:
    """``card_id, account_id, card_type, issued_at`` of the cards that account owners hold."""
    owners = disp.where(F.col("type") == OWNER_DISPOSITION).select("disp_id", "account_id")
    cards = card.select("disp_id", "card_id", F.col("type").alias("card_type"), decode_compact_time("issued", "card issue time").alias("issued_at"))
    return cards.join(owners, "disp_id").drop("disp_id")


def granted_loans(loan: DataFrame) -> DataFrame:
    return loan.withColumn("granted", decode_compact_date("date", "loan grant date")).drop("date")


def booking_state(bookings: DataFrame, cards: DataFrame, loans: DataFrame) -> DataFrame:
    """``bookings`` (``trans_id, account_id, booking_date``) with the card and loan state known on their day.

    Cards and loans change the state from the day after their date on.  They and the
    bookings stand in one order per account, along which the state is carried.
    """
    events = cards.select(
        "account_id", F.date_add(F.to_date("issued_at"), 1).alias("day"), F.struct("issued_at", "card_id", "card_type").alias("card"),
    ).unionByName(loans.select(
        "account_id", F.date_add("granted", 1).alias("day"), F.struct("amount", "duration", "payments").alias("loan"),
    ), allowMissingColumns=True).withColumn("is_booking", F.lit(False))
    asked = bookings.select("trans_id", "account_id", F.col("booking_date").alias("day"), F.lit(True).alias("is_booking"))
    card, loan = F.col("card"), F.col("loan")
    known = running_max(asked.unionByName(events, allowMissingColumns=True), "account_id", ("day", "is_booking", "trans_id"), {
        "has_card": F.when(card.isNotNull(), 1), "latest": F.when(card["card_type"].isNotNull(), card), "has_loan": F.when(loan.isNotNull(), 1),
        "loan_amount": loan["amount"], "loan_duration_months": loan["duration"], "loan_payment": loan["payments"],
    })
    zero = {"has_card": "int", "has_loan": "int", "loan_amount": "double", "loan_duration_months": "int", "loan_payment": "double"}
    filled = {name: F.coalesce(F.col(name), F.lit(0)).cast(kind) for name, kind in zero.items()}
    return known.where("is_booking").select(
        "trans_id", "account_id", F.col("day").alias("booking_date"), filled["has_card"].alias("has_card"),
        F.coalesce("latest.card_type", F.lit("none")).alias("latest_card_type"), *(filled[n].alias(n) for n in list(zero)[1:]),
    )


def booking_state_asof_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Every booking with the card and loan state of its account as known on the booking day."""
    t = BankTables(spark, data_dir, settings.source_format)
    return booking_state(distinct_booking_rows(t.trans, ("trans_id", "account_id")), owner_cards(t.disp, t.card), granted_loans(t.loan))


def activity_around(operations: DataFrame, events: DataFrame, days: int) -> DataFrame:
    """``events`` (``product, event_id, account_id, event_date``) with the account's operations ``days`` days before and after.

    Operations are added up per account and day first, so an account with very many
    of them brings one row a day to the join.
    """
    daily = operations.groupBy("account_id", "booking_date").agg(F.count("*").alias("operations"), F.sum("amount").alias("amount"))
    spans = events.withColumns({"start": F.date_sub("event_date", days), "end": F.date_add("event_date", days)})
    found = interval_join(daily, spans, "account_id", "booking_date", "start", "end", 2 * days)
    after = F.col("booking_date") >= F.col("event_date")
    sums = found.groupBy("product", "event_id").agg(*(
        F.sum(F.when(when, F.col(value))).alias(f"{value}_{name}")
        for name, when in (("before", ~after), ("after", after)) for value in ("operations", "amount")
    ))
    zeros = {"operations": F.lit(0).cast("long"), "amount": F.lit(0.0)}
    return events.join(sums, ["product", "event_id"], "left").select(*events.columns, *(
        F.coalesce(f"{value}_{name}", zero).alias(f"{value}_{name}") for name in ("before", "after") for value, zero in zeros.items()
    ))


def activity_around_product_events_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Customer operations in the 90 days before and after each loan grant and owner-card issue."""
    t = BankTables(spark, data_dir, settings.source_format)
    operations = distinct_booking_rows(t.trans, ("trans_id", "account_id", "operation", "amount")).where(is_customer_operation())
    events = granted_loans(t.loan).select(
        F.lit("loan").alias("product"), F.col("loan_id").alias("event_id"), "account_id", F.col("granted").alias("event_date")
    ).union(owner_cards(t.disp, t.card).select(F.lit("card"), "card_id", "account_id", F.to_date("issued_at")))
    return activity_around(operations, events, settings.lookback_days)
