"""Project constants in one frozen settings object.

Every job reads its parameters from a ``Settings`` instance; ``DEFAULTS`` holds
the values the analysis is defined with.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Operation codes of customer-initiated bookings (cash withdrawal, outgoing
# transfer, card withdrawal, cash deposit), compared verbatim.
CUSTOMER_OPERATIONS = ("VYBER", "PREVOD NA UCET", "VYBER KARTOU", "VKLAD")
# The operation that standing orders are booked with.
TRANSFER_OPERATION = "PREVOD NA UCET"
# Every operation code the source system defines (the four above plus the
# incoming transfer).
KNOWN_OPERATIONS = ("VYBER", "VKLAD", "PREVOD NA UCET", "VYBER KARTOU", "PREVOD Z UCTU")
# Booking types: credit, debit and cash debit.
CREDIT_TYPE = "PRIJEM"
DEBIT_TYPES = ("VYDAJ", "VYBER")
OWNER_DISPOSITION = "OWNER"

# The eight source tables, in name order.
SOURCE_TABLES = ("account", "card", "client", "disp", "district", "loan", "order_table", "trans")

# Look-back windows relative to a snapshot s, as half-open day offsets
# [s - start, s - end): the 90-day window and its three 30-day bands.
WINDOWS = {
    "90d": (90, 0),
    "30d": (30, 0),
    "prev30d": (60, 30),
    "prevprev30d": (90, 60),
}
WINDOW_ORDER = ("90d", "30d", "prev30d", "prevprev30d")


@dataclass(frozen=True)
class Settings:
    first_snapshot: dt.date = dt.date(1997, 1, 1)
    last_snapshot: dt.date = dt.date(1998, 9, 1)
    lookback_days: int = 90
    outcome_days: int = 90
    min_customer_tx: int = 4
    label_multiplier: float = 0.60
    validation_start: dt.date = dt.date(1998, 1, 1)
    test_start: dt.date = dt.date(1998, 7, 1)
    target_fractions: tuple = (0.01, 0.05, 0.10, 0.15, 0.20, 0.25, 0.30)
    top_fraction: float = 0.10
    segment_quantile: float = 0.90
    contact_cost: float = 2.0
    save_rate: float = 0.20
    # Model hyper-parameters.
    gbt_step_size: float = 0.05
    gbt_iterations: int = 250
    gbt_max_depth: int = 5
    gbt_min_rows_per_leaf: int = 20
    rf_trees: int = 350
    rf_max_depth: int = 14
    rf_min_rows_per_leaf: int = 5
    logistic_inverse_strength: float = 0.1
    importance_repeats: int = 3
    bootstrap_replicates: int = 1000
    seed: int = 42
    # Format of the source tables: "parquet", or "delimited" for the bank's text files.
    source_format: str = "parquet"
    # Late arrival tolerated by the streaming jobs.
    stream_lateness_days: int = 60
    # Days without a customer operation that raise an alert.
    silent_days: int = 30
    profile_features: tuple = field(
        default=(
            "cash_withdrawals_90d",
            "outgoing_transfers_30d",
            "recency_days_prevprev30d",
            "unique_operations_90d",
            "customer_amount_90d",
            "incoming_amount_30d",
            "all_tx_count_90d",
            "cash_deposits_90d",
            "balance_change_30d",
            "account_age_days",
        )
    )


DEFAULTS = Settings()
