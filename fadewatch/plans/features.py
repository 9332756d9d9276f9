"""The feature table: one leakage-safe row per account and monthly snapshot.

Plan, for all 21 snapshots at once:

1. distinct bookings inside the reachable date span (row-group pruned scan,
   one hash shuffle on ``trans_id`` to drop repeated deliveries);
2. each booking expanded to the <= 6 snapshots whose windows hold it;
3. ONE aggregation keyed by ``(account_id, snapshot_date)`` computing, per
   30-day band of the look-back window and for the outcome window, every
   count, sum, extreme, last balance, day bitmask and operation bitmask.
   All aggregates are fixed-width and partially aggregated map-side, so the
   house account collapses to one row per snapshot before the shuffle;
4. the four windows (90d = union of the three bands) are folded from the
   bands as plain column arithmetic;
5. eligibility (>= 4 customer operations in 90 days), the per-snapshot exact
   median of the future/past ratio and the label, taken BEFORE the
   account-open filter;
6. slowly changing account attributes as of each snapshot (account, owner
   cards and loans strictly before ``s``), joined on the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fadewatch.config import CREDIT_TYPE, DEBIT_TYPES, DEFAULTS, OWNER_DISPOSITION, WINDOW_ORDER, Settings
from fadewatch.functions.dates import decode_compact_date, decode_compact_time
from fadewatch.functions.numeric import safe_ratio
from fadewatch.plans.bookings import distinct_booking_rows, is_customer_operation
from fadewatch.plans.snapshots import booking_snapshot_pairs, booking_span, snapshots_after, split_of
from fadewatch.sources.tables import BankTables

# The look-back window is cut into three 30-day bands, by days before s.
BANDS = {"30d": (1, 30), "prev30d": (31, 60), "prevprev30d": (61, 90)}
BAND_ORDER = ("30d", "prev30d", "prevprev30d")
# Operation codes -> bit of the operation bitmask.
OPERATION_BITS = {"VYBER": 0, "PREVOD NA UCET": 1, "VYBER KARTOU": 2, "VKLAD": 3}
# The latest booking of a band is found with one decimal key: the day times this, plus the booking id.
_DAY_STEP = 1 << 64

TX_MEASURES = (
    "all_tx_count", "total_amount", "mean_amount", "max_amount", "mean_balance", "min_balance",
    "max_balance", "last_balance", "incoming_count", "outgoing_count", "incoming_amount", "outgoing_amount",
)
CUSTOMER_MEASURES = (
    "customer_tx_count", "active_days", "unique_operations", "cash_withdrawals", "card_withdrawals",
    "outgoing_transfers", "cash_deposits", "customer_amount",
)
STATIC_FEATURES = (
    "district_id", "frequency", "account_age_days", "has_card", "latest_card_type", "has_loan",
    "loan_amount", "loan_duration_months", "loan_payment",
)
RECENCY_FEATURES = tuple(f"recency_days_{w}" for w in WINDOW_ORDER)
DERIVED_FEATURES = (
    "tx_count_change_30d", "tx_count_change_pct_30d", "tx_count_recent_vs_90d_share", "amount_change_pct_30d",
    "balance_change_30d", "incoming_outgoing_ratio_90d", "failed_like_balance_pressure",
)
WINDOW_FEATURES = tuple(f"{m}_{w}" for w in WINDOW_ORDER for m in TX_MEASURES + CUSTOMER_MEASURES)
FEATURES = STATIC_FEATURES + WINDOW_FEATURES + RECENCY_FEATURES + DERIVED_FEATURES
CATEGORICAL_FEATURES = ("district_id", "frequency", "latest_card_type")
NUMERIC_FEATURES = tuple(f for f in FEATURES if f not in CATEGORICAL_FEATURES)
ID_COLUMNS = ("account_id", "snapshot_date", "split", "target_disengaged")
INTEGER_MEASURES = {
    "all_tx_count", "incoming_count", "outgoing_count", "customer_tx_count", "active_days", "unique_operations",
    "cash_withdrawals", "card_withdrawals", "outgoing_transfers", "cash_deposits",
}


# ---------------------------------------------------------------- bookings --

def snapshot_bookings(trans: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Distinct bookings in the span any snapshot window reaches, with flags."""
    start, end = booking_span(settings)
    b = distinct_booking_rows(trans, ("trans_id", "account_id", "type", "operation", "amount", "balance"), start, end)
    return b.withColumn("is_customer", is_customer_operation())


def _band_aggregates(band: str, lo: int, hi: int) -> list[Column]:
    k = F.col("days_before")
    inb = (k >= lo) & (k <= hi)
    cust = inb & F.col("is_customer")
    bal = inb & F.col("balance").isNotNull()
    amount, balance, op = F.col("amount"), F.col("balance"), F.col("operation")
    last_key = F.expr(f"cast({hi} - days_before as decimal(3, 0)) * {_DAY_STEP}BD + cast(trans_id as decimal(20, 0))")
    op_bit = F.coalesce(*[F.when(op == F.lit(code), F.lit(1 << bit)) for code, bit in OPERATION_BITS.items()])
    day_bit = F.expr(f"shiftleft(1L, days_before - {lo})")
    def a(c: Column, name: str) -> Column:
        return c.alias(f"{name}__{band}")

    return [
        a(F.count_if(inb), "n"),
        a(F.sum(F.when(inb, amount)), "amount_sum"),
        a(F.max(F.when(inb, amount)), "amount_max"),
        a(F.count_if(bal), "balance_n"),
        a(F.sum(F.when(bal, balance)), "balance_sum"),
        a(F.min(F.when(bal, balance)), "balance_min"),
        a(F.max(F.when(bal, balance)), "balance_max"),
        a(F.max_by(F.when(bal, balance), F.when(bal, last_key)), "balance_last"),
        a(F.max(F.when(bal, last_key)), "balance_key"),
        a(F.count_if(inb & (F.col("type") == CREDIT_TYPE)), "in_n"),
        a(F.sum(F.when(inb & (F.col("type") == CREDIT_TYPE), amount)), "in_sum"),
        a(F.count_if(inb & F.col("type").isin(*DEBIT_TYPES)), "out_n"),
        a(F.sum(F.when(inb & F.col("type").isin(*DEBIT_TYPES), amount)), "out_sum"),
        a(F.count_if(cust), "c_n"),
        a(F.bit_or(F.when(cust, day_bit)), "c_days"),
        a(F.bit_or(F.when(cust, op_bit)), "c_ops"),
        a(F.count_if(cust & (op == "VYBER")), "c_cash_w"),
        a(F.count_if(cust & (op == "VYBER KARTOU")), "c_card_w"),
        a(F.count_if(cust & (op == "PREVOD NA UCET")), "c_out_tr"),
        a(F.count_if(cust & (op == "VKLAD")), "c_cash_d"),
        a(F.sum(F.when(cust, amount)), "c_sum"),
        a(F.min(F.when(cust, k)), "c_recency"),
    ]


def band_activity(bookings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The single keyed aggregation: per (account, snapshot) and band, plus the
    outcome-window customer count and the look-back booking count."""
    pairs = booking_snapshot_pairs(bookings, settings)
    k = F.col("days_before")
    future = (k <= 0) & (k > -settings.outcome_days)
    aggs = [agg for band in BAND_ORDER for agg in _band_aggregates(band, *BANDS[band])]
    aggs += [
        F.count_if(future & F.col("is_customer")).alias("future_customer_tx_count"),
        F.count_if(future).alias("bookings_future"),
    ]
    return pairs.groupBy("account_id", "snapshot_date").agg(*aggs)


def _z(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def _zd(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def _window_columns(bands: tuple[str, ...], w: str) -> list[Column]:
    """The 20 window measures of window ``w`` folded from its bands."""
    def b(name: str) -> list[Column]:
        return [F.col(f"{name}__{x}") for x in bands]

    def add(cols: list[Column]) -> Column:
        total = _z(cols[0])
        for c in cols[1:]:
            total = total + _z(c)
        return total

    n, amount = add(b("n")), add([_zd(c) for c in b("amount_sum")])
    bal_n, bal_sum = add(b("balance_n")), add([_zd(c) for c in b("balance_sum")])

    def fold(cols, fn):
        return cols[0] if len(cols) == 1 else fn(*cols)

    def days(x: str) -> Column:
        return F.bit_count(_z(F.col(f"c_days__{x}")))

    ops = fold([_z(c) for c in b("c_ops")], lambda *cs: _bitor(cs))
    out = {
        "all_tx_count": n.cast("bigint"),
        "total_amount": amount,
        "mean_amount": F.when(n > 0, amount / n).otherwise(F.lit(0.0)),
        "max_amount": _zd(fold(b("amount_max"), F.greatest)),
        "mean_balance": F.when(bal_n > 0, bal_sum / bal_n).otherwise(F.lit(0.0)),
        "min_balance": _zd(fold(b("balance_min"), F.least)),
        "max_balance": _zd(fold(b("balance_max"), F.greatest)),
        "last_balance": _zd(fold(b("balance_last"), F.coalesce)),
        "incoming_count": add(b("in_n")).cast("bigint"),
        "outgoing_count": add(b("out_n")).cast("bigint"),
        "incoming_amount": add([_zd(c) for c in b("in_sum")]),
        "outgoing_amount": add([_zd(c) for c in b("out_sum")]),
        "customer_tx_count": add(b("c_n")).cast("bigint"),
        "active_days": add([days(x) for x in bands]).cast("bigint"),
        "unique_operations": F.bit_count(ops).cast("bigint"),
        "cash_withdrawals": add(b("c_cash_w")).cast("bigint"),
        "card_withdrawals": add(b("c_card_w")).cast("bigint"),
        "outgoing_transfers": add(b("c_out_tr")).cast("bigint"),
        "cash_deposits": add(b("c_cash_d")).cast("bigint"),
        "customer_amount": add([_zd(c) for c in b("c_sum")]),
    }
    cols = [out[m].alias(f"{m}_{w}") for m in TX_MEASURES + CUSTOMER_MEASURES]
    cols.append(bal_n.cast("bigint").alias(f"balance_rows_{w}"))
    recency = fold(b("c_recency"), F.least)
    cols.append(F.greatest(F.coalesce(recency, F.lit(999)), F.lit(0)).cast("int").alias(f"recency_days_{w}"))
    return cols


def _bitor(cols) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out.bitwiseOR(c)
    return out


WINDOW_BANDS = {"90d": BAND_ORDER, "30d": ("30d",), "prev30d": ("prev30d",), "prevprev30d": ("prevprev30d",)}


def window_features(bands: DataFrame) -> DataFrame:
    """Wide per-(account, snapshot) window measures, recency and label inputs."""
    cols = [F.col("account_id"), F.col("snapshot_date")]
    for w in WINDOW_ORDER:
        cols += _window_columns(WINDOW_BANDS[w], w)
    cols += [F.col("future_customer_tx_count").cast("bigint").alias("future_customer_tx_count"),
             F.col("bookings_future").cast("bigint").alias("bookings_future")]
    return bands.select(*cols)


def add_derived(df: DataFrame) -> DataFrame:
    """Trend and pressure features from zero-filled window measures."""
    c = F.col
    change = c("customer_tx_count_30d") - c("customer_tx_count_prev30d")
    return df.select(
        "*",
        change.cast("bigint").alias("tx_count_change_30d"),
        safe_ratio(change, c("customer_tx_count_prev30d")).alias("tx_count_change_pct_30d"),
        safe_ratio(c("customer_tx_count_30d"), c("customer_tx_count_90d")).alias("tx_count_recent_vs_90d_share"),
        safe_ratio(c("customer_amount_30d") - c("customer_amount_prev30d"), c("customer_amount_prev30d")).alias(
            "amount_change_pct_30d"),
        (c("last_balance_30d") - c("last_balance_prev30d")).alias("balance_change_30d"),
        safe_ratio(c("incoming_amount_90d"), c("outgoing_amount_90d")).alias("incoming_outgoing_ratio_90d"),
        (c("min_balance_90d") < 0).cast("int").alias("failed_like_balance_pressure"),
    )


# ----------------------------------------------------------- eligibility --

def eligible_rows(windows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return windows.where(F.col("customer_tx_count_90d") >= settings.min_customer_tx)


def exact_median_by(df: DataFrame, group: str, value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values
    when the count is even).  Works on the distinct values of each group with
    their counts, so a group's task holds distinct values, not rows."""
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(value)
    ranked = counts.select(
        group, value, "_n",
        (F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_total"),
    )
    lo = F.floor((F.col("_total") - 1) / 2)
    hi = F.floor(F.col("_total") / 2)

    def holds(pos: Column) -> Column:
        return (F.col("_before") <= pos) & (pos < F.col("_before") + F.col("_n"))

    return ranked.groupBy(group).agg(
        ((F.max(F.when(holds(lo), F.col(value))) + F.max(F.when(holds(hi), F.col(value)))) / 2.0).alias(out)
    )


def label_rows(eligible: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the future/past ratio, the snapshot's median ratio and the label.
    The median is over all eligible rows of the snapshot, opening dates ignored."""
    ratio = (F.col("future_customer_tx_count").cast("double") / F.col("customer_tx_count_90d").cast("double"))
    with_ratio = eligible.withColumn("future_past_ratio", ratio)
    medians = exact_median_by(with_ratio, "snapshot_date", "future_past_ratio", "seasonal_median")
    # 21 rows, one per grid snapshot: bounded by the configuration, not the data.
    labelled = with_ratio.join(F.broadcast(medians), "snapshot_date")
    target = (F.col("future_past_ratio") <= F.col("seasonal_median") * F.lit(float(settings.label_multiplier)))
    return labelled.withColumn("target_disengaged", target.cast("int"))


# ---------------------------------------------------------------- static --

def accounts_asof(account: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per account and grid snapshot after its opening date."""
    opened = account.select("account_id", "district_id", "frequency",
                            decode_compact_date("date", "account opening date").alias("account_open_date"))
    return opened.withColumn("snapshot_date", F.explode(snapshots_after(F.col("account_open_date"), settings)))


def card_state(account: DataFrame, disp: DataFrame, card: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """has_card / latest_card_type per account row opened before each snapshot."""
    owners = disp.where(F.col("type") == OWNER_DISPOSITION).select("disp_id", "account_id")
    cards = card.select("disp_id", "card_id", F.col("type").alias("card_type"),
                        decode_compact_time("issued", "card issue time").alias("issued_at"))
    owned = cards.join(owners, "disp_id")
    per_snapshot = owned.withColumn(
        "snapshot_date", F.explode(snapshots_after(F.to_date("issued_at"), settings, inclusive=False))
    ).where(F.col("issued_at") < F.col("snapshot_date").cast("timestamp_ntz"))
    state = per_snapshot.groupBy("account_id", "snapshot_date").agg(
        F.max_by(F.col("card_type"), F.when(F.col("card_type").isNotNull(),
                                            F.struct("issued_at", "card_id"))).alias("latest_card_type"),
    )
    base = accounts_asof(account, settings).select("account_id", "snapshot_date")
    return base.join(state.withColumn("has_card", F.lit(1)), ["account_id", "snapshot_date"], "left").select(
        "account_id", "snapshot_date",
        F.coalesce("has_card", F.lit(0)).alias("has_card"),
        F.coalesce("latest_card_type", F.lit("none")).alias("latest_card_type"),
    )


def loan_state(account: DataFrame, loan: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Loan maxima per account row opened before each snapshot (loans granted before it)."""
    loans = loan.select("account_id", "amount", "duration", "payments",
                        decode_compact_date("date", "loan grant date").alias("granted"))
    per_snapshot = loans.withColumn("snapshot_date", F.explode(snapshots_after(F.col("granted"), settings)))
    state = per_snapshot.groupBy("account_id", "snapshot_date").agg(
        F.max("amount").alias("loan_amount"),
        F.max("duration").alias("loan_duration_months"),
        F.max("payments").alias("loan_payment"),
    )
    base = accounts_asof(account, settings).select("account_id", "snapshot_date")
    return base.join(state.withColumn("has_loan", F.lit(1)), ["account_id", "snapshot_date"], "left").select(
        "account_id", "snapshot_date",
        F.coalesce("has_loan", F.lit(0)).alias("has_loan"),
        F.coalesce("loan_amount", F.lit(0.0)).alias("loan_amount"),
        F.coalesce("loan_duration_months", F.lit(0)).cast("int").alias("loan_duration_months"),
        F.coalesce("loan_payment", F.lit(0.0)).alias("loan_payment"),
    )


def static_features(tables: BankTables, settings: Settings = DEFAULTS) -> DataFrame:
    """Account attributes, age, card and loan state at every snapshot after opening."""
    acc = accounts_asof(tables.account, settings).select(
        "account_id", "snapshot_date", "district_id", "frequency",
        F.datediff("snapshot_date", "account_open_date").cast("int").alias("account_age_days"),
    )
    keys = ["account_id", "snapshot_date"]
    cards = card_state(tables.account, tables.disp, tables.card, settings)
    loans = loan_state(tables.account, tables.loan, settings)
    return acc.join(cards, keys, "left").join(loans, keys, "left").select("account_id", "snapshot_date",
                                                                            *STATIC_FEATURES)


# ------------------------------------------------------------- assembled --

class FeaturePlan:
    """The stages of the feature build for one data folder, built lazily once.

    ``windows`` may hold window features that were built elsewhere."""

    def __init__(self, tables: BankTables, settings: Settings = DEFAULTS, windows: DataFrame | None = None):
        self.tables = tables
        self.settings = settings
        self._windows = windows
        self._labels = None
        self._static = None
        self._dataset = None

    @property
    def bookings(self) -> DataFrame:
        return snapshot_bookings(self.tables.trans, self.settings)

    @property
    def windows(self) -> DataFrame:
        """Window features per (account, snapshot), stored once per data folder
        and settings: the labels use them twice (each row and its snapshot's
        median), and without a stored copy each use would rescan and reshuffle
        the bookings."""
        if self._windows is None:
            from fadewatch.sources.store import TableStore

            store = TableStore(self.tables.spark, self.tables.data_dir, self.settings)
            self._windows = store.cached(
                "window_aggregates",
                lambda: add_derived(window_features(band_activity(self.bookings, self.settings))))
        return self._windows

    @property
    def labels(self) -> DataFrame:
        if self._labels is None:
            self._labels = label_rows(eligible_rows(self.windows, self.settings), self.settings)
        return self._labels

    @property
    def static(self) -> DataFrame:
        if self._static is None:
            self._static = static_features(self.tables, self.settings)
        return self._static

    @property
    def dataset(self) -> DataFrame:
        if self._dataset is None:
            joined = self.labels.join(self.static, ["account_id", "snapshot_date"], "inner")
            self._dataset = joined.select(
                "account_id", "snapshot_date", split_of(F.col("snapshot_date"), self.settings).alias("split"),
                "target_disengaged", *FEATURES,
            )
        return self._dataset


LABEL_COLUMNS = ("account_id", "snapshot_date", "customer_tx_count_90d", "future_customer_tx_count",
                 "future_past_ratio", "seasonal_median", "target_disengaged")


def feature_plan(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> FeaturePlan:
    return FeaturePlan(BankTables(spark, data_dir, settings.source_format), settings)


def feature_table(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The feature table as a stored table (built once per data folder and code
    version, partitioned by split and snapshot), for the jobs that consume it."""
    from fadewatch.sources.store import TableStore

    store = TableStore(spark, data_dir, settings)
    stored = store.cached("feature_dataset", lambda: feature_plan(spark, data_dir, settings).dataset,
                          partition_by=("split", "snapshot_date"))
    return stored.select(*ID_COLUMNS, *FEATURES)
