"""Reference SQL (DuckDB dialect) for the feature build.

Written as a per-snapshot range join of bookings with the snapshot grid and
one grouped aggregate per window - a deliberately different formulation from
the Spark plan, so that agreement between the two is meaningful.
"""

from fadewatch.plans.profiling_sql import compact_date

CUSTOMER_OPS = "('VYBER', 'PREVOD NA UCET', 'VYBER KARTOU', 'VKLAD')"

# Windows as (name, days back from s to the start, days back to the end).
WINDOW_SPECS = (("90d", 90, 0), ("30d", 30, 0), ("prev30d", 60, 30), ("prevprev30d", 90, 60))

TX_MEASURES_SQL = (
    ("all_tx_count", "CAST(COUNT(b.trans_id) AS BIGINT)"),
    ("total_amount", "COALESCE(SUM(b.amount), 0)"),
    ("mean_amount", "COALESCE(AVG(b.amount), 0)"),
    ("max_amount", "COALESCE(MAX(b.amount), 0)"),
    ("mean_balance", "COALESCE(AVG(b.balance), 0)"),
    ("min_balance", "COALESCE(MIN(b.balance), 0)"),
    ("max_balance", "COALESCE(MAX(b.balance), 0)"),
    ("last_balance", "COALESCE(arg_max(b.balance, strftime(b.d, '%Y%m%d') || lpad(CAST(b.trans_id AS VARCHAR), 20, '0')) "
                     "FILTER (WHERE b.balance IS NOT NULL), 0)"),
    ("incoming_count", "CAST(COUNT(b.trans_id) FILTER (WHERE b.type = 'PRIJEM') AS BIGINT)"),
    ("outgoing_count", "CAST(COUNT(b.trans_id) FILTER (WHERE b.type IN ('VYDAJ', 'VYBER')) AS BIGINT)"),
    ("incoming_amount", "COALESCE(SUM(b.amount) FILTER (WHERE b.type = 'PRIJEM'), 0)"),
    ("outgoing_amount", "COALESCE(SUM(b.amount) FILTER (WHERE b.type IN ('VYDAJ', 'VYBER')), 0)"),
)
CUSTOMER_MEASURES_SQL = (
    ("customer_tx_count", "CAST(COUNT(b.trans_id) FILTER (WHERE b.is_c) AS BIGINT)"),
    ("active_days", "CAST(COUNT(DISTINCT b.d) FILTER (WHERE b.is_c) AS BIGINT)"),
    ("unique_operations", "CAST(COUNT(DISTINCT b.operation) FILTER (WHERE b.is_c) AS BIGINT)"),
    ("cash_withdrawals", "CAST(COUNT(b.trans_id) FILTER (WHERE b.is_c AND b.operation = 'VYBER') AS BIGINT)"),
    ("card_withdrawals", "CAST(COUNT(b.trans_id) FILTER (WHERE b.is_c AND b.operation = 'VYBER KARTOU') AS BIGINT)"),
    ("outgoing_transfers", "CAST(COUNT(b.trans_id) FILTER (WHERE b.is_c AND b.operation = 'PREVOD NA UCET') AS BIGINT)"),
    ("cash_deposits", "CAST(COUNT(b.trans_id) FILTER (WHERE b.is_c AND b.operation = 'VKLAD') AS BIGINT)"),
    ("customer_amount", "COALESCE(SUM(b.amount) FILTER (WHERE b.is_c), 0)"),
)
RECENCY_SQL = ("CAST(GREATEST(COALESCE(date_diff('day', MAX(b.d) FILTER (WHERE b.is_c), r.snapshot_date), 999), 0)"
               " AS INTEGER)")

_MEASURES = TX_MEASURES_SQL + CUSTOMER_MEASURES_SQL


def _window_pivot() -> str:
    cols = []
    for w, _, _ in WINDOW_SPECS:
        for name, _ in _MEASURES:
            cols.append(f"MAX({name}) FILTER (WHERE wname = '{w}') AS {name}_{w}")
        cols.append(f"MAX(recency) FILTER (WHERE wname = '{w}') AS recency_days_{w}")
    return ",\n       ".join(cols)


_WINDOW_VALUES = ", ".join(f"('{w}', {a}, {b})" for w, a, b in WINDOW_SPECS)

FEATURE_CTES = f"""
grid AS (
    SELECT CAST(s AS DATE) AS snapshot_date,
           CASE WHEN s < DATE '1998-01-01' THEN 'train' WHEN s < DATE '1998-07-01' THEN 'validation'
                ELSE 'test' END AS split
    FROM generate_series(DATE '1997-01-01', DATE '1998-09-01', INTERVAL 1 MONTH) g(s)
),
b AS (
    SELECT trans_id, account_id, {compact_date('date')} AS d, type, operation, amount, balance,
           COALESCE(operation IN {CUSTOMER_OPS}, false) AS is_c
    FROM (SELECT DISTINCT * FROM trans) t
),
past AS (
    SELECT g.snapshot_date, b.account_id, COUNT(*) FILTER (WHERE b.is_c) AS c90
    FROM grid g JOIN b ON b.d >= g.snapshot_date - 90 AND b.d < g.snapshot_date
    GROUP BY g.snapshot_date, b.account_id
),
fut AS (
    SELECT g.snapshot_date, b.account_id, COUNT(*) FILTER (WHERE b.is_c) AS cf
    FROM grid g JOIN b ON b.d >= g.snapshot_date AND b.d < g.snapshot_date + 90
    GROUP BY g.snapshot_date, b.account_id
),
ratios AS MATERIALIZED (
    SELECT p.account_id, p.snapshot_date, CAST(p.c90 AS BIGINT) AS customer_tx_count_90d,
           CAST(COALESCE(f.cf, 0) AS BIGINT) AS future_customer_tx_count,
           CAST(COALESCE(f.cf, 0) AS DOUBLE) / CAST(p.c90 AS DOUBLE) AS future_past_ratio
    FROM past p LEFT JOIN fut f ON f.account_id = p.account_id AND f.snapshot_date = p.snapshot_date
    WHERE p.c90 >= 4
),
medians AS MATERIALIZED (
    SELECT snapshot_date, median(future_past_ratio) AS seasonal_median FROM ratios GROUP BY snapshot_date
),
labels AS MATERIALIZED (
    SELECT r.*, m.seasonal_median,
           CAST(r.future_past_ratio <= m.seasonal_median * CAST(0.6 AS DOUBLE) AS INTEGER) AS target_disengaged
    FROM ratios r JOIN medians m USING (snapshot_date)
),
acc AS (
    SELECT account_id, district_id, frequency, {compact_date('date')} AS open_date FROM account
),
acc_asof AS (
    SELECT a.account_id, g.snapshot_date, a.district_id, a.frequency,
           CAST(date_diff('day', a.open_date, g.snapshot_date) AS INTEGER) AS account_age_days
    FROM acc a JOIN grid g ON a.open_date < g.snapshot_date
),
owner_cards AS (
    SELECT d.account_id, c.card_id, c.type AS card_type,
           strptime(CASE WHEN CAST(substr(c.issued, 1, 2) AS INTEGER) >= 69 THEN '19' ELSE '20' END || c.issued,
                    '%Y%m%d %H:%M:%S') AS issued_at
    FROM card c JOIN disp d ON d.disp_id = c.disp_id WHERE d.type = 'OWNER'
),
card_asof AS (
    SELECT a.account_id, a.snapshot_date,
           CAST(COUNT(oc.card_id) > 0 AS INTEGER) AS has_card,
           COALESCE(arg_max(oc.card_type, strftime(oc.issued_at, '%Y%m%d%H%M%S') || lpad(CAST(oc.card_id AS VARCHAR), 20, '0'))
                    FILTER (WHERE oc.card_type IS NOT NULL), 'none') AS latest_card_type
    FROM acc_asof a LEFT JOIN owner_cards oc
      ON oc.account_id = a.account_id AND oc.issued_at < CAST(a.snapshot_date AS TIMESTAMP)
    GROUP BY a.account_id, a.snapshot_date
),
loan_asof AS (
    SELECT a.account_id, a.snapshot_date,
           CAST(COUNT(l.loan_id) > 0 AS INTEGER) AS has_loan,
           CAST(COALESCE(MAX(l.amount), 0) AS DOUBLE) AS loan_amount,
           CAST(COALESCE(MAX(l.duration), 0) AS INTEGER) AS loan_duration_months,
           CAST(COALESCE(MAX(l.payments), 0) AS DOUBLE) AS loan_payment
    FROM acc_asof a LEFT JOIN loan l
      ON l.account_id = a.account_id AND {compact_date('l.date')} < a.snapshot_date
    GROUP BY a.account_id, a.snapshot_date
),
static AS (
    SELECT a.account_id, a.snapshot_date, a.district_id, a.frequency, a.account_age_days,
           c.has_card, c.latest_card_type, l.has_loan, l.loan_amount, l.loan_duration_months, l.loan_payment
    FROM acc_asof a
    JOIN card_asof c USING (account_id, snapshot_date)
    JOIN loan_asof l USING (account_id, snapshot_date)
),
rows AS MATERIALIZED (
    SELECT lb.*, s.district_id, s.frequency, s.account_age_days, s.has_card, s.latest_card_type, s.has_loan,
           s.loan_amount, s.loan_duration_months, s.loan_payment
    FROM labels lb JOIN static s USING (account_id, snapshot_date)
),
windows(wname, a, e) AS (VALUES {_WINDOW_VALUES}),
win_long AS (
    SELECT r.account_id, r.snapshot_date, w.wname,
           {", ".join(f"{expr} AS {name}" for name, expr in _MEASURES)},
           {RECENCY_SQL} AS recency,
           CAST(COUNT(b.balance) AS BIGINT) AS balance_rows
    FROM rows r CROSS JOIN windows w
    LEFT JOIN b ON b.account_id = r.account_id AND b.d >= r.snapshot_date - w.a AND b.d < r.snapshot_date - w.e
    GROUP BY r.account_id, r.snapshot_date, w.wname
),
win AS (
    SELECT account_id, snapshot_date,
       {_window_pivot()}
    FROM win_long GROUP BY account_id, snapshot_date
),
derived AS (
    SELECT account_id, snapshot_date,
           customer_tx_count_30d - customer_tx_count_prev30d AS tx_count_change_30d,
           CASE WHEN customer_tx_count_prev30d = 0 THEN 0.0
                ELSE (customer_tx_count_30d - customer_tx_count_prev30d) / CAST(customer_tx_count_prev30d AS DOUBLE) END
               AS tx_count_change_pct_30d,
           CASE WHEN customer_tx_count_90d = 0 THEN 0.0
                ELSE customer_tx_count_30d / CAST(customer_tx_count_90d AS DOUBLE) END AS tx_count_recent_vs_90d_share,
           CASE WHEN customer_amount_prev30d = 0 THEN 0.0
                ELSE (customer_amount_30d - customer_amount_prev30d) / customer_amount_prev30d END AS amount_change_pct_30d,
           last_balance_30d - last_balance_prev30d AS balance_change_30d,
           CASE WHEN outgoing_amount_90d = 0 THEN 0.0 ELSE incoming_amount_90d / outgoing_amount_90d END
               AS incoming_outgoing_ratio_90d,
           CAST(min_balance_90d < 0 AS INTEGER) AS failed_like_balance_pressure
    FROM win
),
feature_dataset AS MATERIALIZED (
    SELECT r.account_id, r.snapshot_date, g.split, r.target_disengaged,
           r.district_id, r.frequency, r.account_age_days, r.has_card, r.latest_card_type, r.has_loan,
           r.loan_amount, r.loan_duration_months, r.loan_payment,
           w.* EXCLUDE (account_id, snapshot_date),
           d.* EXCLUDE (account_id, snapshot_date)
    FROM rows r JOIN grid g USING (snapshot_date)
    JOIN win w USING (account_id, snapshot_date)
    JOIN derived d USING (account_id, snapshot_date)
)
"""


def with_features(select_sql: str, extra_ctes: str = "") -> str:
    """A statement over the feature CTEs (``feature_dataset``, ``labels``, ``static`` ...)
    and optional further CTEs."""
    more = f", {extra_ctes}" if extra_ctes else ""
    return f"WITH {FEATURE_CTES}{more}\n{select_sql}"


SNAPSHOT_GRID_SQL = """
SELECT CAST(s AS DATE) AS snapshot_date, CAST(s AS DATE) - 90 AS w90_start, CAST(s AS DATE) - 60 AS prev30_start,
       CAST(s AS DATE) - 30 AS w30_start, CAST(s AS DATE) + 90 AS outcome_end,
       CASE WHEN s < DATE '1998-01-01' THEN 'train' WHEN s < DATE '1998-07-01' THEN 'validation' ELSE 'test' END
           AS split
FROM generate_series(DATE '1997-01-01', DATE '1998-09-01', INTERVAL 1 MONTH) g(s)
"""

TX_SNAPSHOT_PAIRS_SQL = with_features("""
SELECT b.account_id, g.snapshot_date,
       CAST(COUNT(*) FILTER (WHERE b.d < g.snapshot_date) AS BIGINT) AS bookings_past,
       CAST(COUNT(*) FILTER (WHERE b.d >= g.snapshot_date) AS BIGINT) AS bookings_future
FROM grid g JOIN b ON b.d >= g.snapshot_date - 90 AND b.d < g.snapshot_date + 90
GROUP BY b.account_id, g.snapshot_date
""")

ELIGIBLE_ACCOUNTS_SQL = with_features(
    "SELECT account_id, snapshot_date, customer_tx_count_90d FROM ratios")

DISENGAGEMENT_LABELS_SQL = with_features("""
SELECT account_id, snapshot_date, customer_tx_count_90d, future_customer_tx_count, future_past_ratio,
       seasonal_median, target_disengaged
FROM labels
""")

CARD_STATE_ASOF_SQL = with_features("SELECT account_id, snapshot_date, has_card, latest_card_type FROM card_asof")

LOAN_STATE_ASOF_SQL = with_features(
    "SELECT account_id, snapshot_date, has_loan, loan_amount, loan_duration_months, loan_payment FROM loan_asof")

STATIC_ACCOUNT_FEATURES_SQL = with_features("""
SELECT account_id, snapshot_date, district_id, frequency, account_age_days, has_card, latest_card_type,
       has_loan, loan_amount, loan_duration_months, loan_payment
FROM rows
""")

WINDOW_TX_FEATURES_SQL = with_features(
    "SELECT account_id, snapshot_date, wname AS \"window\", " + ", ".join(n for n, _ in TX_MEASURES_SQL) + " FROM win_long")

WINDOW_CUSTOMER_FEATURES_SQL = with_features(
    "SELECT account_id, snapshot_date, wname AS \"window\", " + ", ".join(n for n, _ in CUSTOMER_MEASURES_SQL) + " FROM win_long")

RECENCY_FEATURES_SQL = with_features("""
SELECT account_id, snapshot_date, recency_days_90d, recency_days_30d, recency_days_prev30d, recency_days_prevprev30d
FROM win
""")

DERIVED_TREND_FEATURES_SQL = with_features("SELECT * FROM derived")

FEATURE_DATASET_SQL = with_features("SELECT * FROM feature_dataset")

SPLIT_SUMMARY_SQL = with_features("""
SELECT split, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(target_disengaged) AS BIGINT) AS positives,
       SUM(target_disengaged) / CAST(COUNT(*) AS DOUBLE) AS positive_rate
FROM feature_dataset GROUP BY split
""")

SNAPSHOT_SUMMARY_SQL = with_features("""
SELECT f.snapshot_date, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(f.target_disengaged) AS BIGINT) AS positives,
       SUM(f.target_disengaged) / CAST(COUNT(*) AS DOUBLE) AS positive_rate,
       CAST(ANY_VALUE(e.n) AS BIGINT) AS eligible_before_open_filter
FROM feature_dataset f JOIN (SELECT snapshot_date, COUNT(*) AS n FROM labels GROUP BY snapshot_date) e
  USING (snapshot_date)
GROUP BY f.snapshot_date ORDER BY f.snapshot_date
""")

DATASET_SUMMARY_SQL = with_features("""
SELECT CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT account_id) AS BIGINT) AS accounts,
       CAST(COUNT(DISTINCT snapshot_date) AS BIGINT) AS snapshots, CAST(100 AS INTEGER) AS feature_count
FROM feature_dataset
""")
