"""Declared schemas of the source tables and of the log of booking deliveries (no inference anywhere)."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "trans": _schema(
        ("trans_id", L), ("account_id", L), ("date", I), ("type", S), ("operation", S),
        ("amount", D), ("balance", D), ("k_symbol", S), ("partner_bank", S), ("partner_account", S),
    ),
    "delivery": _schema(("delivery_id", L), ("trans_id", L), ("received", I)),
    "account": _schema(("account_id", L), ("district_id", L), ("frequency", S), ("date", I)),
    "client": _schema(("client_id", L), ("birth_number", L), ("district_id", L)),
    "disp": _schema(("disp_id", L), ("client_id", L), ("account_id", L), ("type", S)),
    "card": _schema(("card_id", L), ("disp_id", L), ("type", S), ("issued", S)),
    "loan": _schema(
        ("loan_id", L), ("account_id", L), ("date", I), ("amount", D), ("duration", I),
        ("payments", D), ("status", S),
    ),
    "order_table": _schema(
        ("order_id", L), ("account_id", L), ("bank_to", S), ("account_to", S), ("amount", D),
        ("k_symbol", S),
    ),
    "district": _schema(
        ("district_id", L), ("district_name", S), ("region", S), ("inhabitants", L), ("n_cities", I),
        ("urban_ratio", D), ("avg_salary", I), ("unemployment_95", D), ("unemployment_96", D),
        ("crimes_95", L), ("crimes_96", L),
    ),
}

# Compact date / time columns that must decode, per table.
COMPACT_DATES = {"trans": ("date",), "account": ("date",), "loan": ("date",)}
COMPACT_TIMES = {"card": ("issued",)}
