"""Explicit Spark schemas for every stored table and landed feed.

Nothing is inferred: feeds are read with these nested schemas, and every
pipeline output is cast back to the stored column types.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
"""Amount in the transaction currency."""
BASE_MONEY = T.DecimalType(18, 2)
"""Amount in the base currency (EUR), in cents."""
RATE = T.DecimalType(18, 8)
"""EUR per unit of a currency."""

BASE_CURRENCY = "EUR"


def _fields(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Stored ledger tables -------------------------------------------------------

LEDGER_TXNS = _fields(
    ("ledger_id", T.LongType()),
    ("transaction_id", T.LongType()),
    ("txn_date", T.DateType()),
    ("group_id", T.LongType()),
    ("subcategory_id", T.IntegerType()),
    ("description", T.StringType()),
    ("currency", T.StringType()),
    ("repeat_interval", T.StringType()),
    ("updated_at", T.TimestampNTZType()),
)

LEDGER_SHARES = _fields(
    ("ledger_id", T.LongType()),
    ("transaction_id", T.LongType()),
    ("item_id", T.LongType()),
    ("user_id", T.LongType()),
    ("amount", MONEY),
    ("base_amount", BASE_MONEY),
)

SUBCATEGORY_DIM = _fields(
    ("subcategory_id", T.IntegerType()),
    ("subcategory", T.StringType()),
)

CATEGORY_DIM = _fields(
    ("category_id", T.IntegerType()),
    ("category", T.StringType()),
)

GROUPS_DIM = _fields(
    ("ledger_id", T.LongType()),
    ("group_id", T.LongType()),
    ("group_name", T.StringType()),
)

USERS_DIM = _fields(
    ("ledger_id", T.LongType()),
    ("user_id", T.LongType()),
    ("name", T.StringType()),
)

FACT_BALANCES = _fields(
    ("ledger_id", T.LongType()),
    ("fact_balance", BASE_MONEY),
)

# Landed feeds ---------------------------------------------------------------

EXPENSE_FEED = _fields(
    ("ledger_id", T.LongType()),
    ("feed_pos", T.LongType()),
    ("id", T.LongType()),
    ("date", T.StringType()),
    ("group_id", T.LongType()),
    ("description", T.StringType()),
    ("currency_code", T.StringType()),
    ("repeat_interval", T.StringType()),
    ("updated_at", T.StringType()),
    ("deleted_at", T.StringType()),
    ("category", _fields(("name", T.StringType()))),
    (
        "users",
        T.ArrayType(_fields(("id", T.LongType()), ("paid_share", T.StringType()))),
    ),
)

GROUP_FEED = _fields(
    ("ledger_id", T.LongType()),
    ("feed_pos", T.LongType()),
    ("id", T.LongType()),
    ("name", T.StringType()),
)

FRIEND_FEED = _fields(
    ("ledger_id", T.LongType()),
    ("feed_pos", T.LongType()),
    ("id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    (
        "balances",
        T.ArrayType(
            _fields(("currency_code", T.StringType()), ("amount", T.StringType()))
        ),
    ),
)

CATEGORY_FEED = _fields(
    ("feed_pos", T.LongType()),
    ("id", T.IntegerType()),
    ("name", T.StringType()),
    (
        "subcategories",
        T.ArrayType(_fields(("id", T.IntegerType()), ("name", T.StringType()))),
    ),
)

FX_FEED = _fields(
    ("currency", T.StringType()),
    ("rate_date", T.DateType()),
    ("rates", T.MapType(T.StringType(), RATE)),
)

INCOME_ENTRIES = _fields(
    ("ledger_id", T.LongType()),
    ("entry_id", T.LongType()),
    ("category_raw", T.StringType()),
    ("amount_raw", T.StringType()),
    ("date_raw", T.StringType()),
    ("interval_raw", T.StringType()),
    ("entered_at", T.TimestampNTZType()),
)

POSTED_ENTRIES = _fields(
    ("ledger_id", T.LongType()),
    ("entry_id", T.LongType()),
)
"""Typed income entries that a ledger version has posted already."""

SYNCED_FEED = _fields(
    ("ledger_id", T.LongType()),
    ("feed_pos", T.LongType()),
    ("taxonomy", T.LongType()),
)
"""How far a ledger version has merged each ledger's feed, and a hash of the subcategory names it used."""

REPORT_SUMS = _fields(
    ("ledger_id", T.LongType()),
    ("month", T.StringType()),
    ("flow_type", T.StringType()),
    ("subcategory", T.StringType()),
    ("amount", BASE_MONEY),
    ("n_lines", T.LongType()),
)
"""Sum and number of report lines, as of the ledger version that stores them."""

REPORT_CHANGES = _fields(
    ("ledger_id", T.LongType()),
    ("month", T.StringType()),
    ("flow_type", T.StringType()),
    ("subcategory", T.StringType()),
    ("old_amount", BASE_MONEY),
    ("amount", BASE_MONEY),
    ("old_lines", T.LongType()),
    ("n_lines", T.LongType()),
)
TRANSACTION_KEYS = _fields(
    ("ledger_id", T.LongType()),
    ("transaction_id", T.LongType()),
)

# Derived tables -------------------------------------------------------------

FX_RATES = _fields(
    ("currency", T.StringType()),
    ("rate_date", T.DateType()),
    ("rate", RATE),
)

FRIEND_BALANCES = _fields(
    ("ledger_id", T.LongType()),
    ("friend_id", T.LongType()),
    ("currency", T.StringType()),
    ("amount", MONEY),
)

TABLES = {
    "priced_quotes": FX_RATES,
    "report_sums": REPORT_SUMS,
    "ledger_txns": LEDGER_TXNS,
    "ledger_shares": LEDGER_SHARES,
    "subcategory_dim": SUBCATEGORY_DIM,
    "category_dim": CATEGORY_DIM,
    "group_dim": GROUPS_DIM,
    "user_dim": USERS_DIM,
    "fact_balances": FACT_BALANCES,
    "expense_feed": EXPENSE_FEED,
    "group_feed": GROUP_FEED,
    "friend_feed": FRIEND_FEED,
    "category_feed": CATEGORY_FEED,
    "fx_feed": FX_FEED,
    "income_entries": INCOME_ENTRIES,
    "posted_entries": POSTED_ENTRIES,
    "synced_feed": SYNCED_FEED,
}
"""Schema of every table a job can read from a data directory, by name."""


def conform(df, schema):
    """Select and cast ``df`` to exactly the columns and types of ``schema``."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
