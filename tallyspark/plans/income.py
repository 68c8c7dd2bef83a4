"""Typed income: validate raw entries, reject with reasons, post the rest.

Every field is trimmed of spaces and a NULL field fails.

* category: all digits naming 101..105, or a case-insensitive name;
* amount: a finite decimal number of either sign, exponent allowed
  (``nan``, ``inf``, underscores and commas fail), rounded half-even to cents;
* date: ``D.M.YYYY`` with one- or two-digit day and month, a real date;
* interval: case-insensitive One-time, Weekly, Fortnightly, Monthly or Yearly.

A valid entry is posted as a EUR header with one share for the owner; locally
created rows get negative transaction ids below every stored id of their
ledger, so they never collide with feed ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions.dates import day_month_year
from tallyspark.functions.money import cents_of_text
from tallyspark.operators.numbering import number_rows
from tallyspark.operators.sizing import broadcast_if_small

# Typed income subcategories, chosen by id or by name.
INCOME_SUBCATEGORIES = [
    (101, "Salary"),
    (102, "Business"),
    (103, "Gifts"),
    (104, "Grants"),
    (105, "Other"),
]
# Recurrence intervals an entry may name, as they are stored.
INTERVALS = ["One-time", "Weekly", "Fortnightly", "Monthly", "Yearly"]

REASONS = ("category", "amount", "date", "interval")

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_entries(entries: DataFrame) -> DataFrame:
    """Entries with parsed ``subcategory_id``, ``amount``, ``txn_date``,
    ``repeat_interval`` (NULL where invalid) and ``reasons`` (failed fields)."""
    category = F.trim(F.col("category_raw"))
    amount_text = F.trim(F.col("amount_raw"))
    date_text = F.trim(F.col("date_raw"))
    interval_text = F.trim(F.col("interval_raw"))

    ids = [i for i, _ in INCOME_SUBCATEGORIES]
    by_name = F.create_map(*[F.lit(x) for i, n in INCOME_SUBCATEGORIES for x in (n.lower(), i)])
    as_id = F.when(category.rlike(r"^[0-9]+\z"), category.try_cast("int"))
    subcategory_id = F.when(as_id.isin(*ids), as_id).otherwise(
        F.try_element_at(by_name, F.lower(category))
    )
    amount = F.when(amount_text.rlike(_NUMBER), cents_of_text(amount_text))
    intervals = F.create_map(*[F.lit(x) for name in INTERVALS for x in (name.lower(), name)])
    interval = F.try_element_at(intervals, F.lower(interval_text))
    txn_date = day_month_year(date_text)

    parsed = entries.select(
        "ledger_id",
        "entry_id",
        "entered_at",
        subcategory_id.cast("int").alias("subcategory_id"),
        amount.alias("amount"),
        txn_date.alias("txn_date"),
        interval.alias("repeat_interval"),
    )
    failed = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(r)) for c, r in zip(
            ["subcategory_id", "amount", "txn_date", "repeat_interval"], REASONS
        )])
    )
    return parsed.withColumn("reasons", failed)


def valid_income(parsed: DataFrame) -> DataFrame:
    """Parsed entries that passed every check."""
    return parsed.where(F.size("reasons") == 0).drop("reasons")


def rejected_income(parsed: DataFrame) -> DataFrame:
    """Parsed entries that failed a check, with their reasons."""
    return parsed.where(F.size("reasons") > 0).select("ledger_id", "entry_id", "reasons")


def not_posted(entries: DataFrame, posted: DataFrame) -> DataFrame:
    """Entries whose id is not among the ``posted`` ones (ledger_id, entry_id)."""
    return entries.join(posted.select("ledger_id", "entry_id"), ["ledger_id", "entry_id"], "left_anti")


def local_id_base(txns: DataFrame) -> DataFrame:
    """Per ledger, the least of 0 and its stored transaction ids."""
    return txns.groupBy("ledger_id").agg(
        F.least(F.lit(0).cast("bigint"), F.min("transaction_id")).alias("id_base")
    )


def allocate_ids(valid: DataFrame, txns: DataFrame) -> DataFrame:
    """``transaction_id = base - r`` for the r-th valid entry of a ledger by entry_id."""
    ranked = number_rows(valid, ["ledger_id"], [F.col("entry_id")], "_r")
    base = broadcast_if_small(local_id_base(txns))
    joined = ranked.join(base, "ledger_id", "left")
    return joined.withColumn(
        "transaction_id", F.coalesce(F.col("id_base"), F.lit(0).cast("bigint")) - F.col("_r")
    ).drop("_r", "id_base")


def post_income(valid: DataFrame, txns: DataFrame) -> DataFrame:
    """Posted rows: the header and the owner's share of each valid entry."""
    names = F.create_map(*[F.lit(x) for i, n in INCOME_SUBCATEGORIES for x in (i, n)])
    with_ids = allocate_ids(valid, txns)
    return with_ids.select(
        "ledger_id",
        "entry_id",
        "transaction_id",
        "txn_date",
        F.lit(None).cast("bigint").alias("group_id"),
        "subcategory_id",
        F.element_at(names, F.col("subcategory_id")).alias("description"),
        F.lit(schemas.BASE_CURRENCY).alias("currency"),
        "repeat_interval",
        F.col("entered_at").cast("timestamp_ntz").alias("updated_at"),
        F.col("ledger_id").alias("user_id"),
        F.col("amount").cast(schemas.MONEY).alias("amount"),
        F.col("amount").cast(schemas.BASE_MONEY).alias("base_amount"),
    )


def posted_headers(posted: DataFrame) -> DataFrame:
    """Header rows of posted income, in the stored header schema."""
    return schemas.conform(posted, schemas.LEDGER_TXNS)


def posted_shares(posted: DataFrame) -> DataFrame:
    """The owner's share row of each posted income, in the stored share schema."""
    return schemas.conform(posted.withColumn("item_id", F.lit(0).cast("bigint")), schemas.LEDGER_SHARES)
