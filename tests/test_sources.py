"""Reading landed feeds: JSON lines with the nested schema, ledger-limited scans."""

import io
import tempfile
from contextlib import redirect_stdout

from tallyspark.sources.tables import Tables, read_expense_json, read_table
from tests.sql_check import data_dir, normalized


def test_expense_feed_json_round_trip(spark):
    feed = read_table(spark, data_dir("odd"), "expense_feed")
    path = f"{tempfile.mkdtemp(prefix='feed-json-')}/landed"
    feed.write.json(path)
    back = read_expense_json(spark, path)
    assert back.schema == feed.schema
    assert normalized(back.collect()) == normalized(feed.collect())


def test_ledger_filter_reaches_the_scan(spark):
    t = Tables(spark, data_dir("sf0.001"))
    lid = t.fact_balances.first().ledger_id
    limited = Tables(spark, data_dir("sf0.001"), [lid]).ledger_shares
    buf = io.StringIO()
    with redirect_stdout(buf):
        limited.explain()
    pushed = [line for line in buf.getvalue().split(", ") if line.startswith("PushedFilters")]
    assert pushed and "ledger_id" in pushed[0]
    assert {r.ledger_id for r in limited.select("ledger_id").distinct().collect()} <= {lid}
