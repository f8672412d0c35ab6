"""Tests for batching key lookups into one join. The questions and SQL are synthetic test data."""

import json
from datetime import datetime
from unittest.mock import patch

import pytest

from tallyhouse import open_database
from tallyhouse.adhoc.batch import run_batch
from tallyhouse.adhoc.console import SqlConsole
from tallyhouse.jobs import adhoc
from tests.samples import SHOP
from tests.support import make_dataframe, rows, write_tables

BATCHABLE_QUERIES = [
    "SELECT * FROM order_detail WHERE customer_id IN (3, 1, 03, 3, -1, 999999999999999999)",
    "SELECT * FROM order_detail WHERE customer_id = 4 ;\n",
    "SELECT * FROM order_detail WHERE customer_id = 5",
    f"SELECT * FROM order_detail WHERE customer_id IN {tuple(range(2, 5000))}",
    "select quantity, NULL AS quantity, -quantity `a.b` from order_detail where `product_id`in(2)",
    "SELECT first_name AS key, 1 AS place FROM dim_customer WHERE city IN ('D', 'a', '', 'B, C')",
    "SELECT o.order_id, city FROM order_detail o RIGHT JOIN dim_customer c USING (customer_id) "
    "WHERE city <> 'A' AND c.country_id IN (1, 4)",
]
UNBATCHABLE_QUERIES = [
    "SELECT count(*) FROM order_detail WHERE customer_id IN (1, 3)",
    "SELECT DISTINCT product_id FROM order_detail WHERE customer_id IN (1, 3)",
    "SELECT sum(quantity) OVER () AS n FROM order_detail WHERE customer_id IN (1, 3)",
    "SELECT monotonically_increasing_id() FROM order_detail WHERE customer_id = 3",
    "SELECT * FROM order_detail WHERE quantity = 39 OR product_id = 2 AND customer_id = 1",
    "SELECT * FROM order_detail WHERE customer_id IS NOT NULL -- AND customer_id = 1",
    "SELECT 1 AS n UNION ALL SELECT order_id FROM order_detail WHERE customer_id = 1",
    "SELECT * FROM order_detail WHERE customer_id = '03'",
    "SELECT * FROM dim_customer WHERE city = 1",
    "SELECT * FROM dim_customer WHERE city IN ('A', 1)",
    "SELECT * FROM (SELECT city COLLATE UTF8_LCASE AS c FROM dim_customer) WHERE c = 'd'",
    "SELECT 1 / (quantity - 39) FROM order_detail WHERE customer_id = 1",
    "SELECT 1 / (quantity - 39) FROM order_detail WHERE customer_id = 2",
    "SELECT margin FROM order_detail WHERE customer_id = 1",
    "SELECT reflect('java.lang.Math', 'abs', 1) FROM dim_region WHERE region_id = 1",
    "SELECT 1; DELETE FROM order_detail WHERE customer_id = 1",
]


def spy_on_queries():
    return patch.object(
        SqlConsole, "query", autospec=True, side_effect=SqlConsole.query
    )


def test_multi_key_lookups_are_planned_once_and_cached(spark, tmp_path, target):
    sql_template = (
        "SELECT order_id FROM order_detail WHERE customer_id IN ({0}, {0}, 2)"
    )
    requests = [
        (n, datetime(2025, 1, 1), True, str(n), sql_template.format(n))
        for n in range(40)
    ]
    folder = write_tables(tmp_path, sql_requests=requests, **SHOP)
    expected = sorted(
        (str(n), row_order, {"order_id": line[0]})
        for n in range(40)
        for row_order, line in enumerate(
            line for line in SHOP["order_detail"] if line[1] in (n, 2)
        )
    )
    for expected_plan_count in (1, 0):
        with spy_on_queries() as spy:
            result_df = adhoc.answer_questions(spark, folder, keep_in=target)
        actual = sorted(rows(result_df.select("question", "row_order", "row_json")))
        assert [
            (*row_key, json.loads(row_json)) for *row_key, row_json in actual
        ] == expected
        assert spy.call_count == expected_plan_count


@pytest.mark.parametrize(
    ("texts", "planned"),
    [(BATCHABLE_QUERIES, []), (UNBATCHABLE_QUERIES, UNBATCHABLE_QUERIES)],
)
def test_batching_preserves_rows_and_errors(spark, shop, monkeypatch, texts, planned):
    def run_queries(min_batch_size: int) -> tuple[list, list]:
        monkeypatch.setattr("tallyhouse.adhoc.batch.MIN_FAMILY_SIZE", min_batch_size)
        console = SqlConsole(open_database(spark, shop))
        batch = run_batch(console, make_dataframe(spark, "sql string", zip(texts)))
        return sorted(rows(batch.outcomes)), sorted(rows(batch.rows))

    expected = run_queries(len(texts) + 1)
    with spy_on_queries() as spy:
        assert run_queries(1) == expected
    assert {call.args[1] for call in spy.call_args_list} & set(texts) == set(planned)
