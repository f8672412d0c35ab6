"""Tests for ad hoc SQL. The malicious queries, questions and model responses are synthetic."""

import json
import time
from concurrent.futures import Future
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse import open_database
from tallyhouse.adhoc.batch import MAX_CONCURRENT_JOBS, TEXTS_PER_JOB, run_batch
from tallyhouse.adhoc.console import QueryRejectedError, SqlConsole
from tallyhouse.adhoc.deadlines import DeadlineExceeded, run_with_timeout
from tallyhouse.jobs import adhoc
from tests.samples import SHOP
from tests.support import (
    make_dataframe,
    rows,
    settings,
    sql_result,
    sql_rows,
    write_tables,
)


@pytest.fixture
def console(spark, shop):
    spark.range(3).createOrReplaceTempView("private_view")
    yield SqlConsole(open_database(spark, shop))
    spark.catalog.dropTempView("private_view")


@pytest.mark.parametrize(
    ("text", "row_count"),
    [
        ("SELECT * FROM Dim_Customer LIMIT 3;", 3),
        ("-- don't drop; just look\nselect * from `dim_region` /* ; */ ; -- done", 2),
        ("SELECT 'a; DROP TABLE dim_region', '{x}'", 1),
        ("WITH private_view AS (SELECT 1) SELECT * FROM private_view", 1),
        (
            "SELECT region_name AS reflect FROM dim_region WHERE region_name <> 'reflect(x)'",
            2,
        ),
        ("VALUES (current_date())", 1),
        ("SELECT 1 -- costs ${x}", 1),
        ("SELECT IDENTIFIER('region_id') FROM IDENTIFIER('dim_region')", 2),
        ("WITH `east, west` AS (FROM dim_region) SELECT * FROM `east, west`", 2),
        ("FROM dim_region |> WHERE region_id = 1", 1),
        (
            "SELECT * FROM dim_customer "
            "WHERE customer_id NOT IN (SELECT customer_id FROM order_detail)",
            1,
        ),
        (
            "SELECT * FROM dim_region JOIN VALUES (1), (7) AS wanted(region_id) USING (region_id)",
            1,
        ),
        (
            "WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 3) FROM n",
            3,
        ),
    ],
)
def test_runs_read_only_queries(console, text, row_count):
    assert console.query(text).count() == row_count


@pytest.mark.parametrize(
    "text",
    [
        None,
        " ",
        "-- nothing",
        "Sorry, I cannot write that.",
        "DROP VIEW dim_region",
        "SET spark.sql.ansi.enabled = false",
        "CACHE TABLE dim_region",
        "EXPLAIN SELECT 1",
        "SELECT 1; SELECT 2",
        "SELECT 1; x",
        "BEGIN SELECT 1; END",
        "EXECUTE IMMEDIATE 'DROP VIEW dim_region'",
        "WITH r AS (SELECT 9, 'x') INSERT INTO dim_region SELECT * FROM r",
        "FROM dim_region INSERT OVERWRITE dim_region SELECT *",
        "INSERT OVERWRITE DIRECTORY '<shop>' USING parquet SELECT 1",
        "SELECT * FROM private_view",
        "SELECT (SELECT max(id) FROM private_view)",
        "SELECT * FROM dim_region, LATERAL (SELECT * FROM private_view WHERE id = region_id)",
        "SELECT * FROM private_view, (WITH private_view AS (SELECT 1) SELECT * FROM private_view)",
        "SELECT * FROM parquet.`<shop>/saved_queries.parquet`",
        "SELECT * FROM IDENTIFIER('private' || '_view')",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT try_reflect('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT 1 WHERE EXISTS (SELECT java_method('java.lang.Math', 'random'))",
        "SELECT count(*) OVER w FROM dim_region "
        "WINDOW w AS (PARTITION BY reflect('java.lang.Math', 'random'))",
        "SELECT * FROM range(int(reflect('java.lang.Math', 'abs', 1)))",
        "SELECT * FROM VALUES (reflect('java.lang.Math', 'random'))",
        "SELECT TRANSFORM(region_id) USING 'cat' FROM dim_region",
        "SELECT ${spark.sql.shuffle.partitions}",
        "SELECT * FROM IDENTIFIER('parquet.`<shop>/saved_queries.parquet`')",
        "SELECT IDENTIFIER('reflect')('java.lang.Math', 'random')",
        "SELECT count(*) OVER w FROM dim_region "
        "WINDOW w AS (PARTITION BY (SELECT x FROM parquet.`<shop>/saved_queries.parquet`))",
    ],
)
def test_rejects_invalid_or_unsafe_sql(console, shop, text):
    with pytest.raises(QueryRejectedError):
        console.query(text and text.replace("<shop>", shop))
    assert rows(console.query("SELECT * FROM dim_region")) == SHOP["dim_region"]


def test_variable_substitution_is_disabled(console):
    placeholders = ("${env:HOME}", "${spark.app.id}", "${a}")
    assert rows(console.query(f"VALUES {placeholders}")) == [placeholders]


def test_tables_are_isolated_between_consoles(spark, console, empty):
    empty_console = SqlConsole(open_database(spark, empty))
    assert [c.query("FROM order_detail").count() for c in (console, empty_console)] == [
        9,
        0,
    ]
    assert not spark.catalog.tableExists("order_detail")


def test_saved_queries_can_use_business_names(spark, tmp_path):
    queries = [(1, False, "SELECT * FROM Customer LIMIT 5;")]
    folder = write_tables(tmp_path, saved_queries=queries, **SHOP)
    outcomes = adhoc.run_saved_queries(spark, folder, business_names=True)
    assert rows(outcomes) == [(1, True, 5, 6, None)]


def test_describes_business_schema(spark, tmp_path):
    folder = write_tables(tmp_path, **{**SHOP, "dim_region": []})
    column_stats = rows(adhoc.describe_business_schema(spark, folder))
    assert len(column_stats) == 23
    assert {
        ("Region", "Region", 2, 0, 0, None, None),
        ("Customer", "City", 5, 5, 4, "A", "D"),
        ("Product", "ProductUnitPrice", 3, 2, 2, "0.2500", "0.5000"),
        ("OrderDetail", "OrderDate", 4, 9, 7, "2020-01-01", "2021-01-10"),
        ("OrderDetail", "QuantityOrdered", 5, 9, 5, "1", "39"),
    } <= set(column_stats)


def test_business_names_are_opt_in(spark, shop):
    sql = "SELECT FirstName FROM Customer JOIN OrderDetail USING (CustomerID) WHERE OrderID = 4;"
    assert rows(adhoc.adhoc_sql(spark, shop, sql, business_names=True)) == [("Bea",)]
    with pytest.raises(QueryRejectedError):
        adhoc.adhoc_sql(spark, shop, sql)


def test_unknown_column_raises_analysis_exception(spark, shop):
    with pytest.raises(AnalysisException, match="margin"):
        adhoc.adhoc_sql(spark, shop, "SELECT margin FROM order_detail")


def test_failed_query_does_not_abort_batch(spark, tmp_path, target):
    queries = [
        (1, False, "SELECT region_name FROM dim_region ORDER BY 1 DESC"),
        (2, True, "```sql\nSELECT region_name FROM dim_region ORDER BY 1 DESC\n```"),
        (3, False, "SELECT *, NULL AS region_id FROM dim_region WHERE region_id > 1"),
        (4, False, "SELECT * FROM dim_product WHERE unit_price < 0"),
        (5, False, "SELECT 1 / (quantity - 39) FROM order_detail"),
        (6, False, "```sql\nSELECT 1\n```"),
        (7, True, None),
        (8, True, "DELETE FROM order_detail"),
    ]
    folder = write_tables(tmp_path, saved_queries=queries, **SHOP)
    outcomes = sorted(rows(adhoc.run_saved_queries(spark, folder, target)))
    expected_shapes = [(1, 2, 1), (2, 2, 1), (3, 1, 3), (4, 0, 4)]
    assert outcomes[:4] == [
        (query_id, True, *shape, None) for query_id, *shape in expected_shapes
    ]
    assert [row[:4] for row in outcomes[4:]] == [
        (n, False, None, None) for n in (5, 6, 7, 8)
    ]
    assert all(row[4] for row in outcomes[4:]) and "DIVIDE_BY_ZERO" in outcomes[4][4]
    sql = (
        "SELECT row_json FROM saved_query_results WHERE query_id = 2 ORDER BY row_order"
    )
    assert sql_rows(target, sql) == [
        ('{"region_name":"West"}',),
        ('{"region_name":"East"}',),
    ]


def test_saved_query_result_shapes_match_duckdb(spark, generated):
    outcomes = {
        row[0]: row[1:4] for row in rows(adhoc.run_saved_queries(spark, generated))
    }
    queries = sql_rows(generated, "SELECT query_id, sql_text FROM saved_queries")
    assert len(outcomes) == len(queries) and any(
        outcome[0] for outcome in outcomes.values()
    )
    for query_id, raw_sql in queries:
        if outcomes[query_id][0]:
            sql = raw_sql.strip().strip("`").strip()
            columns, result = sql_result(
                generated, sql[3:] if sql[:3].lower() == "sql" else sql
            )
            assert outcomes[query_id] == (True, len(result), len(columns))


def test_large_question_batch_row_counts_match_duckdb(spark, generated):
    result = adhoc.answer_questions(spark, generated)
    actual = rows(
        result.groupBy("question", "clean_sql", "row_count").agg(F.count("row_json"))
    )
    sql = "SELECT DISTINCT question FROM sql_requests WHERE from_model AND trim(question) <> ''"
    assert sorted(row[:1] for row in actual) == sorted(sql_rows(generated, sql))

    answered = [row for row in actual if row[2] is not None]
    count_exprs = ", ".join(
        f"(SELECT count(*) FROM ({row[1].rstrip('; ')}\n))" for row in answered
    )
    assert len(answered) > TEXTS_PER_JOB * MAX_CONCURRENT_JOBS
    (expected,) = sql_rows(generated, f"SELECT {count_exprs}")
    assert [row[2:] for row in answered] == [(count, count) for count in expected]


@pytest.mark.parametrize("job", [adhoc.run_saved_queries, adhoc.answer_questions])
def test_empty_input_returns_no_rows(spark, empty, job):
    assert rows(job(spark, empty)) == []


@pytest.fixture
def asked(tmp_path):
    log = [
        ("How many regions?", "SELECT 0 AS n"),
        ("How many regions?", "```sql\nSELECT count(*) AS n FROM dim_region\n```"),
        ("How many regions?", None),
        ("Tidy up", "DROP TABLE dim_region"),
        ("Anyone there?", None),
        (" ", "SELECT 1"),
    ]
    requests = [
        (n, datetime(2025, 1, 1, n), True, *entry) for n, entry in enumerate(log)
    ]
    return write_tables(tmp_path, sql_requests=requests, **SHOP)


def answers_by_question(result):
    answers = rows(result.select("question", "row_json", "message"))
    return {
        question: json.loads(row) if row else message
        for question, row, message in answers
    }


def test_questions_use_latest_logged_response(spark, asked):
    answers = answers_by_question(adhoc.answer_questions(spark, asked))
    assert answers.pop("Tidy up").startswith("Not a single read-only query")
    assert answers == {
        "How many regions?": {"n": 2},
        "Anyone there?": "The model call failed.",
    }


def test_model_receives_schema_and_is_called_once_per_question(spark, asked, tmp_path):
    call_log = tmp_path / "calls.txt"

    def fake_model(prompt):
        with call_log.open("a") as file:
            file.write("call\n")
        if (
            prompt.endswith("How many regions?")
            and "dim_country(country_id BIGINT" in prompt
        ):
            return "```SQL SELECT count(DISTINCT region_id) AS regions FROM dim_country;```"
        raise TimeoutError("no reply")

    answers = answers_by_question(adhoc.answer_questions(spark, asked, fake_model))
    assert answers.pop("How many regions?") == {"regions": 2}
    assert len(answers) == 2 and all(
        "no reply" in message for message in answers.values()
    )
    assert len(call_log.read_text().split()) == 3


def test_plans_only_uncached_or_nondeterministic_candidate_queries(
    spark, tmp_path, target
):
    uuid_sql = "SELECT uuid()"
    queries = [
        uuid_sql,
        "(select 1)",
        "/* drop */ VALUES 1",
        "TABLE dim_region",
        "from dim_region",
    ]
    invalid = ["DROP TABLE t", "Sorry, I cannot select that.", " ", None]
    log = [
        (n, datetime(2025, 1, 1), True, f"Q{n}", sql)
        for n, sql in enumerate(queries + invalid)
    ]
    folder = write_tables(tmp_path, sql_requests=log, **SHOP)
    for cache_dir, expected in (
        (target, queries),
        (target, [uuid_sql]),
        (None, queries),
    ):
        with patch.object(
            SqlConsole, "query", autospec=True, side_effect=SqlConsole.query
        ) as spy:
            result = adhoc.answer_questions(spark, folder, keep_in=cache_dir)
        actual = rows(result.select("question", "succeeded"))
        assert {call.args[1] for call in spy.call_args_list} == set(expected)
        assert dict(actual) == {question: sql in queries for *_, question, sql in log}


def test_rerun_uses_cached_results_until_a_table_changes(spark, tmp_path, target):
    valid = "SELECT count(*) n FROM dim_region"
    failing = "SELECT 1 / 0"
    rejected = "SELECT 1; DROP TABLE t"
    log = [
        (n, datetime(2025, 1, 1), True, sql, sql)
        for n, sql in enumerate([valid, rejected])
    ]
    extended_log = [
        *log,
        *((9, datetime(2025, 1, 2), True, q, q) for q in (failing, "SELECT 7 n")),
    ]
    folder = write_tables(tmp_path / "db", sql_requests=log, **SHOP)

    def run() -> tuple[set[str], dict[str, str]]:
        with patch.object(
            SqlConsole, "query", autospec=True, side_effect=SqlConsole.query
        ) as spy:
            answers_df = adhoc.answer_questions(spark, folder, keep_in=target)
        actual = rows(answers_df.select("question", "row_json"))
        assert len(actual) == len(dict(actual))
        return {call.args[1] for call in spy.call_args_list}, dict(actual)

    expected = {valid: '{"n":2}', rejected: None}
    assert run() == ({valid, rejected}, expected)
    write_tables(tmp_path / "later", sql_requests=extended_log)
    (tmp_path / "db/sql_requests.parquet").write_bytes(
        (tmp_path / "later/sql_requests.parquet").read_bytes()
    )
    expected |= {failing: None, "SELECT 7 n": '{"n":7}'}
    assert run() == ({failing, "SELECT 7 n"}, expected)
    assert run() == ({failing}, expected)
    write_tables(tmp_path / "db", sql_requests=log)
    assert run() == ({valid, rejected}, {valid: '{"n":0}', rejected: None})


def test_result_cache_is_keyed_by_session_config(spark, shop, target):
    queries = [
        "SELECT CAST(TIMESTAMP '2019-01-01' AS BIGINT) n",
        "SELECT CAST('1.5' AS INT) n",
    ]

    def run(tz: str, ansi: str) -> set[str]:
        with settings(
            spark, {"spark.sql.session.timeZone": tz, "spark.sql.ansi.enabled": ansi}
        ):
            console = SqlConsole(open_database(spark, shop))
            batch = run_batch(
                console, make_dataframe(spark, "sql string", zip(queries)), target
            )
            return {
                json.loads(row)["n"] for (row,) in rows(batch.rows.select("row_json"))
            }

    assert run("UTC", "false") == {1546300800, 1}
    assert run("Asia/Tokyo", "false") == {1546268400, 1}
    assert run("UTC", "true") == {1546300800}


LONG_RUNNING_QUERY = "SELECT max(hash(id)) FROM range(1000000000000000)"


def assert_jobs_stop(spark):
    deadline = time.monotonic() + 30
    while spark.sparkContext.statusTracker().getActiveJobsIds():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_query_timeout_does_not_fail_other_queries(spark, tmp_path, monkeypatch):
    # One query is unioned with the long-running query; the other is starved by it in another job.
    monkeypatch.setattr("tallyhouse.adhoc.batch.TEXTS_PER_JOB", 2)
    queries = [
        (1, False, "FROM dim_region"),
        (2, False, LONG_RUNNING_QUERY),
        (3, False, "TABLE order_detail"),
    ]
    folder = write_tables(tmp_path, saved_queries=queries, **SHOP)
    assert sorted(rows(adhoc.run_saved_queries(spark, folder, deadline=10))) == [
        (1, True, 2, 2, None),
        (2, False, None, None, "The query was cancelled after 10 seconds."),
        (3, True, 9, 5, None),
    ]
    assert_jobs_stop(spark)


def test_single_query_with_timeout(spark, shop):
    sql = "SELECT order_id, -order_id AS order_id, NULL FROM order_detail ORDER BY 2"
    result = adhoc.adhoc_sql(spark, shop, sql, deadline=300)
    assert result.columns == ["order_id", "order_id", "NULL"]
    assert rows(result) == [(n, -n, None) for n in range(9, 0, -1)]
    with pytest.raises(DeadlineExceeded):
        adhoc.adhoc_sql(spark, shop, LONG_RUNNING_QUERY, deadline=1)
    assert_jobs_stop(spark)


def test_cancels_job_submitted_after_timeout(spark):
    error_future = Future()

    def run_delayed_query():
        time.sleep(1)
        try:
            spark.sql(LONG_RUNNING_QUERY).collect()
        except Exception as error:
            error_future.set_result(str(error))

    with pytest.raises(DeadlineExceeded):
        run_with_timeout(spark, 0.1, run_delayed_query)
    assert "cancelled" in error_future.result(60)
    assert not spark.sparkContext.getJobTags() and spark.range(3).count() == 3


def test_opens_only_referenced_tables(spark, tmp_path):
    folder = write_tables(tmp_path, **SHOP)
    (tmp_path / "order_detail.parquet").unlink()
    assert adhoc.adhoc_sql(spark, folder, "FROM `DIM_Region`").count() == 2
