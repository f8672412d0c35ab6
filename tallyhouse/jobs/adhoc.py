"""Run and audit user-written and LLM-generated SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.adhoc import questions
from tallyhouse.adhoc.batch import run_batch
from tallyhouse.adhoc.console import SqlConsole
from tallyhouse.adhoc.deadlines import materialize_with_timeout
from tallyhouse.adhoc.questions import LanguageModel
from tallyhouse.functions.sql_text import is_fenced, extract_sql, unfence, verdict
from tallyhouse.operators.reshaping import union_all
from tallyhouse.plans.listings import column_profiles
from tallyhouse.sources.database import database_digest, open_database, write_table
from tallyhouse.sources.schema import BUSINESS_NAMES, SAVED_QUERIES, SQL_REQUESTS
from tallyhouse.sources.storage import output_folder

# Default ad hoc query. It shows how the six tables join.
SALES_BY_REGION_AND_CATEGORY = """
SELECT region_name,
       category_name,
       COUNT(*) AS line_count,
       COUNT(DISTINCT customer_id) AS customer_count,
       CAST(ROUND(SUM(unit_price * quantity), 2) AS DOUBLE) AS total
FROM order_detail
JOIN dim_customer USING (customer_id)
JOIN dim_country USING (country_id)
JOIN dim_region USING (region_id)
JOIN dim_product USING (product_id)
JOIN dim_category USING (category_id)
GROUP BY region_name, category_name
"""


def adhoc_sql(
    spark: SparkSession,
    folder: str,
    sql: str = SALES_BY_REGION_AND_CATEGORY,
    business_names: bool = False,
    deadline: float | None = None,
) -> DataFrame:
    """Run one read-only Spark SQL query over the six stored tables. Any other SQL is rejected.

    ``business_names`` also enables report-style aliases such as ``Customer.FirstName``.
    If ``deadline`` is set, the query runs eagerly and is cancelled after that many seconds.
    """
    result_df = SqlConsole(open_database(spark, folder), business_names).query(sql)
    return (
        result_df if deadline is None else materialize_with_timeout(result_df, deadline)
    )


def describe_business_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the values and range of every column, as exposed to SQL under its business name."""
    console = SqlConsole(open_database(spark, folder), business_names=True)
    table_names = [name for name, _ in BUSINESS_NAMES.values()]
    return union_all(
        column_profiles(console.query(f"FROM {name}"), name) for name in table_names
    )


def run_saved_queries(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    business_names: bool = False,
    deadline: float | None = None,
) -> DataFrame:
    """Run every read-only saved query and report its result size or error.

    Result rows are written to ``target`` as JSON, by ``query_id``. See ``adhoc_sql`` for
    ``business_names``. A query that exceeds ``deadline`` seconds is cancelled and marked as failed.
    """
    db = open_database(spark, folder)
    sql = extract_sql(col("sql_text"), col("from_model"))
    queries_df = db[SAVED_QUERIES].select("query_id", sql.alias("sql"))
    batch = run_batch(SqlConsole(db, business_names), queries_df, deadline=deadline)
    rows_df = batch.rows.join(batch.outcomes, "text_id").select(
        "query_id", "row_order", "row_json"
    )
    write_table(rows_df, output_folder(spark, target), "saved_query_results")
    return batch.outcomes.select(
        "query_id", "succeeded", "row_count", "column_count", "message"
    )


def answer_questions(
    spark: SparkSession,
    folder: str,
    model: LanguageModel | None = None,
    keep_in: str | None = None,
    deadline: float | None = None,
) -> DataFrame:
    """Answer each distinct question in the request log against the current tables.

    ``model`` generates the SQL; if omitted, the latest logged reply is used. Returns the result
    rows as JSON, or the reason there are none. If ``keep_in`` is set, results are cached in that
    folder and later runs on the same day execute only new SQL, unless a table or setting changes.
    Otherwise nothing persists beyond the application. See ``run_saved_queries`` for ``deadline``.
    """
    db = open_database(spark, folder)
    questions_df = questions.get_logged_questions(db[SQL_REQUESTS])
    replies_df = (
        questions.ask_model(questions_df, model)
        if model
        else questions.get_latest_logged_replies(questions_df)
    )
    cache_path = keep_in and f"{keep_in}/answers/{date.today()}-{database_digest(db)}"
    return questions.execute_replies(SqlConsole(db), replies_df, cache_path, deadline)


def strip_code_fence(spark: SparkSession, folder: str) -> DataFrame:
    """Strip Markdown code fences from every model reply in the request log."""
    replies_df = open_database(spark, folder)[SQL_REQUESTS].where("from_model")
    reply = col("sql_text")
    return replies_df.select(
        "request_id",
        is_fenced(reply).alias("fenced"),
        unfence(reply).alias("clean_sql"),
    )


def screen_sql_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each logged request is a single read-only query, without executing it."""
    sql = extract_sql(col("sql_text"), col("from_model"))
    requests_df = open_database(spark, folder)[SQL_REQUESTS]
    return requests_df.select("request_id", "from_model", verdict(sql).alias("verdict"))
