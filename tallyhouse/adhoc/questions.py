"""Answer natural-language questions with LLM-generated SQL."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, nvl, when

from tallyhouse.adhoc.batch import run_batch
from tallyhouse.adhoc.console import SqlConsole
from tallyhouse.functions.sql_text import precheck_rejection_reason, unfence
from tallyhouse.functions.text import strip
from tallyhouse.operators.lookups import get_last_per_key
from tallyhouse.sources.schema import STORED_TABLES
from tallyhouse.sources.storage import materialize

LanguageModel = Callable[[str], str]
"""Takes a prompt and returns the reply. It is pickled and called on the executors."""


def build_prompt_prefix() -> str:
    """Build the prompt text that precedes each question from the declared table schemas."""
    tables = "\n".join(
        f"{table.name}({table.schema.toDDL()})" for table in STORED_TABLES
    )
    return (
        "Answer the question with exactly one read-only Spark SQL query and no other text.\n"
        "Columns of the same name join the tables. "
        "An order line's amount is unit_price * quantity.\n"
        f"{tables}\n"
        "Question: "
    )


def get_logged_questions(requests: DataFrame) -> DataFrame:
    """Return the logged requests that sent a non-blank question to the model."""
    return requests.where(col("from_model") & (strip("question") != ""))


def ask_model(questions: DataFrame, model: LanguageModel) -> DataFrame:
    """Call the model once per distinct ``question`` and return its ``reply`` or ``failure``.

    Replies are materialized so that downstream actions do not call the model again.
    """
    prompt_prefix = build_prompt_prefix()

    def call_model(question: str) -> tuple[str, str | None, str | None]:
        try:
            return question, model(prompt_prefix + question), None
        except Exception as error:
            return question, None, f"The model call failed: {error!r}"

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies = map(call_model, batch["question"])
            yield pd.DataFrame(replies, columns=["question", "reply", "failure"])

    # Model calls are slow and rows are tiny, so the partition count must not depend on data size.
    num_partitions = questions.sparkSession.sparkContext.defaultParallelism
    distinct_df = questions.select("question").distinct().repartition(num_partitions)
    replies_df = distinct_df.mapInPandas(
        process_batches, "question string, reply string, failure string"
    )
    return materialize(replies_df)


def get_latest_logged_replies(questions: DataFrame) -> DataFrame:
    """Return each question's latest successful logged reply, with the schema of ``ask_model``."""
    calls = questions.select(
        "question",
        col("sql_text").isNotNull().alias("answered"),
        "asked_at",
        "request_id",
        col("sql_text").alias("reply"),
    )
    latest = get_last_per_key(
        calls, ["question"], ["answered", "asked_at", "request_id"]
    )
    failure = when(~col("answered"), "The model call failed.")
    return latest.select("question", "reply", failure.alias("failure"))


def execute_replies(
    console: SqlConsole,
    replies: DataFrame,
    output_dir: str | None = None,
    deadline: float | None = None,
) -> DataFrame:
    """Run the SQL in each reply and return its result rows, or one status row if there are none.

    See ``run_batch`` for ``output_dir`` and ``deadline``. Replies that are clearly
    not queries are rejected on the executors and never collected to the driver.
    """
    cleaned = replies.withColumn("sql", unfence(col("reply"))).drop("reply")
    prechecked = materialize(
        cleaned.withColumn("message", precheck_rejection_reason(col("sql")))
    )
    rejected = prechecked.where(isnotnull("message")).withColumn(
        "succeeded", lit(False)
    )
    runnable = prechecked.where(isnull("message")).drop("message")
    batch = run_batch(console, runnable, output_dir, deadline)
    outcomes = materialize(batch.outcomes)
    result_rows = batch.rows.join(outcomes, "text_id")
    status_rows = outcomes.where(nvl("row_count", lit(0)) == 0)
    status_rows = status_rows.unionByName(rejected, allowMissingColumns=True)
    return result_rows.unionByName(status_rows, allowMissingColumns=True).select(
        "question",
        col("sql").alias("clean_sql"),
        "succeeded",
        coalesce("failure", "message").alias("message"),
        "row_count",
        "row_order",
        "row_json",
    )
