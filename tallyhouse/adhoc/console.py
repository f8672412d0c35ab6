"""Run untrusted SQL, restricted to a single read-only query over the six stored tables.

Validation relies on Spark's parser and analyzer; this module does not parse SQL itself.
"""

import json
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise
from threading import Lock
from uuid import uuid4

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources.database import Database
from tallyhouse.sources.schema import BUSINESS_NAMES, ORDER_DETAIL, STORED_TABLES
from tallyhouse.sources.storage import size_in_bytes

# Functions that can call arbitrary Java methods, as named in the parsed plan.
_JAVA_CALL_PATTERN = re.compile(r"\b(reflect|try_reflect|java_method)\b", re.IGNORECASE)
# Plan nodes that execute arbitrary code: the resolved forms of those functions, and TRANSFORM.
_EXTERNAL_CODE_NODES = {"CallMethodViaReflection", "TryReflect", "ScriptTransformation"}
# IDENTIFIER(...) clauses, which build names dynamically and could resolve to anything.
_DYNAMIC_IDENTIFIER_NODES = {
    "PlanWithUnresolvedIdentifier",
    "ExpressionWithUnresolvedIdentifier",
}
# The only leaf nodes that read no data from outside the query.
_SELF_CONTAINED_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}
# Settings whose defaults vary by environment.
_ENVIRONMENT_CONF_KEYS = ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")
# Order lines expand to about 10x their compressed size in a sort or hash map, and Spark's default
# thresholds do not split a hot customer's skewed partition until it reaches 256 MB.
_SMALL_TASK_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_STORED_BYTES_PER_PARTITION = 8 * 2**20


class QueryRejectedError(ValueError):
    """A text is not a single read-only query over the stored tables."""


class SqlConsole:
    """Runs queries in an isolated session that exposes the six tables of ``db`` as temp views.

    If ``business_names`` is set, the tables are also exposed under their ``BUSINESS_NAMES``.
    """

    def __init__(self, db: Database, business_names: bool = False):
        self.spark = _create_isolated_session(db.spark, _get_task_size_conf(db))
        self._db = db
        self._views = {table.name: table for table in STORED_TABLES}
        if business_names:
            self._views |= {name: table for table, (name, _) in BUSINESS_NAMES.items()}
        self._waiting = set(self._views)
        self._handing_over = Lock()

    def settings_digest(self) -> str:
        """Return a hash of the Spark version and SQL settings, many of which affect results."""
        settings = {name: self.spark.conf.get(name) for name in _ENVIRONMENT_CONF_KEYS}
        settings |= {
            k: v
            for k, v in self.spark.conf.getAll.items()
            if k.startswith("spark.sql.")
        }
        serialized = json.dumps([self.spark.version, settings], sort_keys=True)
        return sha256(serialized.encode()).hexdigest()

    def query(self, sql: str | None) -> DataFrame:
        """Validate a Spark SQL query and return its result as a lazy DataFrame.

        Comments and a trailing semicolon are allowed. Raises ``QueryRejectedError`` before
        execution if validation fails, or Spark's own error for unknown columns.
        """
        if sql is None or not sql.strip():
            raise QueryRejectedError("There is no SQL text.")
        parsed = self._parse_single_query(sql)
        _require_unqualified_names(parsed)
        _require_no_external_code(parsed)

        self._hand_over_views(sql)
        try:
            result = self.spark.sql(sql)
        except AnalysisException as error:
            if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
                raise QueryRejectedError(summarize_error(error)) from None
            raise
        analyzed = _parse_plan_json(result._jdf.queryExecution().analyzed())
        _require_no_external_code(analyzed)
        self._require_own_views_only(analyzed)
        return result

    def _hand_over_views(self, sql: str) -> None:
        """Register the views ``sql`` may reference. IDENTIFIER can hide names, so it needs all."""
        sql_lower = sql.lower()
        with self._handing_over:
            view_names = [
                n
                for n in self._waiting
                if n.lower() in sql_lower or "identifier" in sql_lower
            ]
            run_concurrently(self.spark, self._hand_over, view_names)

    def _hand_over(self, view_name: str) -> None:
        table = self._views[view_name]
        df = self._db[table]
        if view_name != table.name:
            df = df.select(table.columns).toDF(*BUSINESS_NAMES[table][1])
        _transfer_to_session(self.spark, df).createTempView(view_name)
        self._waiting.remove(view_name)

    def _parse_single_query(self, sql: str) -> list[dict]:
        """Return the parsed plan, rejecting anything other than a single query.

        ``parsePlan`` accepts any single statement, while ``parseQuery`` accepts only a query but
        does not allow semicolons, so both are needed.
        """
        parser = self.spark._jsparkSession.sessionState().sqlParser()
        # The raw parser substitutes ${...} regardless of this session's config, and serializes
        # multipart names with ", " separators. Neither replacement changes the query's structure.
        sql = sql.replace("${", "$ {").replace(", ", ",\t")
        try:
            statement = parser.parsePlan(sql)
            parser.parseQuery(sql.replace(";", " "))
        except ParseException as error:
            raise QueryRejectedError(
                f"Not a single read-only query: {summarize_error(error)}"
            ) from None
        return _parse_plan_json(statement)

    def _require_own_views_only(self, analyzed: list[dict]) -> None:
        nodes = _walk_plan_nodes(analyzed)
        subqueries = [
            node["plan"] for node in nodes if isinstance(node.get("plan"), list)
        ]
        if any(self._reads_elsewhere(iter(plan)) for plan in (analyzed, *subqueries)):
            raise QueryRejectedError(f"Queries may only read {', '.join(self._views)}.")

    def _reads_elsewhere(self, nodes: Iterator[dict]) -> bool:
        """Consume one subtree in pre-order and return whether it reads a disallowed source."""
        node = next(nodes)
        child_results = [
            self._reads_elsewhere(nodes) for _ in range(node["num-children"])
        ]
        if _get_node_type(node) == "View":
            return node["desc"]["identifier"]["table"] not in self._views
        return (
            any(child_results)
            if child_results
            else _get_node_type(node) not in _SELF_CONTAINED_NODES
        )


def summarize_error(error: Exception) -> str:
    """Return the first line of an error, omitting the plan or stack trace that Spark appends."""
    message = str(getattr(error, "java_exception", error))
    return next(iter(message.strip().splitlines()), type(error).__name__)


def is_row_wise_key_lookup(df: DataFrame) -> bool:
    """Check for a deterministic, row-wise ``SELECT x, ... WHERE ... AND x IS NOT NULL`` query.

    For such a query, a stricter predicate on ``x`` is equivalent to filtering its result.
    """
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "Project" or plan.child().nodeName() != "Filter":
        return False
    last_predicate = plan.child().condition()
    while last_predicate.nodeName() == "And":
        last_predicate = last_predicate.right()
    return (
        last_predicate.nodeName() == "IsNotNull"
        and last_predicate.child().semanticEquals(plan.projectList().head())
        and plan.deterministic()
    )


def _require_unqualified_names(parsed: list[dict]) -> None:
    """Reject qualified table names, since even resolving one accesses another catalog or database."""
    for node, next_node in pairwise([*_walk_plan_nodes(parsed), None]):
        is_qualified = (
            _get_node_type(node) == "UnresolvedRelation"
            and ", " in node["multipartIdentifier"]
        )
        if is_qualified or (
            _get_node_type(node) in _DYNAMIC_IDENTIFIER_NODES
            and not _is_allowed_literal_identifier(node, next_node)
        ):
            raise QueryRejectedError(
                "Tables must be named plainly, without a database, path or formula."
            )


def _is_allowed_literal_identifier(identifier: dict, expression: dict) -> bool:
    """Return whether an IDENTIFIER clause wraps a literal name that is allowed on its own."""
    if _get_node_type(expression) != "Literal":
        return False
    name = str(expression["value"])
    is_table = _get_node_type(identifier).startswith("Plan")
    return "." not in name if is_table else not _JAVA_CALL_PATTERN.search(name)


def _get_task_size_conf(db: Database) -> dict[str, str]:
    """Return AQE settings that scale task count, rather than task size, with order line volume."""
    has_order_detail = db.snapshot and db.snapshot.holds(ORDER_DETAIL.name)
    paths = db.snapshot.locations(ORDER_DETAIL.name) if has_order_detail else []
    num_partitions = (
        sum(size_in_bytes(db.spark, path) for path in paths)
        // _STORED_BYTES_PER_PARTITION
    )
    if num_partitions <= int(db.spark.conf.get("spark.sql.shuffle.partitions")):
        return _SMALL_TASK_CONF
    return _SMALL_TASK_CONF | {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }


def _create_isolated_session(
    spark: SparkSession, defaults: dict[str, str]
) -> SparkSession:
    """Create a session with the caller's config over ``defaults``, but no temp views or UDFs."""
    session = spark.newSession()
    for name, value in (
        defaults | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.variable.substitute", "false")
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    return session


def _transfer_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``session`` through a global temp view, which is visible across sessions."""
    view_name = f"handover_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _require_no_external_code(plan: list[dict]) -> None:
    """Reject plans that call Java methods or scripts.

    Runs before analysis, which evaluates some arguments, and again once everything is resolved.
    """
    for node in _walk_plan_nodes(plan):
        function_name = (
            node["nameParts"] if _get_node_type(node) == "UnresolvedFunction" else ""
        )
        if _get_node_type(node) in _EXTERNAL_CODE_NODES or _JAVA_CALL_PATTERN.search(
            function_name
        ):
            raise QueryRejectedError("Queries may not call Java methods or scripts.")


def _parse_plan_json(plan) -> list[dict]:
    return json.loads(plan.toJSON())


def _walk_plan_nodes(value: object) -> Iterator[dict]:
    """Yield every operator and expression in a plan's JSON, including those in subqueries."""
    if isinstance(value, dict):
        if "class" in value:
            yield value
        value = list(value.values())
    if isinstance(value, list):
        for element in value:
            yield from _walk_plan_nodes(element)


def _get_node_type(node: dict) -> str:
    return node["class"].rpartition(".")[2]
