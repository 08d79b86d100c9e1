"""Ad hoc Spark SQL queries over the five warehouse tables.

Queries are validated with Spark's parser rather than a keyword blocklist, so keywords are safe
inside string literals. Queries are read-only, but reads are not sandboxed: a query can reference
any file the session has access to.
"""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from listenlake.analytics.table_functions import register_table_functions
from listenlake.functions.sql import register_scalar_functions
from listenlake.session import create_listener_session
from listenlake.sources.warehouse import read_tables

MAX_ROWS = 500

# A SELECT can still have side effects in two ways: `reflect` and its aliases call arbitrary Java
# methods, and `TRANSFORM ... USING` runs arbitrary commands.
UNSAFE_PLAN_PATTERN = re.compile(
    r'"class":"[\w.]+\.(CallMethodViaReflection|ScriptTransformation)"'
)


class QueryError(ValueError):
    """Raised when the SQL is disallowed or is not a valid query over the warehouse tables."""


def run_query(
    spark: SparkSession,
    sql: str,
    location: str,
    listener_id: int | None = None,
    max_rows: int = MAX_ROWS,
) -> DataFrame:
    """Run a SELECT or WITH query and return its first `max_rows` rows, preserving their order.

    The tables at `location` are registered as temp views of the same name. If `listener_id` is set,
    all except the shared `stream_counts` are filtered to that listener. The library's scalar and
    table functions are available and see the same rows. Each call runs in an isolated session.
    """
    query = sql.strip().rstrip("; \t\r\n")
    if not re.match(r"(select|with)\b", query, re.IGNORECASE):
        raise QueryError("a query must start with SELECT or WITH")
    session = create_listener_session(spark, listener_id)
    # Spark would otherwise substitute `${env:NAME}`, even inside string literals.
    session.conf.set("spark.sql.variable.substitute", "false")
    for name, df in read_tables(session, location).items():
        df.createTempView(name)
    query_tokens = set(re.findall(r"\w+", query.lower()))
    register_scalar_functions(session, query_tokens)
    register_table_functions(session, query_tokens)
    try:
        # `sql` eagerly executes statements such as WITH ... INSERT, so parse as a query first.
        session._jsparkSession.sessionState().sqlParser().parseQuery(query)
        result = session.sql(query)
    except AnalysisException as error:
        raise QueryError(error.getMessage()) from error
    if UNSAFE_PLAN_PATTERN.search(result._jdf.queryExecution().analyzed().toJSON()):
        raise QueryError("a query may not call Java methods or run commands")
    return result.limit(max_rows)
