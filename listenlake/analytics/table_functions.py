"""SQL table functions for runs, sessions and overlaps over the `plays` and `past_skips` views.

In plain SQL, each needs a window partitioned by listener. These functions give the same results
without the skew of sorting a high-volume listener's rows in a single task.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from listenlake.analytics import concurrency, streaks
from listenlake.operators.intervals import coverage
from listenlake.schemas import LISTENER_KEY
from listenlake.tables import PAST_SKIPS, PLAYS


@dataclass(frozen=True)
class TableFunction:
    """Definition of a SQL table function.

    `rows` builds the result from plays and skips. `measure` names the column that callers can
    filter by a minimum value.
    """

    rows: Callable[[DataFrame, DataFrame], DataFrame]
    measure: str


def _merge_listen_intervals(plays: DataFrame, skips: DataFrame) -> DataFrame:
    return coverage(concurrency.listen_intervals(plays, skips), LISTENER_KEY).drop(
        "ending"
    )


TABLE_FUNCTIONS = {
    "play_runs": TableFunction(lambda plays, skips: streaks.play_runs(plays), "plays"),
    "listening_sessions": TableFunction(streaks.listening_sessions, "plays"),
    "listening_stretches": TableFunction(_merge_listen_intervals, "depth"),
}


def register_table_functions(
    spark: SparkSession, names: Collection[str] | None = None
) -> None:
    """Register all table functions, or only those in `names`, for SQL like `FROM play_runs(3)`.

    The session must have views of both tables. The functions bind to those views as they are
    defined at registration time.
    """
    for name, function in TABLE_FUNCTIONS.items():
        if names is not None and name not in names:
            continue
        df = function.rows(spark.table(PLAYS.name), spark.table(PAST_SKIPS.name))
        df.createOrReplaceTempView(f"_{name}")
        min_param = f"min_{function.measure}"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({min_param} BIGINT DEFAULT 0) RETURNS TABLE"
            f" RETURN SELECT * FROM _{name} WHERE {function.measure} >= {min_param}"
        )
