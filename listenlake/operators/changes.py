"""DataFrame transformations that compute a table's contents after a change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from listenlake.operators.skew import join_on_values
from listenlake.tables import Table


def conform_to_schema(df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Reorder and cast the columns of `df` to match the table schema, followed by `extra_cols`.

    Missing columns are filled with null and unexpected columns are dropped. A null in a required
    column fails the job, so invalid rows are never written.
    """
    not_null_checks = {
        name: expr(f"coalesce({name}, raise_error('{table.name}.{name} is required'))")
        for name in table.required
    }
    schema = StructType([*table.schema, *(df.schema[name] for name in extra_cols)])
    return df.to(schema).withColumns(not_null_checks)


def filter_new_rows(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in `existing`, so existing rows take precedence."""
    return join_on_values(incoming, existing.select(*key_cols), key_cols, "left_anti")
