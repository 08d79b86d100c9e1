"""Sandbox warehouses for running jobs on a copy of the stored tables."""

from pyspark.sql import SparkSession

from listenlake.jobs.maintenance import copy_tables
from listenlake.scratch import scratch_folder
from listenlake.tables import Table


def create_sandbox_warehouse(spark: SparkSession, folder: str, *tables: Table) -> str:
    """Copy `tables` from `folder` to a new warehouse in scratch storage and return its path."""
    location = scratch_folder(spark, "trial")
    copy_tables(spark, folder, location, tables, unshuffled=True)
    return location
