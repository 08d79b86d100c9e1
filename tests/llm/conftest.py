import pytest

from listenlake.llm.tasks import BATCH_BYTES_SETTING
from listenlake.operators.skew import ROWS_PER_PART_SETTING


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Create a session with tiny batches, a low hot-key threshold and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "4000")
    session.conf.set(ROWS_PER_PART_SETTING, "9")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
