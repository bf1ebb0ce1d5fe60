"""Test Spark session setup for Python workers."""

from shelfledger.llm.arrays import BLOCK_BYTES
from shelfledger.llm.workers import BATCH_BYTES_SETTING, prepare_workers


def test_ships_code_once_and_preserves_custom_batch_size(spark):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(BATCH_BYTES_SETTING, "1m")
    for session in (default_session, custom_session):
        prepare_workers(session)
    assert [
        s.conf.get(BATCH_BYTES_SETTING) for s in (default_session, custom_session)
    ] == [str(BLOCK_BYTES), "1m"]
    assert len(spark.sparkContext.listFiles) == 1
