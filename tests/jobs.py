"""Helpers for running the library's jobs in tests."""

from urllib.parse import urlparse

from pyspark.sql import SparkSession
from shelfledger.workspace import output_folder


def new_database(spark: SparkSession) -> dict[str, str]:
    """Return JDBC settings with dummy credentials for an empty embedded Derby database.

    Derby ships with Spark, runs in the test JVM and opens no port. Disk syncs and the error log
    are disabled.
    """
    system = spark._jvm.java.lang.System
    db_path = urlparse(output_folder(spark)).path
    system.setProperty("derby.system.durability", "test")
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return {
        "url": f"jdbc:derby:{db_path};create=true",
        "user": "app",
        "password": "app",
    }
