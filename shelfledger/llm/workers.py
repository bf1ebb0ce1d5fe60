"""Configure a Spark session for operators that run Python on the executors."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from shelfledger.llm.arrays import BLOCK_BYTES
from shelfledger.sources.folders import qualify_path, write_file
from shelfledger.workspace import output_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_ARCHIVE_NAME = "shelfledger-code.zip"
_LIBRARY_DIR = Path(__file__).parents[1]
_DISTRIBUTION_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on workers, and lower the Arrow batch size unless already set.

    Spark defaults to 64 MB batches, and each task holds several copies outside the JVM heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BLOCK_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Zip the library and ship it to executors via the shared directory, once per application."""
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_LIBRARY_DIR.rglob("*.py")):
                name = source.relative_to(_LIBRARY_DIR.parent).as_posix()
                archive.writestr(name, source.read_bytes())
        path = qualify_path(spark, f"{output_folder(spark)}/{_ARCHIVE_NAME}")
        write_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
