"""Parse Spark's event log for the operators and task shuffle metrics of labelled runs."""

import json
from collections import defaultdict
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

# Jobs started while this local property is set have their metrics grouped by its value.
RUN_LABEL = "shelfledger.test.run"

_SQL_EVENTS = (
    "SQLExecutionStart",
    "SQLAdaptiveExecutionUpdate",
    "SQLAdaptiveSQLMetricUpdates",
)


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return settings for a single uncompressed event log that omits large query plan events."""
    excluded = (
        f"org.apache.spark.sql.execution.ui.SparkListener{name}" for name in _SQL_EVENTS
    )
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(excluded),
    }


@dataclass
class RunMetrics:
    """A run's physical operators and shuffle records read (per-task maximum and total)."""

    operators: set[str] = field(default_factory=set)
    largest_task_rows: int = 0
    shuffled_rows: int = 0


def read_run_metrics(spark: SparkSession) -> dict[str, RunMetrics]:
    """Return the metrics of every run so far, keyed by its `RUN_LABEL` value."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    (path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    by_label, by_stage = defaultdict(RunMetrics), {}
    with path.open(encoding="utf-8") as lines:
        for line in lines:
            if (
                line.startswith('{"Event":"SparkListenerStageSubmitted"')
                and RUN_LABEL in line
            ):
                event = json.loads(line)
                stage, metrics = (
                    event["Stage Info"],
                    by_label[event["Properties"][RUN_LABEL]],
                )
                scopes = (
                    json.loads(rdd["Scope"])
                    for rdd in stage["RDD Info"]
                    if "Scope" in rdd
                )
                metrics.operators.update(scope["name"].strip() for scope in scopes)
                by_stage[stage["Stage ID"]] = metrics
            elif by_stage and line.startswith('{"Event":"SparkListenerTaskEnd"'):
                event = json.loads(line)
                if (
                    metrics := by_stage.get(event["Stage ID"])
                ) and "Task Metrics" in event:
                    n_rows = event["Task Metrics"]["Shuffle Read Metrics"][
                        "Total Records Read"
                    ]
                    metrics.largest_task_rows = max(metrics.largest_task_rows, n_rows)
                    metrics.shuffled_rows += n_rows
    return dict(by_label)
