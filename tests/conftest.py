import json
import os
from collections import Counter
from pathlib import Path

import pytest

from meterlake.operators.skew import HOT_KEY_SETTING
from meterlake.session import build_session
from tests import awkward_tables
from tests.helpers import session_settings

pytest.register_assert_rewrite("tests.comparison")

# Tests only read the metrics of completed stages, and these events would bloat the event log.
UNLOGGED_EVENTS = [
    *(
        f"SparkListener{name}"
        for name in ("JobStart", "StageSubmitted", "TaskStart", "TaskEnd")
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]
RECORD_COUNT_METRICS = {
    "input.recordsRead": "read",
    "shuffle.write.recordsWritten": "shuffled",
    "output.recordsWritten": "written",
}


@pytest.fixture(scope="session")
def logs(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("logs")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, logs):
    """Yield a session in a time zone with midnight DST changes, far from UTC and Madrid, to expose time zone bugs."""
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={logs}/derby.log",
            "spark.ui.showConsoleProgress": "false",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(logs),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return awkward_tables.write(
        awkward_tables.build_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def as_if_huge(spark):
    """Disable auto broadcast joins and lower the hot key threshold, so small inputs use the large-input code paths."""
    overrides = {HOT_KEY_SETTING: "40", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, overrides):
        yield


@pytest.fixture
def work_of(spark, logs):
    """Return a function that runs an action and counts the rows ``read`` from files, ``shuffled`` and ``written``."""
    (event_log,) = logs.glob("local-*")

    def get_log_size() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return event_log.stat().st_size

    def collect_metrics(action) -> Counter:
        start = get_log_size()
        _ = action()
        end = get_log_size()
        record_counts = Counter()
        for line in event_log.read_bytes()[start:end].splitlines():
            if line.startswith(b'{"Event":"SparkListenerStageCompleted"'):
                for metric in json.loads(line)["Stage Info"]["Accumulables"]:
                    if name := RECORD_COUNT_METRICS.get(
                        metric["Name"].removeprefix("internal.metrics.")
                    ):
                        record_counts[name] += metric["Value"]
        return record_counts

    return collect_metrics
