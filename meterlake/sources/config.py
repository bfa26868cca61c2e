"""Resolve sources, targets and topics from command-line arguments.

A source is specified as a directory of Parquet tables, a ``jdbc:`` URL, or a JSON config file, which keeps
credentials out of the process list. The file contains a ``kind`` and the matching class's constructor arguments::

    {"kind": "jdbc", "url": "jdbc:mariadb://db/catalog", "properties": {"user": "..."}, "partitions": 8}

A topic is specified as a directory, or a JSON config file whose ``kind`` is ``kafka`` or ``folder``.
"""

import json
from pathlib import Path

from pyspark.sql import SparkSession

from meterlake.sources.jdbc import JdbcSource
from meterlake.sources.tables import ConnectorSource, FileSource, LakeSource, Source
from meterlake.sources.topics import FolderTopic, KafkaTopic, Topic

SOURCE_TYPES = {
    "files": FileSource,
    "lake": LakeSource,
    "jdbc": JdbcSource,
    "connector": ConnectorSource,
}
TOPIC_TYPES = {"folder": FolderTopic, "kafka": KafkaTopic}


def _create_from_config_file(
    spark: SparkSession, path: str, classes_by_kind: dict[str, type]
):
    config = json.loads(Path(path).read_text())
    kind = config.pop("kind", None)
    if kind not in classes_by_kind:
        raise ValueError(f"{path}: kind must be one of {', '.join(classes_by_kind)}")
    return classes_by_kind[kind](spark, **config)


def open_source(spark: SparkSession, spec: str) -> Source:
    """Create a source from a directory path, JDBC URL or JSON config file."""
    if spec.startswith("jdbc:"):
        return JdbcSource(spark, spec)
    return (
        _create_from_config_file(spark, spec, SOURCE_TYPES)
        if spec.endswith(".json")
        else FileSource(spark, spec)
    )


def open_topic(spark: SparkSession, spec: str) -> Topic:
    """Open a topic from a directory path or JSON config file."""
    if spec.endswith(".json"):
        return _create_from_config_file(spark, spec, TOPIC_TYPES)
    root, _, name = spec.rstrip("/").rpartition("/")
    return FolderTopic(spark, root if "/" in spec else ".", name)
