"""Apply step-specific Spark configuration defaults to any session."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def scoped_conf_default(
    spark: SparkSession, setting: str, value: str
) -> Iterator[None]:
    """Set `setting` to `value` inside the block, unless the session already sets it explicitly."""
    key = spark, setting
    with _settings_lock:
        uses_default = (
            key in _setting_ref_counts or spark.conf.get(setting, None) is None
        )
        if uses_default:
            _setting_ref_counts[key] += 1
            spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _settings_lock:
            if uses_default:
                _setting_ref_counts[key] -= 1
                if not _setting_ref_counts[key]:
                    del _setting_ref_counts[key]
                    spark.conf.unset(setting)


def clone_session_with_default(
    spark: SparkSession, setting: str, value: str
) -> SparkSession:
    """Clone the session with its SQL and file system settings, adding a default that must outlive any block."""
    new_session = spark.newSession()
    for conf_key, conf_value in ({setting: value} | spark.conf.getAll).items():
        if new_session.conf.isModifiable(conf_key) or not conf_key.startswith("spark."):
            new_session.conf.set(conf_key, conf_value)
    return new_session


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files as each query in the block ends, instead of waiting for garbage collection."""
    return scoped_conf_default(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
