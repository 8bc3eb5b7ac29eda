"""Sessions of their own for jobs that need other settings than the caller's."""

from __future__ import annotations

from pyspark.sql import SparkSession


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session over the same catalog with the caller's settings and these; the
    caller's session stays as it is."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | settings).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
