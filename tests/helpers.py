"""Small builders and comparisons shared by the tests."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import SparkSession

DOC_SCHEMA = "doc_id string, label string, tokens array<string>"


def docs(spark: SparkSession, rows):
    return spark.createDataFrame([(str(d), l, t) for d, l, t in rows], DOC_SCHEMA)


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, list):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records, digits: int = 6):
    return sorted((tuple(normalise(v, digits) for v in r) for r in records), key=repr)
