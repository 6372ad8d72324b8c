"""Running totals and group values for groups of any size, without a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SALTS = 64
# Groups with at least this share of all rows are split; there are at most 1 / LARGE_SHARE of them.
LARGE_SHARE = 1 / 1000


def with_group_values(rows: DataFrame, groups: DataFrame, on: list[str], key: str, how: str = "inner") -> DataFrame:
    """Join ``groups``, a table of one row per group, to ``rows``.

    Each of its rows is copied once per salt and the rows of a group are dealt over the copies
    by ``key``, so that a group with a large share of all rows is joined by many tasks.
    """
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(F.lit("salt"), key), F.lit(SALTS)).cast("int"))
    return salted.join(copies, [*on, "_salt"], how).drop("_salt")


def with_values_of_many_groups(rows: DataFrame, groups: DataFrame, group: str, key: str) -> DataFrame:
    """As above for about as many groups as rows: only the rows of large groups are dealt over copies.

    ``group`` may not be null.  ``rows`` is read several times.
    """
    least = rows.count() * LARGE_SHARE
    large = F.broadcast(rows.groupBy(group).count().filter(F.col("count") >= least).select(group, F.lit(True).alias("_large")))
    salt = F.pmod(F.xxhash64(F.lit("salt"), key), F.lit(SALTS)).cast("int")
    salts = F.when(F.col("_large"), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    salted = rows.join(large, group, "left").withColumn("_salt", F.when(F.col("_large"), salt).otherwise(0)).drop("_large")
    copies = groups.join(large, group, "left").withColumn("_salt", F.explode(salts)).drop("_large")
    return salted.join(copies, [group, "_salt"]).drop("_salt")


def with_total_before(rows: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add, for each row, the sum of ``value`` over the rows that precede it in its group.

    Rows of a group are ordered by ``bucket`` and then by ``order``.  Only the rows of one
    bucket are sorted together; a bucket starts from the sum of those before it.  Neither
    ``group`` nor ``bucket`` may be null.
    """
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, bucket)
        .agg(F.sum(value).alias("_sum"))
        .select(group, bucket, F.sum("_sum").over(earlier.partitionBy(group).orderBy(bucket)).alias("_start"))
    )
    # Rows that arrive dealt by their group alone would stay so: a large group in one task.
    rows = rows.repartition(group, bucket)
    inside = F.sum(value).over(earlier.partitionBy(group, bucket).orderBy(*order))
    return (
        rows.join(starts, [group, bucket])
        .withColumn(name, F.coalesce("_start", F.lit(0)) + F.coalesce(inside, F.lit(0)))
        .drop("_start")
    )
