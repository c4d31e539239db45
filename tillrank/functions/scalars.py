"""Scalar expressions for scores, counts and deterministic random sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

# Scores are compared at nine decimal places, so that Spark's floating-point summation order
# cannot change a ranking.
SCORE_ROUNDING_SCALE = 1e9
EPSILON = 1e-9

SECONDS_PER_DAY = 86_400


def rounded_sort_key(score: Column | str) -> Column:
    """Return a sort key that treats scores equal to nine decimal places as ties."""
    return F.rint(
        (F.col(score) if isinstance(score, str) else score) * SCORE_ROUNDING_SCALE
    )


def snap_to_zero(value: Column) -> Column:
    """Replace floating-point noise within ``EPSILON`` of zero with zero. Nulls are preserved."""
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 on division by zero or null input."""
    return coalesce_zero(F.try_divide(numerator, denominator))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def time_decay(age_days: Column, rate: float) -> Column:
    """Return the exponential decay weight for an event of the given age in days."""
    return F.exp(age_days * -rate)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash keys uniformly into buckets 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def hash_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
