"""Column expressions for rounding, ratios and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures have at most four decimal places, so scaling by this factor yields integers.
FIXED_POINT_SCALE = 10_000


def or_default(value: Column, default: object) -> Column:
    """Replace nulls with ``default``. If the default is a string, also replace empty strings."""
    normalized = F.nullif(value, F.lit("")) if isinstance(default, str) else value
    return F.coalesce(normalized, F.lit(default))


def to_double(value: Column, default: float = 0.0) -> Column:
    """Cast a decimal to double, replacing nulls with ``default``."""
    return or_default(value.cast("double"), float(default))


def null_if_zero(measure: Column) -> Column:
    """Cast a measure to double and replace zero with null, since zero means the machine has no such sensor."""
    return F.nullif(measure.cast("double"), F.lit(0.0))


def log_scale(value: Column) -> Column:
    """Log-transform a feature so that sensor outliers can't dominate a model. Nulls and negatives map to 0."""
    return F.log1p(F.greatest(to_double(value), F.lit(0.0)))


def to_fixed_point(measure: Column) -> Column:
    """Convert a measure to integer units of ``1 / FIXED_POINT_SCALE`` for exact addition and subtraction."""
    return F.rint(measure.cast("double") * FIXED_POINT_SCALE).cast("long")


def round_measure(value: Column, half_even: bool = False) -> Column:
    """Round to two decimal places, half away from zero by default or half to even if ``half_even`` is set."""
    return F.bround(value, 2) if half_even else F.round(value, 2)


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """Compute ``total / count`` rounded once, half away from zero, for totals with up to four decimal places.

    Spark's decimal division already rounds the quotient, so rounding again can leave the last digit off by one.
    Integer division avoids this double rounding and is exact for any row count.
    """
    scaled_total = total.cast("decimal(27,4)") * (2 * 10**places)
    half_units = F.call_function("div", scaled_total, F.nullif(count, F.lit(0)))
    rounded_units = F.call_function(
        "div", half_units + F.when(total < 0, -1).otherwise(1), F.lit(2)
    )
    return rounded_units * F.lit(f"1E-{places}").cast(f"decimal({places + 1},{places})")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def format_percent(ratio: Column) -> Column:
    """Format a ratio as a percentage, e.g. ``99.87%``. Rounds half up in decimal to avoid floating-point error."""
    return F.concat(
        round_measure(ratio.cast("decimal(24,15)") * 100).cast("string"), F.lit("%")
    )


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def page_count(total: Column, page_size: int) -> Column:
    """Return the number of pages needed for ``total`` rows."""
    return floor_div(total + (page_size - 1), page_size)


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform pseudo-random number between 0 and 1 that depends only on ``seed`` and ``key_cols``."""
    return F.xxhash64(F.lit(seed), *key_cols) / 2.0**64 + 0.5
