"""Column expressions for interpreting alert labels.

Null labels are deliberately handled in three ways: reports exclude them from fault counts, the detector
trains on them as positive examples, and the control room displays them as normal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitmetry.functions.numbers import or_default
from pitmetry.schemas import NORMAL


def is_normal() -> Column:
    """Check whether the label is exactly ``Normal``. Returns null for a null label."""
    return F.col("alert_label") == NORMAL


def is_fault() -> Column:
    """Check whether the label is anything other than ``Normal``, including empty. Returns null for a null label."""
    return F.col("alert_label") != NORMAL


def fault_target() -> Column:
    """Return the detector's training target: 0.0 for ``Normal``, 1.0 for any other label or null."""
    return F.when(is_normal(), 0.0).otherwise(1.0)


def display_label() -> Column:
    """Return the label for display, defaulting to ``Normal`` if it is null or empty."""
    return or_default(F.col("alert_label"), NORMAL)
