"""Scalar numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-star rating values accepted as valid.
VALID_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)


def is_valid_star(rating: Column) -> Column:
    """True for a whole number of stars from 1 to 5; false for anything else and NULL."""
    return F.coalesce(rating.isin(*VALID_STARS), F.lit(False))


def round_half_up(x: Column, digits: int = 1) -> Column:
    """Round half away from zero to ``digits`` decimals (Spark's ``round``)."""
    return F.round(x, digits)


def sigmoid(z: Column) -> Column:
    """Logistic function 1 / (1 + e^-z)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def log_sigmoid(z: Column) -> Column:
    """ln(sigmoid(z)) computed without overflow: -log1p(e^-|z|) + min(z, 0)."""
    return F.least(z, F.lit(0.0)) - F.log1p(F.exp(-F.abs(z)))


def log_softmax(logits: Column) -> Column:
    """Log probability of each class from an array of logits, without overflow for extreme ones."""
    def of(z: Column) -> Column:
        top = F.array_max(z)
        return F.transform(z, lambda x: x - top - F.log(F.aggregate(z, F.lit(0.0), lambda s, y: s + F.exp(y - top))))
    return F.transform(F.array(logits), of)[0]  # the lambda evaluates the logits once


def best_class(scores: Column) -> Column:
    """Place of the highest score, from 0; the first of equal ones. NULL for an empty array."""
    return F.transform(F.array(scores), lambda z: F.nullif(F.array_position(z, F.array_max(z)), F.lit(0)) - 1)[0].cast("int")
