"""Bucketing of ages, prices and ratings into reporting categories."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, lit, when

# Inclusive upper bound for each label. The first bucket has an exclusive lower bound of zero.
AGE_GROUPS = {"18-25": 25, "26-35": 35, "36-50": 50, "51-65": 65, "65+": 100}
PRICE_CATEGORIES = {"Budget": 50, "Mid-range": 150, "Premium": 500, "Luxury": math.inf}

# Minimum rating for each label, followed by the fallback label.
RATING_CATEGORIES = {"Excellent": 4.5, "Good": 3.5, "Average": 2.5}
POOR_RATING_CATEGORY = "Poor"

LOWEST_RATING = 1.0
NEUTRAL_RATING = 3.0
HIGHEST_RATING = 5.0


def _bucketize(value: Column, upper_bounds: Mapping[str, float]) -> Column:
    label = when(value <= 0, None)
    for name, bound in upper_bounds.items():
        label = label.when(value <= bound, name)
    return label


def age_group(age: Column) -> Column:
    """Return the age group for ages 1 to 100, otherwise null. Minors are included in the youngest group."""
    return _bucketize(age, AGE_GROUPS)


def price_category(price: Column) -> Column:
    """Return the category for a positive price, otherwise null."""
    return _bucketize(price, PRICE_CATEGORIES)


def rating_category(rating: Column) -> Column:
    """Return the category for a rating, even if it is out of range. Null ratings map to Poor."""
    candidate_labels = [
        when(rating >= min_rating, name)
        for name, min_rating in RATING_CATEGORIES.items()
    ]
    return coalesce(*candidate_labels, lit(POOR_RATING_CATEGORY))


def valid_rating(rating: Column) -> Column:
    """Return the rating if it is within the valid range, otherwise null."""
    return when(rating.between(LOWEST_RATING, HIGHEST_RATING), rating)


def clamp_rating(prediction: Column) -> Column:
    """Clamp a predicted rating to the valid range."""
    return least(greatest(prediction, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
