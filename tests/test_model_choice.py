"""Mileage regression against numpy's least squares, and the choice of a forest by cross-validation."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tessera.operators.ml import forest_cross_validation


def test_equal_features_are_never_in_both_parts(spark):
    """Labels that only a row's own copies could tell: copies in training would give full accuracy."""
    pick = random.Random(2)
    points = [([pick.random(), pick.random()], float(pick.random() < 0.5)) for _ in range(150)]
    df = spark.createDataFrame(points * 4, "features array<double>, label double")
    assert forest_cross_validation(df, [(5, 10)])[0] < 0.75 * df.count()
    alike = spark.createDataFrame([([1.0], 1.0)] * 5, "features array<double>, label double")
    assert forest_cross_validation(alike, [(3, 5)]) == [0]
