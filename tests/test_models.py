"""Model invariants on planted data: outliers, trends, clusters, saved models."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np


def test_recent_prices_number_the_latest_weeks_without_gaps(spark, small_dir):
    from sillon.plans import modeling

    rows = sorted(modeling.recent_crop_prices(spark, small_dir, n=3).collect(), key=lambda r: (r.crop, r.recency))
    by_crop = {}
    for r in rows:
        by_crop.setdefault(r.crop, []).append(r)
    assert by_crop and all([r.recency for r in g] == list(range(1, len(g) + 1)) and len(g) <= 3
                           and [r.date for r in g] == sorted((r.date for r in g), reverse=True) for g in by_crop.values())
