"""Spark queries against their DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import pytest

from compare import diff_frames, duck_connection
from sillon.plans import queries as q
from sillon.plans import reference_sql as R


def test_flagship_matches_reference_mid(spark, mid_dir):
    expected = duck_connection(mid_dir).execute(R.ENRICH_CYCLES_SQL).df()
    assert diff_frames(q.enrich_cycles(spark, mid_dir), expected) == []
