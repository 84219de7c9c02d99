"""Each job compared with its plain-SQL statement, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from marketlens.operators import analysis as AN
from marketlens.operators import features as FE
from marketlens.plans import analysis as PA
from marketlens.plans import features as PF

from compare import assert_same_rows, rows_of_duck, rows_of_spark


def test_state_pair_distance_summary_matches_sql(spark, sf_dir, duck):
    assert_same_rows(rows_of_spark(PA.state_pair_distance_summary(spark, sf_dir)),
                     rows_of_duck(duck, AN.STATE_PAIR_DISTANCE_SUMMARY_SQL), rel=1e-6, abs_=0.0100001)


def test_delivery_distance_matches_sql(spark, sf_dir, duck):
    # Rounding to cents may differ by one unit on a last-digit tie.
    assert_same_rows(rows_of_spark(PF.delivery_distance(spark, sf_dir)),
                     rows_of_duck(duck, FE.DELIVERY_DISTANCE_SQL), rel=0, abs_=0.0100001)