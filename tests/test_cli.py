"""The command line marks a run failed exactly when data checks fail."""

from __future__ import annotations

import os

from landed_fixture import clean_prices, write_landed
from pricelens.__main__ import main


def test_monthly_refresh_exit_status(spark, small, scratch):
    clean = write_landed(spark, os.path.join(scratch, "cli_clean"), clean_prices())
    assert main(["monthly-refresh", clean]) == 0
    assert main(["checks", clean]) == 0
    assert main(["monthly-refresh", small]) == 1
