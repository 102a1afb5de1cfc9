"""Reports by day use UTC days in any session."""

from __future__ import annotations

from outfitry.plans import styling

from .helpers import rows_of


def test_days_do_not_depend_on_the_session_time_zone(spark, small_dir):
    utc = rows_of(styling.route_summary(spark, small_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows_of(styling.route_summary(spark, small_dir)) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
