from moodcast.plans import combined
from moodcast.plans.sql import reference_sql

from tests.helpers import assert_matches_sql


def test_city_mood_daily_matches_reference_sql(spark, sf001):
    df = combined.city_mood_daily(spark, sf001)
    assert_matches_sql(df, reference_sql("city_mood_daily"), sf001, keys=["city", "date"])


def test_city_mood_daily_one_row_per_city_day(spark, sf001):
    df = combined.city_mood_daily(spark, sf001)
    assert df.count() == df.select("city", "date").distinct().count() > 0
