"""The volume forecast over a built log of known shape."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from deskpulse.plans.demand import HORIZON, contact_volume_forecast
from deskpulse.session import new_work_dir
from deskpulse.sources.schemas import RAW_SCHEMAS

LAST = date(2025, 12, 31)


def forecast_of(spark, counts):
    """Forecast for a log with ``counts[channel, day]`` contacts, every row delivered twice."""
    rows = [(c, d.strftime("%d/%m/%Y"), n) for (c, d), n in counts.items()]
    log = spark.createDataFrame(rows, "channel string, contact_date string, n int").withColumn("copy", F.explode(F.expr("sequence(1, n)")))
    log = log.withColumn("contact_id", F.xxhash64("channel", "contact_date", "copy"))
    empty = spark.createDataFrame([], RAW_SCHEMAS["contact_log"])
    folder = new_work_dir(spark, "raw")
    log = empty.unionByName(log.drop("n", "copy"), allowMissingColumns=True)
    log.unionByName(log).write.parquet(f"{folder}/contact_log.parquet")
    return {(r["channel"], r["day"]): (r["contacts"], round(r["forecast"], 6)) for r in contact_volume_forecast(spark, folder).collect()}


def test_weekdays_and_season_are_forecast_exactly(spark):
    def volume(day):  # closed on Sundays, busier each December
        return 0 if day.weekday() == 6 else (2 + day.weekday()) * (2 if (day.month, day.day) >= (12, 4) or day.month == 1 else 1)

    days = [LAST - timedelta(d) for d in range(730)]
    got = forecast_of(spark, {(c, d): volume(d) * k for d in days for c, k in (("Chat", 1), (None, 3)) if volume(d)})
    assert len(got) == 2 * 2 * HORIZON
    for (channel, day), (contacts, forecast) in got.items():
        scale = 1 if channel == "Chat" else 3
        if day > LAST:
            assert contacts is None and forecast >= 0 and (forecast == 0) == (day.weekday() == 6)
        else:
            assert contacts == volume(day) * scale
            assert abs(forecast - contacts) <= 0.1 * contacts


def test_short_histories(spark):
    two_weeks = {("E-mail", LAST - timedelta(HORIZON + d)): 4 for d in range(14)} | {("Chat", LAST): 5}
    got = forecast_of(spark, two_weeks)
    assert got["Email", LAST] == (0, 4.0) and got["Chat", LAST] == (5, 0.0)
    assert len(got) == 4 * HORIZON
    one_day = forecast_of(spark, {("Chat", LAST): 5})
    assert one_day["Chat", LAST] == (5, 0.0) and one_day["Chat", LAST + timedelta(7)] == (None, 5.0)
    assert forecast_of(spark, {}) == {}
