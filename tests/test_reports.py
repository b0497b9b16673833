"""Log health, restated reports, split balance, placebo periods and alerts of segments on rows made up here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.functions.stats import chi_squared_upper_tail
from feedpulse.plans import experiments, impact, log_health, monitoring
from feedpulse.sources.schemas import EXPERIMENT_SCHEMA, FEED_SCHEMA, MESSAGE_SCHEMA

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
DAY = START.date()


def at(day: float) -> dt.datetime:
    return START + dt.timedelta(days=day)


def log(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def test_late_rows_restate_counts_and_first_days(spark):
    """User 1 is new on day 1 until their row of day 0 arrives with the third report of day 1."""
    sent = 1 + 11 / 24
    feed = log(spark, FEED_SCHEMA, {"ts": at(1), "received_at": at(1), "user_id": 1, "post_id": 1, "action": "view"},
               {"ts": at(0.5), "received_at": at(1 + sent + 1.5), "user_id": 1, "post_id": 1, "action": "like"},
               {"ts": at(1.5), "received_at": at(1 + sent), "user_id": 2, "post_id": 1, "action": "view"},
               {"ts": at(1.5), "received_at": at(1 + sent) + dt.timedelta(microseconds=1), "user_id": 3, "post_id": 1, "action": "like"},
               {"ts": at(1.5), "received_at": at(30), "user_id": 4, "post_id": 1, "action": "like"})
    found = log_health.report_restatements(feed, log(spark, MESSAGE_SCHEMA), DAY, at(1).date())
    rows = {r["metric"]: (r["first_value"], r["last_value"], r["settled_report"]) for r in found.where(F.col("event_date") == F.lit(at(1).date())).collect()}
    assert rows == {"dau_feed": (2, 3, 2), "new_users_feed": (2, 2, 3), "views": (2, 2, 1), "likes": (0, 1, 2), "ctr": (0, 0.5, 2), "active_posts": (1, 1, 1),
                    "new_posts": (1, 0, 3), "dau_mes": (0, 0, 1), "new_users_mes": (0, 0, 1), "messages_sent": (0, 0, 1)}


def test_lost_days_repeats_and_faults(spark):
    good = {"user_id": 1, "recipient_id": 2, "gender": 1, "age": 20, "country": "a", "city": "b", "os": "c", "source": "d"}
    rows = [{**good, "ts": at(day + k / 1000), "received_at": at(day + k / 1000)} for day in range(6) for k in range(20 if day < 5 else 2)]
    rows += [rows[0], {**rows[0], "recipient_id": None}, {**rows[0], "city": None, "received_at": at(1 + 3 / 24)}]
    found = log_health.log_quality_report(log(spark, FEED_SCHEMA), log(spark, MESSAGE_SCHEMA, *rows), DAY, at(5).date())
    days = {(r["log"], r["event_date"]): tuple(r)[2:] for r in found.collect()}
    assert len(days) == 12 and days["feed_actions", at(5).date()] == (0, 0, 0, 0, 0, 0.0, False)
    assert days["message_actions", DAY] == (23, 1, 1, 1, 1, None, False)
    assert days["message_actions", at(5).date()] == (2, 0, 0, 0, 0, 20.0, True)


@pytest.mark.parametrize("x, df, expected", [(3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (0.0, 3, 1.0), (None, None, None)])
def test_chi_squared_tail(spark, x, df, expected):
    found = spark.createDataFrame([(x, df)], "x double, df int").select(chi_squared_upper_tail(F.col("x"), F.col("df"))).first()[0]
    assert found == (expected if expected is None else pytest.approx(expected))


def test_split_balance_by_hand(spark):
    """30 users against 10; all of the smaller side have the other os. One user is on both sides, and a second experiment has nobody."""
    registry = spark.createDataFrame([(1, "x", "ab", 1, 2, DAY, DAY), (2, "y", "aa", 3, 4, DAY, DAY)], EXPERIMENT_SCHEMA)
    rows = [{"ts": at(0), "user_id": k, "exp_group": 1, "os": "a", "action": "view"} for k in range(30)]
    rows += [{"ts": at(0), "user_id": k, "exp_group": 2, "os": "b", "action": None} for k in range(29, 39)]
    found = {(r["exp_id"], r["dimension"]): tuple(r)[2:] for r in experiments.split_balance(log(spark, FEED_SCHEMA, *rows), registry).collect()}
    assert len(found) == 14 and found[1, "size"][:5] == (30, 10, 1, 10.0, 1) and found[1, "size"][5] == pytest.approx(0.00156540225800)
    assert found[1, "os"][:5] == (30, 10, 1, pytest.approx(40.0), 1)
    assert found[1, "gender"] == (30, 10, 1, None, None, None) and found[2, "size"] == (0, 0, 0, None, None, None)


def test_placebo_periods_are_fitted_on_the_days_before_them_only(spark):
    draw = np.random.default_rng(1)
    values = 100 + draw.normal(size=46)
    schema = "metric string, event_date date, value double, period string"

    def check(values, days=3):
        rows = [("dau", at(k).date(), float(v), "pre") for k, v in enumerate(values)] + [("dau", at(99).date(), 1e6, "post")]
        return {r["first_day"]: r for r in impact.impact_placebo_check(spark.createDataFrame(rows, schema), days).collect()}

    found = check(values)
    assert sorted(found) == [at(k).date() for k in (41, 42, 43)]
    for k in (41, 42, 43):
        row = found[at(k).date()]
        assert row["last_day"] == at(k + 2).date() and row["actual_avg"] == pytest.approx(values[k: k + 3].mean())
        assert row["lower"] <= row["abs_effect"] <= row["upper"] and row["abs_effect"] == pytest.approx(row["actual_avg"] - row["pred_avg"])
    changed = check(np.concatenate([[5000.0], values[1:42], values[42:] + 50]))
    assert changed[at(42).date()]["pred_avg"] == pytest.approx(found[at(42).date()]["pred_avg"]) and changed[at(42).date()]["false_alarm"]
    assert check(values[:43]) == {}


def test_segment_alerts_name_their_series(spark):
    """In the last closed hour one os is silent; the other goes on."""
    rows = [{"ts": at(1 + (h + 0.5) / 24), "received_at": at(1 + (h + 0.5) / 24), "user_id": u, "post_id": 1, "os": "ab"[u % 2], "action": "view"}
            for h in range(10) for u in range(10) if h < 9 or u % 2]
    check = monitoring.segment_alert_check(log(spark, FEED_SCHEMA, *rows), log(spark, MESSAGE_SCHEMA), dt.datetime(2026, 3, 3, 10, 15), dims=("os",))
    alerts = {(r["dimension_value"], r["metric"]): r["value"] for r in check.where("is_alert").collect()}
    assert alerts == {(s, m): v for s, v in (("all", 5.0), ("a", 0.0)) for m in ("users_feed", "views")}
    assert check.count() == 15
    nothing = monitoring.segment_alert_check(log(spark, FEED_SCHEMA), log(spark, MESSAGE_SCHEMA), dt.datetime(2026, 3, 3, 10, 15))
    assert {(r["dimension"], r["value"], r["is_alert"]) for r in nothing.collect()} == {("all", 0.0, False)}
