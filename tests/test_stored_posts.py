"""The stored table of posts, post ages and retention on hand-made rows."""

import datetime as dt

import pytest

from feedpulse.plans import audience, posts
from feedpulse.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(day: float) -> dt.datetime:
    return START + dt.timedelta(days=day)


def log(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


@pytest.fixture(scope="module")
def feed(spark):
    """Posts 1 to 5 over ten days; some rows arrive days late, and one moves a post's first day."""
    rows = [{"ts": at(k / 4), "received_at": at(k / 4 + (3 if k % 7 == 0 else 0.01)), "user_id": k % 3, "post_id": 1 + k % 5,
             "action": ["view", " LIKE", None][k % 3]} for k in range(40)]
    late = {"ts": at(0.1), "received_at": at(9.9), "user_id": 9, "post_id": 5, "action": "view"}
    return log(spark, FEED_SCHEMA, *rows, late, late)


def rows(frame):
    return sorted(map(tuple, frame.collect()))


@pytest.mark.parametrize("days_per_job, fold_days", [(1, 3), (31, 92)])
def test_merged_table_equals_one_from_scratch(spark, feed, tmp_path, days_per_job, fold_days):
    root = str(tmp_path / "posts")

    def merge(day):
        return posts.merge_posts(feed, root, day, days_per_job, fold_days)

    assert merge(at(4).date()) == at(4).date()
    early = posts.add_posts(posts.reduce_posts(feed.where(feed.received_at < at(5))))
    assert rows(posts.stored_posts(spark, root, at(4).date())) == rows(early)
    whole = rows(posts.add_posts(posts.reduce_posts(feed)))
    for _ in range(2):
        last = merge(None)
        assert rows(posts.stored_posts(spark, root, last)) == whole
    assert rows(posts.stored_posts(spark, root, at(4).date())) == rows(early)


def test_a_stopped_merge_is_done_again(spark, feed, tmp_path, monkeypatch):
    root = str(tmp_path / "posts")
    posts.merge_posts(feed, root, at(2).date())

    def stop(frame, path):
        raise RuntimeError("stopped before the days were marked")

    monkeypatch.setattr(posts, "write_table", stop)
    with pytest.raises(RuntimeError):
        posts.merge_posts(feed, root)
    monkeypatch.undo()
    assert rows(posts.stored_posts(spark, root, posts.merge_posts(feed, root))) == rows(posts.reduce_posts(feed))


def test_retention_counts_days_of_either_log(spark):
    feed = log(spark, FEED_SCHEMA, {"ts": at(0), "user_id": 1, "source": None}, {"ts": at(0), "user_id": 1, "source": "b"},
               {"ts": at(0), "user_id": 1, "source": "a"}, {"ts": at(2.5), "user_id": 1, "source": "c"}, {"ts": at(0.5), "user_id": 2})
    messages = log(spark, MESSAGE_SCHEMA, {"ts": at(1), "user_id": 1, "recipient_id": 2}, {"ts": at(9), "user_id": 2})
    found = audience.retention_cohorts(audience.active_days(feed, messages, at(3).date()), at(3).date())
    day = at(0).date()
    assert rows(found) == [(day, "a", n, 1, active, float(active)) for n, active in enumerate([1, 1, 1, 0])] + [
        (day, "unknown", n, 1, active, float(active)) for n, active in enumerate([1, 0, 0, 0])]
