"""Groups without users, exact quartiles, and p-values corrected for many segments."""

import datetime as dt

import numpy as np
import pytest

from feedpulse.operators.quantiles import exact_quantiles
from feedpulse.plans import experiments
from feedpulse.plans.etl import run_feed_actions_ingest
from feedpulse.sources.schemas import EXPERIMENT_SCHEMA, FEED_SCHEMA
from feedpulse.sources.tables import SchemaMismatch

DAY = dt.date(2026, 3, 2)
NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([(1, "with", "ab", 0, 1, DAY, DAY), (2, "half", "ab", 0, 7, DAY, DAY), (3, "without", "aa", 8, 9, DAY, DAY)], EXPERIMENT_SCHEMA)


@pytest.fixture(scope="module")
def feed(spark):
    def row(user, group, action, os, second=0):
        known = {"ts": NOON + dt.timedelta(seconds=second), "user_id": user, "post_id": 1, "action": action, "os": os, "exp_group": group}
        return tuple(known.get(f.name) for f in FEED_SCHEMA.fields)

    rows = [row(user, user % 2, action, "iOS" if user < 20 else None) for user in range(40) for action in ["view"] * 4 + ["like"] * (user % 5)]
    return spark.createDataFrame([*rows, row(1, 1, None, "Android", 5), row(50, 0, "like", "Windows")], FEED_SCHEMA)


def test_every_registered_group_has_its_rows(feed, registry):
    units = experiments.user_ctr_units(feed, registry)
    described = {(r.exp_id, r.exp_group): r for r in experiments.describe_groups(units, registry).collect()}
    assert sorted(described) == [(1, 0), (1, 1), (2, 0), (2, 7), (3, 8), (3, 9)]
    assert tuple(described[2, 7])[2:] == (0, 0, *[None] * 7) and described[1, 0].users == 21 and described[1, 0].n == 20
    bins = experiments.ctr_histogram(units, registry).collect()
    assert len(bins) == 120 and all(r.users == 0 and (r.lower is None) == (r.exp_id == 3) for r in bins if r.exp_group > 1)
    for frame, metrics in ((experiments.experiment_histograms(units, registry), 3), (experiments.describe_experiment_metrics(units, registry), 2)):
        assert frame.select("exp_id", "exp_group", "metric").distinct().count() == 6 * metrics


def test_exact_quartiles_equal_numpy(spark):
    draw = np.random.default_rng(4)
    groups = {1: draw.random(1000), 2: draw.integers(0, 3, 777).astype(float), 3: np.array([5.0]), 4: np.array([1.0, 2.0])}
    frame = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values] + [(1, None)], "k int, value double")
    probs = {"low": 0.01, "q25": 0.25, "median": 0.5, "top": 1.0}
    for row in exact_quantiles(frame, ["k"], probs).collect():
        assert tuple(row)[1:] == pytest.approx(np.quantile(groups[row.k], list(probs.values())))


def test_adjusted_p_values_with_ties(spark):
    """Of five tests: 0.01 * 5 / 1, 0.03 * 5 / 3 twice, 0.04 * 5 / 4 and 0.9; each then takes the least at or above it."""
    values = [0.01, 0.03, 0.03, 0.04, 0.9, None]
    frame = spark.createDataFrame([(1, p) for p in values] + [(2, 0.2)], "exp_id int, p_value double")
    found = sorted(((r.exp_id, r.p_value, r.p_adjusted) for r in experiments.adjusted_p_values(frame, "exp_id").collect()), key=str)
    wanted = [(1, 0.01, 0.05), (1, 0.03, 0.05), (1, 0.03, 0.05), (1, 0.04, 0.05), (1, 0.9, 0.9), (1, None, None), (2, 0.2, 0.2)]
    assert [f[:2] for f in found] == [w[:2] for w in wanted]
    assert [f[2] for f in found] == [w[2] if w[2] is None else pytest.approx(w[2]) for w in wanted]


def test_segments_cover_all_units_once(feed, registry):
    found = experiments.experiment_segment_effects(feed, registry).toPandas()
    whole = {r.exp_id: (r.n_control, r.n_treatment) for r in experiments.welch_ctr(experiments.user_ctr_units(feed, registry), registry).collect()}
    for (exp_id, _), part in found.groupby(["exp_id", "dimension"]):
        assert (part.n_control.sum(), part.n_treatment.sum()) == whole[exp_id]
    os = found[(found.exp_id == 1) & (found.dimension == "os")].set_index("dimension_value")
    assert dict(os.n_treatment) == {"iOS": 9, "unknown": 10, "Android": 1, "Windows": 0} and os.n_control["Windows"] == 0
    tested = found[found.p_value.notna()]
    assert len(tested) and (tested.p_value <= tested.p_adjusted).all() and (tested.p_adjusted <= 1).all()


def test_one_file_without_a_column_fails_the_load(spark, feed, tmp_path):
    target = str(tmp_path / "feed_actions.parquet")
    feed.coalesce(2).write.parquet(target)
    assert run_feed_actions_ingest(spark, str(tmp_path)).count() > 0
    feed.drop("gender", "age").coalesce(1).write.mode("append").parquet(target)
    with pytest.raises(SchemaMismatch, match="part-"):
        run_feed_actions_ingest(spark, str(tmp_path))
