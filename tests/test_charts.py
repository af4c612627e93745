"""Stop plans against a search over every number of stops."""

import pytest

from compare import close
from conftest import data_dir
from pitwall.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stop_plan_is_the_cheapest(spark, folder):
    root = str(data_dir() / folder)
    rows = jobs.race_stop_plan(spark, root).collect()
    assert len(rows) == jobs.car_performance(spark, root).count()
    assert any(r.stops is not None for r in rows)
    wear = {}
    for r in jobs.stint_targets(spark, root).collect():
        wear.setdefault((r.track, r.number), []).append(r.degradation_s1 + r.degradation_s2 + r.degradation_s3)
    for r in rows:
        values = sorted(wear.get((r.track, r.number), [0.09]))
        assert close(r.wear_per_lap, (values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2)
        if r.pit_loss_seconds is None or not r.race_laps:
            assert r.stops is None
            continue
        plans = []
        for k in range(r.race_laps):
            lengths = [r.race_laps // (k + 1) + (i < r.race_laps % (k + 1)) for i in range(k + 1)]
            if not r.tank_laps or r.tank_laps < 1 or max(lengths) <= r.tank_laps:
                plans.append((sum(r.wear_per_lap * m * (m - 1) / 2 for m in lengths) + k * r.pit_loss_seconds, k, max(lengths)))
        loss, stops, longest = min(plans)
        assert close(r.predicted_loss_seconds, loss) and (r.stops, r.longest_stint) == (stops, longest)
