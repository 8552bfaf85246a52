"""Units sent together, against a direct count of every set of units."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from dispatchscope.plans.teams import units_sent_together


@pytest.mark.parametrize("n, least", [(300, 5), (6000, 6), (3, 5), (0, 5)])
def test_teams_equal_a_count_of_all_sets(spark, n, least):
    rng = random.Random(n)
    sent = {i: set(rng.choices(["E1", "E2", "M7", "T3", "B1", "X9"], [9, 5, 5, 3, 2, 0.05 if n > 1000 else 1], k=rng.randint(1, 5))) for i in range(n)}
    rows = [(i, unit) for i, units in sent.items() for unit in units]
    counts = Counter(team for units in sent.values() for k in range(1, 7) for team in combinations(sorted(units), k))
    want = {
        (tuple(x for x in team if x != unit), unit): (c, c / n, c / counts[tuple(x for x in team if x != unit)])
        for team, c in counts.items() if len(team) > 1 and c >= least for unit in team
    }
    calls = spark.createDataFrame(rows + rows[:50], "call_number long, unit_id string")
    got = units_sent_together(calls).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.n_calls, r.support, r.confidence) == pytest.approx(want[tuple(r.given_units), r.then_unit])
