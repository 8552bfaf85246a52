"""Lasting changes in daily counts: the cheapest division of a series into steady periods."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def steady_periods(days: np.ndarray, counts: np.ndarray) -> list[int]:
    """The first day of each period of the cheapest division, and the day after the last.

    ``days`` are the rising numbers, from 0, of days with a positive count; others count
    0, and the last one ends the series. A period of d days with s events costs
    2 s ln(d / s), as under a constant rate, and each cut 2 ln(n) for n days; of equal
    divisions one with the fewest cuts is taken. A cut within days without events is never
    cheaper than one at their ends, and a start that costs more than the best division so
    far can't become best again, so few pairs of days are compared.
    """
    n = int(days[-1]) + 1
    cuts = np.unique(np.concatenate([days, days + 1]))
    before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(days, cuts)]
    price = 2 * log(n)
    cost, used, start = np.zeros(len(cuts)), np.zeros(len(cuts), int), np.zeros(len(cuts), int)
    alive = np.zeros(1, int)
    for i in range(1, len(cuts)):
        events = before[i] - before[alive]
        period = 2 * events * np.log((cuts[i] - cuts[alive]) / np.maximum(events, 1))
        total = cost[alive] + period
        least = total.min()
        margin = 1e-9 * max(1.0, abs(least))
        equal = alive[total <= least + margin]
        start[i] = equal[np.argmin(used[equal])]
        cost[i], used[i] = least + price, used[start[i]] + 1
        alive = np.append(alive[total <= cost[i] + margin], i)
    bounds, i = [n], len(cuts) - 1
    while i:
        i = start[i]
        bounds.append(int(cuts[i]))
    return bounds[::-1]


def rate_periods(daily: DataFrame, group: str, day: str, count: str) -> DataFrame:
    """The steady periods of each group's series, from its first to its last row.

    ``daily`` has one row per group and day with events, so a task holds no more than one
    row per day of a group. Returns the group, ``period_start``, ``period_end``,
    ``n_events`` and ``events_per_day``.
    """
    def divided(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(day)
        first = np.datetime64(rows[day].iloc[0], "D")
        days = (rows[day].to_numpy().astype("datetime64[D]") - first).astype(int)
        counts = rows[count].to_numpy()
        bounds = np.array(steady_periods(days, counts))
        sums = np.diff(np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(days, bounds)])
        return pd.DataFrame({
            group: rows[group].iloc[0],
            "period_start": (first + bounds[:-1]).astype(object),
            "period_end": (first + bounds[1:] - 1).astype(object),
            "n_events": sums,
            "events_per_day": sums / np.diff(bounds),
        })

    kind = daily.schema[group].dataType.simpleString()
    thin = daily.select(group, day, count)
    # As many tasks as asked for: few rows can take long here, so tasks must not be merged by their size.
    spread = thin.repartition(int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions")), group)
    return spread.groupBy(group).applyInPandas(divided, f"`{group}` {kind}, period_start date, period_end date, n_events long, events_per_day double")
