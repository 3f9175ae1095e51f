"""Minimum-cost flow solver for the transportation problem, using successive shortest paths."""

from __future__ import annotations

import numpy as np

from spikewatch.errors import SettingsError


def min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow from each source to each sink, given integer unit costs ``cost[source, sink]``."""
    if supply.sum() > capacity.sum():
        raise SettingsError(
            f"capacities of {capacity.sum()} in all cannot take {supply.sum()}"
        )
    flow = np.zeros(cost.shape, np.int64)
    while (remaining_supply := supply - flow.sum(axis=1)).any():
        remaining_capacity = capacity - flow.sum(axis=0)
        sources, sinks = _find_augmenting_path(
            remaining_supply > 0, remaining_capacity > 0, flow > 0, cost
        )
        amount = min(
            remaining_supply[sources[-1]],
            remaining_capacity[sinks[0]],
            *flow[sources[:-1], sinks[1:]],
        )
        flow[sources, sinks] += amount
        flow[sources[:-1], sinks[1:]] -= amount
        # Path costs never decrease, so every direct edge with the same cost is also a shortest path.
        path_cost = cost[sources, sinks].sum() - cost[sources[:-1], sinks[1:]].sum()
        _fill_routes(
            flow,
            cost == path_cost,
            supply - flow.sum(axis=1),
            capacity - flow.sum(axis=0),
        )
    return flow


def _fill_routes(
    flow: np.ndarray,
    is_route: np.ndarray,
    remaining_supply: np.ndarray,
    remaining_capacity: np.ndarray,
) -> None:
    for source in np.flatnonzero(remaining_supply):
        sinks = np.flatnonzero(is_route[source] & (remaining_capacity > 0))
        amounts = np.diff(
            np.minimum(np.cumsum(remaining_capacity[sinks]), remaining_supply[source]),
            prepend=0,
        )
        flow[source, sinks] += amounts
        remaining_capacity[sinks] -= amounts


def _find_augmenting_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    has_flow: np.ndarray,
    cost: np.ndarray,
) -> tuple[list[int], list[int]]:
    """Return the sources and sinks on the shortest augmenting path, in reverse order.

    The path may use reverse edges, which cancel existing flow and subtract its cost.
    """
    source_dist = np.where(has_supply, 0.0, np.inf)
    sink_dist = np.full(len(has_capacity), np.inf)
    prev_sink = np.full(len(has_supply), -1)
    prev_source = np.full(len(has_capacity), -1)
    while (
        improved := (forward := source_dist[:, None] + cost).min(axis=0) < sink_dist
    ).any():
        sink_dist[improved], prev_source[improved] = (
            forward.min(axis=0)[improved],
            forward.argmin(axis=0)[improved],
        )
        backward = np.where(has_flow, sink_dist - cost, np.inf)
        improved = backward.min(axis=1) < source_dist
        source_dist[improved], prev_sink[improved] = (
            backward.min(axis=1)[improved],
            backward.argmin(axis=1)[improved],
        )

    sources, sinks = [], []
    sink = np.argmin(np.where(has_capacity, sink_dist, np.inf))
    while sink >= 0:
        sinks.append(sink)
        sources.append(prev_source[sink])
        sink = prev_sink[sources[-1]]
    return sources, sinks
