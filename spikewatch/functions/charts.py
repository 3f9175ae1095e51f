"""SVG alert charts, with metric values in the top panel and smoothed scores, flags and the time axis below."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from spikewatch.functions.text import escape_html
from spikewatch.functions.times import format_utc
from spikewatch.schemas import TIMESTAMP, VALUE

_LEFT, _WIDTH = 100, 880
_VALUES_TOP, _VALUES_BOTTOM = 40, 310
_SCORES_TOP, _SCORES_BOTTOM = 350, 490
_N_TIME_LABELS = 5

_SVG_TEMPLATE = f"""<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 1050 525" font-family="sans-serif" font-size="13">
<rect width="1050" height="525" fill="white"/>
<text x="{_LEFT}" y="22" font-weight="bold">%s</text>
<text x="{_LEFT}" y="{_SCORES_TOP - 10}">smoothed anomaly score; dots are flagged, dashes mark the threshold</text>
<g text-anchor="end" fill="dimgray" transform="translate({_LEFT - 8} 4)">
<text y="{_VALUES_TOP}">%.6g</text><text y="{_VALUES_BOTTOM}">%.6g</text>
<text y="{_SCORES_TOP}">1</text><text y="{_SCORES_BOTTOM}">0</text>
</g>
<path d="M{_LEFT} %.1fh{_WIDTH}" stroke="gray" stroke-dasharray="6 4"/>
<g fill="none" stroke="steelblue" stroke-width="2"><polyline points="%s"/><polyline points="%s"/></g>
<g fill="firebrick">%s</g>
<g id="time-axis" text-anchor="middle" font-size="11" fill="dimgray">%s</g>
</svg>"""
_VERTEX_TEMPLATE = "%.1f,%.1f"
_DOT_TEMPLATE = '<circle cx="%.1f" cy="%.1f" r="4"/>'
_TICK_TEMPLATE = f'<path d="M%.1f {_SCORES_BOTTOM}v8" stroke="gray"/><text x="%.1f" y="{_SCORES_BOTTOM + 22}">%s</text>'


def render_svg_chart(
    series: Column,
    min_value: Column,
    max_value: Column,
    title: Column,
    threshold: Column,
) -> Column:
    """Render an array of alert rows (oldest first) as evenly spaced points, scaled from ``min_value`` to ``max_value``."""

    last_index = F.size(series) - 1

    def index_x(index: Column) -> Column:
        return _LEFT + index / F.greatest(last_index, F.lit(1)) * _WIDTH

    def value_y(row: Column) -> Column:
        # Halve the operands so the range between extreme doubles cannot overflow. A constant series is centered.
        normalized = F.coalesce(
            F.try_divide(row[VALUE] / 2 - min_value / 2, max_value / 2 - min_value / 2),
            F.lit(0.5),
        )
        return _VALUES_BOTTOM + (_VALUES_TOP - _VALUES_BOTTOM) * normalized

    def score_y(row: Column) -> Column:
        return _score_y(row["prob_anomaly_smooth"])

    def flag_y(row: Column) -> Column:
        return F.when(row["alert_status"] == 1, score_y(row))

    def render_points(template: str, y_fn: Callable[[Column], Column]) -> Column:
        def render_point(row: Column, index: Column) -> Column:
            return F.when(
                y_fn(row).isNotNull(),
                F.format_string(template, index_x(index), y_fn(row)),
            )

        return F.array_join(F.transform(series, render_point), " ")

    def render_tick(index: Column) -> Column:
        return F.format_string(
            _TICK_TEMPLATE,
            index_x(index),
            index_x(index),
            format_utc(series[index][TIMESTAMP]),
        )

    tick_indices = F.array(
        *(
            F.round(last_index * i / (_N_TIME_LABELS - 1)).cast("int")
            for i in range(_N_TIME_LABELS)
        )
    )
    time_axis = F.array_join(
        F.transform(F.array_distinct(tick_indices), render_tick), ""
    )
    layers = (
        render_points(_VERTEX_TEMPLATE, value_y),
        render_points(_VERTEX_TEMPLATE, score_y),
        render_points(_DOT_TEMPLATE, flag_y),
        time_axis,
    )
    return F.format_string(
        _SVG_TEMPLATE,
        escape_html(title),
        max_value,
        min_value,
        _score_y(threshold),
        *layers,
    )


def _score_y(score: Column) -> Column:
    return _SCORES_BOTTOM + (_SCORES_TOP - _SCORES_BOTTOM) * score
