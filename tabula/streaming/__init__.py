"""Incremental maintenance of report inputs with Structured Streaming."""

from tabula.streaming.race_results import car_statistics_from_rollup, start_car_statistics_rollup
from tabula.streaming.results_feed import race_board, race_results_feed, start_results_feed, stored_results

__all__ = [
    "car_statistics_from_rollup",
    "race_board",
    "race_results_feed",
    "start_car_statistics_rollup",
    "start_results_feed",
    "stored_results",
]
