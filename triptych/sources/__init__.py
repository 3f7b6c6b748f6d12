"""Readers and writers: landed text, the price feed, edge lists and result sinks."""

from triptych.sources.edges import (
    edge_table,
    quarantine_weighted_edges,
    read_edge_text,
    read_weighted_edge_text,
    usable_weighted_edges,
    weighted_edge_table,
)
from triptych.sources.fundamentals import (
    fundamentals_from_lines,
    quarantine_fundamental_lines,
    split_fundamental_lines,
    usable_fundamentals,
)
from triptych.sources.points import points_from_lines, quarantine_point_lines
from triptych.sources.prices import current_prices, quarantine_prices
from triptych.sources.text import read_landed_text, write_lines, write_table

__all__ = [
    "current_prices",
    "edge_table",
    "fundamentals_from_lines",
    "points_from_lines",
    "quarantine_fundamental_lines",
    "quarantine_point_lines",
    "quarantine_prices",
    "quarantine_weighted_edges",
    "read_edge_text",
    "read_landed_text",
    "read_weighted_edge_text",
    "split_fundamental_lines",
    "usable_fundamentals",
    "usable_weighted_edges",
    "weighted_edge_table",
    "write_lines",
    "write_table",
]
