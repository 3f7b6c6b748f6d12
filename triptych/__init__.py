"""triptych: batch and streaming analytics on Spark DataFrames.

Three families of jobs share one set of readers and helpers:

* proximity search over landed 2-D point files (a grid-blocked distance join),
* per-ticker stock statistics over landed fundamentals files and a price feed,
* graph analytics over edge lists (components, shortest paths, message passing).

Every operator is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst plans, prunes and pushes filters as usual.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
