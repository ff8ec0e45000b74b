"""limelight: scored-entity analytics on Spark DataFrames.

Clean raw lists of scored people, rank them exactly at any scale, summarise
them by segment, check the results and publish them as tables and CSV.
Everything is a function from DataFrame to DataFrame (or Column), so the
pieces compose into one Catalyst plan per published table.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
