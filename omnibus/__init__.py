"""omnibus: city-bus analytics on Spark.

Turns GTFS catalogues, captured arrival polls, service-alert feeds and chat logs
into clean fact tables, serving boards and rider answers.  Every operator is a
function from DataFrames to a DataFrame; the jobs in :mod:`omnibus.plans` read
tables from a folder and chain the operators.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
