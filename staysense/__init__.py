"""staysense: hotel revenue management on Spark.

From tables of hotel occupancy, city demand, events, supplier quotes and
bookings, staysense builds time-series features, forecasts demand, sell-outs
and prices, chooses rooms to block ahead of demand spikes, finds bookings worth
moving to a cheaper supplier, and reports weekly results.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one declarative plan per job.
"""

__version__ = "0.1.0"
