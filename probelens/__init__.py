"""Synthetic-monitoring analytics on Spark.

Robots replay scripted user journeys (scenarios) from queues hosted at sites
and record each step's duration and whether each run was available. This
package turns those records into duration trends and rankings, availability
breakdowns, outage histories and a seven-day availability forecast, for all
scenarios at once, with DataFrame operations and MLlib.
"""
