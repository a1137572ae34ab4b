"""skyroll: flight-operations analytics on Spark.

Decodes departure, arrival and cancellation events from comma-separated or JSON
feeds, enriches them with the airport dimension, keeps daily punctuality totals per
state, raises sliding-window surge alerts per destination, and maintains and audits
the stored results. Every operator is a DataFrame-to-DataFrame function that works
on batch tables and on Structured Streaming inputs alike.
"""

__version__ = "0.1.0"
