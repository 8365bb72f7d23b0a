"""clickpulse: sessionized clickstream analytics on Spark.

Reads raw e-commerce event exports, splits each user's events into sessions
at inactivity gaps, stores them as Parquet partitioned by local (KST) day behind
an external table that reloads and backfills idempotently, reports exact and
approximate active users and sessions, and keeps a queryable ledger of load
runs.  Every operator is a DataFrame function built from Spark expressions.
"""

from clickpulse.operators.events import invalid_events, valid_events
from clickpulse.operators.sessionize import sessionize

__all__ = ["invalid_events", "sessionize", "valid_events"]
