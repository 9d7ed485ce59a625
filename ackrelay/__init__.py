"""ackrelay: reconcile device acknowledgements with the sync requests that caused them.

Devices acknowledge sync requests on a message topic. The job decodes each ack,
keeps the first ack of a request within a fixed time-to-live, looks the request up
in the sync log, marks it acknowledged with its elapsed time and applies lock
requests to the machine table. Every step is a Spark DataFrame transformation, so
the same code serves a Structured Streaming job and a batch backfill.
"""

from ackrelay.settings import AckSettings

__all__ = ["AckSettings"]
