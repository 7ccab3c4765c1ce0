"""ticksnap: Spark jobs for a daily crypto-market snapshot feed.

Fetch JSON snapshots from a REST API, land them, decode and type their records, validate and
load them into an append-only time-series table, and query and audit that table. See README.md.
"""

__version__ = "0.1.0"
