"""Fetch planned REST requests on executors and land the raw responses.

The request table is partitioned across executors; each task fetches its requests with a
timeout and bounded retries and emits one row per request: the raw body, HTTP status, content
type and the stamp taken when the response arrived. Nothing is parsed here: raw bodies are
landed first so that a rerun task, or a later transform, never has to call the API again.

The API key is filled into the URL placeholder inside the task only; stored URLs and error
text are redacted.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame

from ticksnap.functions.urls import fill_api_key, redact_text
from ticksnap.session import ship_library

FETCH_SCHEMA = (
    "request_id BIGINT, snapshot_id STRING, url STRING, fetched_at TIMESTAMP_NTZ, status INT, "
    "content_type STRING, body STRING, error STRING, tries INT"
)

# Statuses worth asking again: throttling and server-side failures.
RETRY_STATUSES = (429, 500, 502, 503, 504)

Transport = Callable[[str, float], tuple[int | None, str | None, str | None]]


def urllib_transport(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """GET ``url``; returns (status, content type, body text). HTTP errors return their status."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            raw = resp.read()
            status = getattr(resp, "status", None) or 200
            ctype = resp.headers.get("Content-Type") if resp.headers else None
    except urllib.error.HTTPError as err:
        raw = err.read() if hasattr(err, "read") else b""
        return err.code, err.headers.get("Content-Type") if err.headers else None, raw.decode("utf-8", "replace")
    return status, ctype, raw.decode("utf-8", "replace")


def _fetch_one(url: str, api_key: str | None, transport: Transport, timeout: float, retries: int, backoff: float):
    full = fill_api_key(url, api_key)
    tries, status, ctype, body, error = 0, None, None, None, None
    while True:
        tries += 1
        try:
            status, ctype, body = transport(full, timeout)
            error = None
        except Exception as exc:  # network failures become data: the row keeps the error text
            status, ctype, body, error = None, None, None, redact_text(f"{type(exc).__name__}: {exc}", api_key)
        if (error is None and status not in RETRY_STATUSES) or tries > retries:
            break
        time.sleep(backoff * (2 ** (tries - 1)))
    stamp = datetime.now(timezone.utc).replace(tzinfo=None)
    return stamp, status, ctype, body, error, tries


def fetch(
    requests: DataFrame,
    api_key: str | None = None,
    transport: Transport | None = None,
    timeout: float = 10.0,
    retries: int = 2,
    backoff: float = 0.5,
    concurrency: int = 4,
) -> DataFrame:
    """One landed row per request of ``requests`` (``request_id, snapshot_id, url``).

    Fetching runs in ``mapInPandas`` on executors, ``concurrency`` requests at a time per task,
    so at most (partitions of ``requests``) x ``concurrency`` connections are open at once.
    """
    from concurrent.futures import ThreadPoolExecutor

    ship_library(requests.sparkSession)
    send = transport or urllib_transport

    def one(item):
        rid, sid, url = item
        stamp, status, ctype, body, error, tries = _fetch_one(url, api_key, send, timeout, retries, backoff)
        return rid, sid, redact_text(url, api_key), stamp, status, ctype, body, error, tries

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for batch in batches:
                items = zip(batch["request_id"], batch["snapshot_id"], batch["url"])
                out = list(pool.map(one, items))
                yield pd.DataFrame(
                    out,
                    columns=[
                        "request_id", "snapshot_id", "url", "fetched_at", "status", "content_type", "body", "error",
                        "tries",
                    ],
                ).astype({"status": "Int32", "tries": "Int32"})

    return requests.select("request_id", "snapshot_id", "url").mapInPandas(run, FETCH_SCHEMA)
