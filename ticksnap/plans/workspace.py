"""Per-run catalog namespaces for jobs that write tables.

Jobs that load tables take table names. When run straight from a data folder (one call per
job, as the query registry does), each run writes into its own namespace whose location is a
fresh folder under the session's shared work folder, so repeated runs never see each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ticksnap.session import new_run_dir
from ticksnap.sinks.tables import ensure_namespace


def run_namespace(spark: SparkSession, label: str) -> tuple[str, str]:
    """Create a fresh namespace for one run; returns (namespace, its folder)."""
    folder = new_run_dir(spark, label)
    namespace = f"ticksnap_{label}_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, namespace, folder)
    return namespace, folder
