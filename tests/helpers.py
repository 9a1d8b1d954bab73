"""Build small data folders of hand-made rows for tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from fleetstream.schemas import ENVELOPE

UTC = dt.timezone.utc


def data_folder(spark, tables: dict) -> str:
    """Write ``{name: DataFrame}`` as ``<folder>/<name>.parquet`` and return the folder."""
    folder = tempfile.mkdtemp(prefix="fleetstream-case-")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def envelope(spark, records):
    """Envelope rows from (payload dict or raw text or None, topic, partition, offset, epoch seconds)."""
    rows = []
    for payload, topic, part, off, secs in records:
        if isinstance(payload, dict):
            value = json.dumps(payload).encode()
        elif isinstance(payload, str):
            value = payload.encode()
        else:
            value = None
        rows.append((None, value, topic, part, off, dt.datetime.fromtimestamp(secs, UTC), 0))
    return spark.createDataFrame(rows, ENVELOPE)
