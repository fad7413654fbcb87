"""Request ids: 64-bit hashes of the values that identify a request."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def catalog_request_id(schema: Column | str, name: Column | str, last_altered: Column | str) -> Column:
    """Id of a request for an object at one last-change time.

    Equal for equal ``(schema, name, last_altered)``; the values are hashed one
    after another, so shifting characters between schema and name changes it.
    """
    return F.xxhash64(F.col(schema) if isinstance(schema, str) else schema,
                      F.col(name) if isinstance(name, str) else name,
                      F.col(last_altered) if isinstance(last_altered, str) else last_altered)


def notice_request_id(resource_id: str = "resource_id", delivery_version: str = "delivery_version",
                      ingestion: str = "ingestion_dt", notification: str = "notification_dt") -> Column:
    """Id of a request made from one provider notification (NULL-safe)."""
    return F.xxhash64(F.col(resource_id), F.col(delivery_version), F.col(ingestion),
                      F.col(notification).isNull(), F.col(notification))
