"""Current state of stock records: the newest version of each record key.

A stock record is identified by (name, location_id, sublocation, serial),
nulls comparing equal. Dumps repeat rows, deliver older versions late and
read records long after they changed, so the current version of a key is the
one with the latest ``last_modified`` (a null time is older than any time),
then the latest ``fetched_at``, then the larger quantity and flag, a total
order that makes the choice independent of arrival order. Taking the newest
version is associative, commutative and idempotent, so merging dumps in any
split, order or repetition gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ("name", "location_id", "sublocation", "serial")
VERSION_ORDER = ("last_modified", "fetched_at", "quantity_available", "is_active")
# Columns of the state table, in the order of the stock table.
STATE_COLUMNS = (
    "name", "location_id", "sublocation", "serial", "quantity_available", "is_active",
    "last_modified", "fetched_at",
)


def version_struct():
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per record key: its newest version.

    A grouped max of the version struct, computed map-side first, so a key
    with very many versions never gathers them in one task. A struct buffer
    plans as a sort-based aggregate; a hash of the key leads the grouping so
    that the sort mostly compares one long instead of four strings.
    """
    latest = rows.groupBy(F.xxhash64(*RECORD_KEY).alias("_h"), *RECORD_KEY).agg(
        F.max(version_struct()).alias("_v"))
    return latest.select(*[
        F.col(f"_v.{c}").alias(c) if c in VERSION_ORDER else F.col(c) for c in STATE_COLUMNS
    ])


def merge_versions(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keys of incoming are inserted or updated when newer; no key is deleted."""
    return latest_versions(state.select(*STATE_COLUMNS).unionByName(incoming.select(*STATE_COLUMNS)))
