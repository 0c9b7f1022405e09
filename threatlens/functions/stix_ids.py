"""Deterministic STIX identifiers.

Random identifiers would change when a task is retried and break references between objects,
so ids are name-based UUIDs (version 5, RFC 4122): SHA-1 of a fixed namespace and the object's
natural key, computed as a column expression that equals Python's ``uuid.uuid5``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace of all ids this library derives (itself a name-based UUID of the library name).
NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "threatlens/stix")


def uuid5(name: Column, namespace: uuid.UUID = NAMESPACE) -> Column:
    """UUIDv5 text of ``name`` (a string column) in ``namespace``."""
    h = F.sha1(F.concat(F.unhex(F.lit(namespace.hex)), F.encode(name, "UTF-8")))
    variant = F.lower(F.hex((F.conv(F.substring(h, 17, 1), 16, 10).cast("int")
                              .bitwiseAND(3)).bitwiseOR(8)))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def stix_id(object_type: str, natural_key: Column) -> Column:
    """``<type>--<uuid5(type + ':' + key)>``."""
    return F.concat(F.lit(object_type + "--"),
                    uuid5(F.concat(F.lit(object_type + ":"), natural_key)))
