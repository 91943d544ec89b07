"""Status predicates over the communities table.

``nsfw`` is null exactly when a community could not be resolved, so it is the
validity marker and must never be defaulted to false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid(nsfw: str = "nsfw") -> Column:
    return F.col(nsfw).isNotNull()


def is_missing(nsfw: str = "nsfw") -> Column:
    return F.col(nsfw).isNull()


def is_graph_node(nsfw: str = "nsfw", disconnected: str = "disconnected") -> Column:
    """Valid and flagged as connected; a null flag is not a graph node."""
    return F.col(nsfw).isNotNull() & (F.col(disconnected) == F.lit(False))


def is_self_ref(src: str = "subreddit_from", dst: str = "subreddit_to") -> Column:
    """Case-sensitive equality of source and target."""
    return F.col(src) == F.col(dst)
