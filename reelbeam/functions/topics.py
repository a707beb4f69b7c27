"""MQTT-style topic subscriptions evaluated as column predicates."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def topic_matches(topic: str | Column, subscription: str = "edge/sensor/#") -> Column:
    """True when ``topic`` is delivered to ``subscription``.

    '#' (last level only) matches the parent level and any depth below it, including
    an empty level; '+' matches exactly one level. Matching is case-sensitive.
    Subscriptions whose only wildcard is a trailing '#' become an equality plus a
    prefix test, which Parquet scans can push down.
    """
    t = F.col(topic) if isinstance(topic, str) else topic
    levels = subscription.split("/")
    if "#" in levels[:-1] or any(("#" in lv or "+" in lv) and lv not in ("#", "+") for lv in levels):
        raise ValueError(f"invalid subscription {subscription!r}")
    if "+" not in levels:
        if levels[-1] == "#":
            if len(levels) == 1:
                return F.lit(True)
            parent = "/".join(levels[:-1])
            return (t == F.lit(parent)) | t.startswith(parent + "/")
        return t == F.lit(subscription)
    parts = []
    for lv in levels:
        if lv == "+":
            parts.append("[^/]*")
        elif lv == "#":
            parts.append(None)
        else:
            parts.append(re.escape(lv))
    if parts[-1] is None:
        body = "/".join(parts[:-1])
        pattern = "^" + body + "(/.*)?$"
    else:
        pattern = "^" + "/".join(parts) + "$"
    return t.rlike(pattern)
