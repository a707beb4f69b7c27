"""Request attributes of the visit endpoint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def client_ip(forwarded_for: str | Column = "x_forwarded_for", remote_addr: str | Column = "remote_addr") -> Column:
    """The forwarded-for header exactly as received whenever it is present (even empty,
    padded, 'unknown' or a list 'a, b'), otherwise the peer address."""
    f = F.col(forwarded_for) if isinstance(forwarded_for, str) else forwarded_for
    r = F.col(remote_addr) if isinstance(remote_addr, str) else remote_addr
    return F.coalesce(f, r)
