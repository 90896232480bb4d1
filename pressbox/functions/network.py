"""Address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def ipv4_to_long(ip: Column) -> Column:
    """Dotted IPv4 text a.b.c.d to a*2^24 + b*2^16 + c*2^8 + d; null for anything else."""
    parts = [F.regexp_extract(ip, _IPV4, i).cast("bigint") for i in range(1, 5)]
    value = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(ip.rlike(_IPV4), value)
