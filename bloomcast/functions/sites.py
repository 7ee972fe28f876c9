"""Site codes: depth-profile groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bloomcast import config as C


def site_group(site: Column) -> Column:
    """Members 1..5 of each prefix map to the prefix; any other code maps to itself."""
    pairs = []
    for prefix in C.SITE_GROUP_PREFIXES:
        for k in range(1, C.SITE_GROUP_MEMBERS + 1):
            pairs += [F.lit(f"{prefix}{k}"), F.lit(prefix)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), site), site)
