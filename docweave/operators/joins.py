"""Join helpers that stay safe when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of the large side's rows.
# At most 1 / HOT_SHARE keys can be hot, which bounds what is broadcast.
HOT_SHARE = 0.001


def hot_keys(keys: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys holding more than ``share`` of the rows of ``keys`` (at most ``1 / share``).

    The per-key counts aggregate map-side, so a hot key costs one row per task.
    """
    total = keys.count()
    threshold = max(int(total * share), 1)
    counts = keys.groupBy(key).count()
    return [r[key] for r in counts.filter(F.col("count") > threshold).select(key).collect()]


def lookup_join(
    big: DataFrame, lookup: DataFrame, key: str, how: str = "inner", hot_source: DataFrame | None = None
) -> DataFrame:
    """Join a large frame to a lookup that has at most one row per ``key``.

    Keys holding more than ``HOT_SHARE`` of ``big``'s rows (a warehouse touched by
    a tenth of all links, say) would send all their rows to one shuffle partition.
    Those keys are found with a pre-aggregated count; their few lookup rows are
    broadcast (at most ``1 / HOT_SHARE`` of them) and joined map-side, while all
    other keys take an ordinary shuffle join.  ``how`` is ``inner`` or ``left``.
    ``hot_source`` is a cheaper frame with the same key distribution to find the
    hot keys in (for example the link table before it was joined).
    """
    hot = hot_keys((hot_source if hot_source is not None else big).select(key), key)
    if not hot:
        return big.join(lookup, key, how)
    is_hot = F.col(key).isin(hot)
    hot_lookup = lookup.filter(is_hot)
    hot_part = big.filter(is_hot).join(F.broadcast(hot_lookup), key, how)
    cold_part = big.filter(~is_hot | F.col(key).isNull()).join(lookup.filter(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
