"""Join document windows to benchmark windows without a join explosion on shared wording.

Many benchmark items may share a prompt or template, and many documents may quote it. A plain join
on windows would then produce the cross product of those documents and items.

Instead, windows are bucketed into tiers by their frequency in the benchmark. An item's *view* at a
level is its windows of that tier and above, and the windows of exactly that tier are the view's
anchors. Views that differ only in position and slot values would get the same verdict, so they are
deduplicated, keeping the shortest item's. Documents are joined to views on anchors first, and only
then are a view's more frequent windows looked up in the matching documents. No matches are lost:
every window a document shares with an item is in the view anchored by their rarest shared window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalbox.session import materialize

WINDOW_KEY = ["templated", "window"]
VIEW_KEY = ["item", "templated", "level"]


def join_windows(
    doc_windows: DataFrame, benchmark_windows: DataFrame, tier_ratio: int
) -> DataFrame:
    """Join the windows of each document ``key`` to equal windows in the benchmark's views.

    The windows of a tier are up to ``tier_ratio`` times as frequent as those of the tier below.
    """
    frequent_windows = (
        benchmark_windows.groupBy(*WINDOW_KEY)
        .count()
        .filter(F.col("count") >= tier_ratio)
    )
    tier = F.floor(F.log(float(tier_ratio), "count")).cast("int")
    tiers = materialize(frequent_windows.select(*WINDOW_KEY, tier.alias("tier")))
    if tiers.isEmpty():
        return doc_windows.join(
            benchmark_windows.withColumn("level", F.lit(0)).hint("shuffle_hash"),
            WINDOW_KEY,
        )
    views = _deduplicate_views(
        benchmark_windows.join(tiers, WINDOW_KEY, "left").fillna({"tier": 0})
    )
    doc_windows = materialize(doc_windows)
    anchor_matches = materialize(
        doc_windows.join(views.filter("tier = level").hint("shuffle_hash"), WINDOW_KEY)
    )
    candidates = materialize(anchor_matches.select("key", *VIEW_KEY).distinct())
    candidates = candidates.join(views.filter("tier > level"), VIEW_KEY)
    return anchor_matches.unionByName(
        candidates.join(doc_windows, ["key", *WINDOW_KEY])
    ).drop("tier")


def _deduplicate_views(tiered_windows: DataFrame) -> DataFrame:
    """Return the windows of every level-0 view (the full item) and of each distinct higher view."""
    views = materialize(
        tiered_windows.withColumn("level", F.explode(F.sequence(F.lit(0), "tier")))
    )
    higher_views = views.filter("level > 0")
    relative_position = F.col("item_position") - F.min("item_position").over(
        Window.partitionBy(*VIEW_KEY)
    )
    # Slot consistency depends only on which positions share a value, not on the value itself.
    fingerprints = (
        higher_views.withColumn("along", relative_position)
        .select("*", F.posexplode("item_slots").alias("place", "value"))
        .groupBy(*VIEW_KEY, "n_tokens", "value")
        .agg(F.bit_xor(F.xxhash64("window", "along", "place")).alias("places"))
        .groupBy(*VIEW_KEY, "n_tokens")
        .agg(F.bit_xor(F.xxhash64("places")).alias("shape"))
    )
    shortest_item = F.min(F.struct("n_tokens", "item"))["item"]
    representatives = fingerprints.groupBy("templated", "level", "shape").agg(
        shortest_item.alias("item")
    )
    full_views = views.filter("level = 0")
    return materialize(
        full_views.unionByName(
            higher_views.join(representatives, VIEW_KEY, "left_semi")
        )
    )
