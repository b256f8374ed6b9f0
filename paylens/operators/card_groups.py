"""Groups of cards that are connected through shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.components import smallest_reachable
from paylens.functions.skew import join_by_weight
from paylens.operators.card_log import approved_amount, unique_attempts
from paylens.workspace import cut_lineage

MIN_GROUP_CARDS = 3


def linked_card_groups(attempts: DataFrame, charged_back: DataFrame, min_cards: int = MIN_GROUP_CARDS) -> tuple[DataFrame, DataFrame]:
    """Groups of at least ``min_cards`` cards linked through devices, and the group of every card in them.

    Cards used on one device are linked, whatever the outcome, and so are cards
    linked through others. Only each card's link to the smallest card of its
    device is kept, which connects the same cards with no more links than there
    are uses. ``charged_back`` holds the ``tx_id`` of payments that were charged back.
    """
    known = attempts.where("card_id is not null and device_id is not null")
    used = cut_lineage(unique_attempts(known, "card_id", "device_id", "tx_id", "amount", "outcome"))
    pairs = used.select("card_id", "device_id").distinct()
    devices = cut_lineage(pairs.groupBy("device_id").agg(F.min("card_id").alias("low"), F.count("*").alias("n")))
    links = join_by_weight(pairs, devices, ["device_id"], "n").select(F.col("card_id").alias("a"), F.col("low").alias("b"))
    component = smallest_reachable(links).withColumnRenamed("id", "card_id")

    # A device counts for its smallest card, so that all sums are made per card first.
    led = devices.groupBy(F.col("low").alias("card_id")).agg(F.count("*").alias("devices"))
    totals = used.groupBy("card_id").agg(F.count("*").alias("attempts"), approved_amount().alias("approved_amount"))
    cards = cut_lineage(totals.join(led, "card_id", "left").join(component, "card_id", "left").withColumn(
        "group_id", F.coalesce("component_id", "card_id")
    ))
    groups = cards.groupBy("group_id").agg(
        F.count("*").alias("cards"), F.sum("devices").alias("devices"), F.sum("attempts").alias("attempts"), F.sum("approved_amount").alias("approved_amount")
    ).where(F.col("cards") >= min_cards)
    disputed = used.join(charged_back, "tx_id", "left_semi").select("card_id", "tx_id").distinct()
    disputes = disputed.join(cards.select("card_id", "group_id"), "card_id").groupBy("group_id").agg(F.count_distinct("tx_id").alias("charged_back"))
    found = cut_lineage(groups.join(disputes, "group_id", "left").fillna(0, ["charged_back"]))
    return found, cards.select("card_id", "group_id").join(found, "group_id", "left_semi").select("card_id", "group_id")
