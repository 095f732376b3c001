"""Group phone numbers into household or company accounts based on shared payment cards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetmart.functions.columns import named
from fleetmart.functions.text import remove_white_space
from fleetmart.operators.graph import connected_components
from fleetmart.operators.skew import lookup_join
from fleetmart.storage.scratch import stage_for_reuse, stage


def group_accounts_by_shared_card(orders: DataFrame) -> DataFrame:
    """Map each phone to its connected component of shared cards, using the smallest phone number as account_id."""
    phone_card_counts = stage(
        orders.where("client_phone IS NOT NULL")
        .groupBy(*named(phone_num="client_phone", card=remove_white_space("card_num")))
        .count()
    )
    # Linking each phone to the card's smallest phone number yields the same components as linking all pairs.
    with_card = phone_card_counts.where("card <> ''")
    min_phone_by_card = with_card.groupBy("card").agg(
        *named(first_user="min(phone_num)")
    )
    edges = lookup_join(with_card, min_phone_by_card, ["card"]).selectExpr(
        "phone_num AS a", "first_user AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "phone_num")

    phones = (
        phone_card_counts.groupBy("phone_num")
        .agg(*named(orders="sum(count)"))
        .join(components, "phone_num", "left")
    )
    members = stage_for_reuse(
        phones.selectExpr(
            "phone_num", "coalesce(root, phone_num) AS account_id", "orders"
        )
    )
    account_totals = members.groupBy("account_id").agg(
        *named(phone_cnt="count(*)", order_cnt="sum(orders)")
    )
    return lookup_join(members, account_totals, ["account_id"]).selectExpr(
        "phone_num", "account_id", "phone_cnt", "order_cnt"
    )
