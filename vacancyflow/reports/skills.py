"""Mentions and co-occurrence of skill keywords in vacancies.

Each vacancy's skills are encoded as an integer bitmask to avoid shuffling text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow.functions.text import SKILLS, skill_mask, decode_skill_mask
from vacancyflow.operators.sightings import drop_missing_ids
from vacancyflow.storage import materialize


def skill_masks(raw: DataFrame) -> DataFrame:
    """Build bitmasks per `id` of the skills in any title (`title_mask`) and in any title or requirement (`mask`)."""
    rows = drop_missing_ids(raw).select(
        "id",
        skill_mask("name").alias("title"),
        skill_mask("snippet.requirement").alias("requirement"),
    )
    return rows.groupBy("id").agg(
        F.expr("bit_or(title) AS title_mask"),
        F.expr("bit_or(title | requirement) AS mask"),
    )


def mentions(raw: DataFrame) -> DataFrame:
    """Return one row per vacancy id and mentioned skill, flagging whether the skill appears in a title."""
    skills = skill_masks(raw).select(
        "*", F.posexplode(F.lit(list(SKILLS))).alias("place", "skill")
    )
    mentioned = skills.where("getbit(mask, place) = 1")
    return mentioned.selectExpr(
        "id", "skill", "getbit(title_mask, place) = 1 AS in_title"
    )


def frequent_itemsets(raw: DataFrame, inverse_min_support: int = 200) -> DataFrame:
    """Find skill sets with support of at least 1 / `inverse_min_support` among vacancies with any skill, with lift.

    Only distinct baskets are expanded into subsets. The skill list bounds the number of both, regardless of input size.
    """
    baskets = materialize(
        skill_masks(raw)
        .where("mask != 0")
        .groupBy("mask")
        .agg(F.count("*").alias("ids"))
    )
    skill_counts_sql = ", ".join(
        f"sum(getbit(mask, {index}) * ids)" for index in range(len(SKILLS))
    )
    total, skill_counts = baskets.selectExpr(
        "coalesce(sum(ids), 0)", f"array({skill_counts_sql})"
    ).first()
    supports = F.lit([(count or 0) / max(total, 1) for count in skill_counts])

    bits = f"filter(transform(sequence(0, {len(SKILLS) - 1}), place -> shiftleft(1, place)), bit -> mask & bit != 0)"
    subsets = f"aggregate({bits}, array(0), (sets, bit) -> concat(sets, transform(sets, s -> s | bit)))"
    frequent = (
        baskets.selectExpr("ids", f"explode({subsets}) AS subset")
        .groupBy("subset")
        .agg(F.sum("ids").alias("vacancy_count"))
        .where(f"subset != 0 AND {inverse_min_support} * vacancy_count >= {total}")
    )

    item_supports = F.filter(supports, lambda _, index: F.getbit("subset", index) == 1)
    support = F.col("vacancy_count") / max(total, 1)
    return frequent.select(
        F.array_join(F.sort_array(decode_skill_mask("subset")), ",").alias("skills"),
        F.bit_count("subset").alias("set_size"),
        "vacancy_count",
        support.alias("support"),
        (
            support / F.aggregate(item_supports, F.lit(1.0), lambda acc, x: acc * x)
        ).alias("lift"),
    )
