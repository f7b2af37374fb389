"""Exact nearest-neighbor search for similar vacancies from other employers.

Candidates are ranked by the first tier of `MATCH_TIERS` they match on, then by `gap`: the Jaccard distance between
the requirement tokens plus the log salary ratio, measured in steps of ten percent. Candidates that match on no tier
rank last, and must have at least one token in common with the query.

Each vacancy searches its match groups in tier order, up to the first group that fills its top-k list. Groups are
range-partitioned by salary into tiles of bounded size. The search starts in the vacancy's own tile. Because the salary
difference is a lower bound on the gap, it then probes only the tiles within the current k-th best gap. Within a tile,
an `OfferTree` prunes most offers.
"""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyflow.functions.money import is_positive_finite
from vacancyflow.functions.text import split_words
from vacancyflow.models.offer_tree import PAY_STEP, STEP_GAP, OfferTree
from vacancyflow.models.professions import add_core_title
from vacancyflow.models.training import latest_non_null
from vacancyflow.operators.cleaning import normalize_salary
from vacancyflow.operators.ranks import top_per_group
from vacancyflow.operators.sightings import drop_missing_ids
from vacancyflow.operators.skew import Lookup, join_lookup
from vacancyflow.storage import materialize

# Match keys per tier, closest first. `title` is the core title; see `_extract_requirement_features` for
# `needs` and `specialty`.
MATCH_TIERS = (
    ("title", "needs", "place"),
    ("title", "specialty", "place"),
    ("title", "needs"),
    ("title", "place"),
    ("title", "specialty"),
    ("title",),
    ("needs",),
    ("specialty",),
)

_PROFILE_COLUMNS = ["title", "needs", "specialty", "words", "place", "pay_step"]
# Fallback tier, which requires only one token in common.
_LAST_TIER = len(MATCH_TIERS)
# Offers per tile, and searches run against a tile at a time. This affects task size, not the result.
_TILE_SIDE = 50_000
# Maximum number of unsearched groups whose offers are filtered out before tiling. This does not affect the result.
_IDLE_GROUPS = 1_000_000


def _extract_requirement_features(raw: DataFrame) -> DataFrame:
    """Extract features from all requirement texts of each `id`.

    `words` holds the hash of each token, and `needs` is a hash of that set. `specialty` is the rarest token that
    another employer also uses, and so the most informative about the job.
    """
    texts = drop_missing_ids(raw).selectExpr(
        "id", "coalesce(employer.id, employer.name, id) AS asker", "snippet.requirement"
    )
    # Repartition by `id` before exploding, so tokens are aggregated within the partition without being shuffled.
    tokens = (
        texts.distinct()
        .repartition("id")
        .select("id", "asker", F.explode(split_words("requirement")).alias("word"))
    )
    tokens = materialize(
        tokens.groupBy("id", "word").agg(F.min("asker").alias("asker"))
    )
    doc_freq = tokens.groupBy("word").agg(
        F.expr("IF(min(asker) < max(asker), count(*), NULL) AS uses")
    )
    return (
        join_lookup(tokens, doc_freq, ["word"])
        .groupBy("id")
        .agg(
            F.expr("sort_array(collect_list(xxhash64(word))) AS words"),
            F.expr("bit_xor(xxhash64(word)) AS needs"),
            F.expr("min(IF(uses IS NULL, NULL, struct(uses, word))).word AS specialty"),
        )
    )


def build_vacancy_features(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Build one row per `id` with `employer`, `title`, `needs`, `specialty`, `words`, `place` and `pay_step`.

    Missing salaries are imputed from the mean log salary for the same title and experience level.
    """
    salary = F.col("lenient_salary")
    normalized = normalize_salary(
        drop_missing_ids(raw), rates, ["dump_date", "employer.id AS account"]
    )
    latest = materialize(
        normalized.withColumn("salary", F.when(is_positive_finite(salary), salary))
        .groupBy("id")
        .agg(
            latest_non_null("name", "vacancy_name"),
            latest_non_null("nullif(account, '')", "account"),
            latest_non_null("employer_name", "employer_name"),
            latest_non_null("nullif(region_name, '')", "place"),
            latest_non_null("experience_label", "level"),
            latest_non_null("ln(salary)", "log_pay"),
        )
    )
    titles = add_core_title(
        latest.groupBy("vacancy_name").agg(F.count("*").alias("vacancy_count"))
    )
    with_titles = join_lookup(
        latest,
        titles.selectExpr("vacancy_name", "nullif(core_title, '') AS title"),
        ["vacancy_name"],
    )
    group_means = with_titles.groupBy("title", "level").agg(
        F.avg("log_pay").alias("typical")
    )
    global_mean = latest.agg(F.avg("log_pay")).scalar()
    log_pay = F.coalesce("log_pay", "typical", global_mean, F.lit(0.0))
    return (
        join_lookup(with_titles, group_means, ["title", "level"])
        .join(_extract_requirement_features(raw), "id", "left")
        .select(
            "id",
            F.expr(
                "coalesce('account:' || account, 'name:' || employer_name, 'vacancy:' || id) AS employer"
            ),
            "title",
            "needs",
            "specialty",
            "words",
            "place",
            F.floor(log_pay / math.log(PAY_STEP)).cast("int").alias("pay_step"),
        )
    )


def _best_per_employer(candidates: str, count: int) -> str:
    """Build SQL that sorts an array of structs best first, deduplicates it by employer and keeps the top `count`."""
    merge_expr = f"IF(size(kept) >= {count} OR array_contains(kept.employer, it.employer), kept, array_append(kept, it))"
    return f"aggregate(sort_array({candidates}), slice({candidates}, 1, 0), (kept, it) -> {merge_expr})"


def _select_first_employers(df: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Take each employer's minimum `id` per `keys` group and keep the lowest `count`, ranked in `position`."""
    offers = df.groupBy(*keys, "employer").agg(F.min("id").alias("id"))
    return top_per_group(offers, keys, ["id"], count)


def _hash_group_keys(offers: DataFrame) -> DataFrame:
    """Return a 128-bit group key (`high`, `low`) per `offer` and `tier`, skipping tiers with a null match field."""

    def build_key_expr(tier: int, condition: str, *fields: str) -> str:
        high, low = (
            f"xxhash64({', '.join([str(seed), str(tier), *fields])})" for seed in (1, 2)
        )
        return f"IF({condition}, struct({tier} AS tier, {high} AS high, {low} AS low), NULL)"

    keys = [
        build_key_expr(tier, " AND ".join(f"{col} IS NOT NULL" for col in cols), *cols)
        for tier, cols in enumerate(MATCH_TIERS)
    ]
    keys.append(build_key_expr(_LAST_TIER, "size(words) > 0"))
    return offers.selectExpr(
        "offer", "employer", f"inline(array({', '.join(keys)}))"
    ).where("tier IS NOT NULL")


def _find_multi_employer_groups(keys: DataFrame, count: int) -> DataFrame:
    """Return multi-employer groups with a group ID (`shared`) and a flag for at least `count` employers (`fills`).

    Each employer sets one bit in a bitmap, so the bit count is a lower bound on the number of distinct employers.
    A false negative in `fills` only makes the group's searches continue to the next tier.
    """
    bitmap_count = 1 + count // 8
    bit_mask = "shiftleft(1L, int(employer & 63))"
    bit_counts = (
        f"bit_count(bit_or(IF(pmod(employer DIV 64, {bitmap_count}) = {i}, {bit_mask}, 0L)))"
        for i in range(bitmap_count)
    )
    groups = keys.withColumn("employer", F.xxhash64("employer")).groupBy("high", "low")
    group_stats = groups.agg(
        F.expr("min(employer) < max(employer) AS several"),
        F.expr(f"{' + '.join(bit_counts)} AS bits"),
    )
    fills_expr = f"bits >= {count} AS fills"
    return group_stats.where("several").selectExpr(
        "high", "low", "monotonically_increasing_id() AS shared", fills_expr
    )


def _get_group_members(offers: DataFrame, count: int) -> DataFrame:
    """Return the members of multi-employer groups. `leads` flags one row per profile that must search the group.

    Grouping uses only numeric keys. An offer's tokens are shuffled and stored once, with its group IDs for all tiers.
    """
    keys = _hash_group_keys(offers)
    joined = join_lookup(
        keys.drop("employer"), _find_multi_employer_groups(keys, count), ["high", "low"]
    )
    group_ids_by_tier = ", ".join(
        f"max(IF(tier = {tier}, shared, NULL))" for tier in range(_LAST_TIER + 1)
    )
    # Stop searching at the first group with enough employers to fill the top-k list.
    last_tier = f"min(IF(fills, tier, {_LAST_TIER})) AS last_tier"
    groups = joined.groupBy("offer").agg(
        F.expr(f"array({group_ids_by_tier}) AS groups"), F.expr(last_tier)
    )
    columns = "profile", "words", "pay_step", "id", "employer"
    with_groups = materialize(
        offers.select("offer", "position", *columns).join(groups, "offer")
    )
    members = with_groups.selectExpr("*", "posexplode(groups) AS (tier, shared)").where(
        "shared IS NOT NULL"
    )
    return members.selectExpr(
        *columns, "tier", "shared", "position = 1 AND tier <= last_tier AS leads"
    )


def _build_pay_step_index(members: DataFrame) -> Lookup:
    """Build a lookup of the offer count at each group's `pay_step` (`offers`) and at all lower steps (`below`)."""
    step_counts = members.groupBy("shared", "pay_step").agg(
        F.count("*").alias("offers")
    )
    offset = F.sum("offers").over(
        Window.partitionBy("shared").orderBy("pay_step")
    ) - F.col("offers")
    return Lookup.of(step_counts.withColumn("below", offset))


def _search_tiles(
    searches: DataFrame, offers: DataFrame, offer_count: int, count: int
) -> DataFrame:
    """Return each search's nearest offers from `count` distinct employers in its `tile`, with their `gap`.

    Small tiles are batched into one UDF call.
    """

    def search_batch(batch: pa.Table) -> pa.Table:
        matches = OfferTree(batch).nearest(count)
        pay_steps = (
            batch["pay_step"].take(indices)
            for indices in (matches.search, matches.offer)
        )
        offer_cols = {
            name: batch[name].take(matches.offer) for name in ("tier", "id", "employer")
        }
        scores = {"gap": matches.gap, "distance": pc.abs(pc.subtract(*pay_steps))}
        return pa.table(
            {"profile": batch["profile"].take(matches.search)} | offer_cols | scores
        )

    common_cols = "tile", "tier", "words", "pay_step"
    queries = searches.selectExpr(
        *common_cols,
        "profile",
        "reach",
        f"tier = {_LAST_TIER} AS needs_word",
        "true AS searching",
    )
    combined = queries.unionByName(
        offers.select(*common_cols, "id", "employer"), allowMissingColumns=True
    )
    batch_count = max(
        offers.sparkSession.sparkContext.defaultParallelism, offer_count // _TILE_SIDE
    )
    batched = combined.withColumn(
        "call", F.pmod(F.xxhash64("tile"), F.lit(batch_count)).cast("int")
    )
    schema = (
        "profile binary, tier int, id string, employer string, gap double, distance int"
    )
    return (
        batched.repartitionById(batch_count, "call")
        .groupBy("call")
        .applyInArrow(search_batch, schema)
    )


def _expand_search_probes(
    searches: DataFrame, local_matches: DataFrame, pay_step_index: DataFrame, count: int
) -> DataFrame:
    """Expand each search to one row per other `part` of its group with pay within the current radius (`reach`)."""
    radii = local_matches.groupBy("profile", "tier").agg(
        F.expr(f"IF(count(*) = {count}, max(gap), NULL) AS reach")
    )
    part_bounds = f"below DIV {_TILE_SIDE} AS first, (below + offers - 1) DIV {_TILE_SIDE} AS last"
    # The collected list is bounded: pay steps are logarithms of doubles, so a group has at most about 15,000.
    step_ranges = pay_step_index.groupBy("shared").agg(
        F.expr(f"collect_list(struct(pay_step AS step, {part_bounds})) AS rungs")
    )
    bounded = join_lookup(
        materialize(searches.join(radii, ["profile", "tier"], "left")),
        step_ranges,
        ["shared"],
    )
    steps_in_radius = F.expr(
        f"filter(rungs, it -> reach IS NULL OR abs(it.step - pay_step) * {STEP_GAP!r}D <= reach)"
    )
    other_parts = F.expr(
        "explode(array_remove(sequence(array_min(rungs.first), array_max(rungs.last)), part))"
    )
    return (
        bounded.withColumn("rungs", steps_in_radius)
        .withColumn("part", other_parts)
        .drop("rungs")
    )


def _search_other_tiles(
    members: DataFrame, local_matches: DataFrame, pay_step_index: DataFrame, count: int
) -> DataFrame:
    """Return each profile's best matches from `count` distinct employers outside its own tiles.

    To limit skew, probes are salted and each part is replicated once per `_TILE_SIDE` probes.
    """
    probes = _expand_search_probes(
        members.where("leads"), local_matches, pay_step_index, count
    )
    salt_counts = Lookup.of(
        probes.groupBy("shared", "part").agg(
            F.expr(f"ceil(count(*) / {_TILE_SIDE}) AS copies")
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        salted = salt_counts.attach_to(df, ["shared", "part"]).withColumn(
            "copy", F.expr(salt_expr)
        )
        return salted.withColumn("tile", F.concat_ws(" ", "shared", "part", "copy"))

    searches = add_salt(probes, "pmod(xxhash64(profile, part), copies)")
    offers = add_salt(members, "explode(sequence(0L, copies - 1))")
    tile_count = salt_counts.table.agg(F.sum("copies")).first()[0] or 0
    matches = _search_tiles(searches, offers, tile_count * _TILE_SIDE, count)
    best_matches = matches.groupBy("profile", "employer").agg(
        F.expr("min(struct(tier, gap, id, distance)) AS best")
    )
    return top_per_group(best_matches, ["profile"], ["best"], count).select(
        "profile", "employer", "best.*"
    )


def _build_shortlists(members: DataFrame, count: int) -> DataFrame:
    """Return candidates per `profile`: the top `count` employers in its own tile of each tier, and across other tiles.

    Only the few large groups need a lookup, which avoids shuffling the members before they are partitioned by tile.
    """

    def search_own_tile(df: DataFrame) -> DataFrame:
        tiled = df.withColumns(
            {"tile": F.concat_ws(" ", "shared", "part"), "reach": F.lit(math.inf)}
        )
        return _search_tiles(tiled.where("leads"), tiled, offer_count, count)

    group_sizes = materialize(
        members.groupBy("shared").agg(
            F.count("*").alias("total"), F.max("leads").alias("searched")
        )
    )
    searched_size = F.when(F.col("searched"), F.col("total"))
    member_count, offer_count, max_size = (
        group_sizes.agg(F.sum("total"), F.sum(searched_size), F.max(searched_size))
        .fillna(0)
        .first()
    )
    unsearched_groups = group_sizes.where(
        f"NOT searched AND total > {member_count // _IDLE_GROUPS}"
    ).select("shared")
    members = Lookup.of(unsearched_groups).excluding(members)
    if max_size <= _TILE_SIDE:
        return search_own_tile(members.withColumn("part", F.lit(0)))
    pay_step_index = _build_pay_step_index(
        Lookup.of(
            group_sizes.where(searched_size > _TILE_SIDE).select("shared")
        ).matching(members)
    )
    part = F.expr(
        f"coalesce((below + pmod(xxhash64(profile), offers)) DIV {_TILE_SIDE}, 0)"
    )
    partitioned = pay_step_index.attach_to(
        members, ["shared", "pay_step"], "left"
    ).withColumn("part", part)
    local_matches = materialize(search_own_tile(partitioned))
    return local_matches.unionByName(
        _search_other_tiles(
            partitioned.where("offers IS NOT NULL"),
            local_matches,
            pay_step_index.table,
            count,
        )
    )


def find_nearest_vacancies(vacancies: DataFrame, count: int = 5) -> DataFrame:
    """Return up to `count` recommendations per row of `build_vacancy_features`, at most one per other employer.

    Ties are broken by lowest ID. Vacancies with the same profile share one shortlist, which has one extra entry
    because it may include a vacancy's own employer.
    """

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            skewed_profiles.attach_to(df, ["profile"], "left")
            .fillna({"copies": 1})
            .withColumn("copy", F.expr(salt_expr))
        )

    profile_hash = F.unhex(F.md5(F.to_json(F.struct(*_PROFILE_COLUMNS))))
    queries = vacancies.select("id", "employer", profile_hash.alias("profile"))
    # Build a profile's shortlist once per `_TILE_SIDE` vacancies, so each copy is joined in the partition that built it.
    salt_counts = queries.groupBy("profile").agg(
        F.expr(f"ceil(count(*) / {_TILE_SIDE}) AS copies")
    )
    skewed_profiles = Lookup.of(salt_counts.where("copies > 1"))
    offers = _select_first_employers(vacancies, _PROFILE_COLUMNS, count + 1)
    offers = materialize(
        offers.withColumns(
            {"profile": profile_hash, "offer": F.monotonically_increasing_id()}
        )
    )
    shortlists = (
        add_salt(
            _build_shortlists(_get_group_members(offers, count + 1), count + 1),
            "explode(sequence(0L, copies - 1))",
        )
        .groupBy("profile", "copy")
        .agg(F.expr("collect_list(struct(tier, gap, id, employer, distance)) AS pool"))
        .selectExpr(
            "profile", "copy", f"{_best_per_employer('pool', count + 1)} AS best"
        )
    )
    other_employers_expr = f"posexplode(slice(filter(best, it -> it.employer != employer), 1, {count})) AS (rank, other)"
    recommendations = add_salt(queries, "pmod(xxhash64(id), copies)").join(
        shortlists, ["profile", "copy"]
    )
    tier_names = F.lit([*(",".join(fields) for fields in MATCH_TIERS), "words"])
    return recommendations.selectExpr("id", other_employers_expr).select(
        "id",
        (F.col("rank") + 1).alias("position"),
        F.col("other.id").alias("similar_id"),
        tier_names[F.col("other.tier")].alias("shared"),
        F.col("other.distance").alias("pay_steps_apart"),
    )


def recommend_vacancies(raw: DataFrame, rates: DataFrame, count: int = 5) -> DataFrame:
    """Return (`id`, `position`, `similar_id`) recommendations with the matched fields and the distance in pay steps."""
    return find_nearest_vacancies(
        materialize(build_vacancy_features(raw, rates)), count
    )
