"""Cluster free-text Russian and English vacancy titles into professions.

String similarity cannot match "Тестировщик" to "QA Engineer", but comparing their requirements can.
Titles are first reduced to a core title, so that rare variants are aggregated together. Core titles with similar
requirements and roles are then clustered into a profession, named after its most frequent core title. All core
titles and terms are used, and they stay in Spark DataFrames throughout.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacancyflow.functions.text import normalized_title, split_words
from vacancyflow.operators.graphs import connected_components
from vacancyflow.operators.marts import aggregate_salary_and_demand
from vacancyflow.operators.skew import Lookup, join_lookup
from vacancyflow.storage import materialize, materialize_iteration

# Words that indicate seniority rather than job type, as they appear in a normalized title.
SENIORITY_WORDS = (
    "intern",
    "junior",
    "junior+",
    "middle",
    "middle+",
    "senior",
    "lead",
    "principal",
    "стажер",
    "младший",
    "старший",
    "ведущий",
    "главный",
)

# To qualify as a core title, a candidate needs at least this fraction of the most frequent candidate's vacancy count.
ESTABLISHED_SHARE = 0.1
# Cosine similarity threshold for assigning two core titles to the same profession.
PROFESSION_SIMILARITY_THRESHOLD = 0.85
# Core titles per block, vector entries per block, and terms per matrix product. These affect task size, not the result.
_BLOCK_CORES = 1000
_BLOCK_ENTRIES = 500_000
_TERMS_AT_ONCE = 1024


def _find_contained_titles(known_titles: Lookup) -> DataFrame:
    """Return (`plain`, `phrase`, `uses`), pairing each known title with those it contains, including itself.

    At each token, n-grams are generated only for the lengths of known titles that start with that token.
    """
    titles = known_titles.table.selectExpr(
        "phrase AS plain", "split(phrase, ' ') AS tokens"
    )
    lengths = titles.groupBy(F.expr("tokens[0] AS token")).agg(
        F.expr("collect_set(size(tokens)) AS lengths")
    )
    starts = join_lookup(
        titles.selectExpr("*", "posexplode(tokens) AS (start, token)"),
        lengths,
        ["token"],
    )
    valid_lengths = "filter(lengths, length -> start + length <= size(tokens))"
    ngrams = f"explode(transform({valid_lengths}, length -> array_join(slice(tokens, start + 1, length), ' '))) AS phrase"
    return known_titles.attach_to(starts.selectExpr("plain", ngrams), ["phrase"])


def add_core_title(titles: DataFrame) -> DataFrame:
    """Add `core_title` to a (`vacancy_name`, `vacancy_count`) DataFrame with one row per title.

    After seniority words and remarks are stripped, the core title is the longest contained title that meets
    `ESTABLISHED_SHARE`. For example, "Senior Data Analyst в новый проект" becomes "data analyst".
    The result depends only on relative frequencies, not on the size of the dataset.
    """
    plain = F.array_join(
        F.filter(
            split_words(normalized_title("vacancy_name")),
            lambda word: ~word.isin(*SENIORITY_WORDS),
        ),
        " ",
    )
    titles = materialize(titles.withColumn("plain", plain))
    known_titles = Lookup.of(
        titles.groupBy(F.col("plain").alias("phrase")).agg(
            F.sum("vacancy_count").alias("uses")
        )
    )
    candidates = (
        _find_contained_titles(known_titles)
        .groupBy("plain")
        .agg(
            F.expr(
                "collect_set(struct(length(phrase) AS length, uses, phrase)) AS options"
            ),
            F.expr("max(uses) AS most"),
        )
    )
    core_title_expr = f"array_max(filter(options, it -> it.uses >= {ESTABLISHED_SHARE} * most)).phrase AS core_title"
    return join_lookup(
        titles, candidates.selectExpr("plain", core_title_expr), ["plain"]
    ).drop("plain")


def _build_unit_vectors(profiles: DataFrame, core_sizes: DataFrame) -> DataFrame:
    """Build L2-normalized vectors (`core_title`, `core_size`, `term`, `unit`) from the term counts in `uses`.

    Terms are weighted by how much of their variance the core titles explain beyond chance, which removes boilerplate.
    """
    core_count, total = core_sizes.selectExpr(
        "count(*)", "coalesce(sum(core_size), 1)"
    ).first()
    term_stats = profiles.groupBy("term").agg(
        F.expr(f"sum(uses) / {total} AS overall"),
        F.expr("sum(pow(uses, 2) / core_size) AS squares"),
    )
    chi_squared = f"(squares - {total} * pow(overall, 2)) / greatest(overall * (1 - overall), 1e-9)"
    weights = term_stats.selectExpr(
        "term", f"sqrt(greatest({chi_squared} - {core_count - 1}, 0)) AS weight"
    ).where("weight > 0.01")
    weighted = join_lookup(profiles, weights, ["term"])
    values = materialize_iteration(
        weighted.selectExpr(
            "core_title", "core_size", "term", "uses * weight AS value"
        ),
        "profiles",
    )
    norms = values.groupBy("core_title").agg(
        F.expr("sqrt(sum(value * value)) AS length")
    )
    normalized = join_lookup(values, norms, ["core_title"]).withColumn(
        "unit", F.expr("value / length")
    )
    return materialize_iteration(normalized.drop("value", "length"), "profiles")


def _select_key_terms(vectors: DataFrame) -> DataFrame:
    """Return (`core_title`, `term`) with each core title's rare, high-weight terms, used as blocking keys.

    Any pair that meets the similarity threshold shares a key term. The key terms approximate the full vector to within
    some angle, and if two vectors share none, their cosine similarity is at most the sine of the sum of their angles.
    Each angle is therefore limited to half the arcsine of the lowest threshold that could apply to that core title.
    """
    doc_freq = vectors.groupBy("term").agg(F.count("*").alias("holders"))
    squared_weight = F.pow("unit", 2)
    term_window = Window.partitionBy("core_title").orderBy(
        F.desc(squared_weight / F.col("holders")), "term"
    )
    min_cosine = PROFESSION_SIMILARITY_THRESHOLD * F.sqrt(
        F.col("core_size") / (F.col("core_size") + 1) / 2
    )
    is_key = (
        F.sum(squared_weight).over(term_window) - squared_weight
        < F.pow(F.cos(F.asin(min_cosine) / 2), 2) + 1e-6
    )
    flagged = join_lookup(vectors, doc_freq, ["term"]).withColumn("is_key", is_key)
    return flagged.where("is_key AND holders > 1").select("core_title", "term")


def _tiles(vectors: DataFrame) -> DataFrame:
    """Assign each core title's `terms` and `units` to tiles keyed by (`bucket`, `low`, `high`).

    Core titles that share a key term share a tile. Key terms are hashed into buckets of about half a block. A bucket
    is split into multiple blocks only when a frequent term makes it too large, and each pair of blocks forms a tile.
    """
    key_terms = materialize(_select_key_terms(vectors))
    bucket = F.pmod(
        F.xxhash64("term"), F.lit(1 + 2 * key_terms.count() // _BLOCK_CORES)
    )
    buckets = key_terms.groupBy("core_title").agg(
        F.collect_set(bucket).alias("buckets")
    )
    packed = vectors.groupBy("core_title", "core_size").agg(
        F.expr("collect_list(struct(term, unit)) AS entries")
    )
    members = materialize(packed.join(buckets, "core_title")).selectExpr(
        "core_title",
        "core_size",
        "entries.term AS terms",
        "entries.unit AS units",
        "explode(buckets) AS bucket",
    )
    block_count_expr = f"ceil(greatest(count(*) / {_BLOCK_CORES}, sum(size(terms)) / {_BLOCK_ENTRIES})) AS blocks"
    replicated = join_lookup(
        members, members.groupBy("bucket").agg(F.expr(block_count_expr)), ["bucket"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(core_title), blocks) AS own",
        "explode(sequence(0L, blocks - 1)) AS other",
    )
    tiles = replicated.withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    )
    return tiles.drop("blocks", "own", "other")


def _find_nearest_leaders(vectors: DataFrame) -> DataFrame:
    """Return (`core_title`, `leader`, `similarity`), linking each core title to its nearest more frequent one.

    Core titles with no match that meets the threshold are omitted. Pairwise similarities within a tile are computed
    as a matrix product. Blocking never misses a qualifying pair; see `_select_key_terms`.
    """

    def find_leaders_in_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("core_title", "descending")])
        titles = tile["core_title"]
        sizes = tile["core_size"].to_numpy()
        terms = tile["terms"].combine_chunks()
        row_idx = pc.list_parent_indices(terms).to_numpy()
        values = pc.list_flatten(tile["units"]).to_numpy()
        term_ids = terms.flatten().dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(term_ids) > 1
        col_idx = np.where(is_shared, is_shared.cumsum() - 1, -1)[term_ids]
        cosines = np.zeros((len(tile), len(tile)))
        for offset in range(0, is_shared.sum(), _TERMS_AT_ONCE):
            in_batch = (col_idx >= offset) & (col_idx < offset + _TERMS_AT_ONCE)
            matrix = np.zeros((len(tile), col_idx[in_batch].max() - offset + 1))
            matrix[row_idx[in_batch], col_idx[in_batch] - offset] = values[in_batch]
            cosines += matrix @ matrix.T
        cosines.round(9, out=cosines)

        # Lower the threshold for core titles with few vacancies, whose noisy vectors understate similarity.
        attenuation = np.sqrt(sizes / (sizes + 1))
        rank = np.argsort(np.argsort(-sizes, kind="stable"))
        cosines[
            (
                cosines
                < np.outer(PROFESSION_SIMILARITY_THRESHOLD * attenuation, attenuation)
            )
            | (rank[:, None] <= rank)
        ] = 0
        leaders = titles.take(cosines.argmax(axis=1))
        max_cosine = cosines.max(axis=1)
        return pa.table(
            {"core_title": titles, "leader": leaders, "similarity": max_cosine}
        ).filter(max_cosine > 0)

    schema = "core_title string, leader string, similarity double"
    matches = (
        _tiles(vectors)
        .groupBy("bucket", "low", "high")
        .applyInArrow(find_leaders_in_tile, schema)
        .groupBy("core_title")
    )
    return matches.agg(F.expr("max(struct(similarity, leader)) AS best")).select(
        "core_title", "best.*"
    )


def _assign_professions(profiles: DataFrame, core_sizes: DataFrame) -> DataFrame:
    """Return (`core_title`, `profession`, `similarity`) for core titles in clusters of two or more.

    Each core title links to at most one more frequent core title, so an ambiguous title cannot merge two professions.
    """
    edges = materialize_iteration(
        _find_nearest_leaders(_build_unit_vectors(profiles, core_sizes)), "followers"
    )
    components = connected_components(
        edges.selectExpr("core_title AS a", "leader AS b")
    )
    nodes = materialize_iteration(
        components.withColumnRenamed("node", "core_title").join(
            edges, "core_title", "left"
        ),
        "cores",
    )
    roots = nodes.where("leader IS NULL").selectExpr(
        "component", "core_title AS profession"
    )
    return join_lookup(nodes, roots, ["component"]).select(
        "core_title", "profession", "similarity"
    )


def cluster_titles(raw: DataFrame) -> DataFrame:
    """Return each title's `vacancy_count`, `core_title`, `profession` and the `similarity` behind the assignment.

    `similarity` is null for the core title that names the profession. Requirements and primary roles from all
    versions of a vacancy are used, with each term counted once.
    """
    rows = raw.where("name IS NOT NULL").selectExpr(
        "name AS vacancy_name",
        "id",
        "snippet.requirement",
        "'role:' || get(professional_roles, 0).id AS role",
    )
    versions = materialize(rows.distinct())
    title_counts = (
        versions.select("vacancy_name", "id").distinct().groupBy("vacancy_name").count()
    )
    titles = Lookup.of(
        add_core_title(title_counts.withColumnRenamed("count", "vacancy_count"))
    )
    by_core_title = titles.table.where("core_title != ''").groupBy("core_title")
    core_sizes = Lookup.of(by_core_title.agg(F.sum("vacancy_count").alias("core_size")))

    terms = F.explode(
        F.array_compact(F.array_union(split_words("requirement"), F.array("role")))
    ).alias("term")
    vacancy_terms = (
        titles.attach_to(versions, ["vacancy_name"])
        .select("core_title", "vacancy_name", "id", terms)
        .distinct()
    )
    term_counts = materialize(
        vacancy_terms.groupBy("core_title", "term").agg(F.count("*").alias("uses"))
    )
    professions = _assign_professions(
        core_sizes.attach_to(term_counts, ["core_title"]), core_sizes.table
    )

    assigned = join_lookup(titles.table, professions, ["core_title"], "left")
    profession_expr = "coalesce(profession, core_title) AS profession"
    return assigned.selectExpr(
        "vacancy_name", "vacancy_count", "core_title", profession_expr, "similarity"
    )


def build_profession_mart(cleaned: DataFrame, titles: DataFrame) -> DataFrame:
    """Aggregate salary and demand by profession and region, using the `titles` mapping from `cluster_titles`."""
    by_title = materialize(aggregate_salary_and_demand(cleaned))
    assigned = join_lookup(
        by_title, titles.select("vacancy_name", "profession"), ["vacancy_name"]
    )
    return assigned.groupBy("profession", "region_name").agg(
        F.expr("count(*) AS title_count"),
        F.expr("sum(demand_count) AS demand_count"),
        F.expr(
            "sum(average_salary * demand_count) / sum(demand_count) AS average_salary"
        ),
    )
