"""URL filtering: manual host rules first, then association rules mined from labelled URLs with FP-growth."""

import math
from collections.abc import Iterator, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancyflow.llm.arrays import iter_batch_ranges, lengths_to_offsets, concat_ranges
from vacancyflow.llm.columns import null_to_empty
from vacancyflow.operators.skew import join_lookup
from vacancyflow.storage import materialize_iteration

ALLOW, BLOCK = "allow", "block"

MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.9
MIN_EXAMPLES = 3
MAX_TRAINING_ROWS = 200_000
MAX_COMBINATIONS = 250_000

# Separates alternative tokens within a rule clause; any one of them satisfies the clause.
OR_SEPARATOR = "|"

_BLOCKED_LABEL = "=blocked"
_POSTINGS_PER_BATCH = 1_000_000
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)(?:\?([^#]*+))?"


class HostRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


class MinedRule(NamedTuple):
    """An association rule that blocks URLs matching every clause in `tokens`.

    A clause is a single token or a set of alternatives joined by `OR_SEPARATOR`.
    `support` is the fraction of training examples that match the rule and are labelled as blocked.
    """

    tokens: tuple[str, ...]
    confidence: float
    support: float


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if there is none."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct alphabetic tokens of the host, path and query, each prefixed with its URL part."""

    def prefixed_tokens(part: str, group: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group)),
            F.lit(r"\p{L}+"),
            0,
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{part}:"), token))

    return F.array_distinct(
        F.concat(
            prefixed_tokens("host", 1),
            prefixed_tokens("path", 2),
            prefixed_tokens("query", 3),
        )
    )


def match_host_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """Return the longest matching rule as a struct of `name` and `verdict`, or null. Block rules win ties."""
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


class RuleIndex:
    """An inverted index from each token to the rule clauses it satisfies."""

    def __init__(self, rules: Sequence[Sequence[str]]):
        self._sizes = np.array([len(rule) for rule in rules], np.int64)
        self._rule_of_part = np.arange(len(rules)).repeat(self._sizes)
        clauses = enumerate(clause for rule in rules for clause in rule)
        postings = sorted(
            (token, clause_id)
            for clause_id, clause in clauses
            for token in clause.split(OR_SEPARATOR)
        )
        tokens, lengths = (
            pa.array([token for token, _ in postings], pa.string())
            .value_counts()
            .flatten()
        )
        # Tokens that appear in no rule map to a trailing empty posting list.
        self._tokens = tokens
        self._offsets = lengths_to_offsets(np.append(lengths.to_numpy(), 0))
        self._postings = np.array([clause_id for _, clause_id in postings], np.int64)

    def matches(self, token_lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row and rule indices where every clause matches, processing postings in bounded batches."""
        token_ids = pc.index_in(
            token_lists.flatten().cast(pa.string()), self._tokens
        ).fill_null(len(self._tokens))
        starts = self._offsets[token_ids.to_numpy()]
        lengths = np.diff(self._offsets)[token_ids.to_numpy()]
        row_offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
        row_ids = np.arange(len(token_lists)).repeat(np.diff(row_offsets))
        for start_row, end_row in iter_batch_ranges(
            lengths_to_offsets(lengths)[row_offsets], _POSTINGS_PER_BATCH
        ):
            batch = slice(row_offsets[start_row], row_offsets[end_row])
            clause_ids = self._postings[concat_ranges(starts[batch], lengths[batch])]
            hits = np.unique((row_ids[batch].repeat(lengths[batch]) << 32) + clause_ids)
            pairs, counts = np.unique(
                (hits >> 32 << 32) + self._rule_of_part[hits & 0xFFFFFFFF],
                return_counts=True,
            )
            full_matches = pairs[counts == self._sizes[pairs & 0xFFFFFFFF]]
            yield full_matches >> 32, full_matches & 0xFFFFFFFF

    def first_matches(self, token_lists: pa.Array) -> pa.Array:
        """Return the index of the first matching rule for each token list, or null if none matches."""
        first_rule_ids = np.full(len(token_lists), len(self._sizes))
        for row_ids, rule_ids in self.matches(token_lists):
            np.minimum.at(first_rule_ids, row_ids, rule_ids)
        return pa.array(first_rule_ids, mask=first_rule_ids == len(self._sizes))


def _prune_subsumed_rules(rules: Sequence[MinedRule]) -> list[MinedRule]:
    """Drop rules that are subsumed by a shorter rule."""
    minimal_rules: list[MinedRule] = []
    for size in sorted({len(rule.tokens) for rule in rules}):
        candidates = [rule for rule in rules if len(rule.tokens) == size]
        token_lists = pa.array(
            [
                [clause.partition(OR_SEPARATOR)[0] for clause in rule.tokens]
                for rule in candidates
            ]
        )
        subsuming_ids = RuleIndex(
            [rule.tokens for rule in minimal_rules]
        ).first_matches(token_lists)
        minimal_rules += [
            rule
            for rule, match_id in zip(candidates, subsuming_ids.to_pylist())
            if match_id is None
        ]
    return minimal_rules


def _build_transactions(
    examples: DataFrame, num_examples: int, min_count: int, min_confidence: float
) -> DataFrame:
    """Build FP-growth transactions (`items`, including the label) that avoid redundant frequent itemsets.

    Tokens that occur in exactly the same examples are merged into one item. Items in fewer than `min_count` blocked
    examples are dropped. An item that occurs in every example, or reaches `min_confidence` on its own, is never
    part of a longer rule and gets a separate transaction.
    """
    tokens = examples.select("url", "blocked", F.explode("tokens").alias("token"))
    token_stats = tokens.groupBy("token").agg(
        F.count_if("blocked").alias("hits"),
        F.count("*").alias("seen"),
        F.bit_xor(F.xxhash64("url")).alias("holders"),
    )
    token_groups = token_stats.where(F.col("hits") >= min_count).groupBy(
        "hits", "seen", "holders"
    )
    is_standalone = (F.col("seen") == num_examples) | (
        F.col("hits") / F.col("seen") >= min_confidence
    )
    items = token_groups.agg(
        F.sort_array(F.collect_list("token")).alias("tokens")
    ).select(
        F.col("tokens")[0].alias("token"),
        F.array_join("tokens", OR_SEPARATOR).alias("item"),
        is_standalone.alias("is_alone"),
    )
    transactions = join_lookup(tokens, items, ["token"]).groupBy(
        "url", "blocked", F.when(F.col("is_alone"), F.col("token"))
    )
    items_with_label = F.array_append(
        F.collect_list("item"), F.when(F.col("blocked"), _BLOCKED_LABEL)
    )
    return transactions.agg(F.array_compact(items_with_label).alias("items")).select(
        "items"
    )


def mine_rules(
    labelled_df: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_combinations: int = MAX_COMBINATIONS,
) -> list[MinedRule]:
    """Mine all minimal token combinations that predict a blocked URL from up to `max_training_rows` distinct URLs.

    A rule must meet `min_confidence` and `min_support` and match at least `MIN_EXAMPLES` blocked examples. Rules
    are sorted by descending confidence. All tokens of an example are used, regardless of length. The label is added
    as an item, and only rules with the label as their consequent are returned. If there are more than
    `max_combinations` frequent itemsets, a `ValueError` is raised instead of silently dropping rules.

    Null URLs and labels are ignored, and a URL with conflicting labels counts as blocked. Other columns are
    ignored, and empty input returns no rules.
    """
    valid_df = labelled_df.select(
        F.col(url_col).alias("url"), F.col(label_col).cast("boolean").alias("blocked")
    ).dropna()
    sample = (
        valid_df.groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
        .orderBy(F.xxhash64("url"), "url")
    )
    examples = materialize_iteration(
        sample.limit(max_training_rows).withColumn("tokens", url_tokens(F.col("url"))),
        "url-examples",
    )
    num_examples = examples.count()
    min_count = max(MIN_EXAMPLES, math.ceil(min_support * num_examples))
    transactions = materialize_iteration(
        _build_transactions(examples, num_examples, min_count, min_confidence),
        "url-baskets",
    )
    if (num_transactions := transactions.count()) < min_count:
        return []
    model = FPGrowth(
        minSupport=(min_count - 0.5) / num_transactions, minConfidence=min_confidence
    ).fit(transactions)
    # FP-growth generates itemsets lazily, so the limit also stops a combinatorial explosion early.
    if (
        len(model.freqItemsets.select("freq").take(max_combinations + 1))
        > max_combinations
    ):
        raise ValueError(
            f"more than {max_combinations} token combinations are frequent; raise min_support"
        )

    rules = []
    for row in model.associationRules.where(
        F.col("consequent")[0] == _BLOCKED_LABEL
    ).collect():
        items, support = (
            sorted(row.antecedent),
            round(row.support * num_transactions) / num_examples,
        )
        antecedents = [items] if len(items) > 1 else zip(items[0].split(OR_SEPARATOR))
        rules += [
            MinedRule(tuple(tokens), row.confidence, support) for tokens in antecedents
        ]
    return sorted(
        _prune_subsumed_rules(rules),
        key=lambda rule: (-rule.confidence, -rule.support, rule.tokens),
    )


def filter_urls(
    pages: DataFrame,
    host_rules: Sequence[HostRule],
    mined_rules: Sequence[MinedRule],
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matching host `rule`, the first matching `mined_rule` and the `verdict` to `pages`.

    Host rules take precedence. Without one, a URL is blocked if a mined rule matches and allowed otherwise.
    Rows are evaluated independently, without a shuffle, so duplicates get the same verdict and empty input gives
    empty output. A URL that is null or has no `://` gets an empty host and path and is allowed. Existing columns
    with the five names above are overwritten; all others pass through.
    """
    index = RuleIndex([rule.tokens for rule in mined_rules])
    rule_names = pa.array([" ".join(rule.tokens) for rule in mined_rules], pa.string())

    @F.arrow_udf("string")
    def first_match(token_lists: pa.Array) -> pa.Array:
        return rule_names.take(index.first_matches(token_lists))

    host = url_host(F.col(url_col))
    path = url_path(F.col(url_col))
    annotated_df = pages.withColumns(
        {
            "host": host,
            "path": path,
            "mined_rule": first_match(url_tokens(F.col(url_col))),
        }
    )
    host_match = match_host_rule(F.col("host"), F.col("path"), host_rules)
    mined_verdict = F.when(F.isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    return annotated_df.withColumns(
        {
            "rule": host_match["name"],
            "verdict": F.coalesce(host_match["verdict"], mined_verdict),
        }
    )
