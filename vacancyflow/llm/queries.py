"""Named queries: each applies one operator to a full table in a data directory and summarizes its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyflow.llm.columns import split_words
from vacancyflow.llm.jaccard_join import JaccardJoin
from vacancyflow.llm.language_id import LanguageModel
from vacancyflow.llm.mixing import CorpusProfile
from vacancyflow.llm.neighbours import VectorIndex
from vacancyflow.llm.packing import pack_pieces
from vacancyflow.llm.pii import BASE_RECOGNIZERS, detect_pii
from vacancyflow.llm.prefix_trie import PrefixTrie, compute_ending_digests
from vacancyflow.llm.quality_classifier import QualityClassifier
from vacancyflow.llm.quality_rules import BASE_RULES, assess_quality
from vacancyflow.llm.substring_dedup import remove_repeated_windows
from vacancyflow.llm.suffix_dedup import MIN_PASSAGE_BYTES, remove_repeated_bytes
from vacancyflow.llm.tokens import tokenize
from vacancyflow.llm.whitening import Whitening
from vacancyflow.sources.tables import table_path

QUERY_EVERY = 100


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory, with all columns present in its files."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts and spans: e-mail addresses, IP addresses, card and phone numbers."""
    kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
        F.size("pii").cast("long").alias("n_spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and return each piece with its position in a 2,048-token training sequence."""
    pieces = tokenize(_read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, whether it passes the filter, and the rules it violates."""
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    violations = F.col("quality.broken")
    return assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(f"quality.signals.{name}" for name in signals),
        F.arrays_overlap(violations, F.lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        (F.size(violations) == 0).alias("kept"),
        F.array_join(violations, ",").alias("broken_rules"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by `QUERY_EVERY`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.where(F.col("vec_id") % QUERY_EVERY == 0)
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability for a balanced 50% sample of the corpus, and whether it is selected.

    `target_miss` is the largest deviation of any axis from its target, as a fraction of the tokens.
    """
    profile = CorpusProfile(_read_documents(spark, data_dir))
    mixture = profile.census().calibrate()
    decisions = mixture.decide(profile.rows, identity=["doc_id"])
    return decisions.withColumn("target_miss", F.lit(max(mixture.misses.values())))


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document because their 13-word window occurs in an earlier document."""
    remaining_text = F.array_join(split_words(F.col("text")), " ")
    return remove_repeated_windows(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score every document. A third of the ids are held out for evaluation."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = QualityClassifier.fit(docs, labels.where(~is_held_out)).score(docs)
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document because they are part of a duplicated 400-byte substring.

    `n_shared` also counts shorter passages of at least 200 bytes that occur in another document.
    """
    return remove_repeated_bytes(
        _read_documents(spark, data_dir), passage_length=MIN_PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_shared",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linked by Jaccard similarity >= 0.8 on 5-word shingles."""
    return (
        JaccardJoin(_read_documents(spark, data_dir))
        .groups()
        .select("doc_id", "n_shingles", "component_id", "set_id")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitened coordinate for each embedding and principal component, with fit diagnostics."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    whitening = Whitening.fit(embeddings)
    whitened = whitening.transform(embeddings)
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.moments.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(whitening.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(whitening.identity_error()).alias("identity_error"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language. A quarter of the ids are held out for evaluation."""
    docs = _read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = LanguageModel.fit(docs.where(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def prefix_report(steps: DataFrame) -> DataFrame:
    """Return each trie node's counts, savings and a digest of the ids ending there, given `build_turn_steps` output."""
    trie = PrefixTrie(steps)
    nodes = (
        trie.nodes()
        .drop("tokens")
        .join(compute_ending_digests(trie.endings()), ["conv_id", "depth"], "left")
    )
    return nodes.withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    )
