"""Data quality reports on the raw feed and the results of cleaning it."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyflow.functions.hashing import content_hash, row_fingerprint
from vacancyflow.functions.money import BASE_CURRENCY, salary_midpoint
from vacancyflow.functions.text import experience_years
from vacancyflow.functions.times import (
    calendar_parts,
    iso_weekday,
    local_date,
    parse_iso_timestamp,
)
from vacancyflow.operators.cleaning import (
    dedup_raw,
    derive_cleaned,
    failed_checks,
    record_fields,
    get_valid_records,
)
from vacancyflow.operators.sightings import drop_missing_ids
from vacancyflow.operators.skew import Lookup

PROFILED_FIELDS = (
    "id",
    "name",
    "employer.name",
    "area.name",
    "salary.currency",
    "experience.name",
    "employment.name",
    "published_at",
    "snippet.requirement",
)
# Values per profiling task, including duplicates. Bounds task memory without affecting results.
_VALUES_PER_TASK = 2_000_000


def experience_labels(raw: DataFrame) -> DataFrame:
    """Return each experience `label` with its parsed years of experience and row count."""
    labels = raw.groupBy(F.col("experience.name").alias("label")).agg(
        F.count("*").alias("row_count")
    )
    return labels.select(
        "label", experience_years(F.col("label")).alias("experience"), "row_count"
    )


def publication_times(raw: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Parse each distinct `published_at` string into a timestamp and its calendar parts in each of `zones`."""
    distinct_times = raw.select("published_at").dropna().distinct()
    parsed = distinct_times.withColumn(
        "published_ts", parse_iso_timestamp("published_at")
    )
    zone = F.col("zone")
    return parsed.withColumn("zone", F.explode(F.lit(list(zones)))).select(
        "published_at",
        "zone",
        "published_ts",
        *calendar_parts("published_ts", zone),
        iso_weekday(local_date("published_ts", zone)).alias("weekday"),
    )


def distinct_records(raw: DataFrame) -> DataFrame:
    """Deduplicate on all record fields, adding the occurrence count (`copies`) and first and last seen dates."""
    return raw.groupBy(record_fields(raw)).agg(
        F.count("*").alias("copies"),
        F.min("dump_date").alias("first_seen"),
        F.max("dump_date").alias("last_seen"),
    )


def rejected_records(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Return distinct rejected records with all their fields, the first failed check and the failure count."""
    records = dedup_raw(raw).select("*", F.struct("*").alias("whole_record"))
    checked = derive_cleaned(records, rates, ["whole_record"]).select(
        "whole_record", failed_checks().alias("failed")
    )
    rejected = checked.where("size(failed) > 0")
    return rejected.selectExpr(
        "whole_record.*", "failed[0] AS reason", "size(failed) AS failed_checks"
    )


def cleaning_funnel(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Count the rows per dump that remain after deduplication and cleaning, and those lost to one-sided salaries.

    Rows are validated map-side, so only the validation flags and a fingerprint of all fields are shuffled.
    """
    hashed = raw.withColumn("_fingerprint", row_fingerprint(raw.schema.fields))
    checked = derive_cleaned(
        hashed, rates, ["dump_date", "_fingerprint"], one_sided="use"
    ).select(
        "dump_date",
        "_fingerprint.*",
        (F.size(failed_checks()) == 0).alias("usable"),
        salary_midpoint("salary_from", "salary_to").isNotNull().alias("two_sided"),
    )
    deduplicated = checked.groupBy(checked.columns).agg(F.count("*").alias("copies"))
    daily_counts = deduplicated.groupBy("dump_date").agg(
        F.expr("sum(copies) AS raw_rows"),
        F.expr("count(*) AS distinct_records"),
        F.expr("count_if(usable AND two_sided) AS cleaned_rows"),
        F.expr("count_if(usable AND NOT two_sided) AS one_sided_lost"),
    )
    return daily_counts.selectExpr("*", "cleaned_rows / distinct_records AS kept_share")


def _value_counts(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count occurrences (`copies`) of each `value` per `dump_date` and field index (`place`), with bounded task size.

    Spark's partial aggregation would hold every value a task reads. Instead, values are pre-aggregated per Arrow
    batch, which is enough to collapse the frequent ones, then repartitioned according to the total number of values.
    """
    names = [f"value{index}" for index in range(len(fields))]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, name in enumerate(names):
                groups = pa.table(batch).group_by(
                    ["dump_date", name], use_threads=False
                )
                counts = groups.aggregate([([], "count_all")]).select(
                    ["dump_date", name, "count_all"]
                )
                indexed = counts.append_column(
                    "place", pa.repeat(pa.scalar(index, pa.int32()), len(counts))
                )
                yield from indexed.rename_columns(
                    ["dump_date", "value", "copies", "place"]
                ).to_batches()

    strings = raw.select(
        "dump_date",
        *(
            F.col(field).cast("string").alias(name)
            for field, name in zip(fields, names)
        ),
    )
    date_type = raw.schema["dump_date"].dataType.simpleString()
    keys = ["dump_date", "place", "value"]
    batch_counts = strings.mapInArrow(
        pre_aggregate, f"dump_date {date_type}, value string, copies bigint, place int"
    )
    min_partitions = math.ceil(raw.count() * len(fields) / _VALUES_PER_TASK)
    num_partitions = max(
        raw.sparkSession.sparkContext.defaultParallelism, min_partitions
    )
    return (
        batch_counts.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(F.sum("copies").alias("copies"))
    )


def profile_fields(
    raw: DataFrame, fields: Sequence[str] = PROFILED_FIELDS
) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum length per dump and text field."""
    # Shuffle on the field index instead of its name to keep the key small.
    counts = _value_counts(raw, fields)
    profile = counts.groupBy("dump_date", "place").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(IF(value IS NULL, copies, 0)) AS null_count"),
        F.expr("sum(IF(value = '', copies, 0)) AS empty_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("max(length(value)) AS max_length"),
    )
    return profile.withColumn(
        "place", F.lit(list(fields))[F.col("place")]
    ).withColumnRenamed("place", "field")


def find_conflicting_duplicates(raw: DataFrame) -> DataFrame:
    """Find ids with conflicting records within a dump, and list the top-level fields that differ.

    Full records are never shuffled. A row hash identifies the few conflicting ids, and only their rows are then
    compared using per-field hashes.
    """
    fields = sorted(set(record_fields(raw)) - {"id"})
    keys = ["dump_date", "id"]
    rows = drop_missing_ids(raw)
    digests = rows.select(*keys, content_hash(raw.schema.fields).alias("digest"))
    conflicts = (
        digests.groupBy(*keys)
        .agg(F.expr("min(digest) < max(digest) AS mixed"))
        .where("mixed")
    )
    # Hash the keys to keep the lookup small. False positives from collisions have one variant and are dropped below.
    key_hash = F.xxhash64(*keys)
    hashes = rows.withColumns(
        {
            name: content_hash([raw.schema[name]])
            for name in raw.columns
            if name not in keys
        }
    )
    candidates = Lookup.of(conflicts.select(key_hash.alias("_group"))).matching(
        hashes.withColumn("_group", key_hash)
    )
    variants = candidates.groupBy(raw.columns).agg(F.count("*").alias("copies"))
    diff_sql = ", ".join(
        f"IF(min(`{name}`) != max(`{name}`), '{name}', NULL)" for name in fields
    )
    groups = variants.groupBy("dump_date", "id").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("count(*) AS variant_count"),
        F.expr(f"concat_ws(',', {diff_sql}) AS differing_fields"),
    )
    return groups.where("variant_count > 1")


def one_sided_bias(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare each title's published mean salary with the mean when one-sided salary ranges are included."""
    rows = get_valid_records(raw, rates, one_sided="use")
    two_sided = salary_midpoint("salary_from", "salary_to").isNotNull()
    title_stats = rows.groupBy("vacancy_name").agg(
        F.count_if(two_sided).alias("cleaned_rows"),
        F.count_if(~two_sided).alias("one_sided_rows"),
        F.avg(F.when(two_sided, F.col("average_salary"))).alias("average_salary"),
        F.avg("average_salary").alias("lenient_salary"),
    )
    return title_stats.withColumn(
        "ratio", F.try_divide("lenient_salary", "average_salary")
    )


def unconverted_currencies(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Report foreign or unknown currencies whose salaries are treated as roubles without conversion, and why."""
    foreign = get_valid_records(
        raw.where(~F.col("salary.currency").eqNullSafe(BASE_CURRENCY)), rates
    )
    currencies = foreign.groupBy("currency").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT vacancy_id) AS vacancy_count"),
        F.expr("avg(average_salary) AS average_salary"),
    )
    missing_rates = currencies.join(
        rates.withColumn("listed", F.lit(True)), "currency", "left"
    ).where("rate IS NULL")
    reason = "CASE WHEN coalesce(currency, '') = '' THEN 'no_code' WHEN listed THEN 'bad_rate' ELSE 'unlisted' END"
    return missing_rates.selectExpr(
        "currency",
        f"{reason} AS reason",
        "row_count",
        "vacancy_count",
        "average_salary",
    )
