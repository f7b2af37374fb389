"""Read raw JSON files of unknown layout and schema. Small files are read whole, large ones by line in parallel.

A file that is a single well-formed array of objects yields its elements, whether it spans one line or many. In any
other file, each line that is an object or such an array yields its records, and other non-blank lines are malformed.

The first scan counts malformed lines per file and stores the records of small pretty-printed arrays. The second skips
validation for clean files, so their records reach the caller without a shuffle or materialization. A large file with
a malformed line that opens an array and one that closes an array may be pretty-printed. Only in that case are the
large files scanned again, to reassemble that file's lines into records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancyflow.functions.json_text import (
    ANY_OBJECT_TYPE,
    parse_json_strict,
    record_count,
    split_array,
)
from vacancyflow.operators.skew import Lookup
from vacancyflow.sources.json_arrays import (
    find_invalid_files,
    validate_array_elements,
    validate_chunks,
    with_nesting,
)
from vacancyflow.sources.listing import scan_tree
from vacancyflow.storage import materialize, materialize_iteration

MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024

# A compressed file's size does not indicate how much text it contains.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)$"
_BYTE_ORDER_MARK = "\ufeff"


def _is_non_blank(text: Column) -> Column:
    return text.rlike(r"[^ \t\r\n]")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, r"[\r\n]"), _is_non_blank)


def _opens_object(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t")).startswith("{")


def _is_valid_json_line(line: Column) -> Column:
    is_object = parse_json_strict(line, ANY_OBJECT_TYPE).isNotNull()
    return F.when(_opens_object(line), is_object).otherwise(
        record_count(line).isNotNull()
    )


def _validate_whole_files(files: DataFrame) -> DataFrame:
    """Return each `uri` with its `records` if it is a single multiline array, or its `damaged_lines` otherwise."""
    may_be_array = (F.size("lines") > 1) & F.col("text").rlike(r"\A\s*\[")
    single_chunk_columns = {
        "text": F.when(may_be_array, F.col("text")),
        "piece": F.lit(0),
        "last_piece": F.lit(0),
    }
    chunks = files.withColumn("lines", _non_blank_lines(F.col("text"))).withColumns(
        single_chunk_columns
    )
    malformed_count = F.when(
        F.isnull("records"),
        F.size(F.filter("lines", lambda line: ~_is_valid_json_line(line))),
    )
    return validate_chunks(chunks, "lines").select(
        "uri", "records", malformed_count.cast("bigint").alias("damaged_lines")
    )


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Return the `damaged_lines` count and `may_be_array` flag for each `uri`."""
    trimmed = F.btrim("line", F.lit(" \t"))
    validated = lines.withColumn("damaged", ~_is_valid_json_line(F.col("line")))
    opens_array, closes_array = (
        F.bool_or(F.col("damaged") & cond)
        for cond in (trimmed.startswith("["), trimmed.endswith("]"))
    )
    by_file = validated.groupBy("uri")
    return by_file.agg(
        F.count_if("damaged").alias("damaged_lines"),
        (opens_array & closes_array).alias("may_be_array"),
    )


def _validate_by_record(lines: DataFrame, files: Lookup) -> DataFrame:
    """Split the lines of `files` into fragments and check them with `validate_array_elements`."""
    # The ids preserve line order because a task reads each split from start to end, even on retry.
    numbered = lines.selectExpr(
        "uri",
        "split",
        "monotonically_increasing_id() AS number",
        r"line || '\n' AS text",
    )
    exploded_text = F.posexplode(F.split("text", r"(?=\{)")).alias("part", "text")
    parts = files.attach_to(numbered, ["uri"]).select(
        "uri", "split", "number", exploded_text
    )
    fragments = parts.select(
        "uri", "split", F.struct("number", "part").alias("number"), "text"
    )
    return validate_array_elements(with_nesting(fragments))


class JsonFiles:
    """Reads the file at `path`, or the files at any depth under it, whose names match the glob `names`.

    A task holds one file of up to `whole_file_bytes` in memory at a time, or one line or record of a larger file.
    Files that are compressed or exceed one split count as large. The threshold does not affect the result. Lines
    are limited to 2 GB; `JsonArrays` splits longer ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        names: str = "*.json",
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        self._scan = scan_tree(
            spark, spark.read.format("text").option("wholetext", True), path, names
        )
        max_bytes = min(
            whole_file_bytes,
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        )
        # Spark pushes filters on these columns down to the file listing, so pruned files are never opened.
        is_large = (F.col("_metadata.file_size") > max_bytes) | F.col(
            "_metadata.file_name"
        ).rlike(_COMPRESSED_SUFFIX_PATTERN)
        self._judge_small_files(self._scan.where(~is_large))
        if self._scan.where(is_large).rdd.getNumPartitions():
            self._add_large_files(
                scan_tree(spark, spark.read.format("text"), path, names).where(is_large)
            )
        self._irregular = Lookup.of(self._survey.where("is_array OR damaged_lines > 0"))

    def _judge_small_files(self, scan: DataFrame) -> None:
        value = F.col("value")
        # Spark strips the byte order mark only when reading by line.
        text = F.when(
            value.startswith(_BYTE_ORDER_MARK), F.substr(value, F.lit(2))
        ).otherwise(value)
        files = scan.where(_is_non_blank(text)).select(
            F.col("_metadata.file_path").alias("uri"), text.alias("text")
        )
        validated = materialize_iteration(_validate_whole_files(files), "json-files")
        self._lines = files.select(
            "uri", F.explode(_non_blank_lines(F.col("text"))).alias("line")
        )
        self._survey = validated.select(
            "uri", "damaged_lines", F.isnull("damaged_lines").alias("is_array")
        )
        self._pieces = validated.select("uri", "records").dropna()

    def _add_large_files(self, scan: DataFrame) -> None:
        columns = (
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split",
            "value AS line",
        )
        lines = scan.where(_is_non_blank(F.col("value"))).selectExpr(*columns)
        file_stats = materialize(_validate_lines(lines)).withColumn(
            "is_array", F.lit(False)
        )
        possible_arrays = Lookup.stored(file_stats.where("may_be_array").select("uri"))
        if possible_arrays.row_count:
            chunks = materialize_iteration(
                _validate_by_record(lines, possible_arrays), "json-pieces"
            )
            array_flags = chunks.groupBy("uri").agg(
                F.bool_and(F.isnotnull("records")).alias("is_array")
            )
            file_stats = (
                file_stats.drop("is_array")
                .join(array_flags, "uri", "left")
                .fillna(False)
            )
            self._pieces = self._pieces.union(chunks.select(self._pieces.columns))
        self._lines = self._lines.union(lines.select(self._lines.columns))
        self._survey = self._survey.union(file_stats.select(self._survey.columns))

    def records(self) -> DataFrame:
        """Return every `record` as JSON text, preserving all fields and duplicates."""
        line = F.col("line")
        lines = self._irregular.attach_to(self._lines, ["uri"], "left")
        valid_lines = lines.where(
            F.isnull("is_array") | (~F.col("is_array") & _is_valid_json_line(line))
        )
        line_records = valid_lines.select(
            F.when(_opens_object(line), F.array(line))
            .otherwise(split_array(line))
            .alias("records")
        )
        chunk_records = (
            self._irregular.attach_to(self._pieces, ["uri"])
            .where("is_array")
            .select("records")
        )
        return (
            line_records.union(chunk_records)
            .select(F.explode_outer("records").alias("record"))
            .dropna()
        )

    def problems(self) -> DataFrame:
        """Return (`path`, `problem`, `damaged_lines`) for malformed or blank files, including zero-byte files."""
        return find_invalid_files(
            self._scan, self._survey, self._irregular.table.where("NOT is_array")
        )
