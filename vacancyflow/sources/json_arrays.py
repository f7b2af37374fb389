"""Distributed parsing of single-line or multiline JSON arrays of objects that are too large for one task.

A file is represented as fragments: rows of (`uri`, `split`, `number`, `text`) that reproduce its content when
concatenated in (`split`, `number`) order. Running counts of quotes and brackets identify the fragments that start a
top-level array element. Fragments are concatenated into one chunk per element, and each chunk is validated
independently. Per-split offsets are computed from the counts alone, so the text is shuffled only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from vacancyflow.functions.json_text import record_count, split_array
from vacancyflow.operators.skew import Lookup
from vacancyflow.sources.listing import listed_paths, uri_to_path, scan_tree
from vacancyflow.storage import materialize, materialize_iteration

_BYTE_ORDER_MARK_BYTES = 3


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)


def with_nesting(fragments_df: DataFrame) -> DataFrame:
    """Add each fragment's unescaped quote count (`quotes`), leading-brace flag (`opens`) and nesting depth change.

    `outside` is the depth change if the fragment starts outside a JSON string, and `inside` if it starts inside one.
    """

    def depth_delta(text: Column) -> Column:
        without_strings = F.regexp_replace(text, '"[^"]*+"?', "")
        return F.regexp_count(without_strings, F.lit(r"[\[{]")) - F.regexp_count(
            without_strings, F.lit(r"[\]}]")
        )

    stripped = F.regexp_replace("text", r"(?s)\\.", "")
    quotes = F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit('"')))
    opens = F.col("text").startswith("{")
    inside = depth_delta(F.concat(F.lit('"'), stripped))
    return fragments_df.withColumns(
        {
            "quotes": quotes,
            "opens": opens,
            "outside": depth_delta(stripped),
            "inside": inside,
        }
    )


def _with_depth_and_level(nesting_df: DataFrame) -> DataFrame:
    """Add each fragment's depth change (`depth`) and its nesting `level` relative to the start of its split.

    Requires the split's `quotes_before` offset. `level` is null unless the fragment opens an object.
    """
    window = Window.partitionBy("uri", "split").orderBy("number")
    flagged_df = nesting_df.withColumn(
        "in_string",
        (F.col("quotes_before") + _exclusive_running_sum("quotes", window)) % 2 == 1,
    )
    depth_df = flagged_df.withColumn("depth", F.expr("IF(in_string, inside, outside)"))
    return depth_df.withColumn(
        "level",
        F.when(
            F.col("opens") & ~F.col("in_string"),
            _exclusive_running_sum("depth", window),
        ),
    )


def _compute_split_offsets(nesting_df: DataFrame) -> Lookup:
    """Compute the starting offsets of each split: `quotes_before`, `depth_before` and `cuts_before`.

    Also includes the split's number of element boundaries (`cuts`) and the file's last chunk index (`last_piece`).
    """
    keys = ["uri", "split"]
    window = Window.partitionBy("uri").orderBy("split")
    quote_counts = nesting_df.groupBy(*keys).agg(F.sum("quotes").alias("quotes"))
    quote_counts = Lookup.of(
        quote_counts.select(
            *keys, _exclusive_running_sum("quotes", window).alias("quotes_before")
        )
    )
    fragment_depths_df = _with_depth_and_level(
        quote_counts.attach_to(nesting_df.drop("text"), keys)
    )
    aggregations = F.sum("depth").alias("depth"), F.count("*").alias("fragments")
    levels_df = materialize(
        fragment_depths_df.groupBy(*keys, "quotes_before", "level").agg(*aggregations)
    )
    split_depths_df = levels_df.groupBy(*keys, "quotes_before").agg(
        F.sum("depth").alias("depth")
    )
    offsets_df = split_depths_df.withColumn(
        "depth_before", _exclusive_running_sum("depth", window)
    ).drop("depth")
    boundary_count = F.expr("sum(IF(depth_before + level = 1, fragments, 0)) AS cuts")
    splits_df = (
        offsets_df.join(levels_df.select(*keys, "level", "fragments"), keys)
        .groupBy(offsets_df.columns)
        .agg(boundary_count)
    )
    last_chunk = F.sum("cuts").over(Window.partitionBy("uri"))
    return Lookup.of(
        splits_df.withColumns(
            {
                "cuts_before": _exclusive_running_sum("cuts", window),
                "last_piece": last_chunk,
            }
        )
    )


def _concat_fragments(fragments_df: DataFrame, *keys: str) -> DataFrame:
    texts = F.sort_array(F.collect_list(F.struct("split", "number", "text")))["text"]
    chunks_df = fragments_df.groupBy("uri", *keys, "piece", "last_piece").agg(
        F.array_join(texts, "").alias("text")
    )
    return chunks_df.drop(*keys)


def validate_chunks(chunks_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each chunk's `uri`, size in `bytes` and `records` (null if malformed), along with `extra_columns`.

    Each input row holds a chunk's full `text`, its index (`piece`) and the file's last chunk index (`last_piece`).
    Each chunk is wrapped into a standalone array, with an empty object as a placeholder for the rest of the file.
    A file is a valid array of objects if none of its chunks has null `records`.
    """
    is_first = F.col("piece") == 0
    is_last = F.col("piece") == F.col("last_piece")
    json_array = F.concat(
        F.when(is_first, "").otherwise("["),
        "text",
        F.when(is_last, "").otherwise("{}]"),
    )
    arrays_df = chunks_df.withColumns(
        {"array": json_array, "size": record_count(json_array) - (~is_last).cast("int")}
    )
    records = F.when(
        F.isnotnull("size"), F.slice(split_array(F.col("array")), 1, F.col("size"))
    )
    return arrays_df.select(
        "uri",
        *extra_columns,
        F.octet_length("text").alias("bytes"),
        records.alias("records")
    )


def validate_array_elements(nesting_df: DataFrame) -> DataFrame:
    """Group the output of `with_nesting` into chunks at each top-level array element and apply `validate_chunks`.

    Chunks contained in one split are assembled within its partition. Only those at split boundaries are reshuffled.
    """
    window = (
        Window.partitionBy("uri", "split")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned_df = (
        _compute_split_offsets(nesting_df)
        .attach_to(nesting_df, ["uri", "split"])
        .repartition("uri", "split")
    )
    boundary_count = F.count_if(F.col("depth_before") + F.col("level") == 1).over(
        window
    )
    indexed_df = _with_depth_and_level(partitioned_df).withColumn(
        "piece", F.col("cuts_before") + boundary_count
    )
    is_interior = F.expr("cuts_before < piece AND piece < cuts_before + cuts")
    return validate_chunks(
        _concat_fragments(indexed_df.where(is_interior), "split").union(
            _concat_fragments(indexed_df.where(~is_interior))
        )
    )


def find_invalid_files(
    scan_df: DataFrame, non_blank_df: DataFrame, malformed_df: DataFrame
) -> DataFrame:
    """Return (`path`, `problem`, `damaged_lines`) for malformed files and blank files (those not in `non_blank_df`)."""
    path = uri_to_path("uri").alias("path")
    blank_df = listed_paths(scan_df).join(
        non_blank_df.select(path), "path", "left_anti"
    )
    blank_report_df = blank_df.selectExpr(
        "path", "'blank' AS problem", "0L AS damaged_lines"
    )
    return blank_report_df.union(
        malformed_df.select(path, F.lit("damaged"), "damaged_lines")
    )


def scan_at_braces(spark: SparkSession, path: str, names: str) -> DataFrame:
    """Scan the files under `path` matching the glob `names`, using `{` as the delimiter so Spark can split them."""
    return scan_tree(
        spark, spark.read.format("text").option("lineSep", "{"), path, names
    )


def split_arrays(scan_df: DataFrame) -> tuple[DataFrame, Lookup]:
    """Return the validated chunks of a `scan_at_braces` result and a validation status per non-blank `uri`.

    The status says whether the file is a valid array (`is_array`) and, if so, has a byte order mark (`is_marked`).
    """
    # Tasks read each split sequentially, even on retry, so the generated IDs preserve fragment order.
    raw_df = scan_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_size AS file_bytes",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS number",
        "value",
        "'{' || value AS text",
    )
    raw_df = materialize_iteration(with_nesting(raw_df).drop("text"), "json-fragments")
    first_id = F.min(F.when(F.col("split") == 0, F.col("number"))).alias("first")
    has_content = F.bool_or(F.col("value").rlike(r"[^ \t\r\n]")) | (
        F.sum(F.length("value")) < F.col("file_bytes")
    )
    files = Lookup.of(
        raw_df.groupBy("uri", "file_bytes")
        .agg(first_id, has_content.alias("filled"))
        .where("filled")
    )
    # The first fragment of a file is not preceded by a brace.
    text = F.expr("IF(opens, '{' || value, value)")
    outside = F.expr("IF(opens, outside, outside - 1)")
    fragments_df = files.attach_to(raw_df.drop("file_bytes"), ["uri"]).withColumn(
        "opens", F.expr("NOT number <=> first")
    )
    fragments_df = fragments_df.withColumns({"text": text, "outside": outside}).drop(
        "value", "first", "filled", "file_bytes"
    )
    chunks_df = materialize_iteration(
        validate_array_elements(fragments_df), "json-pieces"
    )

    # The reader drops a byte order mark and a trailing delimiter, so these can only be detected by comparing sizes.
    bytes_read_df = chunks_df.groupBy("uri").agg(
        F.expr("IF(bool_and(records IS NOT NULL), sum(bytes), NULL) AS bytes")
    )
    is_array = F.coalesce(
        (F.col("file_bytes") - F.col("bytes")).isin(0, _BYTE_ORDER_MARK_BYTES),
        F.lit(False),
    )
    has_bom = F.col("file_bytes") - F.col("bytes") == _BYTE_ORDER_MARK_BYTES
    status_df = files.table.join(bytes_read_df, "uri").select(
        "uri", is_array.alias("is_array"), has_bom.alias("is_marked")
    )
    return chunks_df, Lookup.of(status_df)


class JsonArrays:
    """A reader like `JsonFiles` for files that each contain one JSON array of any size.

    Even single-line files are read in parallel, at the cost of one shuffle of the text. A file that is not a single
    well-formed array of objects yields no records.
    """

    def __init__(self, spark: SparkSession, path: str, names: str = "*.json"):
        self._scan = scan_at_braces(spark, path, names)
        self._pieces, self._verdicts = split_arrays(self._scan)

    def records(self) -> DataFrame:
        """Return each `record` as a JSON string, preserving all fields and duplicates."""
        valid_df = self._verdicts.attach_to(self._pieces, ["uri"]).where("is_array")
        return valid_df.select(F.explode("records").alias("record"))

    def problems(self) -> DataFrame:
        """Return the `find_invalid_files` report. Parsing ignores lines, so malformed files have a null line count."""
        malformed_df = self._verdicts.table.where("NOT is_array").withColumn(
            "damaged_lines", F.lit(None)
        )
        return find_invalid_files(self._scan, self._verdicts.table, malformed_df)
