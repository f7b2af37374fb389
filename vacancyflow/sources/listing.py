"""Discover files that Spark's readers skip: zero-byte files and files in directories like `_incoming`.

Paths go directly from Spark's file index into a DataFrame, so Python holds only one glob per directory level.
Any name starting with a dot, or a file name starting with an underscore, marks work in progress and stays hidden.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from vacancyflow.storage import has_glob_matches


def _levels(depth: int) -> str:
    return "[^.]*/" * depth


def tree_depth(spark: SparkSession, root: str) -> int:
    """Return the number of file and directory levels under `root`."""
    return next(
        depth
        for depth in count()
        if not has_glob_matches(spark, f"{root}/{_levels(depth + 1)}")
    )


def build_recursive_glob(root: str, depth: int) -> str:
    """Build a glob to read all files under `root` recursively, assuming no `_*` directory is deeper than `depth`."""
    underscore_globs = (f"{_levels(level)}_*" for level in range(1, depth))
    return f"{root.rstrip('/')}/{{{','.join(['[^.]*', *underscore_globs])}}}"


def scan_tree(
    spark: SparkSession, reader: DataFrameReader, root: str, name_glob: str
) -> DataFrame:
    """Recursively load files matching `name_glob` with `reader`. `root` may be a file or a directory."""
    underscore_globs = (
        f"{root}/{_levels(level)}_*" for level in range(tree_depth(spark, root) - 1)
    )
    roots = [
        root,
        *(
            pattern
            for pattern in underscore_globs
            if has_glob_matches(spark, f"{pattern}/*")
        ),
    ]
    return reader.options(recursiveFileLookup=True, pathGlobFilter=name_glob).load(
        roots
    )


def uri_to_path(uri: Column | str) -> Column:
    """Convert a file's URI to a Hadoop path string, decoding percent escapes."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^([^:/]+):///", "$1:/"
    )


def listed_paths(scan: DataFrame) -> DataFrame:
    """Return the `path` of every input file, including zero-byte files, which Spark lists but never opens."""
    spark = scan.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    jdf = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(jdf, spark).select(uri_to_path("value").alias("path"))
