"""Extract metadata from collector file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dump files are named by crawl date, e.g. 2023-10-02_vacancies.json.
_DUMP_FILENAME_PATTERN = r"(?:^|/)(\d{4}-\d\d-\d\d)_vacancies\.json\z"


def snapshot_date(path: Column | str) -> Column:
    """Extract the date from a dump filename. Returns null for other files and invalid dates."""
    return F.regexp_extract(path, _DUMP_FILENAME_PATTERN, 1).try_cast("date")


def parent_folder(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is none."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)
