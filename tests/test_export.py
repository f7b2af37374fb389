"""Test exporting a table of raw records as daily JSON dumps."""

import gzip

from tests.builders import MONDAY, make_raw_df, collect_sorted, make_vacancy
from vacancyflow.jobs.ingestion import export_dumps
from vacancyflow.sources.files import read_dumps


def test_compressed_export_matches_uncompressed_export(spark, tmp_path):
    raw_df = make_raw_df(spark, [make_vacancy(id=str(i % 1500)) for i in range(2000)])
    gzip_dir = tmp_path / "packed"
    plain_dir = tmp_path / "plain"
    assert (
        export_dumps(raw_df, str(gzip_dir))
        == export_dumps(raw_df, str(plain_dir), compressed=False)
        == {MONDAY: "added"}
    )
    gzip_parts = [file.read_bytes() for file in gzip_dir.rglob("part-*")]
    plain_bytes = b"".join(file.read_bytes() for file in plain_dir.rglob("part-*"))
    assert sorted(b"".join(map(gzip.decompress, gzip_parts)).splitlines()) == sorted(
        plain_bytes.splitlines()
    )
    assert len(plain_bytes.splitlines()) == 2000 and 5 * sum(
        map(len, gzip_parts)
    ) < len(plain_bytes)
    assert collect_sorted(
        read_dumps(spark, str(gzip_dir), "dump_date")
    ) == collect_sorted(read_dumps(spark, str(plain_dir), "dump_date"))
    assert (
        export_dumps(raw_df, str(gzip_dir))
        == export_dumps(raw_df, str(plain_dir))
        == {}
    )
