"""Tests for per-member, block-wise archive reads, using synthetic and partly corrupt data."""

import csv
import io
import random
import tracemalloc
import zipfile

import pytest
from pyspark.sql.functions import spark_partition_id

from caregrid.access.policy import reconcile_article_counts
from caregrid.errors import LayoutError
from caregrid.plans.access_build import AccessBuild, AccessSettings
from caregrid.plans.stages import create_stores
from caregrid.sources import archives, task_files, unzip
from caregrid.sources.downloads import Downloads
from tests.support import rows, make_zip


class SparseFile(io.FileIO):
    """File that counts bytes read and skips writes of 1 MiB or more, assumed to be all zeros."""

    n_read = 0

    def write(self, data):
        if len(data) >= 2**20:
            self.seek(len(data), io.SEEK_CUR)
            return len(data)
        return super().write(data)

    def read(self, size=-1):
        data = super().read(size)
        self.n_read += len(data)
        return data


def make_deflated_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def read_archive_rows(archive, columns, delimiter=","):
    member = unzip.open_member(archive, unzip.read_central_directory(archive)[-1])
    blocks = unzip.csv_columns(member, columns, delimiter, "UTF-8")
    return [
        row
        for block in blocks
        for row in zip(*(column.to_pylist() for column in block))
    ]


@pytest.mark.parametrize("block_bytes", [7, 64, 2**20])
def test_parsing_matches_csv_module_for_any_block_size(monkeypatch, block_bytes):
    monkeypatch.setattr(unzip, "_BLOCK_BYTES", block_bytes)
    rng = random.Random(block_bytes)
    fields = [
        "",
        "x",
        " é ",
        '5" disk',
        '"a|b"',
        '"say ""hi"""',
        '"two\r\nlines"',
        '""',
        "NA",
    ]
    fields += ["\ufeff", '"' + "long\n" * 50 + '"']
    for field_counts in ([3], [1, 2, 3, 4]):
        lines = (
            "|".join(rng.choices(fields, k=rng.choice(field_counts)))
            for _ in range(300)
        )
        text = (
            "".join(line + rng.choice(["\n", "\r\n", "\r", "\n\n"]) for line in lines)
            + "a|b|c"
        )
        records = filter(None, csv.reader(io.StringIO(text, newline=""), delimiter="|"))
        expected = [
            ((row + [""] * 2)[2] or None, None, row[0] or None) for row in records
        ]
        archive = io.BytesIO(make_deflated_zip({"t.csv": f"A|B|C\r\n{text}"}))
        assert read_archive_rows(archive, ["c", "absent", "a"], "|") == expected


def test_compressed_inner_zip_is_not_fully_loaded_into_memory():
    inner = make_zip({"filler.bin": bytes(200 * 2**20), "t.csv": "a\n1\n"})
    outer = io.BytesIO(make_deflated_zip({"inner.zip": inner}))
    tracemalloc.start()
    actual = read_archive_rows(
        unzip.open_inner_archive(outer, unzip.read_central_directory(outer)[0]), ["a"]
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert actual == [("1",)] and peak_bytes < len(inner) / 3


def test_nested_archives_over_4gb_use_range_reads(spark, tmp_path):
    zeros = bytes(2**26)
    with (
        SparseFile(tmp_path / "huge.zip", "w") as file,
        zipfile.ZipFile(file, "w") as outer,
        outer.open("inner.zip", "w", force_zip64=True) as stream,
        zipfile.ZipFile(stream, "w") as inner,
    ):
        with inner.open("filler.bin", "w", force_zip64=True) as filler:
            for _ in range(65):
                filler.write(zeros)
        inner.writestr("article.csv", "article_id\n7\n")
    assert (tmp_path / "huge.zip").stat().st_size > 2**32

    tables = archives.read_nested_tables(
        spark, str(tmp_path), {"article": ["article_id"]}
    )
    assert rows(tables["article"]) == [("7",)]
    with SparseFile(tmp_path / "huge.zip") as file:
        read_archive_rows(
            unzip.open_inner_archive(file, unzip.read_central_directory(file)[0]),
            ["article_id"],
        )
        assert file.n_read < 20 * 2**20


def test_corrupt_member_fails_crc_check():
    corrupt_zip = make_zip({"t.csv": "a\nright\n"}).replace(b"right", b"wrong")
    with pytest.raises(zipfile.BadZipFile, match="CRC"):
        read_archive_rows(io.BytesIO(corrupt_zip), ["a"])


def test_single_archive_loads_across_multiple_partitions(spark, tmp_path):
    inner_zips = {
        f"part{n}.zip": make_deflated_zip({"article.csv": f"article_id\n{n}\n"})
        for n in range(10)
    }
    (tmp_path / "all of it [1] 100%.zip").write_bytes(
        make_deflated_zip({**inner_zips, "none.zip": make_zip({})})
    )
    tables = archives.read_nested_tables(
        spark, str(tmp_path), {"article": ["article_id"]}
    )
    actual = rows(tables["article"].select("article_id", spark_partition_id()))
    assert [article_id for article_id, _ in actual] == list("0123456789")
    assert len({partition_id for _, partition_id in actual}) > 1


def test_spark_only_file_system_returns_same_rows(spark, tmp_path, monkeypatch):
    assert task_files.is_reachable("s3a://bucket/x") and not task_files.is_reachable(
        "other://x"
    )
    monkeypatch.setattr(task_files, "is_reachable", lambda path: False)
    (tmp_path / "a.zip").write_bytes(
        make_zip({"in.zip": make_zip({"article.csv": "title\nT\n"})})
    )
    tables = archives.read_nested_tables(spark, str(tmp_path), {"article": ["title"]})
    assert rows(tables["article"]) == [("T",)]


def test_build_loads_policy_tables_with_configured_delimiter(spark, tmp_path):
    def reload_and_reconcile(**settings):
        downloads = Downloads(spark, str(tmp_path))
        stores = create_stores(spark, f"{tmp_path}/out")
        build = AccessBuild(downloads, *stores, AccessSettings(**settings))
        build.reload_policy()
        return rows(
            reconcile_article_counts(
                build.raw.read("articles"), build.raw.read("article_links")
            )
        )

    (tmp_path / "policy").mkdir()
    assert reload_and_reconcile() == []
    (tmp_path / "policy/a.zip").write_bytes(
        make_zip(
            {
                "article.csv": 'article_id|title\n1|"a|b"\n1|\n2|c,d\n',
                "article_x_hcpc_code.csv": "article_id|hcpc_code_id\n1| 67028\n1|67028\n3|67028\n",
            }
        )
    )
    (tmp_path / "policy/b.zip").write_bytes(
        make_zip({"hcpc.csv": "lcd_id|hcpc_code_id\n2|67028\n"})
    )
    with pytest.raises(LayoutError, match="delimiter"):
        reload_and_reconcile()
    article_counts = reload_and_reconcile(policy_delimiter="|")
    assert article_counts == [("1", 2, 2, 14, 2), ("2", 1, 0, 3, 0), ("3", 0, 1, 5, 0)]
