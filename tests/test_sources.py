"""Tests for the source readers on small handwritten files. All data is synthetic, some malformed."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, lit, repeat

from caregrid.errors import LayoutError, MissingInputError
from caregrid.functions.json_text import parse_json_strict
from caregrid.plans.page_load import load_pages
from caregrid.sources import archives, delimited, pages
from caregrid.sources.downloads import Downloads
from caregrid.sources.layouts import LAYOUTS, read_plan_file
from caregrid.sources.store import TableStore
from tests.support import (
    sort_rows,
    recorded_plans,
    rows,
    create_pages_df,
    vocabulary_line,
    make_zip,
)

TASK_FAILURE_ERRORS = (PySparkException, Py4JJavaError)


class TestPlanFiles:
    LAYOUT = LAYOUTS["indication"]
    NAME = "Indication Based Coverage Formulary File  [may].TXT"
    HEADER = "CONTRACT_ID|PLAN_ID|RXCUI|DISEASE"

    def load(self, spark, folder, *lines):
        (folder / self.NAME).write_bytes("\r\n".join(lines).encode())
        return read_plan_file(spark, str(folder), self.LAYOUT)

    def test_reads_values_verbatim_and_ignores_sample_files(self, spark, tmp_path):
        (tmp_path / f"{self.LAYOUT.prefix} Sample.txt").write_text("nothing")
        header = "\ufeff contract_id|Plan_Id |RXCUI|DISEASE"
        df = self.load(
            spark, tmp_path, header, '#1|007| |"NaN', "\x00|a\\|N/A|", self.HEADER
        )
        assert rows(df) == [
            ("\x00", "a\\", "N/A", None),
            ("#1", "007", " ", '"NaN'),
            tuple(self.HEADER.split("|")),
        ]

    def test_plan_info_is_read_as_latin_1_and_state_column_is_renamed(
        self, spark, tmp_path
    ):
        layout = LAYOUTS["plan_info"]
        header = "|".join(layout.columns).upper().replace("STATE_CODE", "STATE")
        line = "H1|001|000|Compañía" + "|" * 7 + "PR|||"
        (tmp_path / "plan information.txt").write_text(f"{header}\n{line}\n", "latin-1")
        df = read_plan_file(spark, str(tmp_path), layout)
        assert rows(df, "contract_name state_code") == [("Compañía", "PR")]

    def test_missing_or_multiple_files_raise(self, spark, tmp_path):
        with pytest.raises(MissingInputError):
            read_plan_file(spark, str(tmp_path), self.LAYOUT)
        (tmp_path / f"{self.LAYOUT.prefix} april.txt").write_text(self.HEADER)
        with pytest.raises(LayoutError, match="several"):
            self.load(spark, tmp_path, self.HEADER)

    @pytest.mark.parametrize(
        "header",
        [
            "",
            "CONTRACT_ID|PLAN_ID|RXCUI",
            f"{HEADER}|MORE",
            "CONTRACT_ID|PLAN_ID|DISEASE|RXCUI",
        ],
    )
    def test_header_mismatch_raises(self, spark, tmp_path, header):
        with pytest.raises(LayoutError, match="layout"):
            self.load(spark, tmp_path, header)

    @pytest.mark.parametrize("line", ["H1|001|7", "H1|001|7|gout|extra"])
    def test_wrong_field_count_raises_despite_column_pruning(
        self, spark, tmp_path, line
    ):
        with pytest.raises(TASK_FAILURE_ERRORS):
            rows(self.load(spark, tmp_path, self.HEADER, line), "plan_id")


class TestDelimitedFiles:
    HEADER = "Zip Code ,340B ID, Entity Name,Unused,PARTICIPATING,State\n"

    def names(self, spark, folder):
        df = delimited.read_entities(spark, f"{folder}/main.csv", f"{folder}/copies")
        assert df.columns == list(delimited.ENTITY_HEADERS)
        return [name for (name,) in rows(df, "entity_name")]

    def test_reads_entities_from_first_available_source(self, spark, tmp_path, caplog):
        assert self.names(spark, tmp_path) == []
        assert "data gap" in caplog.text

        (tmp_path / "copies").mkdir()
        for name in ("2026-05.csv", "2026-01.csv", "notes.txt"):
            (tmp_path / "copies" / name).write_text(
                f"{self.HEADER}1,2,{name},,TRUE,TX\n"
            )
        assert self.names(spark, tmp_path) == ["2026-05.csv"]

        (tmp_path / "main.csv").write_text(
            f'{self.HEADER}1,2," A, ""B""\nC\\",,TRUE,TX\n'
        )
        assert self.names(spark, tmp_path) == [' A, "B"\nC\\']

    def test_supports_custom_delimiter_and_encoding_and_rejects_missing_columns(
        self, spark, tmp_path
    ):
        path = tmp_path / "places.txt"
        path.write_text("GEOID\tNAME   \n01001\tDoña Ana\n", "latin-1")
        headers = {"name": "NAME", "fips": "GEOID"}
        df = delimited.read_delimited(spark, str(path), headers, "\t", "ISO-8859-1")
        assert rows(df) == [("Doña Ana", "01001")]
        with pytest.raises(LayoutError, match="USPS"):
            delimited.read_delimited(spark, str(path), {"state": "USPS"}, "\t")

    def test_line_numbers_follow_file_order_across_splits(self, scattered, tmp_path):
        session = scattered.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", "700")
        codes = [str(n * 7919 % 1000) for n in range(600)]
        lines = "".join(f"{code},0.5\n" for code in codes)
        (tmp_path / "vulnerability.csv").write_text(f"FIPS,RPL_THEMES\n{lines}")
        df = Downloads(session, str(tmp_path)).read("svi")
        assert rows(df, "line_no fips") == list(enumerate(codes, start=1))
        with pytest.raises(MissingInputError, match="rurality.csv"):
            Downloads(session, str(tmp_path)).read("rucc")

    def test_metro_file_is_read_as_latin_1(self, spark, tmp_path):
        header = "cbsacode,cbsatitle,metropolitanmicropolitanstatis,fipsstatecode,fipscountycode"
        (tmp_path / "metro_areas.csv").write_text(
            f'{header}\n1,"Mayagüez, PR",,72,97\n', "latin-1"
        )
        df = Downloads(spark, str(tmp_path)).read("metro")
        assert rows(df, "cbsa_title") == [("Mayagüez, PR",)]


class TestArchives:
    def test_zipped_table_allows_byte_order_mark_and_requires_expected_headers(
        self, spark, tmp_path
    ):
        text = "\ufeffUSPS\tGEOID\tNAME\tINTPTLAT\tINTPTLONG\nVA\t51001\tElm\t1\t2\n"
        (tmp_path / "gazetteer.zip").write_bytes(make_zip({"counties.txt": text}))
        assert rows(Downloads(spark, str(tmp_path)).read("gazetteer"), "usps fips") == [
            ("VA", "51001")
        ]
        (tmp_path / "gazetteer.zip").write_bytes(
            make_zip({"counties.txt": text.replace("GEO", "")})
        )
        with pytest.raises(LayoutError, match="GEOID"):
            Downloads(spark, str(tmp_path)).read("gazetteer")

    def test_members_are_matched_and_ranked_by_full_path(self, spark, tmp_path):
        names = ["archive/article.csv", "article.csv", "hcpc/b.csv", "hcpc/a.csv"]
        (tmp_path / "a.zip").write_bytes(
            make_zip({name: f"name\n{name}\n" for name in names})
        )
        columns_by_table = dict.fromkeys(["article", "hcpc"], ["name"])
        tables = archives.read_nested_tables(spark, str(tmp_path), columns_by_table)
        assert list(map(rows, tables.values())) == [
            [("article.csv",)],
            [("hcpc/a.csv",)],
        ]

    def test_vocabulary_strings_are_read_verbatim(self, spark, tmp_path):
        names = ["NA", "null", "", ' "5 µg" \u2028']
        text = "".join(vocabulary_line("007", name) for name in names)
        members = {
            "readme.txt": "Hello",
            "rrf/rxnconso.rrf": text,
            "later/RXNCONSO.RRF": "no",
        }
        (tmp_path / "a.zip").write_bytes(make_zip(members))
        df = archives.read_vocabulary(spark, str(tmp_path))
        assert rows(df, "row_no rxcui sab tty drug_name suppress") == [
            (row_no, "007", "RXNORM", "SCD", name, "N")
            for row_no, name in enumerate(names, start=1)
        ]
        assert rows(archives.read_member_lines(spark, str(tmp_path)), "line") == [
            ("Hello",)
        ]

    @pytest.mark.parametrize(
        ("members", "message"),
        [
            ({"readme.txt": "x"}, "no member ending"),
            ({"CONSO.RRF": "1|2|3\n"}, "19 fields"),
        ],
    )
    def test_invalid_vocabulary_archive_raises(self, spark, tmp_path, members, message):
        (tmp_path / "a.zip").write_bytes(make_zip(members))
        with pytest.raises(TASK_FAILURE_ERRORS, match=message):
            archives.read_vocabulary(spark, str(tmp_path)).collect()

    def test_unions_nested_tables_by_name_and_ignores_other_members(
        self, spark, tmp_path
    ):
        long_text = 'é "quoted"\r\n' * 20_000
        escaped = long_text.replace('"', '""')
        inner = {
            "data/Article.CSV": f' TITLE ,Article_ID\n"{escaped}",2\n"",2\n'.encode(
                "latin-1"
            ),
            "too_deep.zip": make_zip({"article.csv": "article_id\n9\n"}),
        }
        outer = {
            "article_history.csv": "article_id\n0\n",
            "article.csv": "article_id\n1\n",
        }
        (tmp_path / "a.zip").write_bytes(
            make_zip({**outer, "inner.zip": make_zip(inner)})
        )
        (tmp_path / "b.ZIP").write_bytes(make_zip(outer))

        def read_rows(folder, table_name):
            columns = ["article_id", "title"]
            df = archives.read_nested_tables(spark, str(folder), {table_name: columns})[
                table_name
            ]
            assert df.columns == columns
            return rows(df)

        expected = [("1", None), ("1", None), ("2", None), ("2", long_text)]
        assert read_rows(tmp_path, "article") == expected
        assert read_rows(tmp_path, "hcpc") == []
        assert read_rows(tmp_path / "absent", "article") == []


class TestPages:
    def test_page_is_fully_parsed_or_marked_bad(self, plain):
        valid_payloads = {
            " [{}, null, 3]\n": ("ok", 3),
            '{"count": 9, "results": [{}], "studies": [{}, {}]}': ("ok", 1),
            '{"results": {"a": 1}, "studies": [{}, {}]}': ("ok", 2),
            '[{"a": "1", "a": "2"}]': ("ok", 1),
            '{"results": []}': ("empty", 0),
            '{"results": null, "studies": [[]]}': ("ok", 1),
            " " * 100 + '{"studies": [1, 2]}': ("ok", 2),
        }
        invalid_payloads = [
            None,
            "",
            "null",
            "7",
            '"[1]"',
            "<html>",
            '{"results": [{}',
            "[1] x",
            "[1]]",
            "[1],[2]",
            "[1],2]",
            "[1,]",
            "[NaN]",
            "['a']",
            '{"Results": [1]}',
            '{"results": "[1]"}',
            '{"results": [1], "more": [}',
            '["\\x"]',
            '["\t"]',
            "[01]",
            '{"results": [1], "studies": [NaN]}',
            '[1]], "all": [["1"], [2], ["1"]',
            "{}",
            "[1]]}",
        ]
        expected = {**valid_payloads, **dict.fromkeys(invalid_payloads, ("bad", 0))}
        statuses_df = pages.with_page_status(
            create_pages_df(plain, "any", dict(enumerate(expected)))
        )
        assert rows(statuses_df, "payload page_status n_records") == sort_rows(
            (payload, *outcome) for payload, outcome in expected.items()
        )

    def test_load_pages_splits_payloads_in_single_job(self, spark, tmp_path):
        payloads = {1: {"results": [{"npi": "1"}, {"npi": "2"}]}, 2: "<html>", 3: []}
        pages_df = create_pages_df(spark, "affiliations", payloads).union(
            create_pages_df(spark, "", {4: [7]})
        )
        pages_df.write.parquet(f"{tmp_path}/saved_pages")
        store = TableStore(spark, f"{tmp_path}/out")
        with recorded_plans(spark) as plans:
            statuses = rows(
                load_pages(spark.read.parquet(f"{tmp_path}/saved_pages"), store)
            )
        assert sum("xxhash64(payload" in plan for plan in plans) == 1
        assert statuses == [
            (1, "affiliations", "ok", 2),
            (2, "affiliations", "bad", 0),
            (3, "affiliations", "empty", 0),
            (4, "", "ok", 1),
        ]
        assert rows(store.read("records/affiliations"), "record_no npi") == [
            (1, "1"),
            (2, "2"),
        ]
        assert rows(store.read("records/other"), "page_id record") == [(4, "7")]
        assert rows(store.read("bad_pages"), "page_id payload") == [(2, "<html>")]

    def test_parse_json_strict_parses_valid_array_and_returns_null_otherwise(
        self, spark
    ):
        pages_df = create_pages_df(
            spark, "any", {1: '[1, {"a":2}]', 2: "[1] x", 3: "{}", 4: None}
        )
        parsed_df = pages_df.select(
            "page_id", parse_json_strict("payload", "array<string>", '["%s"]')
        )
        assert rows(parsed_df) == [
            (1, ["1", '{"a":2}']),
            (2, None),
            (3, None),
            (4, None),
        ]

    def test_parses_very_large_pages(self, plain):
        def make_page(page_id, n_records, n_characters):
            record = concat(lit('{"npi": "'), repeat(col("x"), n_characters), lit('"}'))
            remaining_records = repeat(concat(lit(","), record), n_records - 1)
            payload = concat(lit('{"results": ['), record, remaining_records, lit("]}"))
            page_df = create_pages_df(
                plain, "affiliations", {page_id: "x"}
            ).checkpoint()
            return page_df.withColumn("x", col("payload")).withColumn(
                "payload", payload
            )

        records_df = pages.records(
            make_page(1, 15_000, 10_000).union(make_page(2, 1, 21_000_000)),
            "affiliations",
        )
        sizes_df = records_df.groupBy("page_id").agg(count("*"), F.sum(length("npi")))
        assert rows(sizes_df) == [(1, 15_000, 150_000_000), (2, 1, 21_000_000)]

    def test_duplicate_json_keys_keep_last_value_regardless_of_session_config(
        self, plain
    ):
        payload = {1: '{"count": 1, "count": 1, "results": [{"npi": "0", "npi": "1"}]}'}
        typed_df = pages.records(
            create_pages_df(plain, "affiliations", payload), "affiliations"
        )
        schemaless_df = pages.records(
            create_pages_df(plain, "drug_spend", payload), "drug_spend"
        )
        assert (rows(typed_df, "npi"), rows(schemaless_df, "record")) == (
            [("1",)],
            [({"npi": "1"},)],
        )

    def test_record_order_is_preserved_and_missing_fields_are_null(self, spark):
        payloads = {
            4: {"results": [{"npi": "007", "other": 1}, "junk", {"NPI": "1"}]},
            5: "[{",
        }
        records_df = pages.records(
            create_pages_df(spark, "affiliations", payloads), "affiliations"
        )
        assert rows(records_df, "page_id record_no npi") == [
            (4, 1, "007"),
            (4, 2, None),
            (4, 3, None),
        ]

    def test_matrix_columns_are_resolved_from_each_page_header(self, spark):
        payloads = {
            1: [["a", "b"], ["1", "2"], ["3"]],
            2: [["b", "c"], ["4", "5"]],
            3: [["a"], "not a row"],
            4: {"results": [["a"], ["6"]]},
        }
        exploded_df = pages.explode_matrix_rows(
            create_pages_df(spark, "age_bands", payloads), ["a", "b"]
        )
        assert rows(exploded_df) == [
            (1, 1, "1", "2"),
            (1, 2, "3", None),
            (2, 1, None, "4"),
        ]
