"""End-to-end tests for both builds, from small synthetic downloads to published files."""

import json
import shutil
from dataclasses import replace

import pytest

from caregrid import cli
from caregrid.errors import CaregridError, MissingInputError, QualityError
from caregrid.operators.quality import Bounds
from caregrid.plans.access_build import AccessSettings, build_access
from caregrid.plans.page_load import load_pages
from caregrid.plans.stages import run_stages
from caregrid.sources.files import HadoopFolder
from caregrid.sources.layouts import LAYOUTS
from caregrid.sources.store import TableStore
from tests.support import (
    raw,
    rows,
    create_pages_df,
    make_study,
    table,
    vocabulary_line,
    make_zip,
)

PLAN_FILES = {
    "plan_info": [
        "H1|001|000|Compañía|Gold|00000007|10.5|0| | |VA|100|0|N",
        "H1|001|000|Compañía|Gold|00000007|10.5|0| | |VA|101|0|N",
        'S2|001|000|Rx Co|"Saver"|00000010| |NaN| |1| | |0|Y',
        "|||Nameless||00000007|||||VA|100||",
    ],
    "basic": [
        "00000007|1|2026|0042|a|3|Y|30|28|Y|N|Y",
        "00000010|1|2026|0042|a|1|N| | |N|N|N",
        "00000010|1|2026|77|b| |N| | |N|Y|N",
    ],
    "excluded": ["H1|001|99|2|1|6|30|N|N|Y"],
    "bene_cost": ["H1|001|000|1|3|1|1|5| | |2|.25|0|0|0|NaN|||0||||N|Y"],
    "insulin": [],
    "indication": ["H1|001|0042|Gout"],
    "geo": ["100|Virginia|Elm|1|East|1|East", "101|Virginia|Elm County|1|East|2|West"],
}
DRUG_NAMES = {"0042": "zeta", "99": "NA"}
METRO = "Metropolitan Statistical Area"
DOWNLOADS = {
    "census_counties.txt": "STATE|STATEFP|COUNTYFP|COUNTYNS|COUNTYNAME\nVA|51|001|0|Elm County\n",
    "vocabulary/names.zip": make_zip(
        {
            "rrf/RXNCONSO.RRF": "".join(
                map(vocabulary_line, DRUG_NAMES, DRUG_NAMES.values())
            )
        }
    ),
    "name_history/77.json": {
        "rxcuiStatusHistory": {"attributes": {"name": "Alpha", "tty": "BN"}}
    },
    "name_history/99.json": {
        "rxcuiStatusHistory": {"attributes": {"name": "Outranked"}}
    },
    "name_history/5.json": {},
    "gazetteer.zip": make_zip(
        {
            "counties.txt": "USPS\tGEOID\tNAME\tINTPTLAT\tINTPTLONG  \n"
            "VA\t51001\tElm County\t1\t2\nAL\t1001\tAsh County\t3\t4\nCT\t09110\tYew Region\t5\t6\n"
        }
    ),
    "metro_areas.csv": "cbsacode,cbsatitle,metropolitanmicropolitanstatis,fipsstatecode,"
    f'fipscountycode\n100,"Elmton, VA",{METRO},51,1\n',
    "population_estimates.csv": "STATE,COUNTY,YEAR,POPESTIMATE,AGE65PLUS_TOT\n"
    "51,1,5,9000,2000\n1,1,5,900,100\n9,110,5,900,100\n",
    "vulnerability.csv": "FIPS,RPL_THEMES\n51001,0.9\n01001,0.1\n09110,0.5\n",
    "rurality.csv": "FIPS,Attribute,Value\n51001,RUCC_2023,1\n01001,RUCC_2023,9\n",
    "zip_overlap.txt": "GEOID_ZCTA5_20|GEOID_COUNTY_20|AREALAND_PART\n20001|51001|5\n",
    "policy/articles.zip": make_zip(
        {
            "article.csv": "article_id,title,last_updated\n52451,Billing,2025-01-02\n",
            "article_x_hcpc_code.csv": "article_id,hcpc_code_id\n52451,J0178\n",
        }
    ),
    "pages/age_bands/0.json": "<html>This request needs a key.</html>",
    "pages/enrollment/0.json": [
        {
            "YEAR": "2024",
            "MONTH": "Year",
            "BENE_GEO_LVL": "County",
            "BENE_FIPS_CD": fips,
            "TOT_BENES": "1000",
            "MA_AND_OTH_BENES": ma_enrollment,
        }
        for fips, ma_enrollment in (
            ("51001", "600"),
            ("01001", "100"),
            ("09110", "300"),
        )
    ],
    "pages/clinicians/0.json": {
        "results": [{"npi": "1", "pri_spec": "OPHTHALMOLOGY", "zip_code": "200011234"}]
    },
    "pages/clinicians/1.json": {"results": [{"npi": "1", "pri_spec": "OPHTHALMOLOGY"}]},
    "pages/services/0.json": [
        {
            "Rndrng_NPI": "1",
            "Rndrng_Prvdr_Last_Org_Name": "Oak",
            "Rndrng_Prvdr_Zip5": "20001",
            "HCPCS_Cd": code,
            "Tot_Srvcs": "40",
        }
        for code in ("67028", "Q5124", "99213")
    ],
    "pages/affiliations/0.json": {"results": [{"npi": "1"}, {"npi": "2"}]},
    "pages/studies/0.json": {
        "studies": [
            make_study(
                "NCT1", "RECRUITING", {"country": "United States", "zip": "20001"}
            )
        ]
    },
}
PERMISSIVE_ROW_BOUNDS = Bounds(0, 10)


def write_downloads(folder, **plan_files):
    for key, lines in {**PLAN_FILES, **plan_files}.items():
        layout = LAYOUTS[key]
        text = "\n".join(["|".join(layout.columns).upper(), *lines])
        (folder / f"{layout.prefix} 2026.txt").write_text(text, layout.encoding)
    for name, content in DOWNLOADS.items():
        data = content if isinstance(content, str | bytes) else json.dumps(content)
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data.encode() if isinstance(data, str) else data)
    return str(folder)


def read_artifact(output_dir, name):
    """Read an artifact from the latest release as a client without Spark would."""

    def reject_constant(constant):
        raise AssertionError(f"{constant} is not JSON")

    release = json.loads(max((output_dir / "site").glob("releases/*.json")).read_text())
    files = sorted((output_dir / "site" / release[name]).rglob("part-*.json"))
    lines = [line for path in files for line in path.read_text("utf-8").splitlines()]
    records = [json.loads(line, parse_constant=reject_constant) for line in lines]
    manifest = json.loads(
        (output_dir / "site" / release[name] / "_manifest.json").read_text()
    )
    key = manifest["notes"].get("key")
    if key is None:
        return records
    documents = {record[key]: record for record in records if record["part"] == 0}
    for part in sorted(records, key=lambda record: record["part"])[len(documents) :]:
        merged = documents[part[key]]
        for field in merged["n_entries"]:
            is_list = isinstance(part[field], list)
            merged[field] = (
                merged[field] + part[field] if is_list else merged[field] | part[field]
            )
    return [documents[document_key] for document_key in sorted(documents)]


def inject_write_failure(monkeypatch, failing, original_write=TableStore.write):
    """Patch TableStore.write to raise OSError for the table named by ``failing``."""

    def write_or_fail(store, name, *args, **kwargs):
        if name == failing:
            raise OSError(name)
        return original_write(store, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", write_or_fail)


@pytest.fixture(scope="module")
def downloads(tmp_path_factory):
    return write_downloads(tmp_path_factory.mktemp("downloads"))


class TestStages:
    def run(self, spark, folder, failing=None, **options):
        executed = []

        def fake_stage(name):
            executed.append(name)
            if name == failing:
                raise QualityError(name)
            return {}

        stages = {name: lambda name=name: fake_stage(name) for name in "abc"}
        try:
            run_stages(stages, HadoopFolder(spark, folder), **options)
        except QualityError:
            executed.append("!")
        return "".join(executed)

    def test_resumes_from_failed_stage(self, spark, tmp_path):
        assert self.run(spark, tmp_path, failing="b") == "ab!"
        assert self.run(spark, tmp_path, resume=True) == "bc"
        assert self.run(spark, tmp_path, resume=True) == ""
        assert self.run(spark, tmp_path) == "abc"

    def test_rerun_invalidates_downstream_stages(self, spark, tmp_path):
        self.run(spark, tmp_path)
        assert self.run(spark, tmp_path, stage="b") == "b"
        assert self.run(spark, tmp_path, resume=True) == "c"

    def test_raises_when_upstream_stage_is_incomplete_or_stale(self, spark, tmp_path):
        self.run(spark, tmp_path)
        self.run(spark, tmp_path, stage="a")
        with pytest.raises(MissingInputError, match="'b' is unfinished or outdated"):
            self.run(spark, tmp_path, stage="c")
        self.run(spark, tmp_path, failing="a")
        with pytest.raises(MissingInputError, match="'a' is unfinished or outdated"):
            self.run(spark, tmp_path, stage="b")

    def test_two_builds_cannot_share_a_folder(self, spark, tmp_path):
        run_stages({"other": dict}, HadoopFolder(spark, tmp_path))
        with pytest.raises(CaregridError, match="another build"):
            self.run(spark, tmp_path)

    def test_rejects_unknown_stage(self, spark, tmp_path):
        with pytest.raises(ValueError, match="unknown stage 'z'"):
            self.run(spark, tmp_path, stage="z")


class TestAccessBuild:

    def test_bad_pages_are_quarantined_and_fail_strict_run(self, spark, tmp_path):
        folder = write_downloads(tmp_path)
        (tmp_path / "pages/services/1.json").write_text('[{"Rndrng_NPI": "2"}, {"Rn')
        (tmp_path / "pages/services/2 b.json").touch()
        with pytest.raises(QualityError, match="'services': 2"):
            build_access(
                spark, folder, f"{folder}/out", settings=AccessSettings(strict=True)
            )
        quarantined_df = TableStore(spark, f"{folder}/out/work").read("bad_pages")
        assert rows(quarantined_df, "dataset request") == [
            ("age_bands", "0.json"),
            ("services", "1.json"),
            ("services", "2 b.json"),
        ]

    def test_cli_fails_cleanly_on_missing_input(
        self, spark, downloads, tmp_path, caplog
    ):
        assert (
            cli.main(["access", downloads, str(tmp_path), "--stage", "deepdive"]) == 1
        )
        assert "there is no table 'selection'" in caplog.text


def test_load_pages_stores_by_dataset_and_quarantines_bad_pages(spark, tmp_path):
    pages_df = create_pages_df(
        spark, "affiliations", {1: {"results": [{"npi": "007"}, {}]}, 2: "<html>"}
    )
    store = TableStore(spark, str(tmp_path))
    statuses = load_pages(
        pages_df.union(create_pages_df(spark, "new", {3: [{"a": 1}]})), store
    )
    assert rows(statuses.drop("dataset")) == [(1, "ok", 2), (2, "bad", 0), (3, "ok", 1)]
    assert rows(store.read("records/affiliations"), "record_no npi") == [
        (1, "007"),
        (2, None),
    ]
    assert rows(store.read("records/other"), "dataset record") == [("new", '{"a":1}')]
    assert rows(store.read("records/payments")) == []
    assert rows(store.read("bad_pages"), "page_id payload") == [(2, "<html>")]


def test_cli_lists_and_runs_queries(spark, small_tables, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "county_coverage" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "policy_summary", small_tables, "--output", f"{tmp_path}/out"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1


def test_cli_passes_parameters_to_query(spark, small_tables, tmp_path, caplog):
    command = [
        "query",
        "search_plans",
        small_tables,
        "--output",
        f"{tmp_path}/out",
        "--set",
    ]
    assert cli.main([*command, 'requests=[{"plan_type": "PDP"}]']) == 0
    assert set(rows(spark.read.parquet(f"{tmp_path}/out"), "request_no plan_type")) == {
        (1, "PDP")
    }
    assert (
        cli.main([*command, "colour=red"]) == cli.main([*command, "requests=[{"]) == 1
    )
    assert "no parameter 'colour'" in caplog.text
