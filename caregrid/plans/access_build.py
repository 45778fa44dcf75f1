"""Access pipeline: ingest downloads, run the national screen and publish scorecards.

Stages exchange data only through persisted files, so each can be run or rerun independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode

from caregrid.access import counties, documents, geography, payments, scorecards, screen
from caregrid.access.model import AccessModel
from caregrid.operators.concurrency import run_concurrently
from caregrid.operators.conditions import Rule
from caregrid.operators.joins import lookup
from caregrid.operators.lineage import materialize, materialize_and_measure
from caregrid.operators.quality import enforce_checks, collect_check_results
from caregrid.operators.selection import Quotas
from caregrid.plans.access_ingest import IngestedInputs, ingest_downloads, ingest_policy
from caregrid.plans.stages import ALL_STAGES, StageReport, run_stages, create_stores
from caregrid.sources.downloads import POLICY_DELIMITER, Downloads
from caregrid.sources.schemas import InputSource
from caregrid.sources.store import JsonStore, JsonTables, TableStore

STAGES = ("ingest", "screen", "select", "deepdive", "score", "actions", "export")
DETAIL_TABLES = (
    "providers",
    "entities",
    "trials",
    "payments",
    "affiliations",
    "drug_spend",
    "articles",
)
ARTIFACTS = ("map", "scorecards", "details", "meta")


@dataclass(frozen=True)
class AccessSettings:
    """Run configuration. With ``strict``, a failed quality check aborts the build."""

    run_date: date = field(default_factory=date.today)
    strict: bool = False
    excluded_state: str | None = screen.EXCLUDED_STATE
    min_svi_rate: float = counties.MIN_SVI_COVERAGE
    quotas: Quotas = field(default_factory=lambda: screen.SELECTION_QUOTAS)
    weights: Mapping[str, float] = field(default_factory=scorecards.EQUAL_WEIGHTS.copy)
    rules: Sequence[Rule] = scorecards.ACTION_RULES
    policy_delimiter: str = POLICY_DELIMITER


@dataclass(frozen=True)
class AccessBuild:
    """An access build that writes intermediate tables to ``work`` and publishes to ``site``."""

    inputs: InputSource
    work: TableStore
    site: JsonStore
    settings: AccessSettings = field(default_factory=AccessSettings)

    @property
    def spark(self) -> SparkSession:
        return self.work.spark

    @property
    def decisions(self) -> JsonTables:
        """Store for the selection and actions tables, kept as JSON to be human-readable."""
        return JsonTables(self.spark, self.work.folder.path)

    @property
    def raw(self) -> InputSource:
        """Input source for stages after ``ingest``: the ingested tables or preloaded inputs."""
        is_loaded = not isinstance(self.inputs, Downloads)
        return self.inputs if is_loaded else IngestedInputs(self.work, self.inputs)

    def run(
        self, stage: str = ALL_STAGES, resume: bool = False
    ) -> dict[str, StageReport]:
        """Run one stage or all stages. With ``resume``, skip those that are up to date."""
        stages = {name: getattr(self, name) for name in STAGES}
        return run_stages(stages, self.work.folder, stage, resume)

    def detail(self, name: str) -> DataFrame:
        """Read a detail table written by the ``deepdive`` stage."""
        return self.work.read(f"detail/{name}")

    def ingest(self) -> StageReport:
        """Load a folder of downloads into raw tables. A no-op for other input sources."""
        if not isinstance(self.inputs, Downloads):
            return {}
        settings = self.settings
        return ingest_downloads(
            self.inputs, self.work, settings.strict, settings.policy_delimiter
        )

    def reload_policy(self) -> StageReport:
        """Reload only the raw policy tables from downloads, for the next ``deepdive`` run."""
        return ingest_policy(self.inputs, self.work, self.settings.policy_delimiter)

    def screen(self) -> StageReport:
        """Clean and validate the county sources, then write unit scores, counties and ZIP areas."""
        settings, work = self.settings, self.work
        model = AccessModel(self.spark, self.raw, settings.excluded_state)

        def write_zip_counties() -> None:
            model.zip_counties = work.write("zip_counties", model.zip_counties)

        run_concurrently(
            self.spark,
            write_zip_counties,
            lambda: model.pin("county_units"),
            lambda: model.population,
        )
        model.county_metrics, n_counties = materialize_and_measure(
            model.county_metrics, count("*")
        )
        svi_checks, excluded, scores = run_concurrently(
            self.spark,
            lambda: collect_check_results(
                counties.build_svi_coverage_report(
                    model.county_metrics, settings.min_svi_rate
                )
            ),
            lambda: screen.report_excluded_state(
                model.county_units, settings.excluded_state
            ),
            lambda: model.scores,
        )
        passed = enforce_checks(
            [counties.check_county_count(n_counties), *svi_checks], settings.strict
        )
        model.scores = self.work.write("unit_scores", scores)
        self.work.write("county_screen", model.county_screen)
        n_units = self.work.current("unit_scores").rows
        return {
            "n_counties": n_counties,
            "n_units": n_units,
            **excluded,
            "checks_passed": passed,
        }

    def select(self) -> StageReport:
        """Select the shortlist, validate it against the quotas and write it in selection order."""
        quotas = self.settings.quotas
        selection = materialize(
            screen.select_units(self.work.read("unit_scores"), quotas)
        )
        passed = enforce_checks(
            screen.build_selection_checks(selection, quotas), self.settings.strict
        )
        self.decisions.write("selection", selection)
        return {
            "n_selected": self.decisions.current("selection").rows,
            "checks_passed": passed,
        }

    def deepdive(self) -> StageReport:
        """Write the selected units' detail tables, including provider payments and affiliations."""
        selection = self.decisions.read("selection")
        selected_counties = self.work.read("county_screen").join(
            selection, "unit_id", "left_semi"
        )
        model = AccessModel(self.spark, self.raw)
        selected_zips = geography.zip_units(
            self.work.read("zip_counties"), selected_counties
        )
        model.zip_units = materialize(selected_zips.dropna(subset="unit_id"))
        pages = self.raw.read("pages")

        def write_cohort_tables() -> None:
            cohort = (
                self.work.write("detail/providers", model.services)
                .select("npi")
                .distinct()
            )
            states = selection.select(
                explode(screen.states_as_array()).alias("state_code")
            )
            state_payments = payments.specialty_payments(pages).join(
                states, "state_code", "left_semi"
            )
            affiliations = model.affiliations.select("npi", "facility_type")
            self.work.write_all(
                {
                    "detail/payments": lookup(
                        state_payments, cohort, "npi", "left_semi"
                    ),
                    "detail/affiliations": lookup(
                        affiliations, cohort, "npi", "left_semi"
                    ),
                }
            )

        def write_context_tables() -> None:
            self.work.write_all(
                {
                    "detail/entities": model.entities.dropna(subset="unit_id"),
                    "detail/trials": model.trial_sites.dropna(subset="unit_id"),
                    "detail/drug_spend": payments.latest_drug_spend(pages),
                    "detail/articles": model.articles,
                }
            )

        run_concurrently(self.spark, write_cohort_tables, write_context_tables)
        return {
            "rows": self.work.row_counts(f"detail/{name}" for name in DETAIL_TABLES)
        }

    def score(self) -> StageReport:
        """Write each selected unit's metrics, facts and scores. Payments are not scored."""
        details = scorecards.ScorecardInputs(
            *map(
                self.detail,
                ("providers", "entities", "trials", "affiliations", "articles"),
            )
        )
        selection = self.decisions.current("selection")
        units = self.decisions.load(selection)
        unit_scorecards = scorecards.build_scorecards(
            units, details, self.settings.weights, selection.rows
        )
        self.work.write("scorecards", unit_scorecards)
        return {"n_scorecards": self.work.current("scorecards").rows}

    def actions(self) -> StageReport:
        """Evaluate the action rules and write the matching actions for each selected unit."""
        unit_actions = scorecards.build_unit_actions(
            self.work.read("scorecards"), self.settings.rules
        )
        self.decisions.write("actions", unit_actions)
        return {"n_units": self.decisions.current("actions").rows}

    def publish_details(self) -> None:
        """Write one detail document per selected unit for the next release."""
        unit_docs = documents.unit_documents(
            self.work.read("scorecards"),
            self.detail("providers"),
            self.detail("trials"),
            self.decisions.read("actions"),
        )
        self.site.write_documents("details", unit_docs)

    def export(self) -> StageReport:
        """Publish the county map, scorecards, unit documents and metadata."""
        site, settings = self.site, self.settings
        unit_scorecards = self.work.read("scorecards")
        county_screen = self.work.read("county_screen")
        meta = documents.meta_document(self.spark, settings.run_date, settings.weights)
        run_concurrently(
            self.spark,
            self.publish_details,
            lambda: site.write(
                "map", documents.county_map(county_screen, unit_scorecards)
            ),
            lambda: site.write(
                "scorecards", documents.scorecard_documents(unit_scorecards)
            ),
            lambda: site.write("meta", meta),
        )
        return {"rows": site.release(ARTIFACTS)}


def build_access(
    spark: SparkSession,
    inputs: str | InputSource,
    output_folder: str,
    stage: str = ALL_STAGES,
    *,
    settings: AccessSettings | None = None,
    resume: bool = False,
) -> dict[str, StageReport]:
    """Build into ``work`` and ``site`` under ``output_folder`` and return the stage reports.

    ``inputs`` is a folder of downloads or another source such as ``LandedTables``.
    """
    source = Downloads(spark, inputs) if isinstance(inputs, str) else inputs
    build = AccessBuild(
        source, *create_stores(spark, output_folder), settings or AccessSettings()
    )
    return build.run(stage, resume)
