"""Pipelines that compose the operators, from raw feed lines to invoices.

Each stage is a lazily evaluated property, so a job computes only the stages it uses. Stages shared
by several outputs are checkpointed and have at most one row per series. Individual lines are
materialised only when line accounting is enabled (``accounted=True``).
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, to_json

from wattledger.errors import ConfigurationError, WithheldError
from wattledger.functions.cells import is_month
from wattledger.operators import (
    allocation,
    billing,
    findings,
    portfolios,
    quality,
    registers,
    staging,
    tariffs,
    zones,
)
from wattledger.operators.calendar import Calendar, get_configured_months
from wattledger.operators.keys import (
    ARRIVAL_ORDER,
    PORTFOLIO_MONTH_KEY,
    SERIES_KEY,
    ZONE_COLUMN,
    zone_columns,
)
from wattledger.operators.resends import find_conflicting_lines, deduplicate_readings
from wattledger.operators.scaling import LookupTable, broadcast_if_small, union_all
from wattledger.operators.series import (
    get_actual_readings,
    list_resends,
    select_preferred_feed_in_place,
    select_preferred_feed,
    pack_series,
    to_half_hours,
)
from wattledger.policy import DEFAULT_POLICY, ReadingPolicy
from wattledger.session import (
    checkpoint,
    run_concurrently,
    locked_cached_property,
    written,
)
from wattledger.sources import stamps
from wattledger.sources.contracts import (
    FEED_CONTRACTS,
    FeedContract,
    collect_contracts,
    contracts_to_df,
)
from wattledger.sources.sinks import NO_MONTH, OutputFolder
from wattledger.sources.tables import CONFIGURATION_KEYS, InputTables

log = logging.getLogger(__name__)

# Maximum number of portfolio-months listed in a strict run's error message.
_MAX_ITEMS_IN_ERROR = 100


class IngestionPipeline:
    """Transform raw feed lines into one series per meter and month.

    Args:
        tables: The feed tables, each named ``<provider>_feed``, and the configuration tables.
        policy: The time zone and processing rules for the run.
        feeds: Contracts of the feeds to read. Those in the default time zone use the policy's zone instead.
        months: Billing months to process. Defaults to all configured months.
        pruned: Read only the lines labelled in or near ``months``, as in a rerun. Feed-level findings
            and rejected lines are then incomplete and are not published.
        audited: Track re-sent readings.
        accounted: Materialise the classified lines, so that the series, quarantine, conflicts and
            ``feed_findings`` all come from a single scan of each feed. Implies ``audited``.
        traced: Keep the source file name of each half-hour reading.
        verbatim: Also store the raw text of valid lines.
    """

    def __init__(
        self,
        tables: InputTables,
        policy: ReadingPolicy = DEFAULT_POLICY,
        *,
        feeds: Sequence[FeedContract] = FEED_CONTRACTS,
        months: Sequence[str] | None = None,
        pruned: bool = False,
        audited: bool = False,
        accounted: bool = False,
        traced: bool = False,
        verbatim: bool = False,
    ) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.policy = policy
        self.feeds = [self._localised(feed) for feed in feeds]
        self.series_key: Sequence[str] = SERIES_KEY
        self._months = months
        # Cumulative feeds cannot be pruned: a month's opening reading may come from any earlier time.
        self._can_prune = months is not None and not any(
            feed.is_cumulative for feed in feeds
        )
        self._pruned = pruned and self._can_prune
        self._audited = audited or accounted
        self._accounted = accounted
        self._traced = traced
        self._verbatim = verbatim

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        policy: ReadingPolicy = DEFAULT_POLICY,
        **options,
    ) -> Self:
        """Create a pipeline that reads the Parquet tables in ``data_dir``."""
        return cls(InputTables(spark, data_dir), policy, **options)

    def _localised(self, feed: FeedContract) -> FeedContract:
        return (
            replace(feed, zone_name=self.policy.zone)
            if feed.zone_name == DEFAULT_POLICY.zone
            else feed
        )

    def prepare(self, *stages: str) -> None:
        """Evaluate independent stages concurrently."""
        run_concurrently(
            self.spark, *[partial(getattr, self, stage) for stage in stages]
        )

    @locked_cached_property
    def fleet(self) -> DataFrame:
        """All portfolio-months, regardless of the ``months`` filter."""
        portfolios_df = self.tables["portfolios"]
        if other_zones := zones.get_non_default_zones(portfolios_df, self.policy.zone):
            raise ConfigurationError(
                f"this job works in {self.policy.zone} alone, but portfolios lie in {other_zones}"
            )
        return portfolios_df.drop(ZONE_COLUMN)

    @locked_cached_property
    def portfolios(self) -> DataFrame:
        """The portfolio-months that the run covers."""
        return (
            self.fleet
            if self._months is None
            else self.fleet.filter(col("billing_month").isin(*self._months))
        )

    def _calendar_of(self, months: Sequence[str]) -> Calendar:
        return Calendar(self.spark, months, self.policy.zone)

    @locked_cached_property
    def calendar(self) -> Calendar:
        """The calendar of the billing months that the run covers."""
        return self._calendar_of(
            get_configured_months(self.portfolios)
            if self._months is None
            else self._months
        )

    @locked_cached_property
    def input_stamp(self) -> str:
        """A fingerprint of the inputs to the ``NO_MONTH`` partition: feed lines, configuration and rules.

        Feeds are append-only, so two narrow columns are enough to detect changes. A feed that is not
        a stored table would have to be recomputed to fingerprint it, so it always counts as changed.
        """
        if not all(self.tables.is_stored(feed.table) for feed in self.feeds):
            return uuid.uuid4().hex
        inputs = {name: self.tables[name] for name in CONFIGURATION_KEYS}
        inputs |= {
            feed.table: self.tables[feed.table].select(*ARRIVAL_ORDER)
            for feed in self.feeds
        }
        unconfigured_months = (
            sorted(set(self._months) - set(get_configured_months(self.fleet)))
            if self._months
            else []
        )
        return stamps.compute_fingerprint(
            inputs, repr([self.policy, self.feeds, unconfigured_months])
        )

    @contextmanager
    def updating(self, out: OutputFolder, name: str) -> Iterator[None]:
        """Wrap all the work of a run that overwrites the ``owned_months`` of output ``name`` in ``out``.

        If the input fingerprint is unchanged, a run restricted to some months reads only their lines and leaves
        the ``NO_MONTH`` partition as is. Any change, even one new line, triggers a full scan that rewrites it.
        """
        self.tables.require(*CONFIGURATION_KEYS, *(feed.table for feed in self.feeds))
        fingerprint_store = stamps.FingerprintStore(out, name)
        if (
            self._can_prune
            and not self._pruned
            and (last_fingerprint := fingerprint_store.last())
        ):
            self._pruned = last_fingerprint == self.input_stamp
        yield
        if not self._pruned:
            fingerprint_store.add(self.input_stamp)

    @property
    def owned_months(self) -> list[str]:
        """The month partitions that the run overwrites. ``NO_MONTH`` is included only if it reads all lines."""
        return (
            self.calendar.months if self._pruned else [*self.calendar.months, NO_MONTH]
        )

    def each_feed(
        self, func: Callable[[FeedContract], DataFrame]
    ) -> dict[str, DataFrame]:
        """Apply ``func`` to each feed contract concurrently and return the results keyed by provider."""
        dfs = run_concurrently(
            self.spark, *[partial(func, feed) for feed in self.feeds]
        )
        return {feed.provider: df for feed, df in zip(self.feeds, dfs, strict=True)}

    @locked_cached_property
    def deliveries(self) -> DataFrame:
        """The feed, file name and arrival time of every raw line."""
        raw_by_feed = self.each_feed(
            lambda feed: staging.select_raw_cells(
                feed.adapt(self.tables[feed.table]), feed
            )
        )
        return union_all(raw_by_feed.values()).select(
            "feed", "file_name", "received_at"
        )

    @locked_cached_property
    def _whole_calendar(self) -> Calendar:
        if self._months is None or self._pruned:
            return self.calendar
        return self._calendar_of([*get_configured_months(self.fleet), *self._months])

    def _place(self, raw_df: DataFrame, feed: FeedContract) -> DataFrame:
        return staging.classify_lines(raw_df, feed, self.fleet, self._whole_calendar)

    def _classify(self, feed: FeedContract) -> DataFrame:
        """Classify a feed's lines and add the ``shelf`` partition column: the month if valid, else ``NO_MONTH``."""
        raw_df = feed.adapt(self.tables[feed.table])
        if self._pruned:
            raw_df = staging.prefilter_by_months(raw_df, feed, self.calendar.months)
        lines_df = self._place(raw_df, feed)
        lines_df = lines_df.withColumn(
            "shelf", expr(f"if(reason IS NULL, billing_month, '{NO_MONTH}')")
        )
        if not self._accounted:
            return lines_df
        return written(
            lines_df if self._verbatim else staging.prune_raw_text(lines_df), "shelf"
        )

    @locked_cached_property
    def lines_by_feed(self) -> dict[str, DataFrame]:
        """Each feed's classified lines. A line is not rejected just because the run skips its configured month."""
        return self.each_feed(self._classify)

    def of_own_months(self, lines: DataFrame) -> DataFrame:
        """Filter the classified ``lines`` to the valid ones in the run's months."""
        if self._accounted or self._months is not None:
            return lines.filter(col("shelf").isin(self.calendar.months))
        return lines.filter("reason IS NULL")

    @locked_cached_property
    def staged_by_feed(self) -> dict[str, DataFrame]:
        """Each feed's valid lines, before deduplication. Cumulative feeds also need the lines of other months."""
        cumulative_providers = {
            feed.provider for feed in self.feeds if feed.is_cumulative
        }
        return {
            provider: staging.placed(
                lines_df
                if provider in cumulative_providers
                else self.of_own_months(lines_df)
            )
            for provider, lines_df in self.lines_by_feed.items()
        }

    @locked_cached_property
    def resolved_by_feed(self) -> dict[str, DataFrame]:
        """Each feed's deduplicated readings. Feeds stay separate so each shuffles only the columns it needs."""
        last_wins = self.policy.last_arrival_wins
        return {
            provider: deduplicate_readings(df, last_wins, self.series_key)
            for provider, df in self.staged_by_feed.items()
        }

    @property
    def lines(self) -> DataFrame:
        """The classified lines of all feeds."""
        return union_all(self.lines_by_feed.values())

    @property
    def staged(self) -> DataFrame:
        """The staged lines of all feeds."""
        return union_all(self.staged_by_feed.values())

    @locked_cached_property
    def quarantine(self) -> DataFrame:
        """The rejected lines of all feeds."""
        return staging.quarantined(
            self.lines.filter(col("shelf") == NO_MONTH)
            if self._accounted
            else self.lines
        )

    @property
    def resolved(self) -> DataFrame:
        """The deduplicated readings of all feeds."""
        return union_all(self.resolved_by_feed.values())

    def land(self, feed: FeedContract) -> DataFrame:
        """Align a feed's readings to the half-hour grid and pack them into one series per meter and month."""
        deduplicated_df = self.resolved_by_feed[feed.provider]
        if feed.is_cumulative:
            half_hourly_df = registers.register_to_half_hours(
                written(deduplicated_df), self.calendar, self.series_key
            )
        else:
            half_hourly_df = to_half_hours(
                deduplicated_df, feed, self.calendar, self.series_key
            )
        series_df = pack_series(
            half_hourly_df, self.calendar, self.series_key, self._traced
        )
        return series_df if self._audited else series_df.drop("resends")

    @locked_cached_property
    def series_by_feed(self) -> dict[str, DataFrame]:
        """Each feed's series. Feeds run as separate Spark jobs, so none blocks on another's stages."""
        return self.each_feed(lambda feed: checkpoint(self.land(feed)))

    def land_with(self, other: IngestionPipeline) -> None:
        """Compute ``series_by_feed`` for this pipeline and ``other``, which deduplicates the same lines differently.

        Both are computed in one Spark job per feed, so the lines are shuffled once and the shuffle output is reused.
        """

        def build_combined_series(feed: FeedContract) -> DataFrame:
            return checkpoint(
                union_all(
                    pipeline.land(feed).withColumn("own", lit(pipeline is self))
                    for pipeline in (self, other)
                )
            )

        combined_by_feed = self.each_feed(build_combined_series)
        self.series_by_feed = {
            provider: df.filter("own").drop("own")
            for provider, df in combined_by_feed.items()
        }
        other.series_by_feed = {
            provider: df.filter("NOT own").drop("own")
            for provider, df in combined_by_feed.items()
        }

    @locked_cached_property
    def feed_series(self) -> DataFrame:
        """The series of all feeds."""
        return union_all(self.series_by_feed.values())

    @locked_cached_property
    def series(self) -> DataFrame:
        """The canonical series: one per meter and month, before any repair."""
        return select_preferred_feed(
            self.feed_series.drop("resends"), self.feeds, self.series_key
        )

    @locked_cached_property
    def series_in_place(self) -> DataFrame:
        """``series`` without the shuffle, for steps that do not benefit from partitioning by series key."""
        return select_preferred_feed_in_place(
            self.feed_series.drop("resends"), self.feeds, self.series_key
        )

    @locked_cached_property
    def conflicts(self) -> DataFrame:
        """All lines of readings sent with conflicting values, each with the value kept by deduplication."""
        return find_conflicting_lines(self.staged, list_resends(self.feed_series)).drop(
            "cap_kwh"
        )

    @property
    def _lines_once(self) -> DataFrame:
        return self.lines

    @locked_cached_property
    def line_counts(self) -> DataFrame:
        """Counts of lines read and rejected per feed, including the ``malformed_lines`` table if present.

        The counts cover whole feeds, so they also include duplicates in months that the run skips.
        """
        outcome_dfs = [self._lines_once.select("feed", "reason")]
        if "malformed_lines" in self.tables:
            outcome_dfs.append(
                self.tables["malformed_lines"].selectExpr(
                    "feed", "'malformed' AS reason"
                )
            )
        count_dfs = [findings.count_lines(union_all(outcome_dfs))]
        if skipped_months := sorted(
            set(self._whole_calendar.months) - set(self.calendar.months)
        ):
            skipped_lines_df = staging.placed(
                self.lines.filter(col("shelf").isin(skipped_months))
            )
            count_dfs.append(
                findings.count_duplicates(
                    deduplicate_readings(skipped_lines_df, series_key=self.series_key)
                )
            )
        return checkpoint(union_all(count_dfs))

    @property
    def warnings(self) -> DataFrame:
        """Line warnings for the run's months: no numeric value, ambiguous or off-grid timestamp, or no meter."""
        return findings.line_warnings(
            self.lines.filter(col("billing_month").isin(self.calendar.months))
        )

    @locked_cached_property
    def feed_findings(self) -> DataFrame:
        """The results of the ingestion checks."""
        self.prepare("feed_series", "line_counts")
        return findings.ingest_findings(self.line_counts, self.feed_series, self.feeds)

    @locked_cached_property
    def asserted(self) -> list[FeedContract]:
        """The feed contracts shown in reports, taken from ``provider_contracts`` where available."""
        if "provider_contracts" not in self.tables:
            return self.feeds
        contracts_df = self.tables["provider_contracts"].filter(
            col("provider").isin([feed.provider for feed in self.feeds])
        )
        contracts_by_provider = {
            contract.provider: contract for contract in collect_contracts(contracts_df)
        }
        declared_contracts = [
            self._localised(contracts_by_provider.get(feed.provider, feed))
            for feed in self.feeds
        ]
        for contract in set(declared_contracts) - set(self.feeds):
            log.warning(
                "the %s feed is not read exactly as provider_contracts describes it",
                contract.provider,
            )
        return declared_contracts


class AssessmentPipeline(IngestionPipeline):
    """Extend ingestion with quality checks and repairs for every configured meter."""

    @locked_cached_property
    def site_joins(self) -> portfolios.SiteJoiner:
        """The helper that joins sites to their portfolios."""
        return portfolios.SiteJoiner(self.tables["sites"])

    @locked_cached_property
    def claims(self) -> DataFrame:
        """The meters configured for each portfolio-month."""
        return portfolios.get_configured_meters(
            self.portfolios, self.tables["sites"], self.site_joins
        )

    @locked_cached_property
    def configured(self) -> DataFrame:
        """The canonical series of configured meters, with ``is_site`` and ``is_plant`` flags."""
        self.prepare("series", "claims")
        roles_df = portfolios.get_meter_roles(self.claims, self.series_key)
        return self.series.join(roles_df, list(self.series_key))

    @locked_cached_property
    def assessed(self) -> DataFrame:
        """The configured series after repair, with their ``runs`` and ``gaps``."""
        self.prepare("series_in_place", "claims")
        configured_df = portfolios.attach_meter_roles(
            self.series_in_place, self.claims, self.series_key
        )
        return checkpoint(
            quality.flag_and_repair(configured_df, self.calendar, self.policy)
        )

    @locked_cached_property
    def assessed_sites(self) -> DataFrame:
        """``assessed`` for sites only. A plant's lines are filtered out before any shuffle unless it is also a site."""
        plants_df = self.portfolios.selectExpr(
            "billing_month", "generator_meter AS meter_id"
        )
        dual_role_lookup = LookupTable(
            checkpoint(
                self.claims.filter("is_site").select(*SERIES_KEY).intersect(plants_df)
            ),
            SERIES_KEY,
        )
        plant_providers = {
            feed.provider
            for feed in self.feeds
            if feed.is_plant and not feed.is_cumulative
        }
        site_pipeline = AssessmentPipeline(
            self.tables, self.policy, feeds=self.feeds, months=self._months
        )
        site_pipeline.calendar, site_pipeline.claims = (
            self.calendar,
            self.claims.filter("is_site"),
        )
        site_pipeline.staged_by_feed = {
            provider: (
                dual_role_lookup.join(df, "left_semi")
                if provider in plant_providers
                else df
            )
            for provider, df in self.staged_by_feed.items()
        }
        return site_pipeline.assessed.drop("is_site", "is_plant")

    @locked_cached_property
    def screened(self) -> DataFrame:
        """The configured series with constant-value runs flagged but gaps left unfilled.

        It has the same actual readings and runs as ``assessed`` and is cheaper to compute.
        """
        return quality.flag_runs(self.configured, self.policy)

    @locked_cached_property
    def site_readings(self) -> DataFrame:
        """The actual readings of all site meters, excluding constant-value runs."""
        return get_actual_readings(self.screened.filter("is_site"))

    @locked_cached_property
    def screened_plants(self) -> DataFrame:
        """``screened`` for plants only. Other meters' lines are filtered out before any shuffle."""
        plant_lookup = LookupTable(
            self.portfolios.selectExpr("billing_month", "generator_meter AS meter_id"),
            SERIES_KEY,
        )
        plant_pipeline = AssessmentPipeline(
            self.tables, self.policy, feeds=self.feeds, months=self._months
        )
        plant_pipeline.calendar = self.calendar
        plant_pipeline.staged_by_feed = {
            provider: plant_lookup.join(df, "left_semi")
            for provider, df in self.staged_by_feed.items()
        }
        return plant_pipeline.screened

    @locked_cached_property
    def reconciliation(self) -> DataFrame:
        """Half-hour interval counts by quality flag for each assessed series."""
        return quality.reconcile_intervals(self.assessed, *self.calendar.zone_key)

    @locked_cached_property
    def meter_findings(self) -> DataFrame:
        """The results of the quality checks, plus findings for unconfigured meters."""
        observed_df = self.feed_series.select(*SERIES_KEY).distinct()
        unconfigured_df = observed_df.join(
            self.claims.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_anti"
        )
        return union_all(
            [
                findings.assessment_findings(self.assessed),
                findings.unconfigured_meter_findings(unconfigured_df),
            ]
        )

    @locked_cached_property
    def ranked_findings(self) -> DataFrame:
        """The union of share, feed and meter findings, with the most severe first."""
        self.prepare("feed_findings", "meter_findings")
        share_findings_df = findings.share_findings(
            portfolios.sum_shares(self.portfolios, self.tables["sites"])
        )
        return findings.rank_findings(
            union_all([self.feed_findings, self.meter_findings, share_findings_df]),
            self.feeds,
        )

    def report_tables(self) -> dict[str, Callable[[], DataFrame]]:
        """Return a mapping from each quality report table's name to a function that builds it."""
        return {
            "feed_contracts": lambda: contracts_to_df(self.spark, self.asserted),
            "interval_reconciliation": lambda: self.reconciliation,
            "findings": lambda: self.ranked_findings,
        }


class SettlementPipeline(AssessmentPipeline):
    """Extend assessment with allocation, invariant checks and invoicing.

    A portfolio-month that cannot be billed is withheld without blocking the others.
    """

    def variant(
        self,
        *,
        policy: ReadingPolicy | None = None,
        feeds: Sequence[FeedContract] | None = None,
        portfolios: DataFrame | None = None,
        staged_by_feed: dict[str, DataFrame] | None = None,
        resolved_by_feed: dict[str, DataFrame] | None = None,
        series_key: Sequence[str] | None = None,
    ) -> SettlementPipeline:
        """Create a settlement pipeline with overrides, reusing this one's configuration checks.

        It can use a different policy or contracts, cover a subset of ``portfolios``, or start from
        different lines or readings. Extending ``series_key`` with a column present in both the
        portfolios and the lines gives each portfolio-month its own version of a meter's series.
        """
        pipeline = SettlementPipeline(
            self.tables,
            policy or self.policy,
            feeds=feeds or self.feeds,
            months=self._months,
        )
        pipeline.configuration, pipeline.site_joins = (
            self.configuration,
            self.site_joins,
        )
        if pipeline.policy.zone == self.policy.zone:
            pipeline.calendar = self.calendar
        overrides = {
            "portfolios": portfolios,
            "staged_by_feed": staged_by_feed,
            "resolved_by_feed": resolved_by_feed,
            "series_key": series_key,
        }
        vars(pipeline).update(
            {name: value for name, value in overrides.items() if value is not None}
        )
        return pipeline

    @locked_cached_property
    def configuration(self) -> ConfigurationChecks:
        """The tariff and portfolio validation checks."""
        return ConfigurationChecks(self.tables, self.portfolios, self.site_joins)

    @property
    def violations(self) -> DataFrame:
        """The configuration violations of each portfolio-month."""
        return self.configuration.violations

    @locked_cached_property
    def members(self) -> DataFrame:
        """One row per site of each portfolio-month with a valid configuration, with its prices."""
        all_members_df = self.configuration.members
        if self.portfolios is self.configuration.portfolio_months:
            return all_members_df
        return self.site_joins.join(all_members_df, self.portfolios, "left_semi")

    @locked_cached_property
    def popular_series(self) -> DataFrame:
        """Hot keys: series shared by so many members that their joins are salted to avoid skew."""
        return checkpoint(allocation.popular_series(self.members, self.series_key))

    @locked_cached_property
    def missing_meters(self) -> DataFrame:
        """The meters of each portfolio-month that have no series."""
        return portfolios.missing_meters(self.claims, self.assessed, self.series_key)

    @locked_cached_property
    def paired(self) -> DataFrame:
        """Members joined to their load and generation series, excluding portfolio-months with missing meters."""
        self.prepare("assessed", "popular_series")
        eligible_members_df = self.members.join(
            self.missing_meters, list(PORTFOLIO_MONTH_KEY), "left_anti"
        )
        load_df = self.assessed.filter("is_site")
        generation_df = self.assessed.filter("is_plant")
        return checkpoint(
            allocation.join_load_and_generation(
                eligible_members_df, load_df, generation_df, self.popular_series
            )
        )

    @locked_cached_property
    def allocation(self) -> DataFrame:
        """One row per site in ``paired`` and half-hour, regardless of billing status."""
        return allocation.allocate(self.paired, self.policy.zone)

    @locked_cached_property
    def pool(self) -> DataFrame:
        """The unallocated generation of each half-hour."""
        return allocation.pool(self.allocation)

    @locked_cached_property
    def bucket_totals(self) -> DataFrame:
        """The allocation summed per site-month and time-of-use bucket."""
        return checkpoint(allocation.aggregate_by_bucket(self.allocation))

    @locked_cached_property
    def pool_totals(self) -> DataFrame:
        """The pool summed per portfolio-month."""
        return checkpoint(allocation.aggregate_pool(self.pool))

    @locked_cached_property
    def invariants(self) -> DataFrame:
        """The results of the seven invariant checks that must pass before billing."""
        self.prepare("bucket_totals", "pool_totals")
        return allocation.check_invariants(self.bucket_totals, self.pool_totals)

    @locked_cached_property
    def status(self) -> DataFrame:
        """Whether each portfolio-month is billed or withheld."""
        invariants_df = self.invariants
        return checkpoint(
            billing.determine_billing_status(
                self.portfolios, self.violations, self.missing_meters, invariants_df
            )
        )

    @locked_cached_property
    def withheld_count(self) -> int:
        """The number of withheld portfolio-months. Uses the checkpointed status, so readings are not rescanned."""
        # Avoid Observation: in Spark 4.1 it makes the session unserialisable, which breaks MLlib models in that session.
        return self.status.filter("status != 'billed'").count()

    def require_all_billed(self) -> None:
        """Raise a ``WithheldError`` listing the withheld portfolio-months, if there are any."""
        if self.withheld_count:
            withheld_df = self.status.filter("status != 'billed'")
            first_rows = withheld_df.orderBy(*PORTFOLIO_MONTH_KEY).take(
                _MAX_ITEMS_IN_ERROR
            )
            descriptions = [
                f"portfolio {row.portfolio_id} in {row.billing_month} ({row.status})"
                for row in first_rows
            ]
            suffix = " and more" if self.withheld_count > len(descriptions) else ""
            message = f"{self.withheld_count} portfolio-month(s) cannot be billed: {', '.join(descriptions)}{suffix}"
            raise WithheldError(message, withheld_df)

    def _withheld_findings(self) -> DataFrame:
        """Return findings for withheld portfolio-months.

        An unpruned run restricted to some months also reports malformed months, which no run could request.
        """
        if self._months is None or self._pruned:
            return findings.withheld_findings(self.status)
        invalid_months_df = self.fleet.filter(~is_month(col("billing_month")))
        violations_df = ConfigurationChecks(
            self.tables, invalid_months_df, self.site_joins
        ).violations
        violation_counts_df = violations_df.groupBy(*PORTFOLIO_MONTH_KEY).agg(
            count("*").alias("problems")
        )
        return findings.withheld_findings(
            self.status.unionByName(
                violation_counts_df.withColumn("status", lit("invalid_config"))
            )
        )

    def billed(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to billed portfolio-months."""
        return billing.filter_billed(df, self.status, self.site_joins)

    def billed_summary(self, summary_df: DataFrame) -> DataFrame:
        """Filter an allocation summary to billed portfolio-months, computing it concurrently with the checks."""
        checkpointed_df, _ = run_concurrently(
            self.spark, lambda: checkpoint(summary_df), lambda: self.status
        )
        return self.billed(checkpointed_df).select(*summary_df.columns)

    @locked_cached_property
    def site_totals(self) -> DataFrame:
        """All monthly totals for each billed site."""
        self.prepare("status", "members")
        return billing.aggregate_by_site(self.bucket_totals, self.billed(self.members))

    @locked_cached_property
    def invoices(self) -> DataFrame:
        """The energy and invoice amounts for each billed site."""
        return self.site_totals.select(*billing.INVOICE_COLUMNS)

    @locked_cached_property
    def site_numbers(self) -> DataFrame:
        """The position of each site on its portfolio's statement."""
        return billing.number_sites(self.tables["sites"])

    @locked_cached_property
    def summary(self) -> DataFrame:
        """The statement lines of each billed site."""
        self.prepare("status", "site_numbers")
        return billing.build_statement_lines(
            self.bucket_totals,
            self.billed(self.members),
            self.site_numbers,
            self.tables["tariff_rates"],
        )

    @locked_cached_property
    def account(self) -> DataFrame:
        """The generation account of each billed portfolio-month."""
        self.prepare("status", "pool_totals")
        return billing.summarise_generation(self.billed(self.pool_totals))

    def report_tables(self) -> dict[str, Callable[[], DataFrame]]:
        """Return builders for the three quality report tables and the four billing tables."""
        return super().report_tables() | {
            "monthly_summary": lambda: self.summary,
            "site_totals": lambda: self.invoices,
            "generation_account": lambda: self.account,
            "billed_by_flag": lambda: billing.split_by_flag(self.site_totals),
        }

    def publish(
        self,
        out: OutputFolder,
        strict: bool = False,
        **extra_tables: DataFrame | Callable[[], DataFrame],
    ) -> None:
        """Write the report tables, ``withheld``, ``quarantine``, ``conflicts``, ``warnings`` and any ``extra_tables``.

        The run fails before writing anything if a table or column is missing or, in ``strict`` mode,
        if a portfolio-month cannot be billed. Findings are numbered per run, so their composite key
        is ``run`` and ``position``.
        """
        with self.updating(out, "settlement"):
            if strict:
                self.require_all_billed()
            run_id = (
                "all months"
                if self._months is None
                else f"{' '.join(self.calendar.months)} {uuid.uuid4().hex[:8]}"
            )
            outputs = self.report_tables() | {
                "findings": lambda: self.ranked_findings.withColumn("run", lit(run_id)),
                "withheld": self._withheld_findings,
                "quarantine": lambda: self.quarantine.withColumn(
                    "cells", to_json("cells")
                ),
                "conflicts": lambda: self.conflicts,
                "warnings": lambda: self.warnings,
            }
            run_concurrently(
                self.spark,
                lambda: out.publish(self.owned_months, **outputs | extra_tables),
                lambda: self.input_stamp,
            )


class ConfigurationChecks:
    """Stages that depend only on the configuration, so they can run while the feeds are being read."""

    def __init__(
        self,
        tables: InputTables,
        portfolio_months: DataFrame,
        site_joiner: portfolios.SiteJoiner,
    ) -> None:
        self._tables = tables
        self._site_joins = site_joiner
        self.portfolio_months = portfolio_months

    @locked_cached_property
    def prices(self) -> DataFrame:
        """The price list of each valid tariff. All portfolios share a few tariffs, so it is broadcast if small."""
        price_lists_df = tariffs.build_price_lists(
            self._tables["tariff_periods"], self._tables["tariff_rates"]
        )
        return broadcast_if_small(checkpoint(price_lists_df))

    @locked_cached_property
    def violations(self) -> DataFrame:
        """One row per portfolio-month and violated rule."""
        return checkpoint(
            portfolios.find_violations(
                self.portfolio_months, self._tables["sites"], self.prices
            )
        )

    @locked_cached_property
    def members(self) -> DataFrame:
        """One row per site of each portfolio-month without violations, with its tariff's prices."""
        valid_df = self.portfolio_months.join(
            self.violations, list(PORTFOLIO_MONTH_KEY), "left_anti"
        )
        billing_terms_df = valid_df.select(
            *PORTFOLIO_MONTH_KEY,
            "tariff_id",
            "generator_meter",
            "invoiced_at",
            *zone_columns(valid_df),
        )
        return checkpoint(
            self._site_joins.join(
                self._tables["sites"], billing_terms_df.join(self.prices, "tariff_id")
            )
        )
