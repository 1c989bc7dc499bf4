"""Nightly batch job: validate a day's input, then load, clean, profile, score and export it."""

import logging
import threading
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark import inheritable_thread_target

from tillwatch.days import validate_day, validate_days
from tillwatch.jobs import layers
from tillwatch.operators.bursts import DEFAULT_RULE, BurstRule
from tillwatch.sources.files import Location
from tillwatch.sources.raw_table import LandedPartitions, MissingDayError, ParsedLines
from tillwatch.sources.serving import ServingTable
from tillwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = ("load", "clean", "profile", "score", "export")

REPORT_SCHEMA = (
    "dt string, status string, raw_rows bigint, bad_lines bigint, clean_rows bigint, "
    "profile_rows bigint, alert_rows bigint, exported_rows bigint"
)


@dataclass(frozen=True)
class DayReport:
    """A day's run status ('done', 'stopped' or 'missing') and row counts from completed steps."""

    dt: str
    status: str
    raw_rows: int | None = None
    bad_lines: int | None = None
    clean_rows: int | None = None
    profile_rows: int | None = None
    alert_rows: int | None = None
    exported_rows: int | None = None


def _progress_path(warehouse: Warehouse, day: str) -> Location:
    return warehouse.folder / "progress" / f"{day}.json"


def is_scored(warehouse: Warehouse, day: str) -> bool:
    """Return whether the score step has completed for ``day``, even if it produced no alerts."""
    return "score" in (_progress_path(warehouse, day).read_note() or {})


def record_step(
    warehouse: Warehouse, day: str, step: str, counts: Mapping[str, int]
) -> None:
    """Record a standalone step run in the day's progress file."""
    progress_file = _progress_path(warehouse, day)
    progress_file.write_note({**(progress_file.read_note() or {}), step: counts})


class NightlyBatch:
    """Runs the daily pipeline from the raw table through the warehouse to the serving table.

    Steps are idempotent and are marked complete only after their write commits, so resuming after
    a crash reruns at most the interrupted step. Days are scored with the burst ``rule``, plus the
    network-switch and coupon rules if ``all_rules`` is set.
    """

    def __init__(
        self,
        raw: LandedPartitions,
        warehouse: Warehouse,
        serving: ServingTable,
        rule: BurstRule = DEFAULT_RULE,
        all_rules: bool = False,
    ):
        self.raw = raw
        self.warehouse = warehouse
        self.serving = serving
        self.rule = rule
        self.all_rules = all_rules
        self._shared_target = threading.Lock()

    def run(
        self, day: str, resume: bool = False, stop_before: str | None = None
    ) -> DayReport:
        """Process one day. A missing day raises before any write; a failed step raises immediately.

        ``resume`` skips the steps completed by the previous attempt. ``stop_before`` ends the run
        before the named step, for example to defer the export while the database is down.
        """
        steps = STEPS[: STEPS.index(stop_before)] if stop_before else STEPS
        with self._shared_target:
            self.raw.load([validate_day(day)])
        progress_file = _progress_path(self.warehouse, day)
        completed = (progress_file.read_note() or {}) if resume else {}
        pending = [step for step in steps if step not in completed]
        with (
            self.raw.parse([day])
            if any(map(self._reads_lines, pending))
            else nullcontext()
        ) as lines:
            for step in pending:
                progress_file.write_note(completed)
                completed[step] = self._run_step(step, lines, [day])
        progress_file.write_note(completed)
        counts = {
            name: count
            for metrics in completed.values()
            for name, count in metrics.items()
        }
        return DayReport(
            day, "done" if len(completed) == len(STEPS) else "stopped", **counts
        )

    def run_days(
        self,
        days: Sequence[str],
        resume: bool = False,
        stop_before: Mapping[str, str] | None = None,
        max_workers: int = 4,
    ) -> list[DayReport]:
        """Process up to ``max_workers`` days concurrently. Missing days are reported, not raised.

        ``stop_before`` maps each day to the step before which its run stops.
        """

        def run_day(day: str) -> DayReport:
            try:
                return self.run(day, resume, (stop_before or {}).get(day))
            except MissingDayError as error:
                log.warning("%s", error)
                return DayReport(day, "missing")

        spark = self.raw.folder.spark
        with ThreadPoolExecutor(max_workers) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(run_day), day)
                for day in validate_days(days)
            ]
            return [future.result() for future in futures]

    def _reads_lines(self, step: str) -> bool:
        return step in ("load", "clean") or (step == "score" and self.all_rules)

    def _run_step(
        self, step: str, lines: ParsedLines | None, days: list[str]
    ) -> dict[str, int]:
        tables = self.warehouse
        if step == "load":
            return {"bad_lines": layers.quarantine_days(lines, tables.quarantine, days)}
        if step == "clean":
            raw_count, clean_count = layers.clean_days(
                lines.events(), tables.clean, days
            )
            return {"raw_rows": raw_count, "clean_rows": clean_count}
        if step == "profile":
            return {
                "profile_rows": layers.profile_days(tables.clean, tables.profiles, days)
            }
        if step == "score":
            return {"alert_rows": self._score(lines, days)}
        with self._shared_target:
            layers.export_days(tables.alerts.read(days), self.serving, days)
            return {"exported_rows": self.serving.read(days).count()}

    def _score(self, lines: ParsedLines | None, days: list[str]) -> int:
        alerts = self.warehouse.alerts
        if self.all_rules:
            return layers.score_days_with_all_rules(
                lines.events(), alerts, days, self.rule
            )
        return layers.score_days(self.warehouse.clean, alerts, days, self.rule)
