"""The daily job, split into four stages that can run as separate scheduler tasks."""

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from payloom.errors import StageOrderError
from payloom.ingest import feeds
from payloom.ingest.contracts import split_valid_rejected
from payloom.ingest.csv_delivery import read_csv_feeds
from payloom.plans.load import Destination, with_load_columns, write_outputs
from payloom.plans.reporting import publish_reports
from payloom.schema import STORED_EVENT
from payloom.sinks.dead_letters import as_dead_letters
from payloom.sinks.event_table import read_event_table
from payloom.sinks.output import write_table
from payloom.sources import files
from payloom.sources.feeds import FEEDS
from payloom.workspace import run_concurrently, working_tables

STAGES = ("extract", "validate", "load", "analyze")


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run over the CSV feeds in ``input_dir``. Reusing a ``run_id``, such as a date, resumes that run.

    Intermediate tables are stored in ``runs/<run_id>``. Every stage overwrites its own output, so it
    can be interrupted or rerun without creating duplicates.
    """

    spark: SparkSession
    input_dir: str
    destination: Destination
    run_id: str
    multiline: bool = True

    def run(self) -> None:
        """Run the stages that have not finished yet."""
        for stage in STAGES[len(self.finished()) :]:
            self.run_stage(stage)

    def run_stage(self, stage: str) -> None:
        """Run or rerun one stage. Downstream stages are marked unfinished because their input has changed."""
        upstream = STAGES[: STAGES.index(stage)]
        finished = self.finished()
        if len(finished) < len(upstream):
            raise StageOrderError(
                f"The {STAGES[len(finished)]} stage has to finish before {stage} can run."
            )
        progress = {name: finished[name] for name in upstream}
        if stage in finished:
            files.write_json(self.spark, self._path("progress.json"), progress)
        handlers = {
            "extract": self._extract,
            "validate": self._validate,
            "load": self._load,
            "analyze": self._analyze,
        }
        files.write_json(
            self.spark,
            self._path("progress.json"),
            {**progress, stage: handlers[stage]()},
        )

    def finished(self) -> dict[str, dict[str, Any]]:
        """Return the finished stages and their results, in execution order."""
        return files.read_json(self.spark, self._path("progress.json")) or {}

    def _extract(self) -> dict[str, Any]:
        feed_paths = [files.join(self.input_dir, feed.file_name) for feed in FEEDS]
        self.destination.require_apart_from(self.spark, self._path(), *feed_paths)
        with working_tables():
            raw_records = read_csv_feeds(self.spark, self.input_dir, self.multiline)
            write_table(feeds.normalize(raw_records), self._path("extracted"))
        return {}

    def _validate(self) -> dict[str, Any]:
        extracted = self.spark.read.parquet(self._path("extracted"))
        valid, rejected = split_valid_rejected(
            with_load_columns(feeds.validate(extracted))
        )
        valid_metrics = Observation()
        rejected_metrics = Observation()
        events = valid.select(*STORED_EVENT.names).observe(
            valid_metrics, F.count("*").alias("valid")
        )
        dead_letters = as_dead_letters(rejected).observe(
            rejected_metrics, F.count("*").alias("errors")
        )
        run_concurrently(
            self.spark,
            lambda: write_table(events, self._path("valid")),
            lambda: write_table(dead_letters, self._path("rejected")),
        )
        counts = valid_metrics.get | rejected_metrics.get
        return {"total": sum(counts.values()), **counts}

    def _load(self) -> dict[str, Any]:
        events = self.spark.read.schema(STORED_EVENT).parquet(self._path("valid"))
        dead_letters = self.spark.read.parquet(self._path("rejected"))
        counts = self.finished()["validate"]
        return asdict(
            write_outputs(
                events, dead_letters, counts, self.destination, "replace", "feeds"
            )
        )

    def _analyze(self) -> dict[str, Any]:
        events = read_event_table(self.spark, self.destination.table)
        return {
            "queries": list(
                publish_reports(
                    events, self.destination.output_dir, self.finished()["validate"]
                )
            )
        }

    def _path(self, *parts: str) -> str:
        return self.destination.path("runs", self.run_id, *parts)
