"""Job output folders and progress tracking for resumable runs."""

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from obsync.sinks.files import Files
from obsync.sinks.scratch import scratch_folder
from obsync.sinks.tables import Table


class Workspace:
    """Where a job writes. Without ``root`` that is a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_folder(spark)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, *parts: str, partition_by: Sequence[str] = ()) -> Table:
        return Table(self.spark, self.path(*parts), partition_by)

    def csv(self, *parts: str) -> Table:
        return Table(self.spark, self.path(*parts), file_format="csv")


class ProgressTracker:
    """Records completed steps so that an interrupted run can skip them on restart.

    Only the job's latest run is resumed, and only if it is unfinished and has the same ``label``, which should encode
    the run's parameters. Otherwise a new run starts and executes every step.
    """

    _FINISHED = "finished"

    def __init__(self, out: Workspace, job: str, label: str) -> None:
        self._files = Files(out.spark, out.path("progress", job))
        num_runs = len(self._files.names())
        self.run_name = f"{num_runs:06d}_{label}"
        if not self._files.exists(self.run_name) or self._is_done(self._FINISHED):
            self.run_name = f"{num_runs + 1:06d}_{label}"
            self._files.publish(self.run_name, "started")

    @classmethod
    def has_finished(cls, out: Workspace, job: str) -> bool:
        """Return whether the job's latest run completed."""
        files = Files(out.spark, out.path("progress", job))
        return any(
            files.exists(f"{name}/{cls._FINISHED}") for name in files.names()[-1:]
        )

    def once(self, step: str, func: Callable[..., object], *args: object) -> None:
        """Execute a step unless this run has completed it. Interrupted steps are rerun, so they must be idempotent."""
        if not self._is_done(step):
            func(*args)
            self._files.publish(self.run_name, step)

    def finish(self) -> None:
        self._files.publish(self.run_name, self._FINISHED)

    def _is_done(self, step: str) -> bool:
        return self._files.exists(f"{self.run_name}/{step}")
