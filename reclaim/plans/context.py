"""The state shared by the jobs of one review run: sources, rule tables and the as-of instant."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from reclaim import DEFAULT_AS_OF
from reclaim.functions.time import instant, to_utc_datetime
from reclaim.operators.rules import Rules
from reclaim.sources.tables import Sources


class Review:
    """One run's inputs.  Intermediate DataFrames are memoised by name so the jobs of a
    run share one logical plan per stage instead of rebuilding it.

    ``as_of`` pins "now" for every table of the run, so all tables see the same instant.
    ``window_delay_days`` is how far before a returned-mail event its window opens.
    """

    def __init__(self, sources: Sources, as_of=DEFAULT_AS_OF, window_delay_days: int = 30,
                 cut_lineage: bool = True):
        self.sources = sources
        self.cut_lineage = cut_lineage
        self.spark = sources.spark
        self.as_of_value = to_utc_datetime(as_of)
        self.as_of = instant(self.as_of_value)
        self.window_delay_days = window_delay_days
        self.rules = Rules(sources["code_rule"])
        self._memo: dict[str, DataFrame] = {}
        self._stage_root: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.sources[name]

    def memo(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Like ``memo`` for a stage that many later stages read.

        The stage is written once as Parquet under the session's shared checkpoint
        folder and read back, so later plans start from stored rows instead of
        repeating (and re-planning) the whole upstream lineage, a lost executor
        recomputes nothing upstream, and the planner sees the stage's real size
        when choosing join strategies.  Without a checkpoint folder, or with
        ``cut_lineage`` off, the stage stays lazy.
        """
        def cut():
            df = build()
            folder = self._stage_folder()
            if not self.cut_lineage or folder is None:
                return df
            path = f"{folder}/{name}"
            df.write.mode("errorifexists").parquet(path)
            return self.spark.read.parquet(path)
        return self.memo(name, cut)

    def _stage_folder(self) -> str | None:
        if self._stage_root is None:
            base = self.spark.conf.get("spark.checkpoint.dir", None) or self.spark.sparkContext.getCheckpointDir()
            if not base:
                return None
            self._stage_root = f"{base.rstrip('/')}/reclaim-stages/{uuid.uuid4().hex}"
        return self._stage_root

    def provide(self, name: str, df: DataFrame) -> None:
        """Use ``df`` as the stage ``name`` (for example a table already written and read back)."""
        self._memo[name] = df
