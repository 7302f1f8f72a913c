"""Fit a topic model by running ``em_pass`` iterations, checkpointing the state to truncate its lineage."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from topicloom.functions.topics import topic_flags
from topicloom.model import (
    MAX_BROADCAST_BYTES_KEY,
    LdaSettings,
    TopicModel,
    get_max_broadcast_bytes,
)
from topicloom.operators import em_pass
from topicloom.operators.em_pass import BLOCK_COLUMNS, TERM_COLUMNS, ModelOrSeed
from topicloom.operators.sharded_pass import ShardedPasses
from topicloom.operators.term_sums import MAX_SHARD_CELLS, choose_shard_count
from topicloom.session import bind_to_session, clone_session
from topicloom.storage.scratch import materialize, new_scratch_path
from topicloom.storage.stored_table import StoredTable

log = logging.getLogger(__name__)

DEFAULT_SEED = 42
# Below this size, a task's startup overhead exceeds its run time.
MIN_TOKENS_PER_TASK = 50_000
# Otherwise prefer large tasks, since each one shuffles a partial sum for every term it has seen.
MAX_TOKENS_PER_TASK = 8_000_000
# In a sharded pass a task may receive and send the whole model, so its limit is this many tokens per weight instead.
MAX_TOKENS_PER_WEIGHT = 2
# At this many tokens per core, the compute time of a pass outweighs the idle time between stages.
TOKENS_PER_BUSY_CORE = 500_000
# The model changes on every pass, so it is only broadcast up to Spark's default broadcast join threshold.
MAX_PASS_BROADCAST_BYTES = 10 << 20
# Each broadcast is first collected on one node, so all passes of all fits in a job share this budget.
MAX_JOB_BROADCAST_BYTES = 128 << 20

SESSION_SETTINGS = {
    # State rows are megabytes in size, so buffer only a few at a time, both here and in the file options below.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    # Without this, shuffle files from all passes would accumulate until the next JVM garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A sharded pass writes two kinds of rows; concurrent writers avoid sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
}
STATE_FILE_OPTIONS = {
    # The data is mostly doubles and already compressed columns, neither of which benefits from a codec.
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class CheckpointConfig:
    """Checkpoint location and interval. Training only resumes from a checkpoint with the same ``run_key``."""

    path: str
    run_key: str
    save_every: int = 10


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its training records, with terms replaced by ``n_tokens``, ``topic_weights`` and ``flags``."""

    model: TopicModel
    mixtures: DataFrame


def fit_model(
    corpus: DataFrame,
    settings: LdaSettings,
    iterations: int,
    start: ModelOrSeed = DEFAULT_SEED,
    progress: CheckpointConfig | None = None,
    n_fits: int = 1,
) -> TopicModel:
    """Train on ``corpus``, which has one row per record with ``terms`` and optionally ``counts``.

    If a job trains several models, pass their count as ``n_fits`` so that they share one broadcast budget.
    """
    check_iterations(iterations)
    corpus = corpus.select([name for name in TERM_COLUMNS if name in corpus.columns])
    with TrainingRun(
        corpus, settings, start, progress, n_passes=n_fits * (iterations + 1)
    ) as training:
        training.run_to(iterations)
        return training.lasting_model()


def fit_with_mixtures(
    corpus: DataFrame,
    settings: LdaSettings,
    iterations: int,
    start: ModelOrSeed = DEFAULT_SEED,
) -> FitResult:
    """Train like ``fit_model`` and also return each record's topic proportions. Records without tokens are dropped.

    The other corpus columns are stored compressed and joined back by block after the last pass.
    """
    check_iterations(iterations)
    with TrainingRun(corpus, settings, start, n_passes=iterations + 1) as training:
        training.run_to(iterations)
        return FitResult(
            training.lasting_model(), training.lasting(training.mixtures())
        )


def estimate_fit_parallelism(corpus: DataFrame) -> float:
    """Estimate how many cores a fit on ``corpus`` can saturate, regardless of its partitioning."""
    n_tokens = corpus.agg(F.sum(F.array_size("terms"))).first()[0] or 0
    return n_tokens / TOKENS_PER_BUSY_CORE


def check_iterations(iterations: int) -> None:
    if not isinstance(iterations, int) or iterations < 0:
        raise ValueError(
            f"iterations must be a non-negative integer, not {iterations!r}"
        )


class TrainingRun:
    """Context manager for a fit in progress. Releases its caches and scratch data on exit.

    After ``step``, ``blocks`` and ``model`` hold the sums for ``iteration``, where 0 is the initial assignment.
    The corpus is packed and stored once. A small model is broadcast, and only term counts and topic counts are
    cached between passes. They are checkpointed to shared storage every few iterations, so losing an executor
    recomputes at most that many passes over its partitions. A larger model is never collected; see ``sharded_pass``.

    ``n_passes`` is the maximum number of steps across all fits in the job. More passes lower the broadcast threshold.
    """

    def __init__(
        self,
        corpus: DataFrame,
        settings: LdaSettings,
        start: ModelOrSeed,
        progress: CheckpointConfig | None = None,
        n_passes: int = 1,
    ):
        if isinstance(start, TopicModel):
            _check_compatible(start.settings, settings)
        self.settings = settings
        self.iteration = -1
        self.n_tasks = 1
        self.blocks: DataFrame | None = None
        self.model: TopicModel | None = None
        self._corpus, self._start = corpus, start
        self._spark = clone_session(corpus.sparkSession, SESSION_SETTINGS)
        pass_budget = min(
            get_max_broadcast_bytes(self._spark),
            MAX_PASS_BROADCAST_BYTES,
            MAX_JOB_BROADCAST_BYTES // n_passes,
        )
        self._spark.conf.set(MAX_BROADCAST_BYTES_KEY, pass_budget)
        self._max_terms = settings.num_terms
        self._sharded: ShardedPasses | None = None
        self._resumable = progress is not None
        self._progress = progress or CheckpointConfig(
            new_scratch_path(self._spark, "training"), run_key=""
        )
        self._packed = StoredTable(
            self._spark, new_scratch_path(self._spark, "blocks"), STATE_FILE_OPTIONS
        )
        self._saved = StoredTable(self._spark, self._progress.path, STATE_FILE_OPTIONS)
        self._cached_states: list[DataFrame] = []
        self._earlier_models: list[TopicModel] = []
        metadata = self._saved.notes
        # A checkpoint without ``max_terms`` uses an older block layout.
        if (
            metadata.get("run_key") == self._progress.run_key
            and "max_terms" in metadata
        ):
            self.iteration = metadata["iteration"]
            self.n_tasks = metadata["n_tasks"]
            self._max_terms = metadata["max_terms"]
            if not self._is_model_small():
                self._sharded = ShardedPasses(
                    self._spark, settings, self.n_tasks, STATE_FILE_OPTIONS
                )
            self._load()
            log.info("resuming after iteration %d", self.iteration)

    def __enter__(self) -> TrainingRun:
        return self

    def __exit__(self, *exc_info) -> None:
        self._forget_lineage()
        self._packed.tidy(keep_current=False)
        self._saved.tidy(keep_current=self._resumable)

    def run_to(self, iterations: int) -> None:
        check_iterations(iterations)
        if self.iteration > iterations:
            raise ValueError(
                f"the saved progress has already reached iteration {self.iteration}"
            )
        while self.iteration < iterations:
            self.step()

    def step(self) -> None:
        """Advance one iteration. For a small model, the new state is computed lazily on checkpoint or first use."""
        if self.model is None:
            self.blocks = self._pack()
        # Tasks and shards are sized explicitly, so adaptive query execution would only add latency to each pass.
        self._spark.conf.set("spark.sql.adaptive.enabled", False)
        log.info("running iteration %d", self.iteration + 1)
        if self._sharded:
            self.blocks, self.model = self._sharded.run(
                self.blocks, self.model or self._start
            )
        else:
            model = self._start if self.model is None else self._complete_model()
            self.cache_blocks()
            num_topics = self.settings.num_topics
            self._adopt(
                em_pass.compute_next_state(self.blocks, model, num_topics),
                em_pass.compute_next_weights(
                    self.blocks,
                    model,
                    num_topics,
                    choose_shard_count(self.settings, self.n_tasks),
                ),
            )
        self.iteration += 1
        is_checkpoint_due = (
            self.iteration > 0 and self.iteration % self._progress.save_every == 0
        )
        # A sharded pass has already written its state, so a checkpoint is only useful for resuming after a restart.
        if is_checkpoint_due and (self._resumable or not self._sharded):
            self._save()

    def cache_blocks(self) -> DataFrame:
        """Return the current ``blocks``, lazily persisted for the next pass unless the run is sharded."""
        if not self._sharded and not self.blocks.is_cached:
            self._cached_states.append(self.blocks.persist())
        return self.blocks

    def mixtures(self) -> DataFrame:
        """Return the records described in ``FitResult``. Like ``model``, only valid inside the ``with`` block."""
        join_inputs = self.blocks.select(
            "block_id", "topic_counts"
        ), self._packed.read().select("block_id", "carried")
        n_tasks = max(self.n_tasks, join_inputs[1].rdd.getNumPartitions())
        counts, passthrough = (self._dealt(df, n_tasks) for df in join_inputs)
        # Force a sort-merge join: Spark underestimates packed row sizes and would collect and broadcast a whole side.
        joined = counts.join(passthrough.hint("merge"), ["task", "block_id"])
        mixtures = em_pass.compute_record_mixtures(joined, self._corpus.schema)
        return mixtures.withColumn(
            "flags", topic_flags("topic_weights", self.settings.num_topics)
        )

    def lasting(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame derived from the current state so that it stays valid after the run ends."""
        return bind_to_session(self._corpus.sparkSession, materialize(df))

    def lasting_model(self) -> TopicModel:
        return TopicModel(
            self.settings, self.lasting(self.model.weights), self.model.max_terms
        )

    def _pack(self) -> DataFrame:
        """Store the corpus as blocks, and choose the task count and pass strategy by its size, not its partitioning."""
        metrics = Observation()
        num_topics = self.settings.num_topics
        blocks = em_pass.pack_blocks(
            bind_to_session(self._spark, self._corpus), num_topics
        )
        self._packed.commit(
            blocks.observe(
                metrics, *(F.sum(name).alias(name) for name in ("n_tokens", "n_terms"))
            ),
            {},
        )
        blocks = self._packed.read().select(*BLOCK_COLUMNS)
        n_tokens = metrics.get["n_tokens"] or 1
        n_cores = self._spark.sparkContext.defaultParallelism
        self.n_tasks = math.ceil(
            max(
                n_tokens / MAX_TOKENS_PER_TASK,
                min(n_tokens / MIN_TOKENS_PER_TASK, n_cores),
            )
        )
        self._max_terms = n_block_terms = metrics.get["n_terms"] or 0
        if not self._is_model_small():
            self._max_terms = em_pass.count_distinct_terms(blocks)
        if self._is_model_small() and self._is_start_small():
            return self._dealt(blocks, self.n_tasks).drop("task")
        n_weights = max(self._max_terms, 1) * num_topics
        if n_weights > MAX_SHARD_CELLS:
            # A task holds the weights of all its terms, so size for the worst case where its blocks share no terms.
            self.n_tasks = max(
                self.n_tasks, math.ceil(n_block_terms * num_topics / MAX_SHARD_CELLS)
            )
        else:
            n_waves = math.ceil(
                n_tokens / (n_cores * MAX_TOKENS_PER_WEIGHT * n_weights)
            )
            self.n_tasks = min(self.n_tasks, n_waves * n_cores)
        self._sharded = ShardedPasses(
            self._spark, self.settings, self.n_tasks, STATE_FILE_OPTIONS
        )
        return blocks

    def _is_model_small(self) -> bool:
        return self._max_terms * 8 * (
            self.settings.num_topics + 1
        ) <= get_max_broadcast_bytes(self._spark)

    def _is_start_small(self) -> bool:
        budget = get_max_broadcast_bytes(self._spark)
        return (
            not isinstance(self._start, TopicModel)
            or self._start.with_budget(budget).fits_broadcast
        )

    @staticmethod
    def _dealt(blocks: DataFrame, n_tasks: int) -> DataFrame:
        """Assign each block a ``task`` and repartition by it."""
        return em_pass.assign_tasks(blocks, n_tasks).repartitionById(n_tasks, "task")

    def _adopt(self, blocks: DataFrame, weights: DataFrame) -> None:
        self.blocks, self.model = blocks, TopicModel(
            self.settings, weights, self._max_terms
        )

    def _complete_model(self) -> TopicModel:
        """Aggregate and broadcast the weights, which materializes the latest cached state, then evict older ones."""
        self.model.broadcast()
        while len(self._cached_states) > 1 + self.blocks.is_cached:
            self._cached_states.pop(0).unpersist()
        if len(self._earlier_models) > 1:
            self._earlier_models[-2].evict()
        self._earlier_models.append(self.model)
        return self.model

    def _save(self) -> None:
        sizes = {"n_tasks": self.n_tasks, "max_terms": self._max_terms}
        metadata = {
            "run_key": self._progress.run_key,
            "iteration": self.iteration,
            **sizes,
        }
        self._saved.commit(
            self.blocks.unionByName(self.model.weights, allowMissingColumns=True),
            metadata,
        )
        self._forget_lineage()
        self._load()
        self._saved.tidy()

    def _load(self) -> None:
        checkpoint = self._saved.read()
        blocks = checkpoint.where("block_id IS NOT NULL").drop("term", "weights")
        self._adopt(
            blocks, checkpoint.where("term IS NOT NULL").select("term", "weights")
        )

    def _forget_lineage(self) -> None:
        """Release resources that are only needed to recompute states that have not been checkpointed."""
        while self._cached_states:
            self._cached_states.pop().unpersist()
        for model in filter(None, [*self._earlier_models, self.model]):
            model.release()
        self._earlier_models.clear()
        if self._sharded:
            self._sharded.clear()


def _check_compatible(start: LdaSettings, expected: LdaSettings) -> None:
    for name in ("num_topics", "num_terms", "hashed"):
        if getattr(start, name) != getattr(expected, name):
            raise ValueError(
                f"the starting model has {name}={getattr(start, name)}, not {getattr(expected, name)}"
            )
