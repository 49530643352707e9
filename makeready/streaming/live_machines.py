"""Track each machine's latest status and idle episodes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from makeready.functions.clock import minutes_between
from makeready.functions.measures import double_casts, total
from makeready.operators.filters import keep, filter_entry_types
from makeready.operators.intervals import sessionise
from makeready.operators.joins import lookup
from makeready.operators.preparation import parse_entries
from makeready.rules import IDLE, RUN
from makeready.sources.stored import StoredTable
from makeready.streaming.batches import foreach_versioned_batch
from makeready.streaming.replay import replay
from makeready.workspace import materialize, new_folder_path

_STATUS_BOARD_SCHEMA = (
    "machine_id string, src_seq bigint, order_id string, entry_type string, employee string, "
    "end_ts timestamp_ntz, last_run_end timestamp_ntz, entries bigint"
)
_EPISODES_SCHEMA = (
    "machine_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, stops bigint, "
    "idle_h decimal(38,6)"
)


class MachineStatusBoard:
    """Tracks each machine's latest entry by ``end_ts``, so late rows never overwrite newer ones."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._board = StoredTable(
            spark, f"{folder}/machine_status", _STATUS_BOARD_SCHEMA, ("machine_id",)
        )

    def follow(self, raw_entries: DataFrame) -> DataStreamWriter:
        """Return the stream writer for the raw log rows. State is one row per machine."""
        entry = struct("end_ts", "src_seq", "order_id", "entry_type", "employee")
        status = (
            keep(parse_entries(raw_entries), col("end_ts").isNotNull())
            .groupBy("machine_id")
            .agg(
                F.max(entry).alias("latest"),
                F.max(when(col("entry_type") == RUN, col("end_ts"))).alias(
                    "last_run_end"
                ),
                count("*").alias("entries"),
            )
            .select("machine_id", "latest.*", "last_run_end", "entries")
        )
        return foreach_versioned_batch(
            status, self._folder, lambda df, version: self._board.at(version).merge(df)
        )

    def read(self) -> DataFrame:
        """Return the latest status of each machine."""
        return self._board.read()


class IdleEpisodes:
    """Sessionizes each machine's idle entries. A gap of ``gap_minutes`` or more starts an episode.

    Spark's session windows would need a watermark to emit results. Here late entries are still
    processed, and may merge two stored episodes into one.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 60) -> None:
        self._folder = folder
        self._calm_min = gap_minutes
        self._episodes = StoredTable(
            spark,
            f"{folder}/idle_episodes",
            _EPISODES_SCHEMA,
            ("machine_id", "start_ts"),
        )

    def follow(self, raw_entries: DataFrame) -> DataStreamWriter:
        """Return the stream writer that updates the episodes from the raw log rows."""
        idle_entries = parse_entries(filter_entry_types(raw_entries, IDLE))
        idle_entries = keep(idle_entries, col("end_ts") >= col("start_ts"))
        stops = idle_entries.select("machine_id", "start_ts", "end_ts", "spent_h")
        return foreach_versioned_batch(stops, self._folder, self._step)

    def read(self) -> DataFrame:
        """Return the idle episodes."""
        renames = {"start_ts": "episode_start", "end_ts": "episode_end"}
        return (
            self._episodes.read()
            .withColumnsRenamed(renames)
            .withColumns(double_casts("idle_h"))
        )

    def _step(self, stops: DataFrame, version: int) -> None:
        new_stops = materialize(
            stops.groupBy("machine_id", "start_ts").agg(
                F.max("end_ts").alias("end_ts"),
                count("*").alias("stops"),
                total("spent_h").alias("idle_h"),
            )
        )
        episodes = self._episodes.at(version)
        affected = self._within_reach(episodes.read(), new_stops)
        # Each (machine_id, start_ts) occurs at most twice here, so any column works as a tiebreaker.
        merged = (
            sessionise(
                affected.unionByName(new_stops),
                "machine_id",
                self._calm_min - 1,
                tiebreak="stops",
            )
            .groupBy("machine_id", col("spell_start").alias("start_ts"))
            .agg(
                F.max("end_ts").alias("end_ts"),
                F.sum("stops").alias("stops"),
                F.sum("idle_h").alias("idle_h"),
            )
        )
        episodes.exchange(affected, merged)

    def _within_reach(self, episodes: DataFrame, new_stops: DataFrame) -> DataFrame:
        """Return the episodes within the session gap of their machine's range of new stops."""
        time_ranges = new_stops.groupBy("machine_id").agg(
            F.min("start_ts").alias("first_start"), F.max("end_ts").alias("last_end")
        )
        gap = greatest(
            minutes_between(col("end_ts"), col("first_start")),
            minutes_between(col("last_end"), col("start_ts")),
        )
        # This bound is pushed down to the scan, which then skips files from older batches.
        cutoff_expr = F.min("start_ts") - expr(f"INTERVAL {self._calm_min} MINUTES")
        cutoff = lit(new_stops.agg(cutoff_expr.cast("string")).first()[0]).cast(
            "timestamp_ntz"
        )
        recent = episodes.filter(col("end_ts") > cutoff)
        affected = lookup(recent, time_ranges, ["machine_id"]).filter(
            gap < self._calm_min
        )
        return affected.select(*episodes.columns)


def stream_machine_status(
    spark: SparkSession, data_dir: str, *, state_partitions: int | None = None
) -> DataFrame:
    """Stream the time log and return the latest status of each machine."""
    board = MachineStatusBoard(spark, new_folder_path(spark, "machine_status"))
    state_partitions = state_partitions or spark.sparkContext.defaultParallelism
    replay(spark, data_dir, ["time_entries"], board.follow, state_partitions)
    return board.read()


def stream_idle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the time log and return each machine's idle episodes."""
    episodes = IdleEpisodes(spark, new_folder_path(spark, "idle_episodes"))
    replay(spark, data_dir, ["time_entries"], episodes.follow)
    return episodes.read()
