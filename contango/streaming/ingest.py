"""Structured Streaming ingest of vendor responses as they arrive.

Responses land as Parquet files, or tables of several files, in a folder. Each micro-batch is checked and
parsed with the batch operators of `contango.sources.vendor_csv`:

* invalid responses are appended to a quarantine table, one partition per
  batch id, overwritten if the batch is replayed;
* per contract, the newest valid response of the batch is compared with the
  newest one applied so far (a small state table, one row per contract, of
  which the versions of the last two batches are kept); where the batch's is newer, the contract's rows
  in the target table are replaced as a whole by dynamic partition overwrite.

Every write of a batch is keyed by the batch id or replaces whole contracts,
so a batch replayed after a failure writes the same result, and the stream's
checkpoint makes a restart resume after the last committed batch. The
result does not depend on arrival order or batch sizes, because a contract
only ever moves to a newer (requested_at, fetch_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contango import schemas
from contango.functions.codes import root_of
from contango.session import path_exists
from contango.sources import vendor_csv as V
from contango.sources.store import read_store, with_marks

STATE_SCHEMA = "code string, requested_at timestamp_ntz, fetch_id bigint"


def download_stream(spark: SparkSession, folder: str, glob: str = "downloads*.parquet",
                    files_per_batch: int = 1) -> DataFrame:
    """Responses as a stream over the Parquet tables in `folder` whose names match `glob`: single files or folders of files."""
    # In braces, a name without wildcards is a pattern too, and so may name a file.
    return (spark.readStream.schema(schemas.DOWNLOADS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder.rstrip('/')}/{{{glob}}}"))


class ContractUpsert:
    """foreachBatch sink that keeps, per contract, only the rows of its newest valid response.

    `target` is the table of bars; `partition_by` its partition columns, which
    must end with `code` so that a contract is one partition.
    """

    def __init__(self, spark: SparkSession, root: str, target: str, partition_by=("code",),
                 keep_fetch: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.target = target
        self.partition_by = list(partition_by)
        self.keep_fetch = keep_fetch

    @property
    def state_root(self) -> str:
        return f"{self.root}/state"

    @property
    def quarantine_root(self) -> str:
        return f"{self.root}/quarantine"

    def _state_path(self, batch_id: int) -> str:
        """Batches take turns in two places, so a replayed batch still finds the state that it started from."""
        return f"{self.state_root}/turn={batch_id % 2}"

    def _state_before(self, batch_id: int) -> DataFrame:
        """The newest response applied per contract, as the batch before `batch_id` left it."""
        if batch_id == 0:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        if not path_exists(self.spark, self._state_path(batch_id - 1)):
            # Starting from nothing would let older files replace newer ones.
            raise FileNotFoundError(f"the state of batch {batch_id - 1} is missing below {self.state_root}")
        return self.spark.read.schema(STATE_SCHEMA).parquet(self._state_path(batch_id - 1))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = V.body_lines(batch.repartition("fetch_id")).persist()
        try:
            verdicts = V.verdicts_of(lines).persist()
            (V.quarantine(verdicts)
             .write.mode("overwrite").parquet(f"{self.quarantine_root}/batch={batch_id}"))
            newest = V.latest_valid_downloads(verdicts)
            state = self._state_before(batch_id)
            newer = newest.alias("n").join(state.alias("s"), "code", "left").where(
                F.col("s.fetch_id").isNull()
                | (F.struct("n.requested_at", "n.fetch_id") > F.struct("s.requested_at", "s.fetch_id"))
            ).select("code", "n.fetch_id", "n.requested_at")
            rows = V.parse_lines(lines, newer)
            cols = [*schemas.RAW_COLUMNS, *(["fetch_id"] if self.keep_fetch else [])]
            out = with_marks(rows.select(*cols), newer)
            if "symbol" in self.partition_by:
                out = out.withColumn("symbol", root_of("code"))
            (out.repartition(*self.partition_by).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_by).parquet(self.target))
            new_state = state.join(newer.select("code"), "code", "left_anti").unionByName(newer)
            new_state.write.mode("overwrite").parquet(self._state_path(batch_id))
            verdicts.unpersist()
        finally:
            lines.unpersist()


def run_until_caught_up(stream: DataFrame, sink: ContractUpsert, checkpoint: str) -> None:
    """Processes everything available now, then stops; rerunning resumes from the checkpoint."""
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_download_ingest(spark: SparkSession, folder: str, root: str, glob: str = "downloads*.parquet",
                           files_per_batch: int = 1) -> DataFrame:
    """Ingests arriving responses into `<root>/bars` (one partition per contract); returns the bars."""
    target = f"{root.rstrip('/')}/bars"
    sink = ContractUpsert(spark, root, target, ("code",), keep_fetch=True)
    run_until_caught_up(download_stream(spark, folder, glob, files_per_batch), sink, f"{root}/checkpoint")
    schema = "trade_date date, open double, high double, low double, last double, change double, " \
             "settle double, volume double, open_interest double, fetch_id bigint, code string"
    return spark.read.schema(schema).parquet(target).where("trade_date is not null").select(*V.PARSED_COLUMNS)


def quarantine_of(spark: SparkSession, root: str) -> DataFrame:
    """All responses the stream set aside so far."""
    return spark.read.schema("fetch_id bigint, code string, http_status int, reason string").parquet(
        f"{root.rstrip('/')}/quarantine")


def stream_refresh_store(spark: SparkSession, store_root: str, folder: str, root: str,
                         glob: str = "downloads*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Applies arriving responses to the store at `store_root` as whole-contract upserts; returns the store."""
    sink = ContractUpsert(spark, root, store_root, ("symbol", "code"), keep_fetch=False)
    run_until_caught_up(download_stream(spark, folder, glob, files_per_batch), sink, f"{root}/checkpoint")
    return read_store(spark, store_root).select(*schemas.RAW_COLUMNS)
