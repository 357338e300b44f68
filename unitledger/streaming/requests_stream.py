"""The request log processed as a stream, in arrival order, against the live register.

Each micro-batch keeps the first arrival of every id not seen in an earlier
batch (the earliest within the batch) and quarantines repeats and unknown
operations. It replays the rest in (received_at, request_id) order, starting
from the unit state the previous batch left, and writes its outcomes, its new
ids, the new state and the live stock report before committing. The report
moves by the free-count changes of the rows the batch touched, so a batch
never rescans the register.

Files may arrive out of order. A batch with rows older than the newest one already
processed takes back the batches it overlaps and processes their rows together
with its own, so the result does not depend on how the stream was cut.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from unitledger import schemas as S
from unitledger.functions.labels import FREE
from unitledger.functions.text import utc_hour_start
from unitledger.operators import replay as RP
from unitledger.operators.requests import OPS, normalized_op
from unitledger.plans.replay import replay_requests
from unitledger.plans.reports import stock_statistics
from unitledger.session import new_work_dir, written, written_once
from unitledger.sources.register import Register, read_register
from unitledger.streaming.runner import CommitLog, read_stream, run_until_caught_up

# What a batch wrote, the latest (received_at, request_id) in it, and the batch whose state it went on from.
LIVE_FIELDS = ("rows", "outcomes", "overlay", "seen", "quarantine", "report", "newest", "after")


@dataclass(frozen=True)
class LiveRequests:
    outcomes: DataFrame  # issue_equipment columns + received_at, one row per processed request
    units: DataFrame  # the live unit table after the last committed batch
    quarantine: DataFrame  # (request_id, op, received_at, reason) for repeats and unknown operations
    report: DataFrame  # stock statistics over the live unit table


def standing(entries: list[Row]) -> list[Row]:
    """The batches that make up the current state, oldest first; those taken back are left out."""
    by_id = {str(e.batch_id): e for e in entries}
    found = entries[-1:]
    while found and found[-1].after in by_id:
        found.append(by_id[found[-1].after])
    return found[::-1]


def _place(newest: str) -> tuple[int, ...]:
    """The (received_at in microseconds, request_id) that a commit names."""
    return tuple(int(x) for x in newest.split())


def process_request_batch(spark: SparkSession, reg: Register, batch: DataFrame, batch_id: int,
                          log: CommitLog) -> None:
    if log.committed(batch_id):
        return
    entries = standing(log.entries())
    out = log.new_folder(batch_id)
    rows_path = f"{out}/arrived"
    arrived = written(batch, rows_path)
    place = F.struct(F.unix_micros("received_at"), "request_id")
    oldest, last = arrived.agg(F.min(place), F.max(place)).first()
    newest = max(_place(entries[-1].newest) if entries else (), tuple(last or ()))
    overlapped = []
    while oldest and entries and _place(entries[-1].newest) >= tuple(oldest):
        overlapped.append(entries.pop().rows)
    if overlapped:
        rows_path = f"{out}/arrived_again"
        arrived = written(arrived.unionByName(spark.read.schema(arrived.schema).parquet(*overlapped)), rows_path)
    prev = entries[-1] if entries else None
    rows = arrived
    # Ids of earlier batches: one append-only file set per batch, read together, never rewritten.
    if entries:
        seen = spark.read.parquet(*[e.seen for e in entries])
        earlier = rows.join(seen, "request_id", "left_semi")
        fresh = rows.join(seen, "request_id", "left_anti")
    else:
        earlier, fresh = rows.limit(0), rows
    # The first arrival of an id is its smallest (received_at, op, employee_id, requested_at, ids) row, NULLs
    # first: a partial minimum per id, so an id sent very many times spreads over tasks like any other key.
    # The ids travel as text, which also puts NULL and lists in order.
    order = ["received_at", "op", "employee_id", "requested_at"]
    first = written(
        fresh.groupBy("request_id").agg(
            F.min(F.struct(*order, F.to_json("property_ids").alias("ids_text"))).alias("f"), F.count(F.lit(1)).alias("copies")
        ).select("request_id", *[f"f.{c}" for c in order], F.from_json("f.ids_text", "array<bigint>").alias("property_ids"), "copies"),
        f"{out}/first",
    ).withColumn("op_norm", normalized_op(F.col("op")))
    # Few ids come several times, as a rule. Once those are written, only their rows are looked at again.
    repeated = written(
        first.where("copies > 1").select("request_id", F.col("op").alias("first_op"), F.col("received_at").alias("first_at")), f"{out}/repeated"
    )
    same = ["request_id", "op", "received_at", "first_op", "first_at"]
    arrivals = fresh.select(*same[:3]).join(repeated, "request_id").groupBy(*same).agg(F.count(F.lit(1)).cast("int").alias("n"))
    is_first = F.col("op").eqNullSafe(F.col("first_op")) & F.col("received_at").eqNullSafe(F.col("first_at"))
    repeats = arrivals.select(
        *same[:3], F.lit("repeat").alias("reason"),
        F.explode(F.array_repeat(F.lit(1), F.when(is_first, F.col("n") - 1).otherwise(F.col("n")))).alias("_copy"),
    ).drop("_copy")
    known_op = F.coalesce(F.col("op_norm").isin(*OPS), F.lit(False))
    quarantine = (
        earlier.select("request_id", "op", "received_at", F.lit("repeat").alias("reason"))
        .unionByName(repeats)
        .unionByName(first.where(~known_op).select("request_id", "op", "received_at",
                                                   F.lit("bad_op").alias("reason")))
    )
    quarantine.write.parquet(f"{out}/quarantine")
    first.select("request_id").write.parquet(f"{out}/seen")
    processed = first.where(known_op).select(
        "request_id", F.col("op_norm").alias("op"), "employee_id", "property_ids", "requested_at", "received_at"
    )
    rr = replay_requests(
        spark, reg, processed, f"{out}/replay", order_key=F.unix_micros("received_at"),
        initial_overlay=prev.overlay if prev else None, write_units=False, record=(),
    )
    overlay = written(rr.overlay, f"{out}/overlay")
    rr.outcomes.join(processed.select("request_id", "received_at"), "request_id").write.parquet(f"{out}/outcomes")
    before = spark.read.parquet(prev.report) if prev else stock_statistics(reg)
    prev_overlay = spark.read.parquet(prev.overlay) if prev else None
    updated_report(before, free_count_changes(prev_overlay, overlay)).write.parquet(f"{out}/report")
    log.record(
        batch_id,
        rows=rows_path,
        newest=" ".join(map(str, newest)),
        after=str(prev.batch_id) if prev else "",
        outcomes=f"{out}/outcomes",
        overlay=f"{out}/overlay",
        seen=f"{out}/seen",
        quarantine=f"{out}/quarantine",
        report=f"{out}/report",
    )


def free_count_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """(equp, delta): change of free units per title between two overlays of the same unit table.

    Changed slots come with the titles of their register rows, so the register itself is not read, and a batch
    costs in proportion to what was changed.
    """
    if before is None:
        changed = after.withColumn("old_state", F.col("init_state"))
    else:
        b = before.select(*RP.SLOT_KEY, F.col("state").alias("b_state"), F.lit(True).alias("b_hit"))
        changed = after.join(b, [after[c].eqNullSafe(b[c]) for c in RP.SLOT_KEY], "left").select(
            "titles", after["state"], F.when(F.col("b_hit"), F.col("b_state")).otherwise(after["init_state"]).alias("old_state")
        )
    now, earlier = (F.coalesce(F.col(c) == FREE, F.lit(False)).cast("long") for c in ("state", "old_state"))
    moves = changed.select("titles", (now - earlier).alias("step")).where("step != 0")
    return moves.select(F.explode("titles").alias("equp"), "step").groupBy("equp").agg(F.sum("step").alias("delta"))


def updated_report(report: DataFrame, changes: DataFrame) -> DataFrame:
    """Stock statistics with free counts moved by ``changes``; totals never change."""
    d = changes.select(F.col("equp").alias("d_equp"), "delta")
    j = report.join(d, report["equp"].eqNullSafe(d["d_equp"]), "left")
    free = (F.col("free_cnt") + F.coalesce(F.col("delta"), F.lit(0))).cast("long")
    return j.select("equp", "total_cnt", free.alias("free_cnt"), (F.col("total_cnt") - free).alias("busy_cnt"))


def live_requests(spark: SparkSession, reg: Register, stream: DataFrame, work_dir: str, write_units: bool = True) -> LiveRequests:
    """Process the request stream until caught up; restartable from ``work_dir``.

    The unit table is written once per run, in the folder ``units`` beside the overlay of the last commit, unless
    ``write_units`` is off.
    """
    log = CommitLog(spark, work_dir, LIVE_FIELDS)
    run_until_caught_up(stream, lambda b, i: process_request_batch(spark, reg, b, i, log), log)
    entries = standing(log.entries())
    outcomes = spark.read.parquet(*[e.outcomes for e in entries])
    quarantine = spark.read.parquet(*[e.quarantine for e in entries])
    overlay = spark.read.parquet(entries[-1].overlay)
    units = RP.apply_overlay(reg.units, overlay)
    if write_units:
        units = written_once(units, entries[-1].overlay.removesuffix("overlay") + "units")
    return LiveRequests(outcomes, units, quarantine, spark.read.parquet(entries[-1].report))


def _live(spark: SparkSession, base: str, run_folder: str | None, write_units: bool = True) -> LiveRequests:
    return live_requests(spark, read_register(spark, base), read_stream(spark, base, S.REQUESTS),
                         run_folder or new_work_dir(spark, "live_requests"), write_units)


def live_request_processing_job(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    return _live(spark, base, run_folder).outcomes


def live_register_state_job(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    return _live(spark, base, run_folder).units


def free_stock_stream_job(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    return _live(spark, base, run_folder, write_units=False).report


def request_volume_hourly(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Requests and raw rows per (UTC hour of requested_at, operation); late rows reopen their hour.

    The stream keeps one running count per (hour, op, request_id); each batch
    writes the keys it updated, and the report takes the latest count per key.
    """
    keyed = (
        stream.withColumn("op", normalized_op(F.col("op")))
        .where(F.col("op").isin(*OPS))
        .groupBy(utc_hour_start(F.col("requested_at")).alias("window_start"), "op", "request_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    log = CommitLog(spark, work_dir, ("counts",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        out = log.new_folder(batch_id)
        batch.withColumn("_batch", F.lit(batch_id)).write.parquet(out)
        log.record(batch_id, counts=out)

    run_until_caught_up(keyed, handle, log, output_mode="update")
    paths = [e.counts for e in log.entries()]
    counts = spark.read.parquet(*paths)
    latest = counts.groupBy("window_start", "op", "request_id").agg(F.max_by("rows", "_batch").alias("rows"))
    return latest.groupBy("window_start", "op").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("rows").cast("long").alias("rows")
    )


def request_volume_hourly_job(spark: SparkSession, base: str, run_folder: str | None = None) -> DataFrame:
    return request_volume_hourly(spark, read_stream(spark, base, S.REQUESTS),
                                 run_folder or new_work_dir(spark, "request_volume"))
