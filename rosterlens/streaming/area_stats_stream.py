"""Area counts kept current while roster rows arrive as a stream.

Rows of a month may arrive in any number of micro-batches and out of month
order. Each batch leaves the best membership of every (month, e-mail) that it
brings, under the checkpoint. Then the months that it touches are counted
again from what all batches left for them. So a batch costs as much as its
own months, and no other month is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlens import schemas
from rosterlens.operators.labels import attach_labels, with_first_name
from rosterlens.operators.roster import DEDUP_TIE_BREAK, active_at_snapshot, keep_first_per_email
from rosterlens.plans.roster import area_stats_of
from rosterlens.warehouse import Warehouse

_KEPT = schemas.struct_of(("month", schemas.D), *[(c, schemas.S) for c in ("email", "area", *DEDUP_TIE_BREAK)])


def start_area_stats_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    output: Warehouse,
    lexicon: DataFrame,
    overrides: DataFrame,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream of roster files in ``landing``; counts go to ``output``'s area_stats.

    What a batch leaves lies in a folder of its own below the checkpoint. A
    batch that is repeated after a stop replaces that folder, so it counts
    nothing twice.
    """
    kept_path, counts_path = (f"{checkpoint.rstrip('/')}/{name}" for name in ("kept", "counts"))

    def process(batch: DataFrame, batch_id: int) -> None:
        # The rows come sorted by month from the deduplication, so a read of some months skips the rest of each file.
        keep_first_per_email(batch).write.mode("overwrite").parquet(f"{kept_path}/batch={batch_id}")
        brought = spark.read.schema(_KEPT).parquet(f"{kept_path}/batch={batch_id}")
        touched = [r["month"] for r in brought.select("month").distinct().collect()]
        if touched:
            kept = spark.read.schema(_KEPT).parquet(kept_path).where(F.col("month").isin(touched))
            people = attach_labels(with_first_name(keep_first_per_email(kept)), lexicon, overrides)
            # Counted once and stored, in two folders that batches write in turn.
            turn = f"{counts_path}/turn={batch_id % 2}"
            area_stats_of(people).write.mode("overwrite").parquet(turn)
            output.replace_months(spark.read.schema(schemas.AREA_STATS).parquet(turn), "area_stats", touched)

    stream = spark.readStream.schema(schemas.ROSTER)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = active_at_snapshot(stream.parquet(landing)).select(_KEPT.fieldNames())
    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
