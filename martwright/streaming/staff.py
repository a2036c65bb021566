"""Maintain the SCD Type 2 history of sales representatives' positions from extracts that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.model.spec import DATE, LONG, TEXT, TableSpec
from martwright.operators.history import build_history
from martwright.storage.buckets import Bucketing, partition_by_bucket, read_buckets
from martwright.storage.namespace import Draft, Namespace
from martwright.streaming.batches import start_micro_batches

_POSITION_FIELDS = {
    "person_code": LONG,
    "position_en": TEXT,
    "premises_code": LONG,
    "manager_code": LONG,
}
_PERSON_BUCKETING = Bucketing("person_code", run_length=256)

STAFF_HISTORY = partition_by_bucket(
    TableSpec(
        "staff_history",
        {**_POSITION_FIELDS, "valid_from": DATE, "valid_till": DATE},
        key=("person_code", "valid_from"),
    )
)
STAFF_SNAPSHOTS = partition_by_bucket(
    TableSpec("staff_sightings", {**_POSITION_FIELDS, "extract_date": DATE})
)


def start_staff_history(
    extracts_df: DataFrame, target: Namespace, interval: str | None = None
) -> StreamingQuery:
    """Keep ``STAFF_HISTORY`` up to date with all extract rows received so far.

    A late extract can split a version that later extracts left unchanged, so every snapshot is retained,
    and the history of each bucket affected by a batch is rebuilt from that bucket's snapshots.
    """

    def stage_batch(batch_df: DataFrame) -> list[Draft]:
        buckets = _PERSON_BUCKETING.touched_by(batch_df)
        snapshots_df = read_buckets(target, STAFF_SNAPSHOTS, buckets).unionByName(
            batch_df.select(*_POSITION_FIELDS, "extract_date")
        )
        snapshots_draft = _PERSON_BUCKETING.stage(
            target, STAFF_SNAPSHOTS, snapshots_df.distinct(), buckets
        )
        history_df = build_history(snapshots_draft.rows, ["person_code"])
        return [
            _PERSON_BUCKETING.stage(target, STAFF_HISTORY, history_df, buckets),
            snapshots_draft,
        ]

    return start_micro_batches(
        extracts_df, target, [STAFF_HISTORY, STAFF_SNAPSHOTS], stage_batch, interval
    )
