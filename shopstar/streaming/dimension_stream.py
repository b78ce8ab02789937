"""The user feed applied as a stream of upserts to the user dimension.

Each micro-batch holds whole extraction runs. Runs already applied are
filtered out first (the applied run ids are recorded with each publish),
so replaying a micro-batch after a restart changes nothing. The rest is
folded into one cleaned row per id (earliest and latest versions within the
micro-batch) and merged with the batch upsert rules: matched ids update
email, city and phone; new ids get keys after the current maximum, in order
of (first run, id). Each merge publishes a new version of the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopstar.operators.dimensions import DIM_USER_COLUMNS, user_rows_wide
from shopstar.storage.warehouse import DIM_USER_DDL, WarehouseStore, upsert

USER_UPDATES = ["email", "city", "phone"]


class UserUpserter:
    def __init__(self, store: WarehouseStore):
        self.store = store
        if not store.exists("dim_user"):
            store.publish("dim_user", store.spark.createDataFrame([], DIM_USER_DDL))

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        applied = self.store.recorded_batches("dim_user_runs")
        pending = batch.join(applied, "batch_id", "left_anti").persist()
        runs = [r["batch_id"] for r in pending.select("batch_id").distinct().collect()]  # run ids only
        if runs:
            staged = self.store.stage("dim_user_stream", user_rows_wide(pending))
            merged = upsert(self.store.read("dim_user"), staged, "user_id", "user_key", USER_UPDATES,
                            ["first_batch_id", "user_id"])
            merged = self.store.stage("dim_user_merge", merged)
            with self.store.together():
                self.store.publish("dim_user", merged.select(*DIM_USER_COLUMNS))
                self.store.record_batches("dim_user_runs", sorted(runs))
        pending.unpersist()

    def read(self) -> DataFrame:
        return self.store.read("dim_user")


def start_user_upserts(users_stream: DataFrame, store: WarehouseStore, checkpoint: str,
                       available_now: bool = True) -> tuple[StreamingQuery, UserUpserter]:
    upserter = UserUpserter(store)
    writer = users_stream.writeStream.foreachBatch(upserter).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), upserter
