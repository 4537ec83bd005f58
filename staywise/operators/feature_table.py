"""A persisted subscriber feature table, updated incrementally from new events."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.operators.activity import Activity
from staywise.operators.joins import lookup_join
from staywise.sources.scratch import StagingWorkspace, stage
from staywise.sources.store import Transaction, TableStore

_HISTORY = "history"
_MAX_KEY_BYTES = 128 * 2**20
_KEY_OVERHEAD_BYTES = 64


class FeatureTable:
    """Stores features alongside their partial aggregates so that old events never need reprocessing."""

    def __init__(self, store: TableStore, activity: Activity):
        self.store = store
        self.activity = activity

    def merge(self, events_df: DataFrame, update_name: str) -> None:
        """Merge a named delivery of events idempotently. An already applied ``update_name`` is a no-op."""
        if not self.store.has_applied(update_name):
            with self.store.change(update_name) as txn:
                self.add_events(txn, events_df)

    def merge_since(self, events_df: DataFrame, start_date: dt.date) -> None:
        """Merge new loads, identified by ``loaded_at``, that are on or after ``start_date`` (UTC) or have no timestamp.

        The first call backfills the table from all earlier events. Raises ``ValueError`` if a later call overlaps
        the backfill or a merged load's row count has changed, since new rows would be indistinguishable from old ones.
        """
        is_history = F.col("loaded_at") < dt.datetime.combine(
            start_date, dt.time(), dt.UTC
        )
        if self.store.has_applied(_HISTORY, start_date.toordinal() + 1):
            raise ValueError(f"The table's history reaches beyond {start_date}")
        if not self.store.has_applied(_HISTORY):
            with self.store.change(_HISTORY, start_date.toordinal()) as txn:
                self.add_events(txn, events_df.filter(is_history))
        self._merge_new_loads(
            events_df.filter(~is_history | F.col("loaded_at").isNull())
        )

    def _merge_new_loads(self, events_df: DataFrame) -> None:
        # Wrap the timestamp in a struct to make the join key null-safe.
        events_df = events_df.withColumn("load", F.struct("loaded_at"))
        loads_df = events_df.groupBy("load").agg(F.count("*").alias("rows"))
        if self.store.has_table("loads"):
            merged_loads_df = self.store.read("loads").withColumnRenamed(
                "rows", "merged_rows"
            )
            comparison_df = stage(loads_df.join(merged_loads_df, "load", "left"))
            if (
                changed_load := comparison_df.filter("rows != merged_rows")
                .selectExpr("string(load.loaded_at)")
                .first()
            ):
                raise ValueError(
                    f"The load of {changed_load[0]} has changed since its merge; give new rows as a delivery"
                )
            loads_df = comparison_df.filter("merged_rows IS NULL").drop("merged_rows")
            if loads_df.isEmpty():
                return
            events_df = lookup_join(
                events_df, loads_df, ["load"], "struct(*)", "left_semi"
            )
        with self.store.change() as txn:
            txn.append("loads", loads_df)
            self.add_events(txn, events_df)

    def add_events(self, txn: Transaction, events_df: DataFrame) -> None:
        """Upsert partial aggregates and features within ``txn``, only for subscribers with new events.

        If their keys are small enough, they are broadcast to filter the scan, so no other stored rows are shuffled.
        """
        activity = _with_commit_tracking(self.activity, txn.commit_no)
        partials_df = activity.merge(activity.per_event(events_df))
        with StagingWorkspace(events_df.sparkSession) as workspace:
            if self.store.has_table("partials"):
                partials_df = workspace.stage(partials_df)
                keys_df = partials_df.select("msno").distinct()
                (key_bytes,) = keys_df.agg(
                    F.sum(F.octet_length("msno") + _KEY_OVERHEAD_BYTES)
                ).first()
                stored_df = self.store.read(
                    "partials",
                    (
                        F.broadcast(keys_df)
                        if (key_bytes or 0) <= _MAX_KEY_BYTES
                        else keys_df
                    ),
                )
                partials_df = activity.merge(partials_df.unionByName(stored_df))
            partials_df = txn.upsert("partials", partials_df, ["msno", "slot"])
        txn.upsert("features", activity.finish(partials_df), ["msno"])

    def features(self) -> DataFrame:
        """Return the current features, one row per subscriber."""
        return self.store.read("features").select("msno", *self.activity.features)

    def features_with_changes(self) -> DataFrame:
        """Return the features with ``change_kind``: inserted, updated or unchanged by the latest merge."""
        change_kind = (
            F.when(F.col("first_commit") == self.store.commit_no, "inserted")
            .when(F.col("last_commit") == self.store.commit_no, "updated")
            .otherwise("unchanged")
        )
        return self.store.read("features").select(
            "msno", change_kind.alias("change_kind"), *self.activity.features
        )


def _with_commit_tracking(activity: Activity, commit_no: int) -> Activity:
    """Return a copy of ``activity`` with features for the first and last commit that added a subscriber's events."""
    return replace(
        activity,
        contributions={
            **activity.contributions,
            "first_commit": str(commit_no),
            "last_commit": str(commit_no),
        },
        merged_by={**activity.merged_by, "first_commit": "min", "last_commit": "max"},
        features={
            **activity.features,
            "first_commit": "min(first_commit)",
            "last_commit": "max(last_commit)",
        },
    )
