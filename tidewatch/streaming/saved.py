"""State checkpoints on shared storage, written to a ``batch=<id>`` folder after each step."""

import json
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewatch.sinks.streams import run_concurrently
from tidewatch.storage import Folder, FolderTracker
from tidewatch.streaming.carry import BatchState, StateContents, StateSlot

MANIFEST = "manifest.json"
# Keyed state is saved as delta layers of the keys each step touched. At this limit, a full snapshot is written.
MAX_LAYERS = 16


class StateCheckpoint:
    """Saves and restores state between steps.

    ``step`` is the ID of the last completed step, if any. ``has_ended`` is true if no further steps are allowed.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._own = FolderTracker()
        self._superseded: set[int] = set()
        self.step = max(folder.numbers("batch"), default=None)
        manifest = (
            {}
            if self.step is None
            else json.loads(self._at(self.step).read_text(MANIFEST))
        )
        self.has_ended: bool = manifest.get("has_ended", False)
        self._slots: dict[str, dict[str, Any]] = manifest.get("slots", {})

    def load(self, spark: SparkSession) -> dict[str, StateContents]:
        return {
            name: StateContents(self._read(spark, name), entry["value"])
            for name, entry in self._slots.items()
        }

    def save(
        self,
        state: BatchState,
        has_ended: bool,
        output_writes: Sequence[Callable[[], None]],
    ) -> None:
        """Write the outputs and state concurrently, then commit the checkpoint to complete the step."""
        step_id = state.batch_id
        slots = {} if has_ended else state.slots
        entries = {
            name: self._describe(name, slot, step_id) for name, slot in slots.items()
        }
        with self._own.publish(self._at(step_id)) as staging_dir:
            state_writes = [
                partial(
                    staging_dir.write_text,
                    MANIFEST,
                    json.dumps({"has_ended": has_ended, "slots": entries}),
                )
            ]
            for name, slot in slots.items():
                if slot.kept.rows is not None:
                    state_df = (
                        slot.changes
                        if len(entries[name]["layers"]) > 1
                        else slot.kept.rows
                    )
                    state_writes.append(
                        partial(state_df.write.parquet, (staging_dir / name).path)
                    )
            run_concurrently(self._folder.spark, [*output_writes, *state_writes])

        previously_referenced = self._needed()
        self.step, self.has_ended, self._slots = step_id, has_ended, entries
        for superseded_id in self._superseded:
            self._own.discard(self._at(superseded_id))
        self._superseded = previously_referenced - self._needed()

    def _at(self, step_id: int) -> Folder:
        return self._folder / f"batch={step_id}"

    def _needed(self) -> set[int]:
        return {
            self.step,
            *(layer for entry in self._slots.values() for layer in entry["layers"]),
        } - {None}

    def _describe(self, name: str, slot: StateSlot, step_id: int) -> dict[str, Any]:
        if slot.kept.rows is None:
            return {"value": slot.kept.value, "layers": []}
        previous_layers = (
            self._slots[name]["layers"] if slot.changes is not None else []
        )
        layers = (
            [*previous_layers, step_id]
            if len(previous_layers) < MAX_LAYERS
            else [step_id]
        )
        return {
            "value": slot.kept.value,
            "layers": layers,
            "keys": slot.keys,
            "schema": slot.kept.rows.schema.json(),
        }

    def _read(self, spark: SparkSession, name: str) -> DataFrame | None:
        entry = self._slots[name]
        if not entry["layers"]:
            return None
        reader = spark.read.schema(StructType.fromJson(json.loads(entry["schema"])))
        # Use a single scan: one per layer would duplicate every join, and each task would report metrics for them all.
        state_df = reader.parquet(
            *((self._at(layer) / name).path for layer in entry["layers"])
        )
        if len(entry["layers"]) == 1:
            return state_df
        path_suffix = F.substring_index(
            state_df.metadataColumn("_metadata")["file_path"], "/batch=", -1
        )
        versioned_df = state_df.withColumn(
            "_layer", F.substring_index(path_suffix, "/", 1).cast("long")
        )
        # Spark pushes key filters below this window, so only the keys that a step needs are compared.
        latest_layer = F.max("_layer").over(Window.partitionBy(*entry["keys"]))
        return (
            versioned_df.withColumn("_newest", latest_layer)
            .filter("_layer = _newest")
            .drop("_layer", "_newest")
        )
