"""Operator state passed from one micro-batch to the next.

Order-dependent operators are implemented once, as batch transformations. To run on a stream they
take a ``BatchState`` and request a slot holding the minimal state they need from earlier rows:
the last row per key, open window aggregates, the maximum timestamp seen. With the default,
``NO_STATE``, the DataFrame is treated as the complete input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import END_OF_TIME, instant
from tidewatch.plans.groups import null_safe_join
from tidewatch.storage import persist

FROM_STATE_COL = "_carried"


class SettingsChangedError(ValueError):
    """A job was resumed with settings that are incompatible with its saved state."""


@dataclass
class StateContents:
    """State data: a DataFrame, a small JSON-serializable value, or both."""

    rows: DataFrame | None = None
    value: Any = None


@dataclass
class StateSlot:
    """One operator's state: ``earlier`` comes from the previous micro-batch and ``kept`` is saved for the next."""

    earlier: StateContents
    kept: StateContents = field(default_factory=StateContents)
    in_backlog: bool = False
    # Used after ``narrow_to``: the key columns, the state rows of all other keys, and the updated part of ``kept``.
    keys: Sequence[str] = ()
    untouched: DataFrame | None = None
    changes: DataFrame | None = None

    def narrow_to(self, df: DataFrame, keys: Sequence[str]) -> StateSlot:
        """Restrict the slot to the keys in ``df``, each of which must retain a state row. Other keys are unchanged."""
        if keys and self.earlier.rows is not None:
            batch_keys_df = df.select(*keys).distinct()
            state_df = self.earlier.rows
            if self.in_backlog:
                # Step count and keys per step both grow with the backlog, so broadcast cost would be quadratic.
                batch_keys_df = batch_keys_df.hint("merge")
            self.earlier = StateContents(
                null_safe_join(state_df, batch_keys_df, keys, "semi"),
                self.earlier.value,
            )
            self.keys, self.untouched = keys, null_safe_join(
                state_df, batch_keys_df, keys, "anti"
            )
        return self

    def union(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the previous state rows, filling missing columns with null."""
        return (
            df
            if self.earlier.rows is None
            else df.unionByName(self.earlier.rows, allowMissingColumns=True)
        )

    def prepend(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the previous state rows, flagging the state rows in ``FROM_STATE_COL``."""
        return self.union(df.withColumn(FROM_STATE_COL, F.lit(False))).withColumn(
            FROM_STATE_COL, F.col(FROM_STATE_COL).isNull()
        )

    def keep(self, df: DataFrame) -> None:
        """Set ``df`` as the state for the next micro-batch, replacing the previous state rows."""
        self.kept.rows = df.drop(FROM_STATE_COL)
        if self.untouched is not None:
            self.changes, self.kept.rows = self.kept.rows, self.kept.rows.unionByName(
                self.untouched
            )

    def raise_to(self, df: DataFrame, value: Column) -> int | None:
        """Update and return the running maximum of the integer ``value`` over ``df`` and all earlier micro-batches."""
        candidates = (self.earlier.value, df.agg(F.max(value)).first()[0])
        self.kept.value = max(
            (candidate for candidate in candidates if candidate is not None),
            default=None,
        )
        return self.kept.value


class ClockProgress(NamedTuple):
    """The clock time before and after a micro-batch. ``before`` is initially null."""

    before: Column
    after: Column


class BatchState:
    """The state slots of one micro-batch. ``final`` marks the end of input, so no state needs to be saved.

    ``in_backlog`` indicates that the batch is one of several ranges of a large backlog.
    """

    def __init__(
        self,
        previous: Mapping[str, StateContents],
        final: bool = False,
        batch_id: int = 0,
        in_backlog: bool = False,
    ) -> None:
        self.final = final
        self.batch_id = batch_id
        self.slots: dict[str, StateSlot] = {}
        self._earlier = previous
        self._in_backlog = in_backlog
        self._cached: list[DataFrame] = []

    def slot(self, operator: str) -> StateSlot:
        """Allocate the next slot for ``operator``. Every micro-batch must request slots in the same order."""
        name = f"{operator}-{sum(slot_name.rpartition('-')[0] == operator for slot_name in self.slots)}"
        self.slots[name] = StateSlot(
            self._earlier.get(name, StateContents()), in_backlog=self._in_backlog
        )
        return self.slots[name]

    def pin(self, **durations: timedelta) -> None:
        """Record ``durations`` and raise ``SettingsChangedError`` if earlier micro-batches used different ones."""
        slot = self.slot("settings")
        slot.kept.value = {name: str(duration) for name, duration in durations.items()}
        if slot.earlier.value not in (None, slot.kept.value):
            raise SettingsChangedError(
                f"The saved state is for {slot.earlier.value}, not {slot.kept.value}."
            )

    def latest(self, df: DataFrame, time_col: str) -> int | None:
        """Return the maximum ``time_col`` over this and all earlier micro-batches, in epoch microseconds."""
        return self.slot("clock").raise_to(df, F.unix_micros(time_col))

    def progress(self, df: DataFrame, time_col: str) -> ClockProgress:
        """Return the maximum ``time_col`` before and after ``df``. The final batch advances it to ``END_OF_TIME``."""
        slot = self.slot("clock")
        after = (
            END_OF_TIME if self.final else slot.raise_to(df, F.unix_micros(time_col))
        )
        return ClockProgress(instant(slot.earlier.value), instant(after))

    def reuse(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the micro-batch completes, for use by multiple outputs."""
        self._cached.append(persist(df))
        return df

    def reuse_for_keeping(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame used by one output and the state. Skipped in the final batch, which needs no new state."""
        return df if self.final else self.reuse(df)

    def close(self) -> None:
        for df in reversed(self._cached):
            df.unpersist()


class _NoState(BatchState):
    def __init__(self) -> None:
        super().__init__({}, final=True)

    def slot(self, operator: str) -> StateSlot:
        return StateSlot(StateContents())

    def reuse(self, df: DataFrame) -> DataFrame:
        return df


NO_STATE = _NoState()


def drop_state_rows(df: DataFrame) -> DataFrame:
    """Drop the state rows and the flag column added by ``StateSlot.prepend``."""
    return df.filter(~F.col(FROM_STATE_COL)).drop(FROM_STATE_COL)
