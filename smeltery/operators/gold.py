"""Gold column derivations and the strategies for merging Bronze into Gold.

==============  ================  =================================  =====================================
Writer          Inserts           Updates an existing job when       Columns preserved on update
==============  ================  =================================  =====================================
source_time     every new job     its source time is later           none
load_time       every new job     loaded after Gold's run timestamp  workspace and name
force_complete  new running jobs  it is running                      all except status
repair          every new job     its row is incomplete              workspace, name, contacts, timestamps
backfill        every new job     never
resync          every new job     its row differs and is no newer    none
==============  ================  =================================  =====================================

Prefer ``SOURCE_TIME``, as it rejects stale versions. ``RESYNC`` also corrects drift introduced by the
other writers, such as forced completions, which no later promotion or repair would detect.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from smeltery.functions import jobs
from smeltery.functions.text import concat_matching_labels
from smeltery.functions.times import micros_between, as_timestamp_ntz
from smeltery.operators.merge import (
    REPAIRED,
    UPDATED_ROW,
    incoming,
    kept,
    compute_upsert_changes,
    stored,
)
from smeltery.schemas import (
    BAND,
    CONTACTS,
    CREATED,
    DURATION,
    GOLD,
    KEY,
    LAST_LOADED,
    NAME,
    PER_CONTACT,
    REPROCESS,
    STAMP,
    STATUS,
    SUCCESS,
    TYPE,
    UPDATED,
    WORKSPACE,
)

DERIVED_COLUMN_NAMES = [column for column in GOLD.columns if column != STAMP]

# Resolves a column by name: either F.col or an accessor for one side of a join.
ColumnAccessor = Callable[[str], Column]


def derived_columns(
    job: ColumnAccessor, band: Callable[[Column], Column] = jobs.size_band
) -> dict[str, Column]:
    """Return expressions for the Gold columns that are computed from raw job fields rather than copied."""
    status, contacts = job(STATUS), job(CONTACTS)
    elapsed_micros = micros_between(job(CREATED), job(UPDATED))
    return {
        TYPE: jobs.translate_contact_type(job(TYPE)),
        STATUS: jobs.translate_status(status),
        DURATION: jobs.duration_minutes(elapsed_micros),
        PER_CONTACT: jobs.minutes_per_contact(elapsed_micros, contacts),
        SUCCESS: jobs.success_flag(status),
        BAND: band(contacts),
        REPROCESS: jobs.reprocess_flag(status),
    }


def bronze_to_gold(bronze: DataFrame) -> DataFrame:
    """Transform Bronze rows to the Gold schema, without the ``STAMP`` column. Supports streaming DataFrames."""
    return bronze.withColumns(derived_columns(col)).select(DERIVED_COLUMN_NAMES)


def missing_fields(row: ColumnAccessor) -> Column:
    """Return a Gold row's missing fields as a comma-separated string, which is empty if the row is complete."""
    return concat_matching_labels(
        {
            "duration": row(DURATION).isNull(),
            "per_contact": row(PER_CONTACT).isNull(),
            "band": row(BAND).isNull(),
            "type": row(TYPE).isNull(),
            "status": row(STATUS) == "",
        }
    )


def mismatched_columns() -> Column:
    """Return the comma-separated names of the stored columns that differ from the incoming job's derived row."""
    expected = {
        name: incoming(name) for name in DERIVED_COLUMN_NAMES if name != KEY
    } | derived_columns(incoming)
    return concat_matching_labels(
        {name: ~value.eqNullSafe(stored(name)) for name, value in expected.items()}
    )


@dataclass(frozen=True)
class GoldWriter:
    """A strategy for merging Bronze into Gold.

    ``derive`` computes a Bronze row's Gold columns. An existing job is updated if ``update_when`` is true
    for its ``incoming`` and ``stored`` rows. Columns listed in ``keeps`` retain their stored values.
    """

    name: str
    derive: Callable[[ColumnAccessor], dict[str, Column]]
    update_when: Callable[[], Column]
    keeps: tuple[str, ...] = ()
    only_status: str | None = None
    update_label: str = UPDATED_ROW

    def takes(self, job: ColumnAccessor) -> Column:
        """Return the predicate that selects the Bronze rows this writer processes."""
        return job(STATUS) == self.only_status if self.only_status else lit(True)

    def changes(
        self, bronze: DataFrame, gold: DataFrame, run_time: datetime | Column
    ) -> DataFrame:
        """Return the Gold change set. Columns are derived after the join, so only for rows that will be written."""
        return compute_upsert_changes(
            gold,
            bronze.filter(self.takes(col)),
            self.update_when(),
            computed={**self.derive(incoming), STAMP: as_timestamp_ntz(run_time)},
            on_update=kept(*self.keeps),
            update_label=self.update_label,
        )


def _completed_columns(job: ColumnAccessor) -> dict[str, Column]:
    return {
        STATUS: lit(jobs.GOLD_STATUSES[jobs.COMPLETED]),
        DURATION: lit(0).cast(GOLD.columns[DURATION]),
        PER_CONTACT: lit(0).cast(GOLD.columns[PER_CONTACT]),
        SUCCESS: lit(True),
        BAND: jobs.size_band_half_open(job(CONTACTS)),
        REPROCESS: lit(False),
    }


_derived_with_nullable_band = partial(derived_columns, band=jobs.size_band_nullable)

SOURCE_TIME = GoldWriter(
    "source_time", derived_columns, lambda: incoming(UPDATED) > stored(UPDATED)
)

LOAD_TIME = GoldWriter(
    "load_time",
    _derived_with_nullable_band,
    lambda: incoming(LAST_LOADED) > stored(STAMP),
    keeps=(WORKSPACE, NAME),
)

FORCE_COMPLETE = GoldWriter(
    "force_complete",
    _completed_columns,
    lambda: lit(True),
    keeps=tuple(column for column in GOLD.columns if column not in (KEY, STATUS)),
    only_status=jobs.PROCESSING,
)

REPAIR = GoldWriter(
    "repair",
    _derived_with_nullable_band,
    lambda: missing_fields(stored) != "",
    keeps=(WORKSPACE, NAME, CONTACTS, CREATED, UPDATED),
    update_label=REPAIRED,
)

BACKFILL = GoldWriter("backfill", _derived_with_nullable_band, lambda: lit(False))

# Never overwrite a non-null source time with null: no merge by source time could update that row again.
RESYNC = GoldWriter(
    "resync",
    derived_columns,
    lambda: (stored(UPDATED).isNull() | (incoming(UPDATED) >= stored(UPDATED)))
    & (mismatched_columns() != ""),
)

WRITERS = {
    writer.name: writer
    for writer in (SOURCE_TIME, LOAD_TIME, FORCE_COMPLETE, REPAIR, BACKFILL, RESYNC)
}
