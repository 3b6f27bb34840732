"""Business rules for job fields: translations, flags, metrics and size bands."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from smeltery.functions.numbers import integer_quotient
from smeltery.functions.times import MICROS_PER_MINUTE

# Status values used by the feed and Bronze.
PROCESSING = "PROCESSING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
CANCELED = "CANCELED"

# Mappings from the feed's contact types and statuses to their Gold values.
GOLD_TYPES = {"PERSON": "PESSOA", "COMPANY": "EMPRESA"}
GOLD_STATUSES = {
    PROCESSING: "EM_PROCESSAMENTO",
    COMPLETED: "CONCLUIDO",
    FAILED: "FALHOU",
    CANCELED: "CANCELADO",
}

# Size bands, in ascending order of contact count.
SMALL = "PEQUENO"
MEDIUM = "MEDIO"
LARGE = "GRANDE"
HUGE = "MUITO_GRANDE"

# Inclusive upper bound on each band's contact count, for the standard rule and the polling loader's rule.
BAND_LIMITS = {SMALL: 99, MEDIUM: 500, LARGE: 1000}
HALF_OPEN_BAND_LIMITS = {SMALL: 99, MEDIUM: 499, LARGE: 999}


def translate_contact_type(contact_type: Column) -> Column:
    """Map a contact type to its Gold value by exact match. Unmapped values and nulls are unchanged."""
    return _translate(contact_type, GOLD_TYPES)


def translate_status(status: Column) -> Column:
    """Map a status to its Gold value by exact match. Unmapped values and nulls are unchanged."""
    return _translate(status, GOLD_STATUSES)


def success_flag(raw_status: Column) -> Column:
    """Return whether the job completed, or null if the status is null."""
    return raw_status == COMPLETED


def reprocess_flag(raw_status: Column) -> Column:
    """Return whether the job failed or was cancelled, or null if the status is null."""
    return raw_status.isin(FAILED, CANCELED)


def duration_minutes(elapsed_micros: Column) -> Column:
    """Convert microseconds to minutes as decimal(10,2). The result may be negative, and is null on overflow."""
    return integer_quotient(
        elapsed_micros, lit(MICROS_PER_MINUTE // 100), precision=10, scale=2
    )


def minutes_per_contact(elapsed_micros: Column, contacts: Column) -> Column:
    """Divide the unrounded minutes by ``contacts`` as decimal(10,4). Return 0 unless ``contacts`` is positive."""
    divisor = contacts.cast("bigint") * (MICROS_PER_MINUTE // 10_000)
    quotient = integer_quotient(elapsed_micros, divisor, precision=10, scale=4)
    return when(contacts > 0, quotient).otherwise(lit(0).cast("decimal(10,4)"))


def size_band(contacts: Column) -> Column:
    """Return the standard size band. A null count maps to the largest band."""
    return _assign_size_band(contacts, BAND_LIMITS)


def size_band_nullable(contacts: Column) -> Column:
    """Return the standard size band, or null if the count is null."""
    return when(contacts.isNotNull(), size_band(contacts))


def size_band_half_open(contacts: Column) -> Column:
    """Return the polling loader's size band, where counts of exactly 500 and 1000 fall in the next band up."""
    return _assign_size_band(contacts, HALF_OPEN_BAND_LIMITS)


def _translate(value: Column, mapping: Mapping[str, str]) -> Column:
    return coalesce(
        *(when(value == source, target) for source, target in mapping.items()), value
    )


def _assign_size_band(contacts: Column, limits: Mapping[str, int]) -> Column:
    return coalesce(
        *(when(contacts <= upper_bound, band) for band, upper_bound in limits.items()),
        lit(HUGE),
    )
