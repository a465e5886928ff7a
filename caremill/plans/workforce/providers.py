"""Provider attributes derived from the staff table, where a provider may have zero or more employment records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, lit, max_by, when

from caremill.functions import text, times
from caremill.functions.base import ColumnOrName, or_default
from caremill.operators.joins import lookup

ACTIVE_STATE = "1"
INACTIVE_STATES = ("2", "3")
ACTIVE = "ACTIVO"
INACTIVE = "INACTIVO"
EXTERNAL = "EXTERNO"

# A provider with at most this many completed months of employment is a new hire.
NEW_HIRE_MONTHS = 4

# A job title is clinical if it contains any of these substrings.
CLINICAL_TITLES = (
    "ENFERMERA ASISTENCIAL",
    "MEDICO GENERAL",
    "NUTRICIONISTA",
    "PSICOLOG",
    "QUIMICA FARMACEUTICA",
    "REUMATOLOG",
    "PEDIATRA",
    "DERMATOLOG",
    "GINECOOBSTETRA",
    "INTERNISTA",
    "PSIQUIATRA",
)

_DEFAULT_EXTERNAL_COLUMNS = ("provider_status", "provider_site", "provider_title")


def build_provider_profiles(staff: DataFrame) -> DataFrame:
    """Return one row per provider, with status derived from all their records and other columns from the latest."""
    state = col("state")
    status = when(bool_or(state == ACTIVE_STATE), ACTIVE).when(
        bool_or(state.isNull() | state.isin(*INACTIVE_STATES)), INACTIVE
    )
    profile_exprs = {
        name: col(name) for name in ("state", "site", "title", "email", "hired_on")
    }
    profile_exprs["full_name"] = text.full_name("first_names", "last_names")
    return staff.groupBy("provider_id").agg(
        status.alias("provider_status"),
        *(
            max_by(expr, "staff_id").alias(f"provider_{name}")
            for name, expr in profile_exprs.items()
        ),
    )


def get_current_positions(staff: DataFrame) -> DataFrame:
    """Return each provider's current site and title."""
    return build_provider_profiles(staff).select(
        "provider_id", "provider_site", "provider_title"
    )


def join_provider_profile(
    df: DataFrame, provider_profiles: DataFrame, *columns: str
) -> DataFrame:
    """Join :func:`build_provider_profiles` columns on ``provider_id``. Status, site and title default to external."""
    defaults = {name: EXTERNAL for name in columns if name in _DEFAULT_EXTERNAL_COLUMNS}
    return lookup(
        df, provider_profiles.select("provider_id", *columns), "provider_id", defaults
    )


def tenure_months(hired_on: ColumnOrName, as_of_date: Column) -> Column:
    """Return completed months of employment, or 0 if the hire date is null or after ``as_of_date``."""
    return greatest(times.completed_months(hired_on, as_of_date), lit(0))


def tenure_flag(months: Column) -> Column:
    """Return 1 for a new hire and 2 for an established provider."""
    return when(months <= NEW_HIRE_MONTHS, 1).otherwise(2)


def directory(encounters: DataFrame, staff: DataFrame, as_of_date: date) -> DataFrame:
    """Return every provider in ``encounters`` with status, name, site, title and tenure as of ``as_of_date``."""
    providers_df = (
        encounters.select("provider_id")
        .dropna()
        .distinct()
        .join(build_provider_profiles(staff), "provider_id", "left")
    )
    months = tenure_months("provider_hired_on", lit(as_of_date))
    return providers_df.select(
        "provider_id",
        or_default("provider_status", EXTERNAL).alias("status"),
        col("provider_full_name").alias("full_name"),
        or_default("provider_site", EXTERNAL).alias("site"),
        or_default("provider_title", EXTERNAL).alias("title"),
        months.alias("tenure_months"),
        tenure_flag(months).alias("tenure_flag"),
    )


def compute_clinical_activity(staff: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return each employment record with a clinical title, with the provider's service count and last service time."""
    clinical_df = staff.filter(text.contains_any("title", CLINICAL_TITLES))
    activity_df = encounters.groupBy("provider_id").agg(
        count("*").alias("services"), F.max("ts").alias("last_service_at")
    )
    employment_df = clinical_df.select(
        "staff_id", "provider_id", "title", "site", "state"
    )
    return lookup(employment_df, activity_df, "provider_id", {"services": 0})
