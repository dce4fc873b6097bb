"""The dataset graph, from raw exports to marts, as lazily built DataFrames.

::

    employees  -> stg_employees  -> int_employee_metrics  -+
    surveys    -> stg_engagement -> int_engagement_metrics -+-> mrt_employee_360 -> cohorts, models
    training   -> stg_training   -> int_training_summary  -+
                  int_employee_metrics + int_engagement_metrics -> mrt_turnover_analysis
    applicants -> stg_recruitment -> mrt_recruitment_funnel

:class:`Warehouse` builds each dataset once per instance and hands out the
same DataFrame to every consumer, so a job that uses several marts shares one
plan for their common inputs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens import DEFAULT_AS_OF, schemas
from tenurelens.functions import dates
from tenurelens.operators import cleaning, marts, metrics, staging
from tenurelens.sources import raw
from tenurelens.sources.versions import latest_version


class Warehouse:
    """Staged, intermediate and mart datasets over one folder of raw exports.

    Staging stops at date text that it can't read, except in the tables
    listed in ``without_unreadable``: there, such lines are left out.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of: dt.date | str = DEFAULT_AS_OF,
        without_unreadable: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.source_dir = latest_version(spark, source_dir)
        self.as_of = as_of
        self.without_unreadable = without_unreadable

    def raw(self, table: str) -> DataFrame:
        lines = raw.read_export(self.spark, self.source_dir, table)
        return lines.where(~cleaning.unreadable_date(lines, table)) if table in self.without_unreadable else lines

    @cached_property
    def stg_employees(self) -> DataFrame:
        return staging.stg_employees(self.raw(schemas.EMPLOYEES), self.as_of)

    @cached_property
    def stg_engagement(self) -> DataFrame:
        return staging.stg_engagement(self.raw(schemas.SURVEYS))

    @cached_property
    def stg_training(self) -> DataFrame:
        return staging.stg_training(self.raw(schemas.TRAINING))

    @cached_property
    def stg_recruitment(self) -> DataFrame:
        return staging.stg_recruitment(self.raw(schemas.APPLICANTS), self.as_of)

    @cached_property
    def int_employee_metrics(self) -> DataFrame:
        return metrics.int_employee_metrics(self.stg_employees)

    @cached_property
    def int_engagement_metrics(self) -> DataFrame:
        return metrics.int_engagement_metrics(self.stg_engagement)

    @cached_property
    def int_training_summary(self) -> DataFrame:
        return metrics.int_training_summary(self.stg_training, self.as_of)

    @cached_property
    def mrt_employee_360(self) -> DataFrame:
        return marts.mrt_employee_360(
            self.int_employee_metrics, self.int_engagement_metrics, self.int_training_summary
        )

    @cached_property
    def joined_employees(self) -> DataFrame:
        return marts.joined_employees(self.int_employee_metrics, self.int_engagement_metrics, self.int_training_summary)

    def use_summary(self, name: str, summary: DataFrame) -> None:
        """Build what depends on one of the :attr:`SUMMARIES` from a stored copy of it from now on."""
        self.__dict__[name] = summary

    def use_joined(self, joined: DataFrame) -> None:
        """Build the employee marts from a stored copy of :attr:`joined_employees` from now on."""
        self.use_profile(marts.employee_profile(joined))
        self.__dict__["mrt_turnover_analysis"] = marts.turnover_details(joined)

    def use_profile(self, profile: DataFrame) -> None:
        """Build what depends on the profile from a stored copy of it from now on."""
        self.__dict__["mrt_employee_360"] = profile
        self.__dict__.pop("mrt_cohort_analysis", None)

    @cached_property
    def mrt_turnover_analysis(self) -> DataFrame:
        return marts.mrt_turnover_analysis(self.int_employee_metrics, self.int_engagement_metrics)

    @cached_property
    def mrt_recruitment_funnel(self) -> DataFrame:
        return marts.mrt_recruitment_funnel(self.stg_recruitment)

    @cached_property
    def mrt_cohort_analysis(self) -> DataFrame:
        return marts.mrt_cohort_analysis(self.mrt_employee_360)

    STAGED = ("stg_employees", "stg_engagement", "stg_training", "stg_recruitment")
    INTERMEDIATE = ("int_employee_metrics", "int_engagement_metrics", "int_training_summary")
    #: Intermediate datasets with a row per employee id, from all of their answers or trainings.
    SUMMARIES = ("int_engagement_metrics", "int_training_summary")
    MARTS = ("mrt_employee_360", "mrt_turnover_analysis", "mrt_recruitment_funnel", "mrt_cohort_analysis")

    def dataset(self, name: str) -> DataFrame:
        if name not in self.STAGED + self.INTERMEDIATE + self.MARTS:
            raise KeyError(name)
        return getattr(self, name)


class PastWarehouse(Warehouse):
    """The datasets as they would have stood on the date ``as_of``.

    Only employees, answers, trainings and applications dated on or before it
    count, and later exits are unknown. Values without a history, such as an
    employee's rating, are today's.

    ``dated`` may hold raw lines by table whose :attr:`EVENT_DATES` column is
    already read, to be used instead of the exports.
    """

    #: The raw date by which each table's lines count.
    EVENT_DATES = {
        schemas.EMPLOYEES: "start_date",
        schemas.SURVEYS: "survey_date",
        schemas.TRAINING: "training_date",
        schemas.APPLICANTS: "application_date",
    }

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date | str, dated: dict[str, DataFrame] | None = None):
        super().__init__(spark, source_dir, as_of)
        self.dated = dated or {}

    def raw(self, table: str) -> DataFrame:
        return self.dated[table] if table in self.dated else super().raw(table)

    def _until(self, df: DataFrame, date) -> DataFrame:
        return df.where(date <= dates.date_literal(self.as_of))

    @cached_property
    def stg_employees(self) -> DataFrame:
        return staging.stg_employees(self.raw(schemas.EMPLOYEES), self.as_of, known_only=True)

    @cached_property
    def stg_engagement(self) -> DataFrame:
        return self._until(staging.stg_engagement(self.raw(schemas.SURVEYS)), F.col("survey_date"))

    @cached_property
    def stg_training(self) -> DataFrame:
        return self._until(staging.stg_training(self.raw(schemas.TRAINING)), dates.utc_date("training_date"))

    @cached_property
    def stg_recruitment(self) -> DataFrame:
        return self._until(staging.stg_recruitment(self.raw(schemas.APPLICANTS), self.as_of), F.col("application_date"))
