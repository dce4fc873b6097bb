"""Query jobs over a folder of raw exports.

Each function takes a Spark session and the folder holding the four raw
exports (``<table>.parquet`` or ``<table>.csv``) and returns a DataFrame. Most
return a lazy plan; jobs whose purpose is to store something (marts, loads,
predictions, streaming results) write it inside the session's shared folder
(``spark.checkpoint.dir``) unless a target is given, and return what they
stored. ``as_of`` replaces "today" in ages and tenures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenurelens import DEFAULT_AS_OF, schemas
from tenurelens.operators import evaluation, marts, modeling, profiling, quality, reports, trends
from tenurelens.plans.datasets import Warehouse
from tenurelens.plans.study import LINES, TurnoverStudy
from tenurelens.session import fresh_run_dir
from tenurelens.sources import raw, sinks
from tenurelens.sources.versions import new_version
from tenurelens.streaming import summaries

AsOf = dt.date | str


# Staged and intermediate datasets, published by name in the session.


def _published(spark: SparkSession, data_dir: str, name: str, as_of: AsOf) -> DataFrame:
    return sinks.publish_view(Warehouse(spark, data_dir, as_of).dataset(name), name)


def stg_employees(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Typed employee lines with age, tenure in years and days, tenure bucket and turnover flag, published as a view."""
    return _published(spark, data_dir, "stg_employees", as_of)


def stg_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed survey answers with a High/Medium/Low level per score and the wellbeing mean, published as a view."""
    return _published(spark, data_dir, "stg_engagement", DEFAULT_AS_OF)


def stg_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed training lines with success flag, cost per day, calendar period and program category, published as a view."""
    return _published(spark, data_dir, "stg_training", DEFAULT_AS_OF)


def stg_recruitment(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Typed applicant lines with cleaned phone, age, education ordinal, offer flag, outcome group and period, published as a view."""
    return _published(spark, data_dir, "stg_recruitment", as_of)


def int_employee_metrics(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Employee lines with hire year and quarter, numeric performance score and performer flags, published as a view."""
    return _published(spark, data_dir, "int_employee_metrics", as_of)


def int_engagement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's latest survey answer with low-score flags, risk score and risk level, published as a view."""
    return _published(spark, data_dir, "int_engagement_metrics", DEFAULT_AS_OF)


def int_training_summary(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Each employee's training history: counts, days, cost, success rate, type and category mix, recency; published as a view."""
    return _published(spark, data_dir, "int_training_summary", as_of)


# Marts: written as tables, replaced in full, and read back.


def _stored_mart(spark: SparkSession, data_dir: str, name: str, as_of: AsOf, target_dir: str | None) -> DataFrame:
    with new_version(spark, target_dir or sinks.job_folder(spark, name, data_dir)) as target:
        sinks.publish_mart(Warehouse(spark, data_dir, as_of).dataset(name), target, name)
    return sinks.read_mart(spark, target, name)


def mrt_employee_360(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, target_dir: str | None = None) -> DataFrame:
    """The wide employee profile (48 columns), stored as a table and read back."""
    return _stored_mart(spark, data_dir, "mrt_employee_360", as_of, target_dir)


def mrt_turnover_analysis(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, target_dir: str | None = None) -> DataFrame:
    """Every employee line with exit type and reason and the latest survey, stored as a table and read back."""
    return _stored_mart(spark, data_dir, "mrt_turnover_analysis", as_of, target_dir)


def mrt_recruitment_funnel(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, target_dir: str | None = None) -> DataFrame:
    """Applicant counts, means, stage counts and conversion rates per funnel group, stored and read back."""
    return _stored_mart(spark, data_dir, "mrt_recruitment_funnel", as_of, target_dir)


def mrt_cohort_analysis(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, target_dir: str | None = None) -> DataFrame:
    """Detailed and yearly hiring cohorts, stored as a table and returned in report order."""
    return marts.order_cohorts(_stored_mart(spark, data_dir, "mrt_cohort_analysis", as_of, target_dir))


# Data quality.


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per declared quality rule with its failure count and whether it passed."""
    return quality.data_quality_report(spark, raw.read_exports(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per failing line of each not-null rule, with the line's id."""
    return quality.check_not_null(raw.read_exports(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee and applicant ids found on more than one line, with their line counts."""
    return quality.check_unique_keys(raw.read_exports(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside each accepted-value list, with their line counts."""
    return quality.check_accepted_values(raw.read_exports(spark, data_dir))


def check_orphan_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey and training employee ids that match no employee line, with their line counts."""
    return quality.check_orphan_employee_ids(raw.read_exports(spark, data_dir))


def applicants_under_several_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who applied under two or more applicant ids, with their applications per id."""
    return quality.applicants_under_several_ids(Warehouse(spark, data_dir).stg_recruitment)


def check_unparsable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date text in any raw table, change lines included, that staging can't read."""
    changes = {schemas.CHANGES: raw.read_export(spark, data_dir, schemas.CHANGES)}
    return quality.check_unparsable_dates(raw.read_exports(spark, data_dir) | changes)


# Workforce profile.


def _profile(spark, data_dir, as_of) -> DataFrame:
    return Warehouse(spark, data_dir, as_of).mrt_employee_360


def turnover_share(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Percentage of employee lines that left versus stayed, one decimal."""
    return profiling.value_share(_profile(spark, data_dir, as_of), "is_turnover", 1)


def tenure_bucket_share(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Percentage of employee lines per tenure bucket, one decimal."""
    return profiling.value_share(_profile(spark, data_dir, as_of), "tenure_bucket", 1)


def describe_tenure_age(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Count, mean, standard deviation, minimum, exact quartiles and maximum of tenure days and age."""
    return profiling.describe_numeric(_profile(spark, data_dir, as_of), ["tenure_days", "age"])


def overall_turnover_rate(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Headcount and unrounded percentage of employee lines that left."""
    return profiling.overall_turnover_rate(_profile(spark, data_dir, as_of))


def turnover_by_performance(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Headcount and turnover rate per performance text, highest rate first."""
    rates = profiling.turnover_rate_by(_profile(spark, data_dir, as_of), "performance_score", 2)
    return profiling.rank_turnover_segments(rates, "performance_score")


def turnover_by_tenure_bucket(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Headcount and turnover rate per tenure bucket."""
    return profiling.turnover_rate_by(_profile(spark, data_dir, as_of), "tenure_bucket", 2)


def turnover_by_employee_type(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Headcount and turnover rate per employee type text."""
    return profiling.turnover_rate_by(_profile(spark, data_dir, as_of), "employee_type", 2)


def column_completeness(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Non-NULL count and type of every column of the employee profile."""
    return profiling.column_completeness(_profile(spark, data_dir, as_of))


PREVIEW_COLUMNS = ("employee_id", "first_name", "last_name", "department_type", "tenure_days", "tenure_years", "is_turnover")


def preview_profile_rows(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF, n: int = 50) -> DataFrame:
    """The first rows of the employee profile in id order, for a quick look."""
    return profiling.preview_rows(_profile(spark, data_dir, as_of), PREVIEW_COLUMNS, n)


def approx_tenure_quantiles(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Approximate tenure deciles and quartiles from a mergeable sketch."""
    return profiling.approx_quantiles(_profile(spark, data_dir, as_of), "tenure_days", (0.1, 0.25, 0.5, 0.75, 0.9))


def approx_salary_median_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact applicant counts and approximate desired-salary quartiles per job title."""
    return reports.salary_quartiles_by_title(Warehouse(spark, data_dir).stg_recruitment)


# Reports on the marts and staged data.


def turnover_by_department(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Headcount, leavers and turnover rate per department."""
    return reports.turnover_by_department(Warehouse(spark, data_dir, as_of).mrt_turnover_analysis)


def exit_type_breakdown(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Employee lines per department and exit type, stayers as 'Active'."""
    return reports.exit_type_breakdown(Warehouse(spark, data_dir, as_of).mrt_turnover_analysis)


def turnover_by_engagement_risk(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Headcount and turnover rate per latest-survey risk level, unsurveyed lines as NULL."""
    return reports.turnover_by_engagement_risk(Warehouse(spark, data_dir, as_of).mrt_turnover_analysis)


def turnover_by_supervisor(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Team size, leavers and unrounded turnover rate per supervisor."""
    return reports.turnover_by_supervisor(_profile(spark, data_dir, as_of))


def training_by_category_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training lines, distinct attendees, cost, days and success rate per category and quarter."""
    return reports.training_by_category_quarter(Warehouse(spark, data_dir).stg_training)


def funnel_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per quarter by outcome group, with the offer rate."""
    return reports.funnel_by_period(Warehouse(spark, data_dir).stg_recruitment)


def headcount_flow_by_quarter(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Hires, exits and net change per calendar quarter."""
    return reports.headcount_flow_by_quarter(Warehouse(spark, data_dir, as_of).stg_employees)


def turnover_by_training_band(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Headcount, leavers and turnover rate per band of completed trainings."""
    w = Warehouse(spark, data_dir, as_of)
    return reports.turnover_by_training_band(w.int_employee_metrics, w.stg_training)


def turnover_by_tenure_and_type(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Headcount, leavers and turnover rate per tenure bucket and employee type."""
    return reports.turnover_by_tenure_and_type(_profile(spark, data_dir, as_of))


def engagement_performance_correlation(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Correlation of each latest-survey score with each performance measure."""
    return reports.engagement_performance_correlation(Warehouse(spark, data_dir, as_of).mrt_turnover_analysis)


def early_leaver_profile(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Share of leavers who left within their first year, per department and hire year."""
    return reports.early_leaver_profile(Warehouse(spark, data_dir, as_of).stg_employees)


def survey_response_coverage(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Share of employee lines with a survey answer, ever and in the last year, per department."""
    w = Warehouse(spark, data_dir, as_of)
    return reports.survey_response_coverage(w.stg_employees, w.stg_engagement, as_of)


def retention_curve(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Kaplan-Meier share of each department's staff that stays beyond each tenure in days."""
    return reports.retention_curve(Warehouse(spark, data_dir, as_of).stg_employees)


def monthly_turnover_rate(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Headcount at each month's end and turnover over the past twelve months, per department."""
    return trends.monthly_turnover_rate(Warehouse(spark, data_dir, as_of).stg_employees, as_of)


def training_engagement_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendees' engagement just before and just after each training, per program."""
    w = Warehouse(spark, data_dir)
    return trends.training_engagement_change(w.stg_training, w.stg_engagement)


def turnover_driver_ranking(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """How strongly each employee attribute goes with leaving, strongest first."""
    w = Warehouse(spark, data_dir, as_of)
    return trends.turnover_driver_ranking(w.stg_employees, w.stg_engagement)


def engagement_trend_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers and mean survey scores per calendar quarter of the survey date."""
    return reports.engagement_trend_by_quarter(Warehouse(spark, data_dir).stg_engagement)


# Models.


def stratified_split(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """The 20% test holdout of the model frame, classes in proportion, deterministic."""
    return TurnoverStudy(spark, data_dir, as_of).split().select("employee_id", modeling.LABEL, "split")


def fit_tenure_model(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Intercept and tenure slope of the tenure-only logistic turnover model."""
    return modeling.fit_terms(spark, [TurnoverStudy(spark, data_dir, as_of).fit()], with_model=False)


def fit_candidate_models(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Every coefficient of the three nested logistic turnover models."""
    return modeling.fit_terms(spark, TurnoverStudy(spark, data_dir, as_of).candidate_fits())


def coefficient_table(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Coefficients with standard errors, z, p-values and 95% intervals for the three models."""
    return modeling.coefficient_table(spark, TurnoverStudy(spark, data_dir, as_of).candidate_fits())


def odds_ratios(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Odds ratios with intervals for the tenure-only and full models, ranked by p-value."""
    study = TurnoverStudy(spark, data_dir, as_of)
    fits = [study.fit(modeling.TENURE_ONLY), study.fit(modeling.FULL_MODEL)]
    return modeling.rank_predictors(modeling.odds_ratios(modeling.coefficient_table(spark, fits)))


def tenure_effect(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Change in the odds of leaving per 1 and 30 extra days of tenure."""
    return modeling.tenure_effect(spark, TurnoverStudy(spark, data_dir, as_of).fit())


def compare_models(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Fit statistics of the three models: log-likelihoods, AIC, BIC, pseudo R-squared, test against the null."""
    return modeling.compare_models(spark, TurnoverStudy(spark, data_dir, as_of).candidate_fits())


def likelihood_ratio_test(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Likelihood-ratio test of adding performance to the tenure-only model."""
    study = TurnoverStudy(spark, data_dir, as_of)
    return modeling.likelihood_ratio_test(
        spark, study.fit(modeling.TENURE_ONLY), study.fit(modeling.TENURE_PERFORMANCE)
    )


def _scored(spark, data_dir, as_of) -> DataFrame:
    return TurnoverStudy(spark, data_dir, as_of).scored()


def _scored_counts(spark, data_dir, as_of) -> DataFrame:
    return TurnoverStudy(spark, data_dir, as_of).scored_counts()


def score_turnover(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """In-sample turnover probability and predicted class of every employee line."""
    return _scored(spark, data_dir, as_of).select(
        "employee_id", "tenure_days", "is_turnover", "turnover_probability", "predicted_turnover"
    )


def describe_predicted_probability(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Summary statistics of the predicted turnover probability."""
    return profiling.describe_numeric(_scored(spark, data_dir, as_of), ["turnover_probability"])


def risk_category(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Left-closed High/Medium/Low risk band of every scored line."""
    return _scored(spark, data_dir, as_of).select(
        "employee_id", "turnover_probability", modeling.risk_category("turnover_probability").alias("risk_cat")
    )


def current_risk_mix(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Percentage of current employees per risk band."""
    scored = modeling.current_employees(_scored_counts(spark, data_dir, as_of))
    banded = scored.withColumn("risk_cat", modeling.risk_category("turnover_probability"))
    return profiling.value_share(banded, "risk_cat", 1, weight=LINES)


def high_risk_current_employees(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Current employees in the High Risk band, with department and supervisor."""
    return reports.high_risk_current_employees(_scored(spark, data_dir, as_of))


def confusion_matrix(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Scored lines per actual and predicted class, empty cells included."""
    return evaluation.confusion_matrix(_scored_counts(spark, data_dir, as_of), weight=LINES)


def model_accuracy(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Share of scored lines whose predicted class is the actual one."""
    return evaluation.model_accuracy(_scored_counts(spark, data_dir, as_of), weight=LINES)


def classification_report(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Precision, recall, F1 and support per class with macro and weighted averages."""
    return evaluation.classification_report(_scored_counts(spark, data_dir, as_of), weight=LINES)


def roc_auc(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Exact in-sample area under the ROC curve, ties counting half."""
    return evaluation.roc_auc(_scored_counts(spark, data_dir, as_of), weight=LINES)


def roc_curve(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """ROC points per distinct probability, collinear interior points dropped."""
    return evaluation.roc_curve(_scored_counts(spark, data_dir, as_of), weight=LINES)


def binned_roc_auc(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Cheaper AUC from a down-sampled curve, with the row count."""
    return evaluation.binned_roc_auc(_scored_counts(spark, data_dir, as_of), weight=LINES)


def risk_by_tenure(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Mean probability and headcount per tenure in days and outcome, the data of a probability-by-tenure chart."""
    return evaluation.risk_by_tenure(_scored_counts(spark, data_dir, as_of), weight=LINES).select(
        "tenure_days", "is_turnover", "turnover_probability", "n"
    )


def holdout_predictions(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Actual class, predicted class and probability of the held-out rows under the production model."""
    return TurnoverStudy(spark, data_dir, as_of).holdout_predictions()


def risk_by_department(spark: SparkSession, data_dir: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """For current employees: headcount, high-risk count and share, mean probability per department."""
    scored = modeling.current_employees(TurnoverStudy(spark, data_dir, as_of).production_scored())
    return reports.risk_by_department(scored)


# Streaming summaries.


def _stream(spark: SparkSession, data_dir: str, table: str, job, name: str, result_dir: str | None, checkpoint_dir: str | None):
    """Run a streaming job; its progress is kept with the result unless a folder is given for it."""
    if checkpoint_dir and not result_dir:
        raise ValueError("a checkpoint folder needs the result folder that it belongs to")
    result_dir = result_dir or f"{fresh_run_dir(spark, name)}/result"
    return job(spark, raw.export_path(spark, data_dir, table), result_dir, checkpoint_dir or f"{result_dir.rstrip('/')}/checkpoint")


def stream_latest_survey(spark: SparkSession, data_dir: str, result_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Streams survey lines and keeps each employee's latest answer and risk; returns the result table."""
    return _stream(spark, data_dir, schemas.SURVEYS, summaries.stream_latest_survey, "stream_latest_survey", result_dir, checkpoint_dir)


def stream_training_summary(spark: SparkSession, data_dir: str, result_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Streams training lines and keeps per-employee totals and latest date; returns the result table."""
    return _stream(spark, data_dir, schemas.TRAINING, summaries.stream_training_summary, "stream_training_summary", result_dir, checkpoint_dir)


def stream_funnel_counts(spark: SparkSession, data_dir: str, result_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Streams applications and keeps funnel stage counts per group; returns the result table."""
    return _stream(spark, data_dir, schemas.APPLICANTS, summaries.stream_funnel_counts, "stream_funnel_counts", result_dir, checkpoint_dir)
