"""The exploratory turnover study as one long report table.

Sections: the workforce profile (turnover and tenure-bucket shares, overall
rate, rates by performance, tenure bucket and employee type), the three
nested model fits and their comparison, the likelihood-ratio test of adding
performance, the in-sample evaluation of the chosen tenure-only model
(accuracy, exact AUC) and the risk mix of current employees.

Every figure is computed by a Spark aggregate; rows are
(section, item, metric, value).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens import DEFAULT_AS_OF
from tenurelens.operators import evaluation, modeling, profiling
from tenurelens.plans.study import TurnoverStudy
from tenurelens.session import checkpointed

#: Profile columns that the report describes; the models add their features.
PROFILED = ("is_turnover", "tenure_bucket", "performance_score", "employee_type", "tenure_days", "age")

REPORT_SCHEMA = "section string, item string, metric string, value double"


def _long(df: DataFrame, section: str, item_col: str | None, metrics) -> DataFrame:
    item = F.col(item_col).cast("string") if item_col else F.lit(None).cast("string")
    rows = F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    )
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.explode(rows).alias("_m")).select(
        "section", "item", "_m.metric", "_m.value"
    )


def eda_turnover_report(spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    study = TurnoverStudy(spark, source_dir, as_of)
    # Every section reads the profile: store the columns they use once in the checkpoint folder.
    used = dict.fromkeys([*PROFILED, *modeling.FULL_MODEL[1]])
    study.use_profile(checkpointed(study.profile.select(*used)))
    profile = study.profile
    fits = study.candidate_fits()
    scored = study.scored()
    current = scored.where(~F.col("is_turnover")).withColumn(
        "risk_cat", modeling.risk_category("turnover_probability")
    )
    parts = [
        _long(profiling.value_share(profile, "is_turnover"), "turnover_share", "is_turnover", ["percentage"]),
        _long(profiling.value_share(profile, "tenure_bucket"), "tenure_bucket_share", "tenure_bucket", ["percentage"]),
        _long(profiling.overall_turnover_rate(profile), "overall_turnover_rate", None, ["headcount", "turnover_rate"]),
    ]
    for key in ("performance_score", "tenure_bucket", "employee_type"):
        rates = profiling.turnover_rate_by(profile, key, 2)
        parts.append(_long(rates, f"turnover_by_{key}", key, ["headcount", "turnover_rate"]))
    parts.append(
        _long(
            profiling.describe_numeric(profile, ["tenure_days", "age"]),
            "describe",
            "column_name",
            ["n", "mean", "std", "min", "q25", "q50", "q75", "max"],
        )
    )
    coefficients = modeling.coefficient_table(spark, fits).withColumn(
        "item", F.concat_ws(": ", "model_name", "term")
    )
    parts.append(_long(coefficients, "coefficients", "item", ["coefficient", "std_error", "p_value"]))
    parts.append(
        _long(
            modeling.compare_models(spark, fits),
            "model_comparison",
            "model_name",
            ["n_obs", "log_likelihood", "aic", "bic", "pseudo_r2", "llr_p_value"],
        )
    )
    parts.append(
        _long(modeling.likelihood_ratio_test(spark, fits[0], fits[1]), "likelihood_ratio_test", None, ["lr_stat", "p_value"])
    )
    parts.append(_long(modeling.tenure_effect(spark, fits[0]), "tenure_effect", "days", ["odds_multiplier", "percent_decrease"]))
    parts.append(_long(evaluation.model_accuracy(scored), "evaluation", None, ["accuracy"]))
    parts.append(_long(evaluation.roc_auc(scored), "evaluation", None, ["roc_auc"]))
    parts.append(_long(profiling.value_share(current, "risk_cat"), "current_risk_mix", "risk_cat", ["percentage"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
