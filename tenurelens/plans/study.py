"""The turnover study: labelled profiles, fitted models and scored frames.

:class:`TurnoverStudy` fits each model once per instance and hands the
same fit to every table that needs it. Two tenure-only fits exist on
purpose: the analysis fit uses every profile line with a tenure (lines
without an employee id included), the production fit of the prediction job
uses only lines that identify an employee.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens import DEFAULT_AS_OF
from tenurelens.operators import evaluation, modeling
from tenurelens.plans.datasets import Warehouse
from tenurelens.session import checkpointed

#: Number of profile lines that a row of :attr:`TurnoverStudy.tenure_counts` stands for.
LINES = "n_lines"


class TurnoverStudy:
    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date | str = DEFAULT_AS_OF, threshold: float = 0.5):
        self.spark = spark
        self.warehouse = Warehouse(spark, source_dir, as_of)
        self.threshold = threshold
        self._fits: dict[str, modeling.LogitFit] = {}

    @property
    def profile(self) -> DataFrame:
        return self.warehouse.mrt_employee_360

    @cached_property
    def labelled(self) -> DataFrame:
        """Every profile line with its 0/1 turnover label."""
        return modeling.with_label(self.profile)

    def fit(self, model=modeling.TENURE_ONLY) -> modeling.LogitFit:
        name, features = model
        if name not in self._fits:
            self._fits[name] = modeling.fit_logit(self.labelled, features, name)
        return self._fits[name]

    def candidate_fits(self, parallelism: int = 3) -> list[modeling.LogitFit]:
        """The three nested fits. Their inputs share one cached projection,
        and they are submitted concurrently, as Spark ML's model selection
        does: each fit is a chain of small jobs, so together they keep the
        cluster busier than one after another."""
        missing = [m for m in modeling.CANDIDATE_MODELS if m[0] not in self._fits]
        if missing:
            columns = sorted({f for _, features in missing for f in features})
            base = self.labelled.select(modeling.LABEL, *columns).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                    futures = {name: pool.submit(modeling.fit_logit, base, features, name) for name, features in missing}
                    for name, future in futures.items():
                        self._fits[name] = future.result()
            finally:
                base.unpersist()
        return [self._fits[name] for name, _ in modeling.CANDIDATE_MODELS]

    @cached_property
    def tenure_counts(self) -> DataFrame:
        """Profile lines per tenure in days and outcome, stored: at most two rows per day of tenure.

        The tenure model and all its in-sample metrics depend on nothing else."""
        return checkpointed(self.labelled.groupBy("tenure_days", "is_turnover", modeling.LABEL).agg(F.count(F.lit(1)).alias(LINES)))

    def scored_counts(self) -> DataFrame:
        """:attr:`tenure_counts` scored by the tenure model fitted on them, with 'actual' and 'predicted'."""
        fit = modeling.fit_logit(self.tenure_counts, ["tenure_days"], modeling.TENURE_ONLY[0], weight=LINES)
        return self._for_metrics(modeling.score_turnover(self.tenure_counts, fit, self.threshold))

    @staticmethod
    def _for_metrics(scored: DataFrame) -> DataFrame:
        return scored.withColumns({"actual": F.col(modeling.LABEL), "predicted": F.col("predicted_turnover")})

    def scored(self) -> DataFrame:
        """Every profile line scored in sample by the analysis tenure fit,
        with 'actual' (the label) and 'predicted' (the class) for metrics."""
        return self._for_metrics(modeling.score_turnover(self.labelled, self.fit(), self.threshold))

    # Production model of the prediction job.

    @cached_property
    def frame(self) -> DataFrame:
        """Profile lines with an employee id, labelled."""
        return self.labelled.where(F.col("employee_id").isNotNull())

    def use_profile(self, profile: DataFrame) -> None:
        """Use a stored copy of the profile (same columns) from now on."""
        self.warehouse.use_profile(profile)
        self.__dict__.pop("labelled", None)
        self.__dict__.pop("frame", None)

    def use_frame(self, frame: DataFrame) -> None:
        """Use a stored copy of :attr:`frame` (same columns) from now on."""
        self.__dict__["frame"] = frame
        self.__dict__.pop("production_fit", None)

    @cached_property
    def production_fit(self) -> modeling.LogitFit:
        return modeling.fit_logit(self.frame, ["tenure_days"], "Tenure Only")

    def production_scored(self) -> DataFrame:
        scored = modeling.score_turnover(self.frame, self.production_fit, self.threshold)
        return scored.withColumn("risk_level", modeling.risk_level("turnover_probability"))

    def split(self, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
        """The stratified holdout over the frame, keyed by id and tenure."""
        return evaluation.stratified_split(
            self.frame, modeling.LABEL, ["employee_id", "tenure_days"], test_fraction, seed
        )

    def holdout_predictions(self, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
        test = self.split(test_fraction, seed).where(F.col("split") == "test")
        scored = modeling.score_turnover(test, self.production_fit, self.threshold)
        return scored.select(
            "employee_id",
            F.col(modeling.LABEL).alias("actual_turnover"),
            "predicted_turnover",
            "turnover_probability",
        )
