import os

from pyspark.ml.regression import GeneralizedLinearRegressionModel

from tenurelens import schemas
from tenurelens.plans import prediction, refresh
from tenurelens.plans.datasets import Warehouse
from tenurelens.sources import sinks
from tenurelens.sources.versions import latest_version


def test_warehouse_refresh_reports_every_dataset(spark, sf0001, scratch):
    out = {r["dataset"]: r["row_count"] for r in refresh.warehouse_refresh(spark, sf0001, scratch).collect()}
    assert list(out) == [
        "seed_raw_tables", "stg_employees", "stg_engagement", "stg_training", "stg_recruitment",
        "int_employee_metrics", "int_engagement_metrics", "int_training_summary",
        "mrt_employee_360", "mrt_turnover_analysis", "mrt_recruitment_funnel", "mrt_cohort_analysis",
        "data_quality_report", "predict_turnover_run",
    ]
    assert out["seed_raw_tables"] == 4 and out["data_quality_report"] == 34
    assert out["mrt_employee_360"] == out["stg_employees"] == out["int_employee_metrics"]
    assert out["predict_turnover_run"] <= out["mrt_employee_360"]
    again = {r["dataset"]: r["row_count"] for r in refresh.warehouse_refresh(spark, sf0001, scratch).collect()}
    assert again == out
    assert sinks.read_mart(spark, scratch, "mrt_employee_360").count() == out["mrt_employee_360"]
    spark.catalog.dropTempView("stg_employees")


def test_build_sums_up_answers_and_trainings_once(spark, sf0001, scratch, monkeypatch):
    read, publish = {}, sinks.publish_mart

    def published(df, target, name):
        read[name] = " ".join(df.inputFiles())
        return publish(df, target, name)

    monkeypatch.setattr(sinks, "publish_mart", published)
    counts = dict(refresh.warehouse_refresh(spark, sf0001, scratch).collect())
    for table, summary in ((schemas.SURVEYS, "int_engagement_metrics"), (schemas.TRAINING, "int_training_summary")):
        assert [name for name, files in read.items() if f"/raw/{table}" in files and name != "data_quality_report"] == [summary]
    # The reported numbers are those of the published datasets.
    w = Warehouse(spark, sf0001)
    for name in Warehouse.STAGED + Warehouse.INTERMEDIATE:
        view = spark.table(name)
        assert counts[name] == view.count() and view.exceptAll(w.dataset(name)).isEmpty()
        spark.catalog.dropTempView(name)


def test_prediction_run_saves_a_reloadable_model(spark, sf0001, scratch):
    stored = prediction.predict_turnover_run(spark, sf0001, scratch)
    assert stored.columns == ["employee_id", "turnover_probability", "risk_level"]
    target = latest_version(spark, scratch)
    model = GeneralizedLinearRegressionModel.load(os.path.join(target, "run", "model"))
    assert len(model.coefficients) == 1
    metrics = {n: spark.read.parquet(os.path.join(target, "run", n)).count() for n in
               ("holdout_accuracy", "holdout_classification_report", "holdout_confusion_matrix", "holdout_roc_auc")}
    assert metrics == {"holdout_accuracy": 1, "holdout_classification_report": 4,
                       "holdout_confusion_matrix": 4, "holdout_roc_auc": 1}
    support = spark.read.parquet(os.path.join(target, "run", "holdout_confusion_matrix")).agg({"n": "sum"}).first()[0]
    frame = spark.read.parquet(os.path.join(target, "frame")).count()
    assert support == -(-frame // 5)
