"""The GDT_TS predictor on held-out targets."""

from foldgrade.operators import score_model as SM
from foldgrade.plans import common
from foldgrade.plans import score_prediction as P


def test_error_on_held_out_targets_and_saved_model(spark, data_root):
    tables = f"{data_root}/sf0.1"
    residues = P.stored(common.listed_residues(spark, tables), "residues")
    model, folder = P.train_score_model(spark, tables, residues)
    measured = spark.read.parquet(f"{folder}/errors").first()
    assert measured["rows"] > 100 and measured["mean_error"] < measured["constant_error"] / 2
    # Equal structures have equal scores, wherever their rows lie; nothing else is read.
    some = residues.limit(20)
    twice = SM.predict(model, some.union(some).repartition(7)).select("path", "predicted_score").distinct().collect()
    assert len(twice) == 20 and all(0 <= row.predicted_score <= 100 for row in twice)


def test_one_prediction_per_listed_model(spark, odd):
    found = P.predict_gdt_scores(spark, odd)
    assert found.columns == ["path", "candidate_id", "predicted_score"]
    listed = common.model_keys(spark, odd).select("stripped_key").distinct()
    assert found.count() == listed.join(common.listed_residues(spark, odd), listed["stripped_key"] == common.F.col("path")).count()


def test_no_training_rows(spark, odd, monkeypatch):
    monkeypatch.setattr(P, "split_of", lambda c: P.F.lit("test"))
    assert {row.predicted_score for row in P.predict_gdt_scores(spark, odd).collect()} == {None}


def test_few_tasks_however_many_partitions(spark):
    # Made-up structures: a line of residues, bent more for lower scores.
    rows = spark.range(0, 80, 1, 40).selectExpr(
        "concat('T', id % 8) target", "double(id) score",
        "transform(sequence(1, 12), i -> struct(i residue_no, 3.8D * i x, sin(i * id) * (80 - id) / 40 y, 0D z)) residues")
    spark.sparkContext.setJobGroup("fit", "fit the score model")
    try:
        SM.fit(rows)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("fit") for stage in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info)
    assert 0 < tasks < 500, tasks
