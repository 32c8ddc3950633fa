"""Training, tuning, evaluation and serving jobs with a trained factor model.

All of them start from the stored, split-labelled model frame of a data
folder and store what they fit as a bundle (dictionaries, split frame,
factors, settings and the ALS model), so a later job serves or evaluates
exactly what was trained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import comparison, metrics, recommend, reports, segments, stats, training
from revlens.plans.prepare import cleaned, split_frame_tables
from revlens.plans.serve import labelled_rows, requests_table, store_bundle
from revlens.sources.bundle import load_bundle
from revlens.sources.storage import new_run_dir, write_and_reload


def _train_rows(frame: DataFrame) -> DataFrame:
    return labelled_rows(frame, "train").select("user_id", "item_id", "label")


def _fit_default(tables: dict):
    return training.fit_als(_train_rows(tables["split_frame"]))


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS (rank 50, reg 0.1, 10 iterations) on training rows; score the test rows.

    The user and item factor tables are stored beside the run.
    """
    tables = split_frame_tables(spark, data_dir)
    model = _fit_default(tables)
    base = new_run_dir(spark, "als_fit")
    uf, vf = training.factor_tables(model)
    write_and_reload(uf, f"{base}/user_factors")
    write_and_reload(vf, f"{base}/item_factors")
    test = labelled_rows(tables["split_frame"], "test")
    scored = training.predict(model, test)
    return scored.select("user_id", "item_id", "label", "prediction")


def als_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the ALS grid on training rows and report every setting's mean RMSE.

    The chosen setting is refitted on all training rows; its validation RMSE
    is stored in ``refit`` beside the grid score table.
    """
    tables = split_frame_tables(spark, data_dir)
    frame = tables["split_frame"]
    scores, model, (rank, reg, iters), cv_rmse = training.tune_als(_train_rows(frame))
    base = new_run_dir(spark, "als_tune")
    validation = training.predict(model, labelled_rows(frame, "validation"))
    refit = validation.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("validation_rmse"))
    chosen = spark.createDataFrame(
        [(int(rank), float(reg), int(iters), float(cv_rmse))],
        "rank int, reg_param double, max_iter int, mean_rmse double",
    )
    write_and_reload(chosen.crossJoin(refit), f"{base}/refit")
    return write_and_reload(scores, f"{base}/grid_scores")


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model with its dictionaries, load it back, and score test rows with both."""
    tables = split_frame_tables(spark, data_dir)
    model = _fit_default(tables)
    uf, vf = training.factor_tables(model)
    path = store_bundle(spark, tables, uf, vf, {"rank": 50, "reg_param": 0.1, "max_iter": 10}, model)
    loaded = load_bundle(spark, path, with_model=True)
    test = labelled_rows(loaded.frame, "test").select("user_id", "item_id", "label")
    saved = training.predict(model, test).withColumnRenamed("prediction", "prediction_saved")
    both = training.predict(loaded.model, saved)
    return both.select(
        "user_id", "item_id", "label", "prediction_saved",
        F.col("prediction").alias("prediction_loaded"),
    )


def evaluate_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, coverage and high-rating share of the fitted model on the test rows."""
    tables = split_frame_tables(spark, data_dir)
    model = _fit_default(tables)
    test = labelled_rows(tables["split_frame"], "test")
    return metrics.rating_metrics(training.predict(model, test, keep_unscored=True))


def trained_bundle(spark: SparkSession, data_dir: str) -> str:
    """Fit the default model on the training rows and store it as a bundle; return the bundle's path."""
    tables = split_frame_tables(spark, data_dir)
    model = _fit_default(tables)
    uf, vf = training.factor_tables(model)
    return store_bundle(spark, tables, uf, vf, {"rank": 50, "reg_param": 0.1, "max_iter": 10}, model)


def serve_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, store the bundle, then answer the requests from the loaded bundle."""
    b = load_bundle(spark, trained_bundle(spark, data_dir), with_model=True)
    return recommend.recommend_for_requests(
        requests_table(spark, data_dir), b.users, b.items, b.frame,
        b.model.userFactors, b.model.itemFactors,
    )


def compare_recommenders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trained model with plain popularity and best ratings by their top ten lists.

    The lists are stored; a hit is a product that the user rated highly in the test rows.
    """
    frame = split_frame_tables(spark, data_dir)["split_frame"]
    factors = training.factor_tables(training.fit_als(_train_rows(frame)))
    base = new_run_dir(spark, "compare_recommenders")
    relevant = write_and_reload(comparison.relevant_items(frame), f"{base}/relevant")
    lists = comparison.recommendation_lists(frame, relevant.select("user_id").distinct(), *factors)
    catalog = _train_rows(frame).select("item_id").distinct()
    return comparison.ranked_measures(write_and_reload(lists, f"{base}/lists"), relevant, catalog)


def train_job(spark: SparkSession, data_dir: str, settings=None, parallelism: int = 8) -> DataFrame:
    """Tune on training rows, refit the best setting, report validation and test metrics, store all.

    Stores the bundle (model, dictionaries, split frame, chosen settings) and
    the grid score table.  Returns one row with the chosen setting and its
    metrics.
    """
    return train_bundle(spark, data_dir, settings, parallelism)[0]


def train_bundle(spark: SparkSession, data_dir: str, settings=None, parallelism: int = 8):
    """:func:`train_job` that also returns the path of the stored bundle."""
    tables = split_frame_tables(spark, data_dir)
    frame = tables["split_frame"]
    scores, model, (rank, reg, iters), cv_rmse = training.tune_als(
        _train_rows(frame), settings, parallelism=parallelism
    )
    uf, vf = training.factor_tables(model)
    chosen = {"rank": rank, "reg_param": reg, "max_iter": iters, "cv_rmse": cv_rmse}
    path = store_bundle(spark, tables, uf, vf, chosen, model)
    write_and_reload(scores, f"{path}/grid_scores")
    validation = training.predict(model, labelled_rows(frame, "validation"))
    test = metrics.rating_metrics(
        training.predict(model, labelled_rows(frame, "test"), keep_unscored=True)
    )
    val_rmse = validation.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("v"))
    head = spark.createDataFrame(
        [(int(rank), float(reg), int(iters), float(cv_rmse))],
        "rank int, reg_param double, max_iter int, cv_rmse double",
    )
    row = head.crossJoin(val_rmse).crossJoin(test)
    summary = write_and_reload(row.select(
        "rank", "reg_param", "max_iter", "cv_rmse", F.col("v").alias("validation_rmse"),
        F.col("rmse").alias("test_rmse"), F.col("mae").alias("test_mae"), "coverage",
        "high_rating_share",
    ), f"{path}/train_summary")
    return summary, path


def batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full batch run: prepare, describe, store, segment, split, fit, evaluate, recommend, save.

    Every intermediate result is stored under one run folder; the returned
    row holds the dataset figures and the test metrics of the fitted model.
    """
    tables = split_frame_tables(spark, data_dir)
    frame, base = tables["model_frame"], tables["path"]
    split = tables["split_frame"]
    clean = cleaned(spark, data_dir)
    write_and_reload(stats.rating_distribution(clean), f"{base}/describe/rating_distribution")
    write_and_reload(stats.monthly_trends(clean), f"{base}/describe/monthly_trends")
    write_and_reload(stats.rating_by_verified(clean), f"{base}/describe/rating_by_verified")
    write_and_reload(stats.length_histogram(clean), f"{base}/describe/length_histogram")
    write_and_reload(reports.most_reviewed_items(clean), f"{base}/describe/most_reviewed_items")
    write_and_reload(reports.top_rated_items(clean), f"{base}/describe/top_rated_items")
    scaled = write_and_reload(segments.scale_profiles(segments.user_profiles(frame)), f"{base}/segments/scaled")
    write_and_reload(segments.elbow_costs(scaled), f"{base}/segments/elbow")
    seg_model = segments.fit_segments(scaled)
    write_and_reload(segments.assign_segments(seg_model, scaled), f"{base}/segments/assigned")
    model = training.fit_als(_train_rows(split))
    uf, vf = training.factor_tables(model)
    path = store_bundle(spark, tables, uf, vf, {"rank": 50, "reg_param": 0.1, "max_iter": 10}, model)
    evaluation = metrics.rating_metrics(
        training.predict(model, labelled_rows(split, "test"), keep_unscored=True)
    )
    write_and_reload(
        recommend.recommend_for_users(frame, tables["items"], uf, vf), f"{path}/sample_recommendations"
    )
    active = reports.most_active_users(frame).select("user_id")
    write_and_reload(
        recommend.bounded_recommendations(active, tables["items"], frame, uf, vf),
        f"{path}/bounded_recommendations",
    )
    summary = stats.dataset_summary(frame).crossJoin(evaluation)
    return write_and_reload(summary, f"{path}/summary_report")
