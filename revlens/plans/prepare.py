"""Jobs that read the raw tables of a data folder and prepare reviews.

Each public function takes ``(spark, data_dir)``: ``data_dir`` holds
``reviews.parquet`` (and, for the serving jobs, ``rec_requests.parquet`` and
``opinion_lexicon.parquet``).  Tables a job stores go to a fresh folder under
the session's ``spark.checkpoint.dir``; the returned frame reads them back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import cleaning, features
from revlens.sources.readers import read_reviews, spread, table_path
from revlens.sources.storage import load_table, new_run_dir, save_table, write_and_reload

AS_OF = cleaning.DEFAULT_AS_OF


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven used fields of ``reviews`` read with a declared schema, spread over the cluster."""
    return spread(read_reviews(spark, table_path(data_dir, "reviews")))


def cleaned(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Cleaned reviews of a data folder, as a lazy plan."""
    return cleaning.clean_reviews(raw_reviews(spark, data_dir), as_of)


def project_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews with the seven used fields, ``overall`` as the numeric ``rating``."""
    return cleaning.project_reviews(raw_reviews(spark, data_dir))


def clean_reviews(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Clean the raw reviews and store the cleaned table."""
    out = new_run_dir(spark, "clean_reviews")
    return write_and_reload(cleaned(spark, data_dir, as_of), out)


def quarantine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw reviews that cleaning or training would drop, with a reason."""
    out = new_run_dir(spark, "quarantine_reviews")
    return write_and_reload(cleaning.quarantine_reviews(raw_reviews(spark, data_dir)), out)


def table_round_trip(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", mode: str = "overwrite"
) -> DataFrame:
    """Save the cleaned reviews in ``fmt`` and ``mode``, then load them back."""
    df = cleaned(spark, data_dir)
    path = new_run_dir(spark, "table_round_trip")
    save_table(df, path, fmt, mode)
    return load_table(spark, path, fmt, schema=df.schema)


def model_frame_tables(spark: SparkSession, data_dir: str, as_of=AS_OF) -> dict[str, DataFrame]:
    """Build and store the model frame of a data folder; see :func:`store_model_frame`."""
    return store_model_frame(cleaned(spark, data_dir, as_of), new_run_dir(spark, "model_frame"))


def store_model_frame(clean: DataFrame, base: str, label=features.split_dataset) -> dict[str, DataFrame]:
    """Build the model frame of cleaned reviews and store it with its dictionaries under ``base``.

    Returns the stored ``model_frame``, its split-labelled form
    ``split_frame``, the ``users`` and ``items`` dictionaries, and the
    ``path`` they live under.  The review text is read once: the cleaned rows
    are stored without it, and statistics, dictionaries and frame are built
    from that slim table; the two dictionaries are independent jobs and are
    submitted together.  The frame is stored once, labelled with its split
    by ``label`` and partitioned by it, so later steps (description, segmentation,
    training, evaluation) read it instead of recomputing the cleaning and the
    joins, and a split is read without scanning the others.
    """
    rows = write_and_reload(features.modelling_rows(clean), f"{base}/rows")
    with ThreadPoolExecutor(max_workers=2) as pool:
        users_job = pool.submit(lambda: write_and_reload(features.index_users(rows), f"{base}/users"))
        items_job = pool.submit(lambda: write_and_reload(features.index_items(rows), f"{base}/items"))
        users, items = users_job.result(), items_job.result()
    frame = features.review_features(rows, users, items)
    labelled = write_and_reload(label(frame), f"{base}/split_frame", ["split"])
    return {
        "model_frame": labelled.select(*features.MODEL_FRAME_COLUMNS),
        "split_frame": labelled,
        "users": users,
        "items": items,
        "path": base,
    }


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model frame (its dictionaries are stored beside it)."""
    return model_frame_tables(spark, data_dir)["model_frame"]


def index_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the dense user dictionary."""
    out = new_run_dir(spark, "index_users")
    return write_and_reload(features.index_users(cleaned(spark, data_dir)), out)


def index_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the dense product dictionary."""
    out = new_run_dir(spark, "index_items")
    return write_and_reload(features.index_items(cleaned(spark, data_dir)), out)


def split_frame_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Model frame tables; ``split_frame`` holds the frame with its 'train'/'validation'/'test' label."""
    return model_frame_tables(spark, data_dir)


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/15/15 split of the model frame, stored with the frame."""
    labelled = split_frame_tables(spark, data_dir)["split_frame"]
    return labelled.select("userId", "itemId", "reviewerID", "asin", "weighted_rating", "split")


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each dated review with what was known of its product and user before its day."""
    rows = write_and_reload(cleaned(spark, data_dir).select(*features.MODELLING_COLUMNS, "review_date"),
                            new_run_dir(spark, "dated_reviews"))
    return write_and_reload(features.point_in_time_features(rows), new_run_dir(spark, "point_in_time_features"))
