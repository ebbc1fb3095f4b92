"""Predict the division of an establishment or a product from its text description.

Each job writes ``model``, ``predictions`` and holdout ``accuracy`` under its output folder.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlink.functions.codes import ancestor
from sectorlink.learning.classifier import (
    TextClassifier,
    is_held_out,
    save_model,
    tokens,
)
from sectorlink.operators.groups import with_group_totals
from sectorlink.operators.joins import left_join
from sectorlink.plans.rule_data import DIVISION_WIDTH
from sectorlink.plans.sheets import SHEET_ROW_KEYS
from sectorlink.sources.store import StoredTable
from sectorlink.workspace import materialize, run_concurrently

PREDICTION_COLUMN = "predicted_divisao"


def predict_with_saved_model(
    df: DataFrame, text_col: str, output_dir: str
) -> DataFrame:
    """Add ``predicted_divisao`` to new rows, using the model a job saved in ``output_dir``."""
    classifier = TextClassifier.load(df.sparkSession, f"{output_dir}/model")
    return classifier.predict(
        df.withColumn("tokens", tokens(text_col)), PREDICTION_COLUMN
    )


def _fit_and_predict(train_df: DataFrame, df: DataFrame, output_dir: str) -> DataFrame:
    """Fit and save a model and write its predictions, which are null if ``train_df`` is empty."""
    spark = df.sparkSession
    table = StoredTable(spark, f"{output_dir}/predictions")
    if train_df.isEmpty():
        table.replace(
            df.drop("tokens").withColumn(PREDICTION_COLUMN, F.lit(None).cast("string"))
        )
    else:
        classifier = TextClassifier.fit(train_df)
        write_predictions = partial(
            table.replace, classifier.predict(df, PREDICTION_COLUMN)
        )
        write_model = partial(
            save_model, spark, classifier.model, f"{output_dir}/model"
        )
        run_concurrently(spark, [write_predictions, write_model])
    return table.read()


def fit_predict_activity_divisions(
    register_df: DataFrame, output_dir: str
) -> DataFrame:
    """Predict each filing's division from its ``activity_text``.

    The holdout split is by establishment to avoid leakage, since each repeats its text every year.
    """
    filings_df = materialize(
        register_df.select(
            "filing_id",
            "establishment_id",
            ancestor("cnae", DIVISION_WIDTH).alias("declared_divisao"),
            is_held_out("establishment_id").alias("held_out"),
            tokens("activity_text").alias("tokens"),
        )
    )
    train_df = filings_df.filter("not held_out").select(
        "tokens", F.col("declared_divisao").alias("label"), F.lit(1.0).alias("weight")
    )
    predictions_df = _fit_and_predict(train_df.dropna(), filings_df, output_dir)
    StoredTable(register_df.sparkSession, f"{output_dir}/accuracy").replace(
        compute_activity_accuracy(predictions_df)
    )
    return predictions_df


def compute_activity_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compute holdout accuracy for the model and for the training set's majority-class baseline."""
    held_out = F.col("held_out")
    division_counts_df = (
        predictions_df.dropna(subset=["declared_divisao", PREDICTION_COLUMN])
        .groupBy("declared_divisao")
        .agg(
            F.count_if(~held_out).alias("n_training"),
            F.count_if(held_out).alias("n_held_out"),
            F.count_if(
                held_out & (F.col(PREDICTION_COLUMN) == F.col("declared_divisao"))
            ).alias("n_right"),
        )
    )
    n_held_out = F.sum("n_held_out")
    return division_counts_df.agg(
        F.sum("n_training").alias("n_training"),
        n_held_out.alias("n_held_out"),
        F.try_divide(F.sum("n_right"), n_held_out).alias("accuracy"),
        F.try_divide(F.max_by("n_held_out", "n_training"), n_held_out).alias(
            "baseline_accuracy"
        ),
    )


def fit_predict_product_divisions(products_df: DataFrame, output_dir: str) -> DataFrame:
    """Predict each product row's ISIC division from its description.

    Descriptions repeat across editions, so the holdout split, weighting and prediction are done per
    distinct description. Its weight is split among the divisions it is listed under.
    """
    rows_df = products_df.select(
        *SHEET_ROW_KEYS,
        "ncm_descr",
        F.substring("isic", 1, DIVISION_WIDTH).alias("listed_divisao"),
        (F.isnotnull("ncm_descr") & is_held_out("ncm_descr")).alias("held_out"),
    )
    label_counts_df = materialize(
        rows_df.groupBy("ncm_descr", "held_out", F.col("listed_divisao").alias("label"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("tokens", tokens("ncm_descr"))
    )
    labelled_df = label_counts_df.dropna()
    train_df = with_group_totals(
        labelled_df.filter("not held_out"), ["ncm_descr"], n_all=F.sum("n_rows")
    )
    weighted_df = train_df.select(
        "tokens", "label", (F.col("n_rows") / F.col("n_all")).alias("weight")
    )
    descriptions_df = label_counts_df.select("ncm_descr", "tokens").distinct()
    predictions_df = _fit_and_predict(
        materialize(weighted_df), descriptions_df, output_dir
    )
    accuracy_df = _compute_product_accuracy(left_join(labelled_df, predictions_df))
    StoredTable(products_df.sparkSession, f"{output_dir}/accuracy").replace(accuracy_df)
    return left_join(rows_df, predictions_df)


def _compute_product_accuracy(label_counts_df: DataFrame) -> DataFrame:
    """Compute holdout accuracy, accepting any of a description's most frequent divisions."""
    most_frequent = F.max(
        F.struct("n_rows", (F.col("label") == F.col(PREDICTION_COLUMN)).alias("right"))
    )
    held_out = F.col("held_out")
    return (
        label_counts_df.groupBy("ncm_descr", "held_out")
        .agg(most_frequent["right"].cast("int").alias("right"))
        .agg(
            F.count_if(~held_out).alias("n_training"),
            F.count_if(held_out).alias("n_held_out"),
            F.avg(F.when(held_out, F.col("right"))).alias("accuracy"),
        )
    )
