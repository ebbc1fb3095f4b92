"""Text classifier that maps short free text to codes, plus utilities shared by the models."""

from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlink.functions.text import clean_cell, strip_accents
from sectorlink.sources.store import BatchDirectories

HOLDOUT_PERCENT = 20

# Size of the hashed feature space. Every task holds the model, with this many weights per label.
NUM_FEATURES = 2**15

# Prepended to every token list so that a text with no known words gets the most frequent label.
_ANY_TEXT = "*"


def is_held_out(*key_cols: Column | str, percent: int = HOLDOUT_PERCENT) -> Column:
    """Flag about ``percent``% of keys as holdout by hash, consistently across runs and tables."""
    return F.pmod(F.xxhash64(*key_cols), 100) < percent


def tokens(text: Column | str) -> Column:
    """Tokenize text in any script into uppercase, unaccented words. Blank text returns null."""
    words = F.split(F.upper(strip_accents(clean_cell(text))), r"[^\p{L}\p{N}]+")
    return F.array_prepend(F.array_remove(words, ""), _ANY_TEXT)


def save_model(spark: SparkSession, model: MLWritable, folder: str) -> None:
    """Save a model as the latest version under ``folder``."""
    with BatchDirectories(spark, folder).new_batch() as version_path:
        model.save(version_path)


def get_latest_model_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest fully written model under ``folder``."""
    return BatchDirectories(spark, folder).current_folders()[0]


class TextClassifier:
    """Complement naive Bayes (Rennie et al., 2003) on binary bag-of-words features.

    It handles imbalanced classes well, trains using only sums, and predicts without a shuffle.
    """

    def __init__(self, model: PipelineModel):
        self.model = model

    @classmethod
    def fit(cls, train_df: DataFrame, width: int = NUM_FEATURES) -> Self:
        """Train on a non-empty DataFrame with ``tokens``, a string ``label`` and a ``weight``.

        The vocabulary size is unbounded: each word is hashed to one of ``width`` features.
        """
        stages = [
            StringIndexer(inputCol="label", outputCol="_label"),
            HashingTF(
                inputCol="tokens", outputCol="_features", binary=True, numFeatures=width
            ),
            NaiveBayes(
                featuresCol="_features",
                labelCol="_label",
                weightCol="weight",
                predictionCol="_prediction",
                modelType="complement",
            ),
        ]
        return cls(Pipeline(stages=stages).fit(train_df))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest model saved under ``folder``."""
        return cls(PipelineModel.load(get_latest_model_path(spark, folder)))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace ``tokens`` with the predicted label, which is null where ``tokens`` is null."""
        indexer, vectorizer, naive_bayes = self.model.stages
        filled_df = df.withColumns(
            {
                "_has_text": F.isnotnull("tokens"),
                "tokens": F.coalesce("tokens", F.lit([_ANY_TEXT])),
            }
        )
        label_only_params = {
            naive_bayes.rawPredictionCol: "",
            naive_bayes.probabilityCol: "",
        }
        scored_df = naive_bayes.transform(
            vectorizer.transform(filled_df), label_only_params
        )
        label = F.get(F.lit(indexer.labels), F.col("_prediction").cast("int"))
        passthrough_cols = df.drop("tokens").columns
        return scored_df.select(
            *passthrough_cols, F.when(F.col("_has_text"), label).alias(output_col)
        )
