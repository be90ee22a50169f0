"""A naive Bayes classifier over hashed features, trained in a single distributed aggregation."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsight.functions.literals import sql_array
from colsight.learning.features import NUM_HASH_BUCKETS

SMOOTHING = 0.02


@dataclass(frozen=True)
class Classifier:
    """Ranks `labels` for rows with `traits`. Without training data, it has no labels or model."""

    labels: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def train(cls, train_df: DataFrame, labels: list[str]) -> "Classifier":
        """Train on `traits`, `true_label` and an optional `weight`; `labels` lists the classes used."""
        if not labels:
            return cls([], None)
        labels = sorted(labels)
        label_index = F.expr(
            f"double(array_position({sql_array(labels)}, true_label) - 1)"
        )
        estimator = NaiveBayes(smoothing=SMOOTHING)
        if "weight" in train_df.columns:
            estimator.setWeightCol("weight")
        return cls(
            labels, estimator.fit(_vectorize(train_df).withColumn("label", label_index))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a classifier written by `save`."""
        labels = (
            spark.read.json(f"{path}/labels", "labels array<string>").first().labels
        )
        return cls(
            labels, NaiveBayesModel.load(f"{path}/naive_bayes") if labels else None
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new folder."""
        spark.sql(f"SELECT {sql_array(self.labels)} AS labels").write.json(
            f"{path}/labels"
        )
        if self.model is not None:
            self.model.save(f"{path}/naive_bayes")

    def rank(self, df: DataFrame) -> DataFrame:
        """Replace `traits` with a `ranking` of all labels and probabilities, most likely first.

        The features are highly correlated, which makes naive Bayes overconfident. Dividing its
        scores by sqrt(1 + feature count) softens the probabilities without changing their order.
        """
        passthrough_cols = [name for name in df.columns if name != "traits"]
        odds = "transform(scores, s -> exp((s - array_max(scores)) / sqrt(1 + size(traits))))"
        total_odds = "aggregate(odds, 0D, (sum, each) -> sum + each)"
        probability = (
            f"zip_with(odds, array_repeat({total_odds}, size(odds)), (a, b) -> a / b)"
        )
        probabilities_df = (
            self._score(df)
            .selectExpr("*", f"{odds} AS odds")
            .selectExpr(
                "*",
                f"{probability} AS probability",
                f"{sql_array(self.labels)} AS label",
            )
        )
        ranking = "sort_array(arrays_zip(scores, label, probability), false) AS ranking"
        return probabilities_df.selectExpr(*passthrough_cols, ranking)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace `traits` with the most likely label, `predicted_label`."""
        best_position = "int(array_position(scores, array_max(scores)))"
        passthrough_cols = [name for name in df.columns if name != "traits"]
        label = f"try_element_at({sql_array(self.labels)}, {best_position}) AS predicted_label"
        return self._score(df).selectExpr(*passthrough_cols, label)

    def _score(self, df: DataFrame) -> DataFrame:
        if self.model is None:
            return df.withColumn("scores", F.expr("CAST(array() AS array<double>)"))
        scored_df = self.model.transform(_vectorize(df))
        return scored_df.select(
            *df.columns, vector_to_array("rawPrediction").alias("scores")
        )


def _vectorize(df: DataFrame) -> DataFrame:
    return HashingTF(
        numFeatures=NUM_HASH_BUCKETS, inputCol="traits", outputCol="features"
    ).transform(df)
