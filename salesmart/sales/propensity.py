"""Propensity model that uses survey responses to predict which individual customers place large orders."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.operators.quality import union_by_name
from salesmart.operators.shredding import shred
from salesmart.session import map_concurrently
from salesmart.sinks.workspace import checkpoint
from salesmart.warehouse.model import Warehouse
from salesmart.warehouse.xml_views import INDIVIDUAL_SURVEY_FIELDS

Scorer = Callable[[DataFrame], DataFrame]

LARGE_ORDER_THRESHOLD = 1000
NUM_FOLDS = 3

# Exclude the survey's purchase total and first purchase date: they reflect order data and would leak the label.
CATEGORICAL_FEATURES = (
    "yearlyincome",
    "education",
    "occupation",
    "maritalstatus",
    "homeownerflag",
)
NUMERIC_FEATURES = ("totalchildren", "numberchildrenathome", "numbercarsowned")


@dataclass(frozen=True)
class BuyerScores:
    """Each customer's out-of-fold ``score`` and the overall ROC AUC, which is None unless both classes are present."""

    scores: DataFrame
    held_out_auc: float | None


def build_training_data(
    warehouse: Warehouse, large_order_threshold: float = LARGE_ORDER_THRESHOLD
) -> DataFrame:
    """Return survey features and the ``large_buyer`` label for individual customers with at least one order."""
    surveys = warehouse.individual_customers().select(
        "businessentityid", "customerid", "demographics"
    )
    fields = {
        name: replace(INDIVIDUAL_SURVEY_FIELDS[name], cut=None)
        for name in (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
    }
    is_large_buyer = (F.max("subtotal") >= large_order_threshold).alias("large_buyer")
    labels = warehouse.order_headers().groupBy("customerid").agg(is_large_buyer)
    return lookup_join(
        shred(surveys, "demographics", "IndividualSurvey", fields),
        labels,
        ["customerid"],
        "inner",
    )


def score_buyers(training_data: DataFrame, num_folds: int = NUM_FOLDS) -> BuyerScores:
    """Score each fold of the ``build_training_data`` output with a logistic regression trained on the other folds.

    People who share an account share a label, so they are assigned to the same fold. Feature
    hashing needs no fitted vocabulary, so it cannot leak information between folds.
    Customers with the same fold, label and features are aggregated into one weighted row, so the
    cost of each training iteration does not grow with the number of duplicates.
    """
    customers = checkpoint(
        training_data.selectExpr(
            "businessentityid",
            "double(large_buyer) AS label",
            f"pmod(xxhash64(customerid), {num_folds}) AS fold",
            *CATEGORICAL_FEATURES,
            # Apply a signed log transform so that outliers do not dominate the fit.
            *(
                f"signum({name}) * log1p(abs(double({name}))) AS {name}"
                for name in NUMERIC_FEATURES
            ),
            *(f"{name} IS NULL AS {name}_missing" for name in NUMERIC_FEATURES),
        )
    )
    feature_columns = [
        *CATEGORICAL_FEATURES,
        *NUMERIC_FEATURES,
        *(f"{name}_missing" for name in NUMERIC_FEATURES),
    ]
    hasher = FeatureHasher(
        numFeatures=1024, inputCols=feature_columns, outputCol="features"
    )
    examples = checkpoint(
        hasher.transform(
            customers.groupBy("fold", "label", *feature_columns).count()
        ).drop(*feature_columns)
    )
    fold_labels = examples.select("fold", "label").distinct().collect()

    def fit_excluding_fold(fold: int) -> Scorer:
        return _fit_scorer(
            examples.filter(f"fold != {fold}"),
            {row.label for row in fold_labels if row.fold != fold},
        )

    scorers = map_concurrently(
        training_data.sparkSession, fit_excluding_fold, range(num_folds)
    )

    def score_out_of_fold(df: DataFrame) -> DataFrame:
        return union_by_name(
            scorer(df.filter(f"fold = {fold}")) for fold, scorer in enumerate(scorers)
        )

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count"
    )
    auc = (
        evaluator.evaluate(score_out_of_fold(examples))
        if len({row.label for row in fold_labels}) == 2
        else None
    )
    predictions = score_out_of_fold(hasher.transform(customers))
    return BuyerScores(
        predictions.selectExpr("businessentityid", "label = 1 AS large_buyer", "score"),
        auc,
    )


def _fit_scorer(examples: DataFrame, labels: set[float]) -> Scorer:
    """Fit a logistic regression and return a function that adds a ``score`` column.

    With fewer than two classes, the score is constant: the only label present, or 0.5 if there is none.
    """
    if len(labels) < 2:
        return lambda df: df.withColumn("score", F.lit(max(labels, default=0.5)))
    model = LogisticRegression(
        regParam=0.01, maxIter=20, tol=1e-3, weightCol="count"
    ).fit(examples)
    return lambda df: model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )
