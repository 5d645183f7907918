"""Linear models over nullable numeric and categorical features.

Examples have the `traits` and `numbers` columns built here, and a `label` that is null on rows
excluded from training. Feature hashing keeps the model size fixed without dropping any category.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.text import fold
from lanewise.operators.joins import join_summary

# Number of hash buckets. Each category maps to two, so one collision does not merge categories.
_NUM_FEATURES = 2048

# Ridge penalty as a pseudo-count: a category needs about this many examples to overcome shrinkage.
_PRIOR_EXAMPLES = 10.0


def traits(**categories: Column | str) -> Column:
    """Hash normalized categorical values to feature buckets, treating null as its own category.

    Use this for low-cardinality features such as platform. Pass features whose cardinality grows
    with the data, such as study, as the `group` argument of `with_estimate`.
    """
    keys = {name: fold(value) for name, value in categories.items()}
    hashes = (
        F.xxhash64(F.lit(name + salt), key)
        for name, key in keys.items()
        for salt in "12"
    )
    buckets = (
        F.pmod(hash_value, F.lit(_NUM_FEATURES)).cast("string") for hash_value in hashes
    )
    return F.array(*buckets).alias("traits")


def numbers(*values: Column) -> Column:
    """Build an array of numeric features, each zero-imputed and with a missing-value indicator."""
    features = [
        feature for value in values for feature in (F.zeroifnull(value), value.isNull())
    ]
    return F.array(*(feature.cast("double") for feature in features)).alias("numbers")


def with_probability(examples: DataFrame, output_col: str) -> DataFrame:
    """Add each row's positive-class probability, predicted by logistic regression.

    Falls back to the Laplace-smoothed positive rate unless the labels include both classes.
    """
    n_labelled, n_positive = examples.agg(
        F.count("label"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positive in (0, n_labelled):
        return examples.withColumn(
            output_col, F.lit((n_positive + 1) / (n_labelled + 2))
        )
    estimator = LogisticRegression(
        regParam=_PRIOR_EXAMPLES / 4 / n_labelled,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    return examples.withColumn(
        output_col, 1 / (1 + F.exp(-_fit_score_expression(examples, estimator)))
    )


def with_estimate(
    examples: DataFrame, output_col: str, group: str | None = None
) -> DataFrame:
    """Add each row's predicted median label, clipped to the range of the training labels.

    Ridge regression needs only one pass over the data but is sensitive to outliers, so the median
    residual is added to its predictions. Before that, if `group` is set, predictions are adjusted
    by their group's mean residual, which is shrunk towards zero for small groups.
    """
    label = F.col("label")
    n_labelled, min_label, max_label = examples.agg(
        F.count(label), F.min(label), F.max(label)
    ).first()
    if min_label == max_label:
        return examples.withColumn(output_col, F.lit(min_label or 0.0))
    estimator = LinearRegression(
        regParam=_PRIOR_EXAMPLES / n_labelled, standardization=False, solver="normal"
    )
    scored = examples.withColumn(output_col, _fit_score_expression(examples, estimator))
    if group is not None:
        correction = F.sum(label - F.col(output_col)) / (
            F.count(label) + _PRIOR_EXAMPLES
        )
        corrections = scored.groupBy(group).agg(
            F.zeroifnull(correction).alias("correction")
        )
        corrected = F.col(output_col) + F.col("correction")
        scored = (
            join_summary(scored, corrections, group)
            .withColumn(output_col, corrected)
            .drop("correction")
        )
    offset = scored.agg(F.percentile_approx(label - F.col(output_col), 0.5)).first()[0]
    estimate = F.least(
        F.greatest(F.col(output_col) + offset, F.lit(min_label)), F.lit(max_label)
    )
    return scored.withColumn(output_col, estimate)


def _fit_score_expression(examples: DataFrame, estimator: Estimator) -> Column:
    """Fit a linear model and return it as a Column expression, so scoring builds no vectors."""
    pipeline = Pipeline(
        stages=[
            CountVectorizer(
                inputCol="traits", outputCol="flags", vocabSize=_NUM_FEATURES
            ),
            VectorAssembler(inputCols=["flags", "numbers"], outputCol="features"),
            estimator,
        ]
    )
    train_df = examples.dropna(subset="label").withColumn(
        "numbers", array_to_vector("numbers")
    )
    encoder, _, model = pipeline.fit(train_df).stages
    vocabulary = encoder.vocabulary
    weights = model.coefficients.toArray().tolist()
    bucket_weights = F.map_from_arrays(
        F.lit(vocabulary), F.lit(weights[: len(vocabulary)])
    )
    score = F.aggregate(
        "traits",
        F.lit(model.intercept),
        lambda acc, bucket: acc + F.zeroifnull(bucket_weights[bucket]),
    )
    for index, weight in enumerate(weights[len(vocabulary) :]):
        score += F.col("numbers")[index] * weight
    return score
