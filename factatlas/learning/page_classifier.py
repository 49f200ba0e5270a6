"""A classifier for country articles, as an alternative to the title and marker rules.

The rules miss countries that use wrapper templates or unusual spellings, and wrongly accept leagues
and former states. A logistic regression over title words, templates, parameters and categories
learns to correct both kinds of error.

Labels have the columns ``page_id``, ``is_country`` and ``fold``. They may contain duplicates and
conflicts.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions import markup
from factatlas.functions.text import tokens
from factatlas.learning.outcome import ModelResult
from factatlas.operators.articles import drop_duplicate_pages, matches_profile, verdict
from factatlas.sources.tables import save_table
from factatlas.sources.workspace import materialize

NUM_HASHED_FEATURES = 1 << 15
REGULARIZATION = 0.001
THRESHOLD = 0.5

PARAMETER_NAME = r"\|\s*+(\w++)\s*+="
CATEGORY_NAME = r"(?i)\[\[category:([^\]|]*)"


def _extract_feature_tokens() -> Column:
    """Extract feature tokens prefixed with their source. Requires the preprocessed ``text``."""

    def tokenize_matches(pattern: str) -> Column:
        return tokens(
            F.array_join(F.regexp_extract_all("text", F.lit(pattern), 1), " ")
        )

    def add_prefix(prefix: str, words: Column) -> Column:
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            add_prefix("title", tokens("title")),
            add_prefix("template", tokenize_matches(markup.TEMPLATE_NAME)),
            add_prefix("param", tokenize_matches(PARAMETER_NAME)),
            add_prefix("category", tokenize_matches(CATEGORY_NAME)),
            add_prefix("rules", F.array(verdict())),
        )
    )


def _build_examples(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Build one row per distinct article with its ``features``, ``fold`` and label counts."""
    label = F.col("is_country")
    is_test = F.bool_or(F.col("fold") == "test")
    label_counts = (
        labels.where(label.isin(0, 1))
        .groupBy("page_id")
        .agg(
            F.count_if(label == 1).alias("yes"),
            F.count_if(label == 0).alias("no"),
            F.when(is_test, "test").otherwise("train").alias("fold"),
        )
    )
    featurized = articles.withColumn("text", markup.preprocess_text("wikitext")).select(
        "page_id",
        _extract_feature_tokens().alias("clues"),
        matches_profile().alias("kept"),
    )
    examples = (
        drop_duplicate_pages(featurized)
        .join(label_counts, "page_id", "left")
        .fillna({"fold": "unlabelled"})
    )
    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return hashing_tf.transform(materialize(examples))


def _with_probability(examples: DataFrame, model_path: str) -> DataFrame:
    training = (
        examples.where(F.col("fold") == "train")
        .select("features", F.posexplode(F.array("no", "yes")).alias("label", "weight"))
        .where(F.col("weight") > 0)
    )
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return examples.withColumn("probability", F.lit(float(min_label or 0)))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=REGULARIZATION,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    estimator.fit(training).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(examples)
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1])


def _evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 on the test labels for both the model and the rules."""
    num_labels = F.col("yes") + F.col("no")
    prediction = F.col("says_country").cast("int")
    true_positives = F.sum(F.col("yes") * prediction)
    predicted_positives = F.sum(num_labels * prediction)
    prediction_cols = [F.col("predicted").alias("model"), F.col("kept").alias("rules")]
    return (
        scored.where(F.col("fold") == "test")
        .unpivot(["yes", "no"], prediction_cols, "method", "says_country")
        .groupBy("method")
        .agg(
            F.sum(num_labels).alias("labels"),
            F.try_divide(true_positives, predicted_positives).alias("precision"),
            F.try_divide(true_positives, F.sum("yes")).alias("recall"),
            F.try_divide(2 * true_positives, predicted_positives + F.sum("yes")).alias(
                "f1"
            ),
        )
    )


def classify_pages(
    articles: DataFrame, labels: DataFrame, output_dir: str
) -> ModelResult:
    """Fit on the training pages, save the model, then reload it and score every article.

    A page is held out if any of its labels is in the test fold. The ``model`` and ``report`` are
    written to ``output_dir``, which must be new. If the training data has fewer than two classes,
    no model is fitted and the probability is constant.
    """
    scored = _with_probability(_build_examples(articles, labels), f"{output_dir}/model")
    scored = scored.withColumn("predicted", F.col("probability") >= THRESHOLD)
    return ModelResult(
        predictions=scored.select("page_id", "fold", "probability", "predicted"),
        report=save_table(_evaluate_holdout(scored), f"{output_dir}/report"),
    )
