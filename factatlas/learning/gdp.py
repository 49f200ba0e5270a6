"""GDP estimation from a country's other facts.

The target, ``level``, is log GDP per capita. It is modeled as a linear regression on log population
density plus a currency effect, which shrinks toward the country's language effects when the
currency is rare or missing. The model needs only sums, so training takes a few aggregations. It is
also cross-fitted: each country is predicted from the other folds, so an incorrectly extracted GDP
shows up as an outlier instead of leaking into its own prediction.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.operators.records import select_numeric_facts
from factatlas.operators.reports import country_groups
from factatlas.skew.joins import lookup_join
from factatlas.sources.workspace import materialize

NUM_FOLDS = 5
# Targets further than this from the median are treated as extraction errors and not trained on.
OUTLIER_DISTANCE = 4
# Weight of a group's prior, as a pseudo-count of countries.
SHRINKAGE = 1
# Clamps log predictions so that their exponential stays finite and positive.
LOG_LIMIT = 700

GROUP_KEYS = ["fold", "group_kind", "group_name"]


def _build_examples(records: DataFrame) -> DataFrame:
    return materialize(
        select_numeric_facts(records, "currency", "languages")
        .where(F.isnotnull("population"))
        .select(
            "doc_id",
            "gdp",
            "population",
            (F.ln("gdp") - F.ln("population")).alias("level"),
            (F.ln("population") - F.ln("area")).alias("density"),
            country_groups().alias("groups"),
            F.pmod(F.xxhash64("doc_id"), NUM_FOLDS).cast("int").alias("fold"),
        )
    )


def _aggregate_per_fold(df: DataFrame, *aggregations: Column) -> DataFrame:
    return F.broadcast(materialize(df.groupBy("fold").agg(*aggregations)))


def _build_training_rows(examples: DataFrame) -> DataFrame:
    """Replicate each labeled example to every ``fold`` except its own, and drop outliers."""
    other_folds = F.array_remove(F.lit(list(range(NUM_FOLDS))), F.col("fold"))
    replicated = examples.where(F.isnotnull("level")).withColumn(
        "fold", F.explode(other_folds)
    )
    medians = _aggregate_per_fold(
        replicated, F.percentile_approx("level", 0.5).alias("median")
    )
    is_inlier = F.abs(F.col("level") - F.col("median")) <= OUTLIER_DISTANCE
    return replicated.join(medians, "fold").where(is_inlier)


def _fit_density_regressions(training: DataFrame) -> DataFrame:
    slope = F.regr_sxy("level", "density") / (
        F.regr_sxx("level", "density") + SHRINKAGE
    )
    return _aggregate_per_fold(
        training,
        F.avg("level").alias("mean_level"),
        F.avg("density").alias("mean_density"),
        slope.alias("slope"),
    )


def _predict_baseline_level() -> Column:
    density_effect = F.col("slope") * (F.col("density") - F.col("mean_density"))
    return F.zeroifnull("mean_level") + F.zeroifnull(density_effect)


def _with_group_effect(examples: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``effect``: the smoothed mean residual of countries sharing a currency or language."""
    group_stats = (
        training.withColumn("gap", F.col("level") - _predict_baseline_level())
        .select("fold", "gap", F.inline("groups"))
        .groupBy(GROUP_KEYS)
        .agg(F.sum("gap").alias("gaps"), F.count("*").alias("members"))
    )
    residual_sum = F.col("gaps")
    group_size = F.col("members")
    is_currency = F.col("group_kind") == "currency"
    language_effect = F.zeroifnull(
        F.avg(F.when(~is_currency, residual_sum / (group_size + SHRINKAGE)))
    )
    currency_residual_sum = F.zeroifnull(F.sum(F.when(is_currency, residual_sum)))
    currency_group_size = F.zeroifnull(F.sum(F.when(is_currency, group_size)))
    effect = (currency_residual_sum + SHRINKAGE * language_effect) / (
        currency_group_size + SHRINKAGE
    )
    memberships = examples.select("*", F.inline_outer("groups")).drop("groups")
    return (
        lookup_join(memberships, group_stats, GROUP_KEYS, "doc_id", "left")
        .groupBy("doc_id", "gdp", "population", "density", "fold")
        .agg(effect.alias("effect"))
    )


def predict_gdp(records: DataFrame) -> DataFrame:
    """Return the extracted, predicted and imputed GDP of every country with a valid population."""
    examples = _build_examples(records)
    training = _build_training_rows(examples)
    regressions = _fit_density_regressions(training)
    log_gdp = F.ln("population") + _predict_baseline_level() + F.col("effect")
    predicted = F.exp(F.greatest(F.least(log_gdp, F.lit(LOG_LIMIT)), F.lit(-LOG_LIMIT)))
    return (
        _with_group_effect(examples, training.join(regressions, "fold"))
        .join(regressions, "fold", "left")
        .select(
            "doc_id",
            "gdp",
            F.isnull("gdp").alias("imputed"),
            predicted.alias("predicted_gdp"),
        )
        .withColumn("filled_gdp", F.coalesce("gdp", "predicted_gdp"))
    )
