"""Unsupervised outlier detection for payments.

The model learns the frequency of each feature value and scores a payment by the combined rarity
of its values. This is the histogram-based outlier score (Goldstein and Dengel, 2012), with
upper-tail frequencies for features where only high values are suspicious (as in ECOD, Li et al.,
2022). Fitting uses exact counts, so it is deterministic.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytide.functions.numbers import lookup_map
from paytide.models.behaviour import recent_behaviour, with_behaviour
from paytide.operators.joins import join_lookup
from paytide.operators.rows import union_by_name
from paytide.runtime import materialize
from paytide.schemas import Table
from paytide.sources.folders import VersionedFolder

RARITIES = Table.of("outlier_rarities", trait="string", value="string", rarity="double")

_OPEN_CATEGORY_FEATURES = ("status", "country")
# The total rarity that maps to a score of 0.5.
_HALF_SCORE_RARITY = 8.0


def fit_and_score(payments: DataFrame, model_folder: str) -> DataFrame:
    """Fit and save the model, then ``score`` each payment from 0 (normal) towards 1 (outlier)."""
    features_df = materialize(with_behaviour(payments))
    VersionedFolder(payments.sparkSession, model_folder, RARITIES).replace(
        fit(features_df)
    )
    return score(features_df, model_folder)


def score_with_saved_model(
    payments: DataFrame, model_folder: str, since: datetime
) -> DataFrame:
    """Score payments from ``since`` onwards. Earlier payments only provide client history."""
    return score(recent_behaviour(payments, since), model_folder)


def fit(features_df: DataFrame) -> DataFrame:
    """Compute the ``rarity`` (negative log relative frequency) of each feature value.

    A row with a null value is the fallback for unseen values, which count as one extra payment.
    """
    categorical = _categorical_features()
    ordinal = _ordinal_features()
    feature_values = features_df.select(
        *(value.alias(name) for name, value in (categorical | ordinal).items())
    )
    counts = (
        feature_values.unpivot([], None, "trait", "value")
        .groupBy("trait", "value")
        .count()
    )
    is_ordinal = F.col("trait").isin(list(ordinal))
    value = F.col("value")
    # A payment counts towards its own bin and all lower bins, so bin 0 is the most frequent.
    bin_range = F.sequence(F.lit(0), value.try_cast("int"))
    bins = F.when(is_ordinal, bin_range.cast("array<string>")).otherwise(F.array(value))
    frequencies = counts.withColumn("value", F.explode(bins)).groupBy("trait", "value")
    frequencies = materialize(frequencies.agg(F.sum("count").alias("n")))

    max_counts = frequencies.groupBy("trait").agg(F.max("n").alias("most"))
    seen = frequencies.join(F.broadcast(max_counts), "trait")
    unseen = max_counts.select(
        "trait", F.lit(1).alias("n"), (F.col("most") + 1).alias("most")
    )
    rarity = F.log(F.col("most") / F.col("n")).alias("rarity")
    return union_by_name([seen, unseen]).select("trait", "value", rarity)


def score(features_df: DataFrame, model_folder: str) -> DataFrame:
    """Score payment features with a saved model, regardless of feature cardinality."""
    model = VersionedFolder(features_df.sparkSession, model_folder, RARITIES).read()
    # Open categories are sender-supplied and unbounded, so they are joined. The other features
    # have a few dozen values each and are safe to collect.
    model_rows = model.filter(
        ~F.col("trait").isin(*_OPEN_CATEGORY_FEATURES) | F.isnull("value")
    ).collect()
    unseen_rarities = {row.trait: row.rarity for row in model_rows if row.value is None}
    total = F.lit(0.0)
    for feature, value in (_categorical_features() | _ordinal_features()).items():
        if feature in _OPEN_CATEGORY_FEATURES:
            rarity = F.col(f"{feature}_rarity")
            lookup_df = (
                model.filter(F.col("trait") == feature)
                .drop("trait")
                .toDF(feature, f"{feature}_rarity")
            )
            features_df = join_lookup(
                features_df.withColumn(feature, value), lookup_df, [feature]
            )
        else:
            rarities = {
                row.value: row.rarity
                for row in model_rows
                if row.trait == feature and row.value
            }
            rarity = F.try_element_at(lookup_map(rarities), value)
        total += F.coalesce(rarity, F.lit(unseen_rarities.get(feature, 0.0)))
    return features_df.select(
        "transaction_id", (1 - F.pow(0.5, total / _HALF_SCORE_RARITY)).alias("score")
    )


def _categorical_features() -> dict[str, Column]:
    """Return the categorical feature expressions by name."""
    features = {
        "hour": F.hour("txn_ts"),
        "status": F.col("status"),
        "country": F.col("country"),
    }
    return {
        name: F.coalesce(value.cast("string"), F.lit("(none)"))
        for name, value in features.items()
    }


def _ordinal_features() -> dict[str, Column]:
    """Return the ordinal features, with a few dozen bins each. Higher is more suspicious."""
    features = {
        "amount": F.col("log_amount"),
        "amount_jump": F.greatest("amount_jump", F.lit(0.0)),
        "pace": F.log2(1 + F.col("n_recent") / (1 + 2 * F.col("usual_recent"))),
        "new_phone": F.col("new_phone").cast("int"),
    }
    return {name: F.floor(value).cast("string") for name, value in features.items()}
