"""Impute the age of users with a missing or implausible birth date from the rest of their profile."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcensus.functions.dates import (
    DAYS_PER_YEAR,
    REPORT_DAY,
    age_years,
    signup_time,
    utc_day,
)
from shelfcensus.operators.joins import lookup_join
from shelfcensus.sources.tables import read_table
from shelfcensus.storage import releases_scratch, checkpoint_to_scratch

YOUNGEST, OLDEST = 14, 100

# Model features, most predictive first.
_FEATURES = ("account_quarters", "city_id", "gender", "country_id", "login_region")

# Their data types limit these to 65,536 distinct values, so their effect tables are always safe to broadcast.
_REDUCED_FEATURES = ("account_quarters", "gender", "login_region")


def _with_features(users: DataFrame, report_day: date) -> DataFrame:
    account_age_days = F.date_diff(
        F.lit(report_day), utc_day(signup_time("create_date", report_day))
    )
    return users.withColumn(
        "account_quarters", F.floor(4 * account_age_days / DAYS_PER_YEAR).cast("short")
    )


@dataclass(frozen=True)
class AgeModel:
    """Additive model: age = mean age + effects of account age in quarters, city, gender, country and region.

    ``effects`` holds one lookup table per feature. Null and unseen values have zero effect.
    """

    mean_age: float
    effects: dict[str, DataFrame]
    report_day: date

    @classmethod
    def fit(
        cls, users: DataFrame, report_day: date = REPORT_DAY, prior_weight: float = 5.0
    ) -> "AgeModel":
        """Fit ``age`` one feature at a time, each on the residuals of the previous features.

        Users are scanned once and aggregated to one row per feature combination. Effects are shrunk
        towards zero: by half for a value with ``prior_weight`` users, and by more for rarer values.
        """
        grouped_users = _with_features(users, report_day).groupBy(*_FEATURES)
        age_totals = checkpoint_to_scratch(
            grouped_users.agg(
                F.sum("age").alias("age_sum"), F.count("age").alias("user_cnt")
            )
        )
        mean_age = age_totals.agg(
            F.try_divide(F.sum("age_sum"), F.sum("user_cnt"))
        ).first()[0]
        model = cls(mean_age or (YOUNGEST + OLDEST) / 2, {}, report_day)
        residual_sum = F.sum(F.col("age_sum") - F.col("user_cnt") * F.col("estimate"))
        effect = (residual_sum / (F.sum("user_cnt") + prior_weight)).alias("effect")
        for feature in _FEATURES:
            effects = checkpoint_to_scratch(
                model._with_estimate(age_totals).groupBy(feature).agg(effect)
            )
            model = replace(model, effects={**model.effects, feature: effects})
        return model

    def predict(self, users: DataFrame) -> DataFrame:
        """Add predicted_age, clipped to the plausible range. Without training data it is the range's midpoint."""
        clipped_age = F.greatest(F.lit(YOUNGEST), F.least("estimate", F.lit(OLDEST)))
        scored = self._with_estimate(_with_features(users, self.report_day))
        return scored.select(*users.columns, clipped_age.alias("predicted_age"))

    def _with_estimate(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("estimate", F.lit(self.mean_age))
        for feature, effects in self.effects.items():
            if feature in _REDUCED_FEATURES:
                df = df.join(F.broadcast(effects), feature, "left")
            else:
                df = lookup_join(df, effects, feature, "left")
            df = df.withColumn(
                "estimate", F.col("estimate") + F.zeroifnull("effect")
            ).drop("effect")
        return df


def score_users(
    demography: DataFrame, report_day: date = REPORT_DAY, folds: int = 5
) -> DataFrame:
    """Return the actual age (null if missing or implausible) and predicted age for every row with a user id.

    Users whose id is a multiple of ``folds`` get the role ``test`` and are held out from training.
    """
    age = age_years("birth_date", report_day)
    role = (
        F.when(F.col("age").isNull(), "unknown")
        .when(F.pmod("user_id", folds) == 0, "test")
        .otherwise("train")
    )
    users = (
        demography.where(F.col("user_id").isNotNull())
        .withColumn("age", F.when(age.between(YOUNGEST, OLDEST), age).cast("int"))
        .withColumn("role", role)
    )
    model = AgeModel.fit(users.where(F.col("role") == "train"), report_day)
    return model.predict(users).select("user_id", "role", "age", "predicted_age")


@releases_scratch
def user_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ages for all users, with a fifth of the known ages held out from training."""
    return score_users(read_table(spark, data_dir, "demography"))
