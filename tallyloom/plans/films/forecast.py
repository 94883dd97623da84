"""Predict the gross of later films with a linear regression trained on earlier ones."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import finite
from tallyloom.operators.cleaning import drop_incomplete
from tallyloom.operators.regression import fit_least_squares
from tallyloom.plans.films.cleaning import ROW_ID

FEATURE_COLUMNS = ["budget", "score", "votes", "runtime"]
MIN_TRAINING_FILMS = 20


def predict_gross(films: DataFrame, last_training_year: int = 2014) -> DataFrame:
    """Return `gross`, if known, and a least-squares `predicted_gross` for films after `last_training_year`.

    Films missing any of `FEATURE_COLUMNS` are dropped. The model is trained only on films up to and including
    `last_training_year`. Predictions are null if there are too few training rows.
    """
    complete_films = drop_incomplete(films, ["film_year", *FEATURE_COLUMNS])
    is_training = F.col("film_year") <= last_training_year
    model = fit_least_squares(
        complete_films.filter(is_training), FEATURE_COLUMNS, "gross", MIN_TRAINING_FILMS
    )
    if model is None:
        prediction = F.lit(None).cast("double")
    else:
        # Extreme feature values must not overflow into an infinite or NaN prediction.
        raw_prediction = F.nanvl(model.predict(), F.lit(model.intercept))
        prediction = F.greatest(
            F.lit(-sys.float_info.max),
            F.least(F.lit(sys.float_info.max), raw_prediction),
        )
    holdout_films = complete_films.filter(~is_training)
    return holdout_films.select(
        ROW_ID, finite("gross").alias("gross"), prediction.alias("predicted_gross")
    )
