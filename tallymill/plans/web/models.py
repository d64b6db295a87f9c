"""Purchase propensity model that uses only features available at session start."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.calendar import utc_date
from tallymill.operators.learning import fit_classifier, with_probability
from tallymill.plans.web.events import SESSION_KEY
from tallymill.sources.scratch import materialize

SCORING_START_DATE = date(2021, 11, 1)


def train_and_score_purchase_model(
    sessions: DataFrame, output: str, cutoff_date: date = SCORING_START_DATE
) -> DataFrame:
    """Train on the sessions that started before ``cutoff_date`` (UTC) and score the rest.

    Page features use the first segment and the depth of the path, so rare or unseen pages can be scored too. The
    model is saved to ``output/purchase_model``.
    """
    path = F.lower(F.substring_index(F.coalesce("landing_page", F.lit("")), "#", 1))
    features = {
        "section": F.substring_index(path, "/", 1),
        "page_type": F.concat_ws(
            "/", F.substring_index(path, "/", 1), F.array_size(F.split(path, "/"))
        ),
        "source": F.lower(F.trim("source")),
        "medium": F.lower(F.trim("medium")),
        "device": F.col("device_category"),
    }
    examples = materialize(
        sessions.filter("has_start").select(
            *SESSION_KEY,
            "purchased",
            (utc_date(F.col("start_timestamp")) >= F.lit(cutoff_date)).alias(
                "is_scored"
            ),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    model = fit_classifier(
        examples.filter("NOT is_scored"), "purchased", list(features)
    )
    model.write().overwrite().save(f"{output}/purchase_model")
    predictions = with_probability(
        examples.filter("is_scored"), model, "purchase_probability"
    )
    return predictions.select(*SESSION_KEY, "purchased", "purchase_probability")
