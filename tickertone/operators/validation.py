"""Validation rules that stored rows must pass before reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_remove, col, upper, when

from tickertone.functions.scores import nan_to_null, score_to_label
from tickertone.functions.text import concat_non_blank, is_blank, strip_to_null
from tickertone.operators.columns import require_columns
from tickertone.operators.dating import with_published_time
from tickertone.sources.schemas import SENTIMENT_TYPES, STORE_TEXT

REQUIRED_COLUMNS = (
    "ingest_seq",
    "ticker",
    *STORE_TEXT,
    "url",
    "published_at",
    *SENTIMENT_TYPES,
    "stored_at",
)


def with_validation_errors(news: DataFrame) -> DataFrame:
    """Add a ``problems`` array with the names of the rules each row fails; empty for valid rows."""
    require_columns(news, REQUIRED_COLUMNS)
    score = nan_to_null()
    published_time = col("published_time")
    error_conditions = {
        "no_ticker": is_blank("ticker"),
        "ticker_form": upper(strip_to_null("ticker")) != col("ticker"),
        "no_url": is_blank("url"),
        "no_text": concat_non_blank(STORE_TEXT) == "",
        "undated": published_time.isNull(),
        "future_time": published_time > col("stored_at"),
        "score_range": F.abs(score) > 1,
        "label_mismatch": ~col("sentiment_label").eqNullSafe(score_to_label(score)),
    }
    errors = array_remove(
        array(
            *[when(cond, name).otherwise("") for name, cond in error_conditions.items()]
        ),
        "",
    )
    return (
        with_published_time(news).withColumn("problems", errors).drop("published_time")
    )
