"""Reports on topic mentions. A topic is the part of a mention's name before the first ``#``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.dates import DEFAULT_DAY, LOOK_BACK_DAYS, Day, within_days
from topicloom.operators import topics
from topicloom.operators.requests import explode_topic_list
from topicloom.operators.text_search import top_context_words, match_topics
from topicloom.runtime import repartition_if_small
from topicloom.sources.inputs import Inputs, Source


def topic_daily_counts(
    spark: SparkSession, source: Source, *, look_back: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Count each topic's mentions per day and over a rolling window of that day and the previous ``look_back`` days."""
    return topics.rolling_counts(Inputs(spark, source).mentions(), look_back)


def topic_daily_top(spark: SparkSession, source: Source, *, top: int = 10) -> DataFrame:
    """List each day's most mentioned topics, with their share of daily mentions and their most common detail."""
    return topics.top_topics_per_day(Inputs(spark, source).mentions(), top)


def topic_trending(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    look_back: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Detect trending topics by the lift of their mention share on ``day`` over their share in the lookback window."""
    return topics.compute_topic_lift(Inputs(spark, source).mentions(), day, look_back)


def frequent_topics_approx(
    spark: SparkSession, source: Source, *, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter topics across the full mention history, with approximate counts."""
    return topics.find_heavy_hitters(Inputs(spark, source).mentions(), share)


def topics_missing_from_model(
    spark: SparkSession, source: Source, *, day: Day = DEFAULT_DAY
) -> DataFrame:
    """List the topics excluded from a day's graph because the model has no vector for them."""
    inputs = Inputs(spark, source)
    return topics.missing_topics(inputs.mentions(), inputs.vectors(), day)


def topic_model_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily share of topics and mentions covered by the model, to help decide when to retrain."""
    inputs = Inputs(spark, source)
    return topics.model_coverage(inputs.mentions(), inputs.vectors())


def manual_topic_list(spark: SparkSession, source: Source) -> DataFrame:
    """Explode manually specified topic lists into weighted topics and flag those in the model's vocabulary."""
    inputs = Inputs(spark, source)
    manual_topics_df = explode_topic_list(
        inputs.table("topic_requests").select("request_id", "input_topic")
    )
    return topics.flag_known(manual_topics_df, inputs.vectors())


def topic_article_matches(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    look_back: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Match a day's topics to the recent articles whose title or content contains them."""
    inputs = Inputs(spark, source)
    recent_articles_df = repartition_if_small(
        inputs.table("news_articles").where(within_days(day, look_back)), "id"
    )
    return match_topics(
        topics.count_topics_for_day(inputs.mentions(), day), recent_articles_df
    )


def topic_context_words(
    spark: SparkSession,
    source: Source,
    *,
    day: Day = DEFAULT_DAY,
    reach: int = 5,
    top: int = 10,
) -> DataFrame:
    """Return the top co-occurring context words for each of a day's topics, including out-of-vocabulary topics."""
    inputs = Inputs(spark, source)
    daily_topics_df = topics.count_topics_for_day(inputs.mentions(), day)
    words_df = inputs.dictionary_words()
    rules = inputs.ambiguity_rules()
    return top_context_words(
        daily_topics_df, inputs.article_texts(), words_df, reach, top, rules
    )
