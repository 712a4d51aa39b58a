"""Small synthetic test cases with hand-computed expected results, independent of the reference SQL."""

from __future__ import annotations

from datetime import timedelta
from math import log

from tests.comparing import assert_rows
from tests.made_up import DAY, LETTERS, WIDE_SPACE, make_dictionary_rows, write_tables
from topicloom.plans import dictionary, keywords, new_words, topics

PREVIOUS_DAY = DAY - timedelta(days=1)


def test_lift_is_ratio_of_daily_share_to_historical_share(spark, tmp_path):
    mentions = (
        [(DAY, "rain#heavy")] * 3
        + [(DAY, "snow"), (PREVIOUS_DAY, "rain")]
        + [(PREVIOUS_DAY, "wind")] * 7
    )
    tables_dir = write_tables(
        tmp_path, news_topics=[(i, *mention) for i, mention in enumerate(mentions)]
    )
    assert_rows(
        topics.topic_trending(spark, tables_dir),
        [("rain", 3, 1, 6.0), ("snow", 1, 0, None)],
    )


def test_word_present_every_day_has_zero_keyword_score(spark, tmp_path):
    articles = [(1, "", "天地天地山水人", DAY), (2, "", "山水", PREVIOUS_DAY)]
    tables_dir = write_tables(
        tmp_path,
        news_articles=articles,
        dictionary_lines=make_dictionary_rows(["天地", "山水"]),
    )
    expected = [
        (DAY.date(), "天地", 1, 2, 2 * log(1.5)),
        (DAY.date(), "山水", 2, 1, 0.0),
        (PREVIOUS_DAY.date(), "山水", 1, 1, 0.0),
    ]
    assert_rows(keywords.daily_keywords(spark, tables_dir), expected)


def test_ngram_repeated_in_distinct_contexts_is_detected_as_new_word(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, news_articles=[(1, "", "天周吴地人周吴山", DAY), (2, "", "天地", DAY)]
    )
    expected = [(1, 1, "周吴", log(2 * 8 / (2 * 2)) + log(2)), (2, 1, "", 0.0)]
    assert_rows(new_words.new_words_per_article(spark, tables_dir), expected)


def test_dictionary_growth_includes_articles_excluded_from_training(spark, tmp_path):
    bodies = [
        f"{WIDE_SPACE}{LETTERS * 40}{prefix}周吴{suffix}"
        for prefix, suffix in zip(LETTERS, LETTERS[::-1])
    ]
    tables_dir = write_tables(
        tmp_path, news_articles=[(i, "", body, DAY) for i, body in enumerate(bodies)]
    )
    assert "周吴" in {
        row.word
        for row in dictionary.dictionary_self_growth(
            spark, tables_dir, iterations=1
        ).collect()
    }
