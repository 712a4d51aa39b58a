from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql
from topicloom.cli import main
from topicloom.plans import publishing_sql
from topicloom.settings import InvalidSettings, parse_settings, read_settings
from topicloom.sources.graph_files import read_edge_list
from topicloom.sources.models import load_model
from topicloom.sources.tables import Database

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "conf" / "daily.properties"
MINIMAL_SETTINGS = {"tables": "/data/news", "result_path": "/results/graph"}


def test_values_are_trimmed_unescaped_and_converted(tmp_path, monkeypatch):
    # The JDBC URL and password are dummy test values.
    monkeypatch.setenv("NEWS_DB_PASSWORD", "made-up")
    escaped = "".join(f"\\u{ord(char):04X}" for char in "天气")
    lines = [
        "# note",
        "tables = jdbc:example://nowhere.invalid/?a=b",
        "jdbc.password=${NEWS_DB_PASSWORD}",
        "",
    ]
    lines += [
        "table.news_topics = t",
        " result_path=/r ",
        "first_layer=\t7  ",
        "single_file = TRUE",
    ]
    lines += [f"topics={escaped}, 雨"]
    (tmp_path / "job").write_text("\r\n".join(lines), encoding="utf-8")
    settings = read_settings(tmp_path / "job")
    database = Database(
        "jdbc:example://nowhere.invalid/?a=b",
        {"password": "made-up"},
        {"news_topics": "t"},
    )
    assert settings.locations.tables == database
    assert (settings.result_path, settings.first_layer, settings.single_file) == (
        "/r",
        7,
        True,
    )
    assert settings.topics == "天气, 雨"


def test_use_current_date_overrides_configured_day():
    config = MINIMAL_SETTINGS | {"day": "2018-08-02"}
    assert parse_settings(config).day == date(2018, 8, 2)
    assert parse_settings(config | {"use_current_date": "true"}).day == date.today()


@pytest.mark.parametrize(
    ("change", "fault"),
    [
        ({"tables": " "}, "tables is missing"),
        (
            {"first_layer": "ten", "train": "yes"},
            "first_layer cannot be 'ten'; train cannot be 'yes'",
        ),
        ({"second_layer": "0"}, "above zero"),
        ({"day": "2018-02-30"}, "day cannot be"),
        ({"frist_layer": "3"}, "frist_layer is not a setting"),
        ({"segment_mode": "base"}, "segment_mode must be"),
        ({"output_format": "xml"}, "output_format must be"),
        ({"train": "true"}, "model path"),
        (
            {"train": "true", "model": "/models/new", "neighbors": "/models/lists"},
            "does not fit",
        ),
        ({"lowest_article_id": "5", "highest_article_id": "4"}, "must not exceed"),
        ({"result_path": "/data"}, "would replace"),
        ({"result_path": "/data/news/news_topics.parquet/"}, "would replace"),
        ({"train": "true", "model": "/results"}, "would replace"),
    ],
)
def test_invalid_settings_are_rejected(change, fault):
    with pytest.raises(InvalidSettings, match=fault):
        parse_settings(MINIMAL_SETTINGS | change)


def test_example_config_runs_end_to_end(spark, odd_tables, output, monkeypatch):
    monkeypatch.setenv("NEWS_TABLES", odd_tables)
    monkeypatch.setenv("NEWS_OUTPUT", output)
    assert main(["run", str(EXAMPLE_CONFIG_PATH)]) == 0
    assert_matches_sql(
        read_edge_list(spark, f"{output}/result.csv"),
        publishing_sql.EDGE_LIST_EXPORT,
        odd_tables,
    )


def test_job_runs_by_name_with_parameters(spark, odd_tables, output):
    args = ["job", "topic_trending", "day=2018-07-24", "look_back=1"]
    assert main([*args, "--tables", odd_tables, "--save", output]) == 0
    assert spark.read.parquet(output).collect() == [("alone", 1, 0, None)]


def test_job_day_defaults_to_current_date(spark, odd_tables, output):
    assert (
        main(["job", "topic_trending", "--tables", odd_tables, "--save", output]) == 0
    )
    assert spark.read.parquet(output).isEmpty()


def test_training_settings_can_be_overridden(spark, odd_tables, output):
    args = [
        "job",
        "word_vectors_from_split_text",
        "trainer={'size': 8}",
        f"output={output}",
    ]
    assert main([*args, "--tables", odd_tables]) == 0
    assert {
        len(row.vector) for row in load_model(spark, f"{output}/model").collect()
    } == {8}


def test_sql_command_can_query_source_tables(spark, odd_tables, capsys):
    assert (
        main(["sql", "SELECT max(id) FROM news_articles", "--tables", odd_tables]) == 0
    )
    assert str(1 << 40) in capsys.readouterr().out


def test_unknown_job_parameter_reports_usage_error(odd_tables, capsys):
    assert main(["job", "topic_daily_top", "count=3", "--tables", odd_tables]) == 2
    assert "takes top, not count" in capsys.readouterr().err


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "segment_basic: Cut every article by longest dictionary match."
        in capsys.readouterr().out
    )
