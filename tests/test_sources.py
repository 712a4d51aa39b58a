from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameReader

from tests import made_up
from tests.comparing import assert_rows
from topicloom.cli import run_sql
from topicloom.operators.corpus import filter_date_window, date_window_sql
from topicloom.plans import corpus, dictionary, ingest
from topicloom.sources.inputs import Inputs, Locations
from topicloom.sources.tables import SCHEMAS, Database, SchemaMismatch, read_table
from topicloom.sources.text_files import read_lines

# The JDBC URL and credentials are dummy test values; no connection is opened.
DATABASE = Database(
    "jdbc:example://nowhere.invalid/news",
    {"password": "made-up"},
    {"news_articles": "stories"},
)


@pytest.fixture
def jdbc_reads(spark, monkeypatch):
    """Mock the JDBC reader and record the table and partitioning of each read."""
    reads = []

    def mock_jdbc(
        _reader, url, table, *partition_args, predicates=None, properties=None
    ):
        assert url == DATABASE.url and properties["password"] == "made-up"
        assert properties["preferTimestampNTZ"] == "true"
        reads.append((table, partition_args or predicates))
        if table.startswith("(SELECT MIN(id)"):
            return spark.createDataFrame([(3, 8)], "lowest int, highest int")
        rows = [(3, "t", "c", None, "a#b"), (8, None, None, made_up.DAY, "c")]
        schema = "ID int, TITLE string, content string, create_time timestamp_ntz, name string"
        return spark.createDataFrame(rows, schema)

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc)
    return reads


def write_files(root, files):
    for name, body in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(body.encode())
    return str(root)


def test_jdbc_read_is_partitioned_by_actual_id_bounds(spark, jdbc_reads):
    articles = read_table(spark, DATABASE, "news_articles")
    assert jdbc_reads[-1] == ("stories", ("id", 3, 8, 10))
    assert articles.dtypes == spark.createDataFrame([], SCHEMAS["news_articles"]).dtypes


def test_jdbc_read_can_be_partitioned_by_predicates(spark, jdbc_reads):
    read_table(spark, DATABASE, "news_topics", split=["id < 5", "id >= 5"])
    assert jdbc_reads == [("news_topics", ["id < 5", "id >= 5"])]


def test_jobs_accept_jdbc_source(spark, jdbc_reads):
    assert_rows(
        ingest.article_id_range(spark, DATABASE, lowest=1, highest=3), [(3, "t", "c")]
    )
    assert_rows(
        ingest.topic_table_ingest(spark, DATABASE).select("id", "status"),
        [(3, "no_time"), (8, "stored")],
    )
    bounds_query = (
        "(SELECT MIN(id) AS lowest, MAX(id) AS highest FROM news_topics) bounds"
    )
    assert jdbc_reads == [
        ("stories", ("id", 1, 3, 10)),
        (bounds_query, None),
        ("news_topics", ("id", 3, 8, 10)),
    ]


def test_database_repr_hides_credentials():
    assert "made-up" not in repr(Locations(DATABASE))


def test_schema_mismatch_is_reported_before_writing(spark, tmp_path):
    invalid_df = spark.createDataFrame(
        [(1, "2018-07-15")], "id long, create_time string"
    )
    invalid_df.write.parquet(f"{tmp_path}/news_topics.parquet")
    with pytest.raises(
        SchemaMismatch,
        match="create_time is string, not timestamp_ntz; name is missing",
    ):
        ingest.topic_table_ingest(spark, tmp_path, output=f"{tmp_path}/copy")
    assert not (tmp_path / "copy").exists()


def test_date_window_ends_today_by_default(spark):
    now = datetime.now()
    rows = [(days, None, None, now + timedelta(days=days)) for days in (-3, -2, 0, 1)]
    window = filter_date_window(
        spark.createDataFrame(rows, SCHEMAS["news_articles"]), look_back=2
    )
    assert_rows(
        window.select("id", "day"),
        [(-2, date.today() - timedelta(days=2)), (0, date.today())],
    )


def test_date_window_sql_matches_dataframe_api(spark, odd_tables):
    sql_df = run_sql(
        spark, date_window_sql("news_articles", "2018-07-15", 10), Locations(odd_tables)
    )
    assert_rows(sql_df, ingest.article_date_window(spark, odd_tables, day="2018-07-15"))


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "b.txt": "\n".join(map(str, range(3, 900))),
        "a.txt": "1\r\n2\r\n",
        "c/d.txt": "900",
    }
    lines = read_lines(spark, write_files(tmp_path, files))
    assert_rows(
        lines.drop("file_name"), [(number, str(number)) for number in range(1, 901)]
    )


def test_dictionary_loads_from_text_file_directory(spark, empty_tables, tmp_path):
    files = {
        "1 base.dic": f"{made_up.BYTE_ORDER_MARK}天地\tn\t5\n山水\tn\t7\n",
        "2+more%.dic": "山水\tv\n",
        ".hidden": "云\n",
    }
    loaded = dictionary.dictionary_load(
        spark, Locations(empty_tables, dictionary=write_files(tmp_path, files))
    )
    assert_rows(
        loaded,
        [
            ("天地", "n", 5, 1, "1 base.dic"),
            ("山水", "userDefine", 10, 3, "2+more%.dic"),
        ],
    )


def test_missing_word_list_returns_no_rows(spark, odd_tables, tmp_path):
    assert_rows(dictionary.user_words_load(spark, tmp_path), [])
    assert_rows(
        dictionary.user_words_load(
            spark, Locations(odd_tables, user_words=f"{tmp_path}/absent.dic")
        ),
        [],
    )


def test_corpus_loads_from_text_file_directories(spark, empty_tables, tmp_path):
    body = "天地人山水\r\n火木"
    crawl_files = dict.fromkeys(
        ["a b/1+1.txt", "root.txt", "a b/deep/2.txt", "_tmp/3.txt", "a b/.4"], body
    )
    locations = Locations(
        empty_tables,
        crawl_files=write_files(tmp_path / "the crawl", crawl_files),
        corpus_lines=write_files(
            tmp_path / "lines", {"all.txt": "天地\n天地人山水火\nabcdefg"}
        ),
    )
    assert_rows(
        corpus.corpus_union(spark, locations),
        [("file", "a b/1+1.txt", body), ("line", "2", "天地人山水火")],
    )
    assert_rows(
        Inputs(spark, locations).all_training_texts(), [(body,), ("天地人山水火",)]
    )
    assert_rows(corpus.corpus_short_words(spark, locations), [("天地", 1, False)])


def test_file_listing_matches_for_directory_and_table_sources(spark, tmp_path):
    paths = [
        "top.txt",
        "_top",
        ".hidden",
        "a b/山.txt",
        "a b/_note",
        "a b/.second",
        "_c/empty",
        ".d/file",
        "e/f/deep",
    ]
    files = [(path, "" if "empty" in path else f"正文 {path}") for path in paths]
    root = tmp_path / "crawled 山"
    for path, body in files:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(body, encoding="utf-8")
    tables = made_up.write_tables(tmp_path / "tables", crawl_files=files)
    directory_listing = corpus.corpus_file_listing(
        spark, Locations(tables, crawl_files=str(root))
    ).collect()
    assert len(directory_listing) == 6
    assert_rows(directory_listing, corpus.corpus_file_listing(spark, tables))
