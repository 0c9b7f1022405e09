"""Property tests: random texts, random CSV content, and independence from partitioning."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from threatlens.operators import indicators as I
from threatlens.sources import files
from threatlens.sources.archive import current_messages
from threatlens.sources.tables import read_table

import scanners
from compare import spark_rows
from test_extractors import extracted

# Pieces that exercise the extractors' edges: schemes, hosts, dotted digits, hex runs, handles,
# separators, and letters from other scripts (all made up for the test).
PIECES = st.sampled_from([
    "http://", "https://", "HTTP://", "hxxp://", "www.", "a.example", "b-c.example", "%2F", "%zz",
    ":8080", "/p", "?q=1", "#f", "~", ")", ",", ".", " ", "\n", "\t", "192.0.2.", "1", "25", "255",
    "256", "01", "0", "dead", "BEEF", "0123456789abcdef", "@", "t.me/", "telegram.me/", "alpha_",
    "news", "9", "é", "ж", "٣", "²", "_", "-", "!", "zero-day", " ", " ",
])
TEXTS = st.lists(st.lists(PIECES, max_size=30).map("".join), min_size=50, max_size=120)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_extractors_on_random_texts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in extracted(df).collect():
        want = scanners.everything(row["text"])
        assert {name: row[name] for name in want} == want


CSV_TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\x00"),
                   min_size=1, max_size=40)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(CSV_TEXT, min_size=5, max_size=30))
def test_csv_round_trip_random(spark, values):
    rows = [(str(i), "2024-01-01 00:00:00", v, "c", None, [], [], [], "{}", "0.0") for i, v in enumerate(values)]
    schema = ("sender_id string, date string, message string, channel_name string, "
              "affiliated_channel string, urls array<string>, ips array<string>, hashes array<string>, "
              "sentiment string, compound_sentiment string")
    path = files.write_message_batches(spark.createDataFrame(rows, schema), tempfile.mkdtemp(prefix="tl-h-"), 7)
    back = {r["sender_id"]: r["message"] for r in files.read_message_batches(spark, path).collect()}
    assert back == {str(i): v for i, v in enumerate(values)}


def test_results_independent_of_partitioning(spark, folder):
    archive = read_table(spark, folder, "chat_archive")
    one = I.ioc_sightings(current_messages(archive.coalesce(1)))
    many = I.ioc_sightings(current_messages(archive.repartition(13)))
    assert spark_rows(one) == spark_rows(many)
