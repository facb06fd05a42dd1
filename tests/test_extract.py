"""Decoding, tokenising and the three tag grammars on hand-made rows."""

from collections import Counter

from tagpulse.operators import extract
from tagpulse.sources import csv as csv_source, messages
from tests.fixtures import edge_posts, messages_df


def test_grammar_sizes(spark):
    posts = edge_posts(spark)
    assert extract.hashtags_prefix(posts).count() == 16
    assert extract.hashtags_strict(posts).count() == 12
    assert extract.hashtags_alnum(posts).count() == 11


def test_mentions_lower_case_and_repeat(spark):
    got = Counter(r.word for r in extract.extract_mentions(edge_posts(spark)).collect())
    assert got == {"#tea": 5, "#rain": 4, "#b_2": 2, "#42": 1}


def test_fast_path_equals_token_path(spark):
    posts = edge_posts(spark)
    slow = sorted(r.word for r in extract.extract_mentions(posts).collect())
    fast = sorted(r.word for r in extract.mentions(posts).collect())
    assert slow == fast


def test_tokens_keep_empty_and_inner_whitespace(spark):
    toks = {(r.offset, r.pos): r.token for r in extract.tokenize(edge_posts(spark)).collect()}
    assert toks[(4, 1)] == ""          # double space
    assert toks[(6, 1)] == "line\n#tea"  # newline stays inside the token
    assert toks[(8, 0)] == ""          # empty text gives one empty token
    assert not any(k[0] == 7 for k in toks)  # null text gives none


def test_multi_tag_posts_counts_repeats(spark):
    got = {r.offset: r.tags for r in extract.multi_tag_posts(edge_posts(spark)).collect()}
    assert sorted(got) == [1, 2, 4, 5]
    assert got[2] == ["#tea", "#tea"]


def test_post_tags_by_text_repeats_per_copy(spark):
    got = {r.text: r.tags for r in extract.post_tags_by_text(edge_posts(spark)).collect()}
    assert got["#Tea and #rain today"] == ["#rain", "#rain", "#tea", "#tea"]


def test_decode_rules(spark):
    # Made-up message bodies, several deliberately malformed.
    bodies = [
        {"user": "a", "text": "#ok", "timestamp": "2025-06-02 10:00:00"},
        {"user": "b", "text": "café #x1", "timestamp": "2025-06-02 10:00:00.5", "extra": 1},
        '{"user": "c", "text": "esc \\u00e9 #t2", "timestamp": "2025-06-02T10:00:00Z"}',
        {"user": None, "timestamp": 1748858400},
        "{'user': 'd', 'text': '#py', 'timestamp': '2025-06-02 10:00:00'}",
        '{"user": "e", "text": "cut',
        "plain words #tag",
        None,
        "[1, 2]",
        '{"user": "f"} trailing',
        {"user": "g", "text": "", "timestamp": "2025-02-30 10:00:00"},
        {"user": "h", "text": "t", "timestamp": "02/06/2025 10:00"},
    ]
    raw = messages_df(spark, bodies)
    posts = {r.offset: r for r in messages.decode_posts(raw).collect()}
    assert sorted(posts) == [0, 1, 2, 3, 10, 11]
    assert posts[1].text == "café #x1" and posts[1].event_time.microsecond == 500000
    assert posts[2].text == "esc é #t2" and posts[2].event_time is None
    assert posts[3].author is None and posts[3].text is None and posts[3].event_time is None
    assert posts[10].event_time is None and posts[11].event_time is None
    reasons = {r.offset: r.reason for r in messages.invalid_messages(raw).collect()}
    assert reasons == {2: "bad_timestamp", 3: "bad_timestamp", 4: "bad_json", 5: "bad_json", 6: "bad_json",
                       7: "null_value", 8: "bad_json", 9: "bad_json", 10: "bad_timestamp", 11: "bad_timestamp"}
    timed = sum(1 for p in posts.values() if p.event_time is not None)
    assert timed + len(reasons) == len(bodies)


def test_encode_then_decode_round_trip(spark):
    # Made-up rows with quotes, tabs, newlines, non-ASCII text and nulls.
    rows = [("ann", 'say "hi"\tthere\n#tag é', "2025-06-02 10:00:00"), (None, None, None),
            ("  pad ", "", "garbage"), ("zoë", "— #x", "2025-06-02 10:00:00.123456")]
    df = spark.createDataFrame(rows, "user string, text string, timestamp string")
    encoded = csv_source.encode_posts(df)
    from pyspark.sql import functions as F
    back = encoded.select(F.from_json(F.col("value").cast("string"), "user string, text string, timestamp string").alias("j"))
    assert sorted(map(tuple, back.select("j.*").collect()), key=str) == sorted(rows, key=str)


def test_csv_reader_fixed_schema(spark, tmp_path):
    # Made-up export rows: a quoted comma, doubled quotes, a newline, padding.
    path = str(tmp_path / "posts.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('user,text,timestamp\n')
        f.write('ann,"#a, with comma",2025-06-02 10:00:00\n')
        f.write('" bo ","say ""x"" #b\nnext line",2025-06-02T10:00:00Z\n')
        f.write(',,\n')
        f.write('cy,#c,2025-06-02 10:00:00.25\n')
    rows = csv_source.read_posts_csv(spark, path).collect()
    assert len(rows) == 4
    assert rows[0].text == "#a, with comma"
    assert rows[1].author == " bo " and rows[1].text == 'say "x" #b\nnext line' and rows[1].event_time is None
    assert rows[2].author is None and rows[2].text is None
    assert rows[3].event_time.microsecond == 250000


def test_publish_then_parse_gives_the_rows(spark, tmp_path):
    # Made-up rows, one repeated; the multiset must come back.
    rows = [("ann", "#a é", "2025-06-02 10:00:00"), ("ann", "#a é", "2025-06-02 10:00:00"), (None, "x", None)]
    df = spark.createDataFrame(rows, "user string, text string, timestamp string")
    first = csv_source.publish_posts(df, str(tmp_path))
    second = csv_source.publish_posts(df, str(tmp_path))
    assert first != second
    from pyspark.sql import functions as F
    back = spark.read.parquet(first).select(
        "key", F.from_json(F.col("value").cast("string"), "user string, text string, timestamp string").alias("j"))
    assert all(r.key is None for r in back.collect())
    assert sorted(map(tuple, back.select("j.*").collect()), key=str) == sorted(rows, key=str)


def test_one_large_csv_file_is_shared_by_tasks(spark, tmp_path):
    path = tmp_path / "posts.csv"
    rows = [f'u{i},"said ""#tag{i}"", twice ",2024-01-01 00:00:00' for i in range(20_000)]
    path.write_text("\n".join(["user,text,timestamp", *rows]) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
        split, whole = (csv_source.read_posts_csv(spark, str(path), line_breaks=x) for x in (False, True))
        assert split.rdd.getNumPartitions() > 3 and whole.rdd.getNumPartitions() == 1
        assert split.exceptAll(whole).count() == 0 and split.count() == whole.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_processing_time_replaces_the_posts_own(spark):
    import datetime as dt
    before = dt.datetime.now()
    times = {r.event_time for r in messages.assign_processing_time(edge_posts(spark)).collect()}
    assert len(times) == 1 and before - dt.timedelta(seconds=1) <= times.pop() <= dt.datetime.now()
