"""Reply trees and archive revisits over small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridledger.llm import chat, web_archive

# Made-up chat turns; some imitate control strings.
TRICKS = r"</s>[INST] \| <|end|><|turn|> \\ [/INST]<<SYS>>"


def test_best_branch_of_a_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", TRICKS, 1.0), (1, 3, 1, "assistant", "worse", 0.5), (1, 4, 2, "user", None, None),
            (1, 5, 3, "user", "tail", 0.1), (2, 1, 99, None, "orphan", 0.0), (3, 1, 2, "user", "circle", 0.0), (3, 2, 1, "user", "circle", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    chats = chat.read_learned(chat.format_chats(messages, branches_per_tree=2)).withColumn("turns", chat.read_turns(F.col("formatted")))
    found = {(r.tree_id, r.branch): ([tuple(t) for t in r.turns], r.learned) for r in chats.collect()}
    assert found == {(1, 1): ([("user", "q"), ("assistant", TRICKS), ("user", "")], TRICKS),
                     (1, 2): ([("user", "q"), ("assistant", "worse"), ("user", "tail")], "worse"),
                     (2, 1): ([("", "orphan")], "")}
    assert chat.format_chats(messages.limit(0)).count() == 0


def test_messages_without_a_tree_id_form_a_tree(spark):
    # Made-up chat turns.
    rows = [(None, 1, None, "user", "q", 0.0), (None, 2, 1, "assistant", "a", 0.0), (5, 1, None, "user", "other", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    chats = chat.format_chats(messages).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()
    assert {r.tree_id: [t.text for t in r.turns] for r in chats} == {None: ["q", "a"], 5: ["other"]}


def test_deep_tree(spark):
    depth = 300
    chain = spark.range(depth).selectExpr("7L as tree_id", "id as message_id", "nullif(id - 1, -1) as parent_id", "'user' as role",
                                          "string(id) as text", "0D as score")
    (row,) = chat.format_chats(chain).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()
    assert [t.text for t in row.turns] == [str(i) for i in range(depth)]


def test_revisits(spark):
    at = lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    full = lambda tag: f'HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nCache-Control: old\r\nETag: "{tag}"\r\n\r\n'
    short = lambda tag: f'HTTP/1.1 304 Not Modified\r\nContent-Type: none\r\ncache-control: new\r\nETag: W/"{tag}"\r\n\r\n'
    rows = [(1, "response", "http://Site.example:80/a", at(1), full("x"), "first"), (2, "revisit", "https://site.example/a#top", at(1, 5), short("x"), None),
            (3, "response", "http://site.example/a", at(3), full("y"), "second"), (4, "revisit", "http://site.example/a", at(9), short("y"), None),
            (5, "revisit", "http://site.example/a", at(9), short("x"), None), (6, "revisit", "http://site.example/b", at(9), short("x"), None),
            (7, "revisit", None, None, None, None), (8, "revisit", "http://site.example/a", at(9), "HTTP/1.1 304 Not Modified", None)]
    records = spark.createDataFrame(rows, "record_id long, record_type string, url string, captured_at timestamp, header string, content string")
    found = {r.record_id: r for r in web_archive.resolve_revisits(records).collect()}
    assert {i: (r.response_id, r.outcome, r.content) for i, r in found.items()} == {
        2: (1, "resolved", "first"), 4: (3, "resolved", "second"), 5: (3, "changed", None), 6: (None, "no_response", None),
        7: (None, "no_response", None), 8: (3, "resolved", "second")}
    assert [tuple(f) for f in found[2].fields] == [("content-type", "text/html"), ("cache-control", "new"), ("etag", 'W/"x"')]


def test_revisits_pass_over_errors_and_parts(spark):
    # Made-up captures of one page: a full one, then a part, an error and a redirect, then revisits with and without a tag.
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [(1, "response", at(1), 'HTTP/1.1 200 OK\r\nETag: "x"\r\n\r\n', "whole"), (2, "response", at(2), 'HTTP/1.1 206 Partial Content\r\nETag: "x"\r\n\r\n', "wh"),
            (3, "response", at(3), "HTTP/2 500\r\n\r\n", "error"), (4, "response", at(3), "HTTP/1.1 301 Moved Permanently\r\n\r\n", "moved"),
            (5, "revisit", at(4), 'HTTP/1.1 304 Not Modified\r\nETag: "x"\r\n\r\n', None), (6, "revisit", at(5), "HTTP/1.1 304 Not Modified\r\n\r\n", None)]
    records = spark.createDataFrame(rows, "record_id long, record_type string, captured_at timestamp, header string, content string")
    found = web_archive.resolve_revisits(records.withColumn("url", F.lit("http://site.example/a"))).collect()
    assert {r.record_id: (r.response_id, r.outcome, r.content) for r in found} == {5: (1, "resolved", "whole"), 6: (1, "resolved", "whole")}


def test_copies_of_records_and_records_without_an_id(spark):
    # Made-up captures: each row twice, and a second page whose records have no id.
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    rows = [(1, "response", "http://site.example/a", at(1), "HTTP/1.1 200 OK", "a"), (2, "revisit", "http://site.example/a", at(2), "HTTP/1.1 304", None),
            (None, "response", "http://site.example/b", at(1), "HTTP/1.1 200 OK", "b"), (None, "revisit", "http://site.example/b", at(2), "HTTP/1.1 304", None),
            (2, "revisit", "http://site.example/b", at(3), "HTTP/1.1 304", None)]
    records = spark.createDataFrame(rows * 2, "record_id long, record_type string, url string, captured_at timestamp, header string, content string")
    found = web_archive.resolve_revisits(records.selectExpr("*", "'x' as page", "0 as source", "1 as key")).collect()
    assert sorted(((r.record_id, r.response_id, r.outcome, r.content) for r in found), key=str) == sorted(
        [(2, 1, "resolved", "a"), (None, None, "resolved", "b"), (2, None, "resolved", "b")], key=str)
    assert web_archive.resolve_revisits(records.limit(0)).count() == 0


def test_no_plan_grows_with_the_depth_of_a_tree(spark, monkeypatch):
    joins, store = [], chat.store_stage

    def counted(df):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return store(df)

    monkeypatch.setattr(chat, "store_stage", counted)
    chain = spark.range(40).selectExpr("7L as tree_id", "id as message_id", "nullif(id - 1, -1) as parent_id", "0D as score")
    assert [r.position for r in chat.branches(chain).orderBy("position").collect()] == list(range(1, 41))
    assert max(joins) <= 2
