"""Feed parsing: bad messages are set aside, fields fall back as specified."""

import datetime as dt

from postpulse.sources.feed import feed_posts, malformed_messages, parse_feed


def _feed(spark, values):
    rows = [(i, dt.datetime(2026, 3, 1, 0, 0, i), "t", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_seq bigint, received_at timestamp_ntz, track string, value string")


def test_statuses_and_fallbacks(spark):
    values = [
        '{"te',  # cut off
        '{"limit":{"track":1}}',  # notice
        'ping',
        '[{"text":"a"}]',
        '',
        '{"text":null,"id":5}',
        '{"text":"short","extended_tweet":{"full_text":"long\\ntext"},"place":{"country_code":"NL"},"lang":"en","id":1}',
        '{"text":"only short","extended_tweet":{},"place":null,"id":2}',
        '{"text":"empty code","place":{"country_code":""},"id":3}',
        '{"text":"no place key","id":4,"entities":{"hashtags":[{"text":"Spark"},{"text":"SPARK"}]}}',
        '{"text":"lower code","place":{"country_code":"gb"},"created_at":"Sun Mar 01 01:16:58 +0000 2026"}',
    ]
    parsed = {r.msg_seq: r for r in parse_feed(_feed(spark, values)).collect()}
    assert [parsed[i].status for i in range(5)] == ["unparsable", "no_text", "unparsable", "unparsable", "unparsable"]
    assert parsed[5].status == "no_text"
    assert (parsed[6].post_text, parsed[6].country) == ("long\ntext", "NL")
    assert (parsed[7].post_text, parsed[7].country) == ("only short", "??")
    assert parsed[8].country == "??"
    assert parsed[9].country == "??" and parsed[9].hashtags == ["Spark", "SPARK"]
    assert parsed[10].country == "gb"
    assert parsed[10].created_at == dt.datetime(2026, 3, 1, 1, 16, 58)
    assert parsed[10].id is None
    bad = {r.msg_seq: r.reason for r in malformed_messages(_feed(spark, values)).collect()}
    assert bad == {0: "unparsable", 1: "no_text", 2: "unparsable", 3: "unparsable", 4: "unparsable", 5: "no_text"}
    assert feed_posts(_feed(spark, values)).count() == 5


def test_relayed_lines_are_one_post_per_line(spark, sf0001, tmp_path):
    from postpulse.plans.relay_jobs import relay_tagged_lines

    out = str(tmp_path / "lines")
    lines = relay_tagged_lines(spark, sf0001, out=out).collect()
    back = spark.read.option("lineSep", "\n").text(out).collect()
    assert lines and sorted(r.line for r in lines) == sorted(r.value for r in back)
    assert all("\n" not in r.line and " p_" in r.line for r in lines)


def test_only_one_json_object_is_a_message(spark):
    # Malformed messages made up for the test.
    post = '{"text":"a"}'
    bad = [f"{post} junk", post * 2, f"{post},{post}", f"{post}}}", f"{post}] x", "{'text':'a'}", f"[{post}]", '{"text":"a",}', '"a"', "null", "5", "", None]
    assert {r.status for r in parse_feed(_feed(spark, bad)).collect()} == {"unparsable"}
    good = [f" {post}\n", '{"text":"a","id":"x","user":[1]}', '{"text":"a","entities":{"hashtags":3},"lang":"en"}']
    rows = parse_feed(_feed(spark, good)).collect()
    assert [(r.status, r.text) for r in rows] == [("post", "a")] * 3 and rows[2].lang == "en"
    plan = parse_feed(_feed(spark, good)).where("status = 'post' AND lang = 'en'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
