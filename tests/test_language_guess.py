"""Guessed languages of posts: accuracy on held-out posts, folds, and few or no declared languages."""

from collections import defaultdict

from postpulse.operators.language_guess import guess_languages


def test_deliveries_of_a_post_are_held_out_together(spark):
    # Posts made up for the test: each post's words are its own, so only its own deliveries could teach its language.
    rows = [(10 * i + k, i, "en" if i % 2 else "es", f"only{chr(97 + i)} word{chr(97 + i)}") for i in range(20) for k in range(4)]
    posts = spark.createDataFrame(rows, "msg_seq long, id long, lang string, post_text string")
    guesses = defaultdict(set)
    for r in guess_languages(posts).collect():
        guesses[r.msg_seq // 10].add(r.guess)
    assert sum(next(iter(found)) == ("en" if i % 2 else "es") for i, found in guesses.items()) < 16


def test_few_languages(spark):
    schema = "msg_seq long, id long, lang string, post_text string"
    one = guess_languages(spark.createDataFrame([(1, 1, "en", "a"), (2, None, None, ""), (3, 1, "und", "b")], schema)).collect()
    assert sorted((r.msg_seq, r.declared, r.guess) for r in one) == [(1, "en", "en"), (2, None, "en"), (3, None, "en")]
    assert [r.guess for r in guess_languages(spark.createDataFrame([(1, 1, "", "a")], schema)).collect()] == ["und"]
    assert guess_languages(spark.createDataFrame([], schema)).collect() == []
