"""Sparse-vector algebra on small hand-made vectors."""

SCHEMA = "vec string, key string, value double"


def test_keyed_lists(spark):
    from strata.operators import keyed

    schema = "key string, pos long, member long"
    left = spark.createDataFrame([("k", i, m) for i, m in enumerate([1, 1, 2])], schema)
    right = spark.createDataFrame([("k", i, m) for i, m in enumerate([1, 2, 3, 4])], schema)
    common = sorted(r.member for r in keyed.keyed_intersection(left, right).collect())
    assert common == [1, 1, 2]
    merged = [r.member for r in keyed.keyed_merge(left, right).orderBy("pos").collect()]
    assert merged == [1, 1, 1, 2, 2, 3, 4]
    distinct = [r.member for r in keyed.keyed_merge(left, right, distinct=True).orderBy("pos").collect()]
    assert distinct == [1, 2, 3, 4]
    sliced = [r.member for r in keyed.keyed_slice(right, start=1, end=2).orderBy("pos").collect()]
    assert sliced == [2, 3]
    tail = sorted(r.member for r in keyed.keyed_slice(right, last_n=2).collect())
    assert tail == [3, 4]
    appended = [r.member for r in keyed.keyed_append_unique(left, right).orderBy("pos").collect()]
    assert appended == [1, 1, 2, 3, 4]


def test_frequency_orders_and_conditional(spark):
    from strata.operators import frequency

    freq = spark.createDataFrame([("a", 2), ("b", 2), ("c", 1)], "event string, cnt long")
    order = lambda o: [r.event for r in frequency.frequency_listing(freq, o, 3).orderBy("position").collect()]
    assert order("count_desc") == ["a", "b", "c"]
    assert order("count_asc") == ["c", "a", "b"]
    assert order("event_desc") == ["c", "b", "a"]
    rel = {r.event: r.freq for r in frequency.relative_frequency(freq, "event", "cnt").collect()}
    assert rel == {"a": 0.4, "b": 0.4, "c": 0.2}
    events = spark.createDataFrame([("u", "x"), ("u", "x"), ("v", "x")], "c string, e string")
    cells = {(r.c, r.e): r.cnt for r in frequency.conditional_frequency(events, "c", "e").collect()}
    assert cells == {("u", "x"): 2, ("v", "x"): 1}


def test_token_modes(spark):
    from strata.operators.text import tokens

    lines = spark.createDataFrame([("f", 0, "The cat's  2nd (hat)")], "path string, offset long, line string")
    got = lambda m: [r.term for r in tokens(lines, m).orderBy("pos").collect()]
    assert got("trim") == ["the", "cat's", "nd", "hat"]
    assert got("alpha") == ["the", "nd", "hat"]
    assert got("raw") == ["The", "cat's", "2nd", "(hat)"]
