"""Edge cases of each rule on small rows built here (all values are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from streamkit.functions.text import split_space, words
from streamkit.functions.time import utc_text, window_starts
from streamkit.operators import cells as C
from streamkit.operators import records as R
from streamkit.operators import routing, stores
from streamkit.operators.windows import late_flag, prior_max, sliding_counts
from streamkit.sources import topic as T
from streamkit.sources.tables import ENVELOPE
from tests.compare import assert_same

UTC = dt.timezone.utc


def envelope(spark, values, topic=R.STUDENT_TOPIC):
    rows = []
    for i, v in enumerate(values):
        b = None if v is None else bytearray(v.encode("utf-8") if isinstance(v, str) else v)
        rows.append((None, b, topic, 0, i, dt.datetime(2024, 3, 4, 0, 0, i, tzinfo=UTC)))
    return spark.createDataFrame(rows, ENVELOPE)


def test_student_typing(spark):
    values = [
        '{"name":"a","age":17,"school":"s","subject":"x","time":5}',
        '{"name":"a","age":"17","subject":"x","time":"6"}',
        '{"name":"a","age":17.9,"extra":1,"time":7.5}',
        '{"name":"a","age":-17.9}',
        '{"name":"a"}',
        '{"name":"a","age":""}',
        '{"name":"a","age":"x"}',
        '{"name":"a","age":"17.0"}',
        '{"name":"a","age":true}',
        '{bad',
        '',
        '[1,2]',
        '{"name":12.50,"school":null,"subject":"\\u5317"}',
        '{"a":1} trailing',
    ]
    s = R.students(envelope(spark, values), age_blank=0)
    got = s.select("offset", "is_object", "age", "age_bad", "time", "time_ok", "name", "school", "subject").collect()
    by = {r["offset"]: r for r in got}
    assert [by[i]["age"] for i in range(6)] == [17, 17, 17, -17, 0, 0]
    assert [by[i]["age_bad"] for i in range(9)] == [False] * 6 + [True, True, True]
    assert [by[i]["time"] for i in range(3)] == [5, 6, None]
    assert not any(by[i]["is_object"] for i in (9, 10, 11, 13))
    assert by[12]["name"] == "12.50" and by[12]["school"] is None and by[12]["subject"] == "北"


def test_student_reasons(spark):
    values = [None, "nope", '{"name":"x"}', '{"id":"1","age":"old","time":1}', '{"id":"1","time":"n/a"}',
              '{"id":"1","age":"","time":"12"}']
    s = R.students(envelope(spark, values)).withColumn("reason", R.student_reason())
    got = [r["reason"] for r in s.orderBy("offset").collect()]
    assert got == ["null_value", "not_json_object", "missing_id", "bad_age", "bad_time", None]


def test_channel_value_prints_null(spark):
    df = spark.createDataFrame([(17, "s", "x"), (0, None, None)], "age int, school string, subject string")
    got = [r[0] for r in df.select(stores.joined_fields(F.col("age"), F.col("school"), F.col("subject"))).collect()]
    assert got == ["17::s::x", "0::null::null"]


def test_split_space_keeps_inner_empties(spark):
    lines = ["a b", "a  b ", " a", "", "  ", "Café_x, B2 北京", "a\tb c"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(split_space(F.col("line"))).collect()]
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"], [""], [], ["Café_x,", "B2", "北京"], ["a\tb", "c"]]


def test_words_are_ascii_word_runs(spark):
    lines = ["a b", "a  b ", " a", "", "  ", "Café_x, B2 北京"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(words(F.col("line"))).collect()]
    assert got == [["a", "b"], ["a", "b"], ["a"], [], [], ["caf", "_x", "b2"]]


def test_window_starts_cover_time(spark):
    df = spark.createDataFrame([(0,), (999,), (1000,), (-1,), (2500,)], "t long")
    got = [r[0] for r in df.select(window_starts(F.col("t"), 3000, 1000)).collect()]
    assert got == [[-2000, -1000, 0], [-2000, -1000, 0], [-1000, 0, 1000], [-3000, -2000, -1000],
                   [0, 1000, 2000]]
    hours = [r[0] for r in df.select(window_starts(F.col("t"), 3600_000, 3600_000)).collect()]
    assert hours[0] == [0] and hours[3] == [-3600_000]


def _strict_counts(spark, lines):
    # Lines "<ms> <word>" in arrival order; the strict rule keeps pairs the watermark accepts.
    df = spark.createDataFrame([(i, int(x.split()[0]), x.split()[1]) for i, x in enumerate(lines)],
                               "line_no long, t long, word string")
    marked = prior_max(df, ["line_no"], "t", out="watermark_ms", ranges=3)
    kept = ~late_flag(F.col("watermark_ms"), F.col("window_end_ms"))
    return sliding_counts(marked, F.col("t"), ["word"], 2000, 1000, kept).select("window_start_ms", "word", "n")


def test_strict_windows_in_order(spark):
    got = _strict_counts(spark, ["1000 a", "1500 a", "2000 b", "3000 a"]).collect()
    assert_same(got, [(0, "a", 2), (1000, "a", 2), (1000, "b", 1), (2000, "a", 1), (2000, "b", 1), (3000, "a", 1)])


def test_strict_windows_drop_late_pairs(spark):
    got = _strict_counts(spark, ["1000 a", "3000 a", "2500 a", "500 a", "9000 z"]).collect()
    closed = [r for r in got if r["word"] == "a"]
    assert_same(closed, [(0, "a", 1), (1000, "a", 1), (2000, "a", 2), (3000, "a", 1)])


def test_prior_max_crosses_ranges(spark):
    vals = [5, 1, 9, None, 3, 12, 2, 2, 11]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "k long, v long")
    got = {r["k"]: r["p"] for r in prior_max(df, ["k"], "v", out="p", ranges=4).collect()}
    expected, best = {}, None
    for i, v in enumerate(vals):
        expected[i] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == expected


def test_prior_max_drops_copies(spark):
    rows = [(1, 0, 5), (1, 0, 5), (2, 0, 7), (2, 1, 1), (2, 1, 1), (3, 0, 4)]
    df = spark.createDataFrame(rows, "a long, b long, v long")
    got = sorted((r["a"], r["b"], r["p"]) for r in prior_max(df, ["a", "b"], "v", out="p", drop_repeats=True,
                                                            ranges=2).collect())
    assert got == [(1, 0, None), (2, 0, 5), (2, 1, 7), (3, 0, 7)]


def test_prior_max_reads_the_maxima_of_ranges_from_a_checkpoint(spark):
    df = spark.createDataFrame([(i, i) for i in range(9)], "k long, v long")
    plan = prior_max(df, ["k"], "v", out="p", ranges=3)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan


def test_counts_go_on_from_earlier_ones_in_one_shuffle(spark):
    df = spark.createDataFrame([("a", 500), ("a", 1500), (None, 1500), ("b", None)], "key string, t long")
    earlier = spark.createDataFrame([("a", 0, 1000, 4), (None, 1000, 2000, 1), ("c", 0, 1000, 2)],
                                    "key string, window_start_ms long, window_end_ms long, n long")
    counts = sliding_counts(df, F.col("t"), ["key"], 1000, 1000, earlier=earlier)
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert_same(counts.select("window_start_ms", "key", "n").collect(), [(0, "a", 5), (1000, "a", 1), (1000, None, 2), (0, "c", 2)])


def test_routing_branches(spark):
    df = spark.createDataFrame([("LiMing",), ("liming",), (None,)], "name string")
    tagged = df.withColumn("tags", routing.tag([(F.col("name") == "LiMing", ["xiaopengyou", "xiaoxuesheng"])],
                                               ["daxuesheng"]))
    assert [r["tags"] for r in tagged.collect()] == [["xiaopengyou", "xiaoxuesheng"], ["daxuesheng"], ["daxuesheng"]]
    both = routing.route(tagged, "tags", ["xiaoxuesheng", "daxuesheng"]).collect()
    assert len(both) == 3
    twice = routing.route(tagged, "tags", ["xiaopengyou", "xiaoxuesheng"]).collect()
    assert [r["name"] for r in twice] == ["LiMing", "LiMing"]
    unioned = routing.union_all([routing.select_branch(tagged, "tags", "xiaopengyou"),
                                 routing.select_branch(tagged, "tags", "xiaoxuesheng")])
    assert unioned.count() == 2


def test_replace_and_upserts(spark):
    order = F.col("order")
    target = spark.createDataFrame([("a", 17, "s")], "name string, age int, school string")
    changes = spark.createDataFrame([("a", 18, None, 1)], "name string, age int, school string, order int")
    assert_same(stores.replace_by_key(target, changes, ["name"], order).collect(), [("a", 18, None)])

    docs = spark.createDataFrame([("1", 17, "n")], "id string, age int, note string")
    sent = spark.createDataFrame([("1", None, 1)], "id string, age int, order int")
    assert_same(stores.upsert_documents(docs, sent, "id", ["age"], order).collect(), [("1", None, "n")])

    fields = spark.createDataFrame(
        [("1", 20, True, 1), ("1", None, False, 2), ("2", 5, True, 1)],
        "id string, age int, age__sent boolean, order int")
    got = stores.upsert_fields(docs, fields, "id", ["age"], order).collect()
    assert_same(got, [("1", 20, "n"), ("2", 5, None)])

    table = spark.createDataFrame([("a", 1, "t")], "name string, age int, replace_into_time string")
    missing = spark.createDataFrame([("b", 2, 1)], "name string, age int, order int")
    assert_same(stores.update_by_key(table, missing, ["name"], ["age"], order).collect(), [("a", 1, "t")])

    hash_changes = spark.createDataFrame([("h", "a", "v1", 1), ("h", "a", "v2", 2)],
                                         "hash string, field string, value string, order int")
    empty = spark.createDataFrame([], "hash string, field string, value string")
    assert_same(stores.replace_by_key(empty, hash_changes, ["hash", "field"], order).collect(), [("h", "a", "v2")])


def test_cells(spark):
    schema = "row_key string, family string, qualifier string, version long, value binary"
    cells = spark.createDataFrame(
        [("r", "f", "q", v, bytearray(f"v{v}".encode())) for v in range(1, 8)]
        + [("r", "g", "q", 1, bytearray(b"other"))], schema)
    deletes = spark.createDataFrame([("r", "f", 2), ("none", "f", 9)], "row_key string, family string, version long")
    visible = C.visible_cells(cells, deletes)
    assert sorted(r["version"] for r in visible.where("family = 'f'").collect()) == [3, 4, 5, 6, 7]
    assert visible.where("family = 'g'").count() == 1
    newest = C.newest_versions(cells.where("family = 'f'"), 5).collect()
    assert sorted(r["version"] for r in newest) == [3, 4, 5, 6, 7]
    gets = spark.createDataFrame([(1, "r", "f", "q"), (2, "r", "f", "nope")],
                                 "request_id long, row_key string, family string, qualifier string")
    got = C.cell_lookup(gets, C.current_cells(visible)).collect()
    assert_same(got, [(1, 7, "v7"), (2, None, None)])


def test_put_cells_skips_and_orders(spark):
    rows = spark.createDataFrame([("u", "1", 1, 10), ("u", "2", 2, 20), (None, "3", 3, 30)],
                                 "a string, b string, offset int, version long")
    rows = rows.withColumn("order", F.col("offset"))
    good = rows.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    puts = C.wide_to_cells(good, F.lit("0001"), F.lit("user"), ["a", "b"], F.col("version"))
    empty = puts.limit(0).drop("order")
    state = C.current_cells(C.put_cells(empty, puts, F.col("order"))).collect()
    assert sorted((r["qualifier"], bytes(r["value"])) for r in state) == [("a", b"u"), ("b", b"2")]


def test_start_positions(spark):
    ts = [10, 30, 15]
    rows = [(None, bytearray(b"v"), "t", 0, i, dt.datetime(2024, 1, 1, 0, 0, s, tzinfo=UTC)) for i, s in enumerate(ts)]
    env = spark.createDataFrame(rows, ENVELOPE)
    got = T.from_timestamp(env, "t", "2024-01-01 00:00:20+00:00").collect()
    assert sorted(r["offset"] for r in got) == [1, 2]

    env2 = spark.createDataFrame(
        [(None, bytearray(b"v"), "t", p, o, dt.datetime(2024, 1, 1, tzinfo=UTC)) for p in (0, 1) for o in range(20)],
        ENVELOPE)
    commits = spark.createDataFrame(
        [("g", "t", 1, 4, dt.datetime(2024, 1, 1, tzinfo=UTC)), ("g", "t", 1, 9, dt.datetime(2023, 1, 1, tzinfo=UTC))],
        "group_id string, topic string, partition int, committed_offset long, committed_at timestamp")
    got = T.from_offsets(spark, env2, commits, "t", {0: 15}, "g").collect()
    assert min(r["offset"] for r in got if r["partition"] == 0) == 15
    assert min(r["offset"] for r in got if r["partition"] == 1) == 4


def test_utc_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 23, 30, tzinfo=UTC),)], "ts timestamp")
    prior = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert df.select(utc_text(F.col("ts"))).first()[0] == "2024-03-04 23:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior)


def test_comap_columns_equals_branch_union(spark):
    df = spark.createDataFrame([("LiMing", 1), ("x", 2), (None, 3)], "name string, n int")
    pred = F.col("name") == "LiMing"
    one_pass = routing.comap_columns(df, pred, {"v": F.col("n") * 10}, {"v": F.col("n")}).collect()
    two_pass = routing.comap(df, pred, lambda d: d.select((F.col("n") * 10).alias("v")),
                             lambda d: d.select(F.col("n").alias("v"))).collect()
    assert_same(one_pass, two_pass)
    assert sorted(r["v"] for r in one_pass) == [2, 3, 10]
