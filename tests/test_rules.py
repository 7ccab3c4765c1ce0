"""Value rules and edge cases of the decode, cast, key and sink operators, on small frames."""

from __future__ import annotations

import datetime as dt
import math
import uuid

import pytest
from pyspark.sql import functions as F

from ticksnap.functions.envelope import body_items, envelope_kind, whole_body
from ticksnap.functions.parse import lenient_double, lenient_int, parse_stamp, stamp_text, strict_double, strict_int
from ticksnap.functions.urls import had_literal_key, redact_api_key
from ticksnap.functions.values import nan_to_null
from ticksnap.operators.decode import envelope_records, landed_records
from ticksnap.operators.keys import assign_serial, first_per_key, insert_ignore_rows
from ticksnap.operators.query import general_query, limit_rows, sort_rows
from ticksnap.operators.reshape import unzip_columns
from ticksnap.plans.decode import drop_prefixed_columns
from ticksnap.plans.load import run_snapshot_etl
from ticksnap.schema import LANDED_SCHEMA, stored_schema
from ticksnap.sinks.tables import append_table, ensure_table


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_lenient_int_rules(spark):
    got = _one_col(spark, ["7", " 7 ", "1.9", "1e3", "1.5d", "2147483648", "NaN", "abc", "", None, "+3", "-0"], lenient_int)
    assert got == [7, 7, 1, None, None, None, None, None, None, None, 3, 0]


def test_strict_int_rejects_fraction(spark):
    assert _one_col(spark, ["7", " 7 ", "1.9", "+3", "x"], strict_int) == [7, 7, None, 3, None]


def test_lenient_double_rules(spark):
    got = _one_col(spark, ["7", "1.9", "1e3", "1.5d", "2147483648", "n/a", "", None, "-Infinity", "inf"], lenient_double)
    assert got[:5] == [7.0, 1.9, 1000.0, 1.5, 2147483648.0]
    assert got[5:8] == [None, None, None]
    assert got[8] == float("-inf") and got[9] is None
    nans = _one_col(spark, ["NaN", "nan", "NAN"], lenient_double)
    assert all(math.isnan(x) for x in nans)


def test_strict_double_rules(spark):
    got = _one_col(spark, ["1.5d", "1e3", "inf", "-INF", "abc"], strict_double)
    assert got[0] is None and got[1] == 1000.0 and got[2] == float("inf") and got[3] == float("-inf")
    assert got[4] is None


def test_stamp_text_roundtrip_keeps_microseconds(spark):
    got = _one_col(spark, ["2025-07-28 01:02:03.123456", "2025-07-28 01:02:03", "2025-02-30 00:00:00", "x"], parse_stamp)
    assert got == [dt.datetime(2025, 7, 28, 1, 2, 3, 123456), dt.datetime(2025, 7, 28, 1, 2, 3), None, None]
    df = spark.createDataFrame([(dt.datetime(2025, 7, 28, 1, 2, 3, 5),)], "ts timestamp_ntz")
    row = df.select(stamp_text(F.col("ts")).alias("s")).select("s", parse_stamp(F.col("s")).alias("b")).first()
    assert row["s"] == "2025-07-28 01:02:03.000005" and row["b"] == dt.datetime(2025, 7, 28, 1, 2, 3, 5)


@pytest.mark.parametrize(
    "body,kind",
    [
        (None, "missing"),
        ("   ", "missing"),
        ("<html>", "not_json"),
        ('{"data": [1', "not_json"),
        ("[1, 2]", "no_data"),
        ('{"x": 1}', "no_data"),
        ('{"error": "x"}', "error"),
        ('{"error": "x", "data": null}', "error"),
        ('{"data": null}', "null_data"),
        ('{"data": {}}', "not_list"),
        ('{"data": "s"}', "not_list"),
        ('{"data": []}', "empty"),
        ('{"data": [{"id": "a"}]}', "ok"),
        ('{"data": []} <html>', "not_json"),
        ('{"data": [{"id": "a"}]}{"data": [{"id": "a"}]}', "not_json"),
        ('{"data": [{"id": "a"}]}, {}', "not_json"),
        ('{"data": [{"id": "a"}]}]', "not_json"),
        (' {"data": [{"id": "a"}]}\n', "ok"),
    ],
)
def test_envelope_kinds(spark, body, kind):
    df = spark.createDataFrame([(body,)], "body string")
    whole = whole_body(F.col("body"), body_items(F.col("body")))
    got = df.select(envelope_kind(F.col("body"), whole)).first()[0]
    assert got == kind


def _landed(spark, bodies):
    stamp = dt.datetime(2025, 7, 28, 1, 2, 3, 123456)
    rows = [
        (rid, f"s{rid}", stamp, stamp, 200, "application/json", f"f{rid}.json", body) for rid, body in bodies
    ]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


# Assets, prices and bodies in these tests are made up; "oops" and "<html>" are deliberately broken.
RECORD = '{"Id": "alpha", "RANK": " 7 ", "symbol": "ALP", "name": "Alpha", "priceUsd": 12.5, "tokens": {"1": ["0xaa"]}}'


def test_records_match_keys_ignoring_case_and_drop_tokens(spark):
    rows = landed_records(_landed(spark, [(1, '{"data": [' + RECORD + "]}")])).where("pos IS NOT NULL").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["id"], r["rank"], r["symbol"], r["priceusd"], r["rejected"]) == ("alpha", 7, "ALP", 12.5, False)
    assert "tokens" not in rows[0].asDict()


def test_snapshot_with_null_required_field_is_rejected_whole(spark):
    body = '{"data": [' + RECORD + ', {"id": "beta", "rank": "abc", "symbol": "B", "name": "Beta"}]}'
    rows = landed_records(_landed(spark, [(1, body)])).where("pos IS NOT NULL").collect()
    assert len(rows) == 2 and all(r["rejected"] for r in rows)


def test_repeated_landing_counts_once(spark):
    body = '{"data": [' + RECORD + "]}"
    rows = landed_records(_landed(spark, [(1, body), (1, body)])).collect()
    assert len(rows) == 1


def test_streaming_records_agree_with_batch_records(spark):
    good = '{"data": [' + RECORD + "]}"
    bad = '{"data": [' + RECORD + ', {"id": null, "rank": "1", "symbol": "S", "name": "N"}]}'
    landed = _landed(spark, [(1, good), (2, bad), (3, '{"data": []}'), (4, "oops")])
    batch = landed_records(landed).where("pos IS NOT NULL AND NOT rejected").select("request_id", "pos", "id")
    stream_form = envelope_records(landed).select("request_id", "pos", "id")
    assert sorted(batch.collect()) == sorted(stream_form.collect())


def test_undeclared_key_fails_and_leaves_target_unchanged(spark):
    target = f"t_{uuid.uuid4().hex[:8]}"
    ensure_table(spark, target, stored_schema(), ["snapshot_date"])
    bad = '{"data": [{"id": "a", "rank": "1", "symbol": "A", "name": "A", "surprise": 1}]}'
    with pytest.raises(Exception, match="undeclared record key: surprise"):
        run_snapshot_etl(_landed(spark, [(1, bad)]), target)
    assert spark.table(target).count() == 0


def test_undeclared_key_fails_even_in_a_rejected_body(spark):
    bad = '{"data": [{"id": null}, {"id": "a", "rank": "1", "symbol": "A", "name": "A", "surprise": 1}]}'
    with pytest.raises(Exception, match="undeclared record key: surprise"):
        envelope_records(_landed(spark, [(1, bad)])).collect()


def test_colliding_keys_fail_naming_them(spark):
    body = '{"data": [{"priceUsd": "1", "PRICEUSD": "2", "id": "a", "rank": "1", "symbol": "A", "name": "A"}]}'
    with pytest.raises(Exception, match="PRICEUSD, priceUsd"):
        landed_records(_landed(spark, [(1, body)])).collect()


def test_unzip_stops_at_shortest_list(spark):
    df = spark.createDataFrame(
        [(1, ["a", "b", "c"], [1.0, float("nan")], None), (2, [], [1.0], None)],
        "batch_id long, id array<string>, price array<double>, cap array<double>",
    )
    rows = unzip_columns(df, ["id", "price", "cap"], keep=["batch_id"]).orderBy("pos").collect()
    assert [(r["batch_id"], r["pos"], r["id"]) for r in rows] == [(1, 0, "a"), (1, 1, "b")]
    assert math.isnan(rows[1]["price"]) and rows[0]["cap"] is None


def test_nan_to_null_value_rule(spark):
    df = spark.createDataFrame(
        [(float("nan"), "nan"), (float("inf"), "NaN"), (1.0, "x")], "v double, s string"
    )
    got = [tuple(r) for r in nan_to_null(df).collect()]
    assert got == [(None, None), (float("inf"), "NaN"), (1.0, "x")]


def test_drop_prefixed_keeps_bare_and_lookalike_names(spark):
    paths = spark.createDataFrame(
        [(1, "Tokens.1"), (1, "tokens"), (1, "tokensold"), (1, "priceUsd")], "request_id long, path string"
    )
    cols = sorted(r["column"] for r in drop_prefixed_columns(paths).collect())
    assert cols == ["priceusd", "timestamp", "tokens", "tokensold"]


def test_insert_ignore_keeps_first_and_null_keys(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    batch = spark.createDataFrame(
        [("a", 2), ("b", 3), ("b", 4), (None, 5), (None, 6)], "k string, v int"
    )
    added = insert_ignore_rows(batch, target, ["k"], ["v"])
    assert sorted(added.collect(), key=lambda r: r["v"]) == [("b", 3), (None, 5), (None, 6)]


def test_first_per_key_is_skew_safe_aggregate(spark):
    df = spark.createDataFrame([("hot", i) for i in range(50)] + [("cold", 7)], "k string, v int")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], ["v"]).collect())
    assert got == [("cold", 7), ("hot", 0)]


def test_serial_is_gap_free_and_independent_of_partitioning(spark):
    rows = [(i % 7, f"id{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "g int, id string")
    one = assign_serial(df.repartition(1), ["g", "id"], "serial").select("g", "id", "serial")
    many = assign_serial(df.repartition(13), ["g", "id"], "serial", num_partitions=5).select("g", "id", "serial")
    a, b = sorted(one.collect()), sorted(many.collect())
    assert a == b
    expected = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert all(r["serial"] == expected[(r["g"], r["id"])] for r in a)


def test_postgres_null_order_and_limit(spark):
    df = spark.createDataFrame([(1,), (None,), (2,)], "x int")
    assert [r[0] for r in sort_rows(df, ["x asc"]).collect()] == [1, 2, None]
    assert [r[0] for r in sort_rows(df, ["x desc"]).collect()] == [None, 2, 1]
    assert limit_rows(df, None).count() == 3 and limit_rows(df, 0).count() == 3 and limit_rows(df, 2).count() == 2


def test_general_query_binds_percent_literally(spark):
    df = spark.createDataFrame([("50%", 9), ("500", 9), ("x", 1)], "name string, rank int")
    out = general_query(spark, df, columns=["name"], where="WHERE name = :n OR rank <= :r", args={"n": "50%", "r": 1})
    assert sorted(r[0] for r in out.collect()) == ["50%", "x"]


def test_redaction(spark):
    # made-up keys for the test
    df = spark.createDataFrame(
        [
            ("https://h/x?apiKey={api_key}&limit=5",),
            ("https://h/x?limit=5&apiKey=ck_made_up_123",),
            ("https://h/x?apikey=lower&apiKey=ck_made_up_9&apiKey={api_key}",),
        ],
        "url string",
    )
    got = [tuple(r) for r in df.select(redact_api_key(F.col("url")), had_literal_key(F.col("url"))).collect()]
    assert got == [
        ("https://h/x?apiKey=***&limit=5", False),
        ("https://h/x?limit=5&apiKey=***", True),
        ("https://h/x?apikey=lower&apiKey=***&apiKey=***", True),
    ]


def test_append_by_name_rejects_unknown_columns(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1, "a")], "a int, b string")
    append_table(df, name)
    append_table(df.select("b", "a"), name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "a"), (1, "a")]
    with pytest.raises(ValueError, match="columns not in table .*: c"):
        append_table(df.withColumn("c", F.lit(1)), name)
    assert spark.table(name).count() == 2


def test_ensure_table_twice_keeps_rows(spark):
    name = f"ns_{uuid.uuid4().hex[:6]}.series"
    assert ensure_table(spark, name, stored_schema(), ["snapshot_date"]) is True
    row = spark.createDataFrame(
        [(1, dt.datetime(2025, 7, 28), "a", 1, "A", "Alpha") + (None,) * 7 + (None, dt.date(2025, 7, 28))],
        stored_schema(),
    )
    append_table(row, name)
    assert ensure_table(spark, name, stored_schema(), ["snapshot_date"]) is False
    assert spark.table(name).count() == 1


def test_flatten_struct_keeps_arrays_whole(spark):
    from ticksnap.operators.reshape import flatten_struct

    df = spark.createDataFrame(
        [({"b": {"c": 1}, "e": {}}, [1, 2])], "a struct<b: struct<c: int>, e: struct<>>, l array<int>"
    )
    out = flatten_struct(df)
    assert out.columns == ["a.b.c", "l"]
    assert out.select("`a.b.c`", "l").first() == (1, [1, 2])


def test_lowercase_and_drop_prefix_on_columns(spark):
    from ticksnap.operators.reshape import drop_columns_with_prefix, lowercase_column_names

    df = spark.createDataFrame([(1, 2, 3, 4)], "`Tokens.1` int, tokens int, tokensold int, priceUsd int")
    out = drop_columns_with_prefix(lowercase_column_names(df), "tokens.")
    assert out.columns == ["tokens", "tokensold", "priceusd"]
    clash = spark.createDataFrame([(1, 2)], "priceUsd int, PRICEUSD int")
    with pytest.raises(ValueError, match="PRICEUSD, priceUsd"):
        lowercase_column_names(clash)


def test_rank_holes_finds_missing_ranks(spark):
    from ticksnap.plans.market import rank_holes

    days = [dt.datetime(2025, 8, n) for n in range(1, 7)]
    ranks = [[1, 2, 4, 6], [1, 1], [0, 0], [2, 2_000_000_000], [5], [7]]  # the last two hold one asset
    rows = [(i, day, f"a{k}" if day < days[4] else day.strftime("s%d"), r) for day, own in zip(days, ranks) for i, (k, r) in enumerate(enumerate(own))]
    mt = spark.createDataFrame(rows, "index long, timestamp timestamp_ntz, id string, rank int")
    got = sorted(tuple(r) for r in rank_holes(mt, spark.createDataFrame([("s06",)], "id string")).collect())
    assert got == [(days[0], 6, 3, 3), (days[0], 6, 5, 5), (days[3], 2_000_000_000, 1, 1), (days[3], 2_000_000_000, 3, 1_999_999_999), (days[4], 5, 1, 4)]


def test_general_query_over_base_sql_text(spark):
    name = f"q_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([("a", 1), ("b", 5), ("c", 2)], "id string, rank int").write.saveAsTable(name)
    base = f"SELECT id, rank FROM {name} WHERE rank <= :cap"
    out = general_query(spark, base, where="id <> :skip", order_by=["rank desc"], args={"cap": 3, "skip": "a"})
    assert [tuple(r) for r in out.collect()] == [("c", 2)]
    by_name = general_query(spark, name, columns=["id"], order_by=["id asc"], limit=2)
    assert [r[0] for r in by_name.collect()] == ["a", "b"]


def test_row_number_within_splits_a_hot_group(spark):
    from ticksnap.operators.keys import row_number_within

    rows = [("hot", i * 7 % 101, f"r{i}") for i in range(300)] + [("cold", 5, "c1"), ("cold", 1, "c2")]
    df = spark.createDataFrame(rows, "g string, v int, id string")
    got = row_number_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()], "n", count_as="size")
    got = {(r["g"], r["id"]): (r["n"], r["size"]) for r in got.collect()}
    want = {}
    for g in ("hot", "cold"):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for i, r in enumerate(members):
            want[(g, r[2])] = (i + 1, len(members))
    assert got == want


def test_relocation_refuses_managed_tables_and_keeps_old_files(spark, tmp_path):
    import os

    from ticksnap.sinks.tables import replace_table_location

    managed = f"m_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(1,)], "x int").write.saveAsTable(managed)
    with pytest.raises(ValueError, match="managed"):
        replace_table_location(spark, managed, str(tmp_path / "elsewhere"))
    assert spark.table(managed).count() == 1

    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    spark.createDataFrame([(1,)], "x int").write.parquet(old)
    spark.createDataFrame([(2,), (3,)], "x int").write.parquet(new)
    external = f"e_{uuid.uuid4().hex[:8]}"
    spark.catalog.createTable(external, path=old, source="parquet")
    replace_table_location(spark, external, new)
    assert sorted(r[0] for r in spark.table(external).collect()) == [2, 3]
    assert any(name.endswith(".parquet") for name in os.listdir(old))


def test_replay_loads_each_response_once(spark):
    from ticksnap.plans.restate import run_quarantine_replay

    whole = '{"data": [' + RECORD + "]}"
    changed = whole.replace("12.5", "99")
    day = lambda n: dt.datetime(2025, 8, n)
    deliveries = [(1, day(1), day(2), "oops"), (1, day(1), day(3), whole), (1, day(1), day(3), whole),
                  (1, day(1), day(4), changed), (2, day(1), day(2), whole + "oops"), (3, day(1), day(2), whole)]
    schema = "request_id bigint, fetched_at timestamp_ntz, delivered_at timestamp_ntz, body string"
    landed = _landed(spark, [(3, whole)])
    ns = f"replay_{uuid.uuid4().hex[:8]}"
    for known in (2, 6, 6):  # the first run sees two deliveries, the last one nothing new
        rows = run_quarantine_replay(spark.createDataFrame(deliveries[:known], schema), landed, f"{ns}.stored", f"{ns}.replayed")
    got = [(r["request_id"], r["delivered_at"], r["priceusd"], r["index"]) for r in rows.collect()]
    assert got == [(1, day(3), 12.5, 1)]
    assert [(r["index"], r["timestamp"], r["priceusd"]) for r in spark.table(f"{ns}.stored").collect()] == [(1, day(1), 12.5)]

    # a run that failed before the rows reached the stored table is completed by the next one
    again = run_quarantine_replay(spark.createDataFrame(deliveries, schema), landed, f"{ns}.other", f"{ns}.replayed")
    assert again.count() == 1 and spark.table(f"{ns}.other").count() == 1


def test_numbers_keep_their_text_and_repeated_keys_parse(spark):
    from ticksnap.operators.decode import accepted_envelopes, decode_envelopes, explode_envelopes
    from ticksnap.functions.envelope import record_map, variant_text

    # Bodies made up for the test.
    record = r'{"id": 1.50, "a": 1e3, "b": -0.0, "c": 2.0, "d": 12345678901234567890123456789012345678901, "e": "say \"1.5\", 2.5", "f": [7, null, true], "g": 7}'
    bodies = [(1, '{"data": [' + record + '], "timestamp": 1700000000000}'), (2, '{"data": 1, "data": [{"id": "x", "id": 2.50}]}'),
              (3, '{"data": [{"id": 1.}]}'), (4, '{"data": [{"id": 01.5}]}'), (5, '{"data": [{"id": 1.5}]} 2.5')]
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key)
    decoded = decode_envelopes(spark.createDataFrame(bodies, "request_id int, body string"))
    assert spark.conf.get(key) == before
    assert [r["kind"] for r in decoded.orderBy("request_id").collect()] == ["ok", "ok", "not_json", "not_json", "not_json"]
    texts = F.transform_values(record_map(F.col("rec")), lambda _, v: variant_text(v))
    got = {r["request_id"]: r["m"] for r in explode_envelopes(decoded, ["request_id"]).select("request_id", texts.alias("m")).collect()}
    assert got[1] == {"id": "1.50", "a": "1e3", "b": "-0.0", "c": "2.0", "d": "12345678901234567890123456789012345678901",
                      "e": 'say "1.5", 2.5', "f": got[1]["f"], "g": "7"}
    assert got[2] == {"id": "2.50"}

    ranked = RECORD.replace('" 7 "', "1e3")
    assert ranked != RECORD
    landed = _landed(spark, [(1, '{"data": [' + ranked + "]}")])
    assert accepted_envelopes(landed, ["request_id", "fetched_at"]).count() == 0  # 1e3 is no whole number's text


def test_switching_a_table_is_one_change_and_finds_partitions(spark, tmp_path):
    from ticksnap.sinks.tables import replace_table_location

    name, flat, dated = f"s_{uuid.uuid4().hex[:8]}", str(tmp_path / "flat"), str(tmp_path / "dated")
    rows = spark.createDataFrame([(1, dt.date(2025, 8, 1)), (2, dt.date(2025, 8, 2))], "x int, day date")
    rows.write.parquet(flat)
    replace_table_location(spark, name, flat)
    rows.withColumn("x", F.col("x") + 10).write.partitionBy("day").parquet(dated)
    replace_table_location(spark, name, dated)
    append_table(rows.where("x = 1"), name)
    read = spark.table(name)
    assert sorted(map(tuple, read.collect())) == [(1, dt.date(2025, 8, 1)), (11, dt.date(2025, 8, 1)), (12, dt.date(2025, 8, 2))]
    assert "PartitionFilters: [isnotnull(day" in read.where("day = date'2025-08-01'")._jdf.queryExecution().toString()
