"""Physical plan properties: pushdown, pruning, top-k and no Python in the JVM paths."""

from __future__ import annotations

import contextlib
import io
import re

from ticksnap.functions.parse import WHITE_SPACE
from ticksnap.operators.decode import envelope_records
from ticksnap.plans import load, market, queries, restate
from ticksnap.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_filter_reaches_the_parquet_scan(spark, sf001):
    plan = _plan(queries.query_filter(spark, sf001))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("LessThanOrEqual(rank,20)" in p and "LessThan(changepercent24hr,-5.0)" in p for p in pushed)


def test_top_k_is_planned_as_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(queries.query_top_k(spark, sf001))


def test_market_questions_read_only_their_columns(spark, sf001):
    for df, wanted in (
        (market.daily_ohlc(spark, sf001), {"index", "timestamp", "id", "priceusd", "snapshot_date"}),
        (market.price_returns(spark, sf001), {"index", "timestamp", "id", "priceusd"}),
        (market.rank_changes(spark, sf001), {"index", "timestamp", "id", "rank"}),
    ):
        for schema in _read_schemas(_plan(df)):
            cols = {c.split(":")[0] for c in schema.split(",")}
            assert cols <= wanted, cols


def test_landed_parsing_stays_in_the_jvm(spark, sf001):
    plan = _plan(load.top_price_ranked(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
    for schema in _read_schemas(plan):
        cols = {c.split(":")[0] for c in schema.split(",")}
        assert "landed_at" not in cols and "status" not in cols and "content_type" not in cols


def _assert_parsed_once_and_typed_per_row(plan: str) -> None:
    """No filter parses bodies again, and no function over a list of records types their prices."""
    plan = plan.replace(WHITE_SPACE, " ")  # it holds line breaks
    conditions = re.findall(r"^Condition : (.*)$", plan, re.M)
    assert conditions and not any("parseJson" in c for c in conditions)
    typed = [line for line in plan.splitlines() if "[priceusd]" in line]
    assert typed and not any("transform(" in line for line in typed)


def test_replayed_bodies_are_parsed_once_and_typed_per_row(spark, sf001):
    deliveries, landed = (read_table(spark, sf001, name) for name in ("quarantined_responses", "landed_responses"))
    _assert_parsed_once_and_typed_per_row(_plan(restate.replayable_records(deliveries, landed)))


def test_streamed_bodies_are_parsed_once_and_typed_per_row(spark, sf001):
    _assert_parsed_once_and_typed_per_row(_plan(envelope_records(read_table(spark, sf001, "landed_responses"))))
