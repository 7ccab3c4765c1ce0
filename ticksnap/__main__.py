"""Run one job over a data folder and print or save its result.

    python -m ticksnap JOB DATA_FOLDER [--show N] [--out PATH] [--master local[8]]

DATA_FOLDER holds one ``<table>.parquet`` per table (landed_responses, snapshot_records,
market_timeseries, ...). Jobs that load tables write into a fresh namespace under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from ticksnap.ml import models
from ticksnap.plans import (
    assets,
    conform,
    decode,
    history,
    load,
    market,
    operations,
    portfolio,
    queries,
    restate,
    tracking,
)

JOBS = {
    "snapshot_etl": load.snapshot_etl,
    "snapshot_etl_ordinal": load.snapshot_etl_ordinal,
    "staged_records_load": load.staged_records_load,
    "insert_ignore_load": load.insert_ignore_load,
    "column_batch_insert": load.column_batch_insert,
    "atomic_load": load.atomic_load,
    "ensure_table": load.ensure_table_job,
    "append_table": load.append_table_job,
    "rebuild_partitioned_table": load.rebuild_partitioned_table,
    "top_price_ranked": load.top_price_ranked,
    "general_query": queries.general_query,
    "query_filter": queries.query_filter,
    "query_sort": queries.query_sort,
    "query_top_k": queries.query_top_k,
    "classify_envelopes": decode.classify_envelopes,
    "explode_records": decode.explode_records,
    "flatten_nested": decode.flatten_nested,
    "lowercase_columns": decode.lowercase_columns,
    "drop_prefixed": decode.drop_prefixed,
    "row_ordinal": decode.row_ordinal,
    "unknown_fields_audit": decode.unknown_fields_audit,
    "key_spelling_drift": decode.key_spelling_drift,
    "cast_columns": conform.cast_columns,
    "cast_columns_strict": conform.cast_columns_strict,
    "required_columns": conform.required_columns,
    "split_invalid": conform.split_invalid,
    "nan_to_null": conform.nan_to_null,
    "timestamp_text_roundtrip": conform.timestamp_text_roundtrip,
    "serial_key": conform.serial_key,
    "stamp_snapshot": conform.stamp_snapshot,
    "columns_to_rows": conform.columns_to_rows,
    "dedup_timeseries": market.dedup_timeseries,
    "duplicate_load_audit": market.duplicate_load_audit,
    "records_per_snapshot": market.records_per_snapshot,
    "snapshot_rank_holes": market.snapshot_rank_holes,
    "latest_price_per_asset": market.latest_price_per_asset,
    "daily_ohlc": market.daily_ohlc,
    "market_cap_per_snapshot": market.market_cap_per_snapshot,
    "asset_dominance": market.asset_dominance,
    "price_returns": market.price_returns,
    "price_jump_flags": market.price_jump_flags,
    "rank_changes": market.rank_changes,
    "moving_average_7d": market.moving_average_7d,
    "daily_volatility": market.daily_volatility,
    "top_movers_per_day": market.top_movers_per_day,
    "snapshot_gaps": market.snapshot_gaps,
    "asset_first_last_seen": market.asset_first_last_seen,
    "symbol_collisions": market.symbol_collisions,
    "supply_cap_breach": market.supply_cap_breach,
    "rank_consistency": market.rank_consistency,
    "top10_membership_days": market.top10_membership_days,
    "approx_distinct_assets_per_day": market.approx_distinct_assets_per_day,
    "approx_price_quantiles": market.approx_price_quantiles,
    "hot_asset_intraday": market.hot_asset_intraday,
    "top100_entries_exits": market.top100_entries_exits,
    "return_correlation": market.return_correlation,
    "asset_name_history": assets.asset_name_history,
    "token_addresses": assets.token_addresses,
    "market_index": assets.market_index,
    "run_stored_rows": operations.run_stored_rows,
    "quarantine_replay": restate.quarantine_replay,
    "restate_landed_snapshots": restate.restate_landed_snapshots,
    "rebuild_from_sources": restate.rebuild_from_sources,
    "daily_market_table": history.daily_market_table,
    "thin_history": history.thin_history,
    "snapshot_trace": tracking.snapshot_trace,
    "screen_staged_prices": tracking.screen_staged_prices,
    "asset_risk_report": portfolio.asset_risk_report,
    "momentum_backtest": portfolio.momentum_backtest,
    "catchup_plan": operations.catchup_plan,
    "run_outcomes": operations.run_outcomes,
    "landing_latency": operations.landing_latency,
    "approx_landing_latency_percentiles": operations.approx_landing_latency_percentiles,
    "request_response_audit": operations.request_response_audit,
    "redact_request_urls": operations.redact_request_urls,
    "reconcile_staged_stored": operations.reconcile_staged_stored,
    "asset_return_clusters": models.asset_return_clusters,
    "price_direction_model": models.price_direction_model,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ticksnap", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", help="write the full result as Parquet to this path")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    from ticksnap.session import build_session

    spark = build_session(f"ticksnap-{args.job}", args.master)
    result = JOBS[args.job](spark, args.data_folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
