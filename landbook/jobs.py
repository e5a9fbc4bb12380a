"""The jobs of the library by name, and a command-line runner.

    python -m landbook.jobs NAME TABLE_FOLDER OUTPUT_FOLDER

runs one job over the Parquet tables in TABLE_FOLDER and writes its result
as Parquet to OUTPUT_FOLDER.  Jobs write their own tables under the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landbook.plans import addresses
from landbook.plans import comparables
from landbook.plans import histories
from landbook.plans import line_loads
from landbook.plans import loads
from landbook.plans import market
from landbook.plans import models
from landbook.plans import monthly_reports
from landbook.plans import prices
from landbook.plans import quality
from landbook.plans import revisions
from landbook.plans import staging
from landbook.plans import store_checks
from landbook.plans import store_moves
from landbook.plans import store_repair
from landbook.streaming import jobs as streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "district_properties": loads.district_properties_job,
    "historical_load": loads.historical_load_job,
    "historical_load_transactions": loads.historical_load_transactions_job,
    "historical_load_county": loads.historical_load_county_job,
    "historical_load_all_regions": loads.historical_load_all_regions_job,
    "monthly_load": loads.monthly_load_job,
    "monthly_load_keep_missing_postcode": loads.monthly_load_keep_missing_postcode_job,
    "monthly_load_postcode_lookup": loads.monthly_load_postcode_lookup_job,
    "history_then_months": loads.history_then_months_job,
    "historical_load_counters": loads.historical_load_counters_job,
    "monthly_load_counters": loads.monthly_load_counters_job,
    "withdraw_batch": loads.withdraw_batch_job,
    "monthly_stage": staging.monthly_stage_job,
    "monthly_from_staged": staging.monthly_from_staged_job,
    "split_property_key": staging.split_property_key_job,
    "batch_postcodes": staging.batch_postcodes_job,
    "store_properties_in_batch_postcodes": staging.store_properties_in_batch_postcodes_job,
    "cogroup_batch_with_store": staging.cogroup_batch_with_store_job,
    "split_mixed_records": staging.split_mixed_records_job,
    "median_price_by_district_month": prices.median_price_by_district_month_job,
    "price_to_district_median_ratio": prices.price_to_district_median_ratio_job,
    "rolling_12m_median_by_district": prices.rolling_12m_median_by_district_job,
    "street_price_rank": prices.street_price_rank_job,
    "yoy_price_change_by_district": prices.yoy_price_change_by_district_job,
    "new_build_premium": prices.new_build_premium_job,
    "district_year_summary": prices.district_year_summary_job,
    "price_band_histogram": prices.price_band_histogram_job,
    "ppd_category_share": prices.ppd_category_share_job,
    "leasehold_share": prices.leasehold_share_job,
    "sales_cube": prices.sales_cube_job,
    "price_outliers": prices.price_outliers_job,
    "top_streets_by_sales": prices.top_streets_by_sales_job,
    "approx_price_quantiles": prices.approx_price_quantiles_job,
    "approx_median_by_outcode_month": prices.approx_median_by_outcode_month_job,
    "approx_top_streets": prices.approx_top_streets_job,
    "approx_distinct_properties": prices.approx_distinct_properties_job,
    "stratified_sample_by_district": prices.stratified_sample_by_district_job,
    "repeat_sales_pairs": histories.repeat_sales_pairs_job,
    "flip_detection": histories.flip_detection_job,
    "holding_period_by_type": histories.holding_period_by_type_job,
    "property_sale_history": histories.property_sale_history_job,
    "latest_sale_per_property": histories.latest_sale_per_property_job,
    "property_type_conflicts": histories.property_type_conflicts_job,
    "address_spelling_variants": histories.address_spelling_variants_job,
    "postcode_changes": histories.postcode_changes_job,
    "property_postcode_history": histories.property_postcode_history_job,
    "validate_price_paid": quality.validate_price_paid_job,
    "column_quality_profile": quality.column_quality_profile_job,
    "duplicate_transactions": quality.duplicate_transactions_job,
    "dedupe_transactions": quality.dedupe_transactions_job,
    "raw_line_ingest": quality.raw_line_ingest_job,
    "line_validation_report": quality.line_validation_report_job,
    "duplicate_store_keys": store_checks.duplicate_store_keys_job,
    "rebuild_counters": store_checks.rebuild_counters_job,
    "store_integrity_check": store_checks.store_integrity_check_job,
    "orphan_store_transactions": store_checks.orphan_store_transactions_job,
    "store_sales_view": store_checks.store_sales_view_job,
    "refresh_property_attributes": store_checks.refresh_property_attributes_job,
    "apply_record_status": monthly_reports.apply_record_status_job,
    "monthly_net_changes": monthly_reports.monthly_net_changes_job,
    "late_arrivals_report": monthly_reports.late_arrivals_report_job,
    "match_rate_by_outcode": monthly_reports.match_rate_by_outcode_job,
    "new_properties_by_street": monthly_reports.new_properties_by_street_job,
    "stored_postcode_drift": monthly_reports.stored_postcode_drift_job,
    "property_id_lookup": monthly_reports.property_id_lookup_job,
    "recover_unmatched_sales": monthly_reports.recover_unmatched_sales_job,
    "load_from_lines": line_loads.load_from_lines_job,
    "store_compaction": store_moves.store_compaction_job,
    "store_repair": store_repair.store_repair_job,
    "store_migration": store_moves.store_migration_job,
    "comparable_sales": comparables.comparable_sales_job,
    "price_statistics_revisions": revisions.price_statistics_revisions_job,
    "partitioned_history_export": monthly_reports.partitioned_history_export_job,
    "address_components": addresses.address_components_job,
    "near_duplicate_addresses": addresses.near_duplicate_addresses_job,
    "repeat_sales_index": market.repeat_sales_index_job,
    "district_repeat_sales_index": market.district_repeat_sales_index_job,
    "price_model_hedonic": models.price_model_hedonic_job,
    "property_type_from_address": models.property_type_from_address_job,
    "outcode_price_clusters": models.outcode_price_clusters_job,
    "price_forecast_by_district": models.price_forecast_by_district_job,
    "sale_anomaly_scores": models.sale_anomaly_scores_job,
    "stream_dedupe_transactions": streams.stream_dedupe_transactions_job,
    "stream_district_running_totals": streams.stream_district_running_totals_job,
    "stream_sales_windows": streams.stream_sales_windows_job,
    "stream_new_properties": streams.stream_new_properties_job,
    "stream_status_upsert": streams.stream_status_upsert_job,
    "stream_sale_sessions": streams.stream_sale_sessions_job,
    "stream_monthly_load": streams.stream_monthly_load_job,
}


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3 or args[0] not in JOBS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    name, folder, out = args
    spark = SparkSession.builder.appName(f"landbook-{name}").getOrCreate()
    JOBS[name](spark, folder).write.mode("overwrite").parquet(out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
