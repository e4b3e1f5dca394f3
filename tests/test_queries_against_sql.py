"""Every query that SQL can state gives DuckDB's result on ordinary, odd and empty data."""

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches_sql, executed_plan
from tierline.operators.joins import MAX_BROADCAST_BYTES
from tierline.queries import (
    history,
    ingestion,
    insights,
    joins,
    layout,
    reshaping,
    retail,
    wearables,
    windows,
    writes,
)
from tierline.session import settings, run_concurrently

REFERENCE_SQL = {
    retail.medallion_run: retail.DAILY_SALES_FROM_FILES_SQL,
    retail.continuous_run: retail.TABLE_GROWTH_SQL,
    retail.bronze_invoices: retail.BRONZE_INVOICES_SQL,
    retail.bronze_customers: retail.BRONZE_CUSTOMERS_SQL,
    retail.customers_clean: retail.CUSTOMERS_CLEAN_SQL,
    retail.invoices_clean: retail.INVOICES_CLEAN_SQL,
    retail.customer_history: retail.CUSTOMER_HISTORY_SQL,
    retail.invoice_fact: retail.INVOICE_FACT_SQL,
    retail.daily_sales: retail.DAILY_SALES_SQL,
    retail.layer_reconciliation: retail.LAYER_RECONCILIATION_SQL,
    retail.top_products: retail.TOP_PRODUCTS_SQL,
    retail.sales_by_customer_version: retail.SALES_BY_CUSTOMER_VERSION_SQL,
    retail.sales_reports: retail.SALES_REPORTS_SQL,
    retail.expectation_metrics: retail.EXPECTATION_METRICS_SQL,
    retail.distinct_invoice_lines: retail.DISTINCT_INVOICE_LINES_SQL,
    retail.country_totals: retail.COUNTRY_TOTALS_SQL,
    retail.daily_sales_refresh: retail.DAILY_SALES_BY_COUNTRY_SQL,
    ingestion.incremental_members: ingestion.MEMBERS_SQL,
    ingestion.column_types: ingestion.COLUMN_TYPES_SQL,
    ingestion.rescued_values: ingestion.RESCUED_VALUES_SQL,
    ingestion.repaired_members: ingestion.REPAIRED_MEMBERS_SQL,
    ingestion.schema_evolution: ingestion.SCHEMA_EVOLUTION_SQL,
    ingestion.file_verdicts: ingestion.FILE_VERDICTS_SQL,
    wearables.gold_refresh: wearables.SUMMARY_CHANGES_SQL,
    wearables.decoded_records: wearables.DECODED_RECORDS_SQL,
    wearables.device_registry: wearables.DEVICE_REGISTRY_SQL,
    wearables.current_profiles: wearables.CURRENT_PROFILES_SQL,
    wearables.profile_history: wearables.PROFILE_HISTORY_SQL,
    wearables.clean_readings: wearables.CLEAN_READINGS_SQL,
    wearables.clean_visits: wearables.CLEAN_VISITS_SQL,
    wearables.workout_sessions: wearables.WORKOUT_SESSIONS_SQL,
    wearables.workout_summary: wearables.WORKOUT_SUMMARY_SQL,
    wearables.gym_summary: wearables.GYM_SUMMARY_SQL,
    wearables.device_totals: wearables.DEVICE_TOTALS_SQL,
    wearables.rate_windows: wearables.RATE_WINDOWS_SQL,
    wearables.session_readings: wearables.SESSION_READINGS_SQL,
    insights.feed_quality: insights.FEED_QUALITY_SQL,
    insights.offset_audit: insights.OFFSET_AUDIT_SQL,
    insights.visit_heart_rates: insights.VISIT_HEART_RATES_SQL,
    insights.peak_occupancy: insights.PEAK_OCCUPANCY_SQL,
    insights.sharing_groups: insights.SHARING_GROUPS_SQL,
    insights.miscredited_readings: insights.MISCREDITED_READINGS_SQL,
    insights.high_rate_episodes: insights.HIGH_RATE_EPISODES_SQL,
    writes.merged_staff: writes.MERGED_STAFF_SQL,
    writes.taxed_salaries: writes.TAXED_SALARIES_SQL,
    writes.checked_writes: writes.CHECKED_WRITES_SQL,
    writes.amended_lines: writes.AMENDED_LINES_SQL,
    writes.replaced_by_summary: writes.DEPARTMENT_SUMMARY_SQL,
    writes.appended_after_replacing: writes.LINE_AMOUNTS_SQL,
    writes.overwritten_staff: writes.PAYROLL_EXTRACT_SQL,
    writes.table_kinds: writes.TABLE_KINDS_SQL,
    writes.viewed_totals: writes.VALID_LINE_TOTALS_SQL,
    history.state_at_version: history.STATE_AT_VERSION_SQL,
    history.state_at_time: history.STATE_AT_TIME_SQL,
    history.version_history: history.VERSION_HISTORY_SQL,
    history.restoring_changes: history.RESTORING_CHANGES_SQL,
    history.pruned_log: history.PRUNED_LOG_SQL,
    history.cloned_states: history.CLONED_STATES_SQL,
    reshaping.skill_rows: reshaping.SKILL_ROWS_SQL,
    reshaping.flattened_skills: reshaping.FLATTENED_SKILLS_SQL,
    reshaping.department_sets: reshaping.DEPARTMENT_SETS_SQL,
    reshaping.monthly_sales_by_country: reshaping.MONTHLY_SALES_BY_COUNTRY_SQL,
    reshaping.employee_measures: reshaping.EMPLOYEE_MEASURES_SQL,
    reshaping.squared_quantities: reshaping.SQUARED_QUANTITIES_SQL,
    joins.employees_in_departments: joins.EMPLOYEES_IN_DEPARTMENTS_SQL,
    joins.all_employees: joins.ALL_EMPLOYEES_SQL,
    joins.all_departments: joins.ALL_DEPARTMENTS_SQL,
    joins.all_employees_and_departments: joins.ALL_EMPLOYEES_AND_DEPARTMENTS_SQL,
    joins.product_country_grid: joins.PRODUCT_COUNTRY_GRID_SQL,
    joins.unregistered_devices: joins.UNREGISTERED_DEVICES_SQL,
    joins.readings_with_owners: joins.READINGS_WITH_OWNERS_SQL,
    joins.order_totals: joins.ORDER_TOTALS_SQL,
    joins.shipping_delays: joins.SHIPPING_DELAYS_SQL,
    joins.segment_totals: joins.SEGMENT_TOTALS_SQL,
    joins.lines_with_names: joins.LINES_WITH_NAMES_SQL,
    joins.customer_totals: joins.CUSTOMER_TOTALS_SQL,
    joins.sales_by_brand_and_nation: joins.SALES_BY_BRAND_AND_NATION_SQL,
    joins.orders_by_region: joins.ORDERS_BY_REGION_SQL,
    joins.activity_per_user: joins.ACTIVITY_PER_USER_SQL,
    windows.salary_ranks: windows.SALARY_RANKS_SQL,
    windows.neighbouring_rates: windows.NEIGHBOURING_RATES_SQL,
    windows.first_and_last_days: windows.FIRST_AND_LAST_DAYS_SQL,
    windows.running_quantities: windows.RUNNING_QUANTITIES_SQL,
    layout.key_skew: layout.KEY_SKEW_SQL,
    layout.monthly_folders: layout.MONTHLY_FOLDERS_SQL,
}


@pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: f"{query.__module__}.{query.__name__}"
)
def test_query_matches_its_sql(
    spark, medium_dir, odd_dir, empty_dir, monkeypatch, query
):
    plans, write = [], DataFrameWriter.parquet

    def note_plan_and_write(writer: DataFrameWriter, folder: str) -> None:
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        write(writer, folder)

    def check(data_dir: str) -> None:
        result = query(spark, data_dir)
        assert_matches_sql(result, REFERENCE_SQL[query], data_dir)
        plans.append(executed_plan(result))

    monkeypatch.setattr(DataFrameWriter, "parquet", note_plan_and_write)
    run_concurrently(
        spark,
        [partial(check, data_dir) for data_dir in (medium_dir, odd_dir, empty_dir)],
    )
    assert not [
        plan for plan in plans if "CartesianProduct" in plan or "NestedLoopJoin" in plan
    ]
    assert not spark.streams.active


@pytest.mark.parametrize(
    "query",
    [
        retail.bronze_invoices,
        ingestion.file_verdicts,
        wearables.workout_summary,
        wearables.gym_summary,
        wearables.session_readings,
        insights.visit_heart_rates,
        insights.sharing_groups,
        writes.checked_writes,
        joins.all_employees_and_departments,
        joins.product_country_grid,
        joins.sales_by_brand_and_nation,
        joins.orders_by_region,
    ],
)
def test_result_is_the_same_when_no_dimension_fits_a_broadcast(
    spark, odd_dir, no_broadcast, query
):
    with settings(spark, {MAX_BROADCAST_BYTES: "0"}):
        assert_matches_sql(query(spark, odd_dir), REFERENCE_SQL[query], odd_dir)


def test_result_is_the_same_when_users_have_too_many_devices_to_copy_sessions_to(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("tierline.plans.wearables.gold._MAX_INTERVAL_COPIES", 0)
    with settings(spark, {MAX_BROADCAST_BYTES: "0"}):
        assert_matches_sql(
            wearables.workout_summary(spark, odd_dir),
            wearables.WORKOUT_SUMMARY_SQL,
            odd_dir,
        )
