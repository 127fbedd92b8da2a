"""Each job against its DuckDB restatement on the sf0.01 and odd tables."""

import pytest

from tablecheck.plans import checks, deliveries, feed, profiles, rates, releases, shared, validation
from tests.reference import assert_same, duck

CASES = [
    (checks.is_complete, checks.COMPLETENESS_SQL),
    (checks.is_contained_in, checks.ALLOWED_VALUES_SQL),
    (checks.is_non_negative, checks.NON_NEGATIVE_SQL),
    (checks.is_positive, checks.POSITIVE_SQL),
    (checks.in_range, checks.AGE_RANGE_SQL),
    (checks.in_range_double, checks.AGE_FRACTIONAL_RANGE_SQL),
    (checks.is_blank, checks.BLANK_SQL),
    (checks.is_uppercase, checks.UPPERCASE_SQL),
    (checks.is_trimmed, checks.TRIMMED_SQL),
    (checks.is_null, checks.AGE_NULL_SQL),
    (checks.all_null, checks.STATE_AND_AGE_NULL_SQL),
    (checks.equals_value, checks.SALARY_ZERO_SQL),
    (checks.conditional_rule, checks.SALARY_ZERO_FOR_MINORS_SQL),
    (checks.satisfies_predicate, checks.FEMALE_OR_PARIS_SQL),
    (validation.distributor_check_results, validation.DISTRIBUTOR_CHECK_RESULTS_SQL),
    (validation.validate_distributor_dataset, validation.DISTRIBUTOR_REPORT_SQL),
    (validation.standardized_results, validation.STANDARDIZED_RESULTS_SQL),
    (validation.compliance_by_rule, validation.COMPLIANCE_BY_RULE_SQL),
    (validation.write_summary_lines, validation.SUMMARY_LINES_SQL),
    (validation.validation_by_batch_date, validation.BATCH_DATE_RESULTS_SQL),
    (validation.validate_deliveries, validation.DELIVERY_RESULTS_SQL),
    (validation.validate_rate_table, validation.RATE_REPORT_SQL),
    (validation.run_rule_catalog, validation.RULE_CATALOG_SQL),
    (validation.row_rule_violations, validation.ROW_VIOLATIONS_SQL),
    (deliveries.incremental_validation, validation.DELIVERY_RESULTS_SQL),
    (deliveries.restart_after_stop, validation.DELIVERY_RESULTS_SQL),
    (rates.symmetric_difference, rates.SYMMETRIC_DIFFERENCE_SQL),
    (rates.is_column_equal, rates.LM_AC_EQUAL_SQL),
    (rates.rate_key_reconcile, rates.KEY_PRESENCE_SQL),
    (rates.rate_duplicate_keys, rates.DUPLICATE_KEYS_SQL),
    (rates.round_columns, rates.ROUNDED_EXTRACT_SQL),
    (rates.select_normalized, rates.NORMALIZED_PUBLISHED_SQL),
    (rates.rate_table_reconcile, rates.RATE_RECONCILE_SQL),
    (feed.dedupe_feed, feed.LATEST_DELIVERY_ROWS_SQL),
    (feed.delivery_inventory, feed.DELIVERIES_SQL),
    (feed.latest_distributor_record, feed.LATEST_RECORDS_SQL),
    (feed.trim_columns, feed.TRIMMED_FEED_SQL),
    (profiles.column_profile, profiles.COLUMN_PROFILE_SQL),
    (profiles.numeric_parse_failures, profiles.PARSE_FAILURES_SQL),
    (profiles.top_distributor_ids, profiles.TOP_IDS_SQL),
    (profiles.value_frequencies, profiles.VALUE_FREQUENCIES_SQL),
    (profiles.completeness_by_batch_date, profiles.COMPLETENESS_BY_DATE_SQL),
    (profiles.unknown_distributor_ids, profiles.UNKNOWN_IDS_SQL),
    (profiles.fixable_distributor_ids, profiles.FIXABLE_IDS_SQL),
    (profiles.retired_distributor_rows, profiles.RETIRED_ROWS_SQL),
    (shared.customer_publish_check, shared.CUSTOMER_CHECK_SQL),
    (profiles.registry_coverage, profiles.REGISTRY_COVERAGE_SQL),
    (profiles.dormant_distributors, profiles.DORMANT_DISTRIBUTORS_SQL),
    (shared.lineitem_rule_counts, shared.LINEITEM_CHECK_SQL),
    (shared.order_key_integrity, shared.ORDER_KEYS_SQL),
    (checks.sql_rules_on_text_columns, checks.NUMBER_RULES_SQL),
    (profiles.monthly_value_drift, profiles.VALUE_DRIFT_SQL),
    (releases.release_rate_table, releases.RATE_RELEASE_SQL),
    (releases.publish_distributor_records, releases.PUBLISHED_RECORDS_SQL),
    (rates.rate_year_reversals, rates.YEAR_REVERSALS_SQL),
    (feed.check_against_current_record, feed.CURRENT_RECORD_CHECK_SQL),
    (validation.rule_counts_by_level, validation.LEVEL_COUNTS_SQL),
    (validation.rule_failure_hotspots, validation.FAILURE_HOTSPOTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_customer_publish_check_counts(spark, sf001):
    got = [(r["passed_rows"], r["scope_rows"], r["status"]) for r in
           shared.customer_publish_check(spark, sf001).orderBy("ordinal").collect()]
    assert got == [(1500, 1500, "Success"), (1500, 1500, "Success"), (0, 1500, "Failure"),
                   (1500, 1500, "Success"), (1500, 1500, "Success"), (1378, 1500, "Failure"),
                   (276, 302, "Failure")]


@pytest.mark.parametrize("months", [0, 1])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dormant_distributors(spark, request, folder, months):
    data_dir = request.getfixturevalue(folder)
    df = profiles.dormant_distributors(spark, data_dir, months=months)
    assert_same(df, duck(data_dir), profiles.dormant_distributors_sql(months))
