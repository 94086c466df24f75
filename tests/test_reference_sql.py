"""Each query's DataFrame plan against its reference SQL, run by DuckDB over the same tables."""

import math
import os
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from wardhouse.plans import analytics, cube, encounters, loads, mart, patients, quality, reports
from wardhouse.sources import SOURCE_TABLES
from wardhouse.streaming import alerts, jobs

PAIRS = {
    "rollup_calendar": (cube.rollup_calendar, cube.ROLLUP_CALENDAR_SQL),
    "rollup_location": (cube.rollup_location, cube.ROLLUP_LOCATION_SQL),
    "drill_down_month": (cube.drill_down_month, cube.DRILL_DOWN_MONTH_SQL),
    "slice_payer": (cube.slice_payer, cube.SLICE_PAYER_SQL),
    "dice_payer_covid": (cube.dice_payer_covid, cube.DICE_PAYER_COVID_SQL),
    "pivot_payer_year": (cube.pivot_payer_year, cube.PIVOT_PAYER_YEAR_SQL),
    "cube_payer_class_year": (cube.cube_payer_class_year, cube.CUBE_PAYER_CLASS_YEAR_SQL),
    "dimension_members": (cube.dimension_members, cube.DIMENSION_MEMBERS_SQL),
    "covid_cost_before_after": (patients.covid_cost_before_after, patients.COVID_COST_BEFORE_AFTER_SQL),
    "overlapping_encounters": (patients.overlapping_encounters, patients.OVERLAPPING_ENCOUNTERS_SQL),
    "daily_inpatient_census": (patients.daily_inpatient_census, patients.DAILY_INPATIENT_CENSUS_SQL),
    "publish_encounter_mart": (mart.publish_encounter_mart, mart.PUBLISH_ENCOUNTER_MART_SQL),
    "publish_reports": (mart.publish_reports, mart.PUBLISH_REPORTS_SQL),
    "total_cost": (reports.total_cost, reports.TOTAL_COST_SQL),
    "report_cost_matrix": (reports.report_cost_matrix, reports.REPORT_COST_MATRIX_SQL),
    "report_payer_share": (reports.report_payer_share, reports.REPORT_PAYER_SHARE_SQL),
    "cascading_city_slicer": (reports.cascading_city_slicer, reports.CASCADING_CITY_SLICER_SQL),
    "report_time_drill": (reports.report_time_drill, reports.REPORT_TIME_DRILL_SQL),
    "report_drill_through": (reports.report_drill_through, reports.REPORT_DRILL_THROUGH_SQL),
    "cost_by_encounter_class": (reports.cost_by_encounter_class, reports.COST_BY_ENCOUNTER_CLASS_SQL),
    "payer_coverage_gap": (reports.payer_coverage_gap, reports.PAYER_COVERAGE_GAP_SQL),
    "top_organizations_by_patients": (reports.top_organizations_by_patients, reports.TOP_ORGANIZATIONS_BY_PATIENTS_SQL),
    "top_providers_by_patients": (reports.top_providers_by_patients, reports.TOP_PROVIDERS_BY_PATIENTS_SQL),
    "provider_specialty_cost": (reports.provider_specialty_cost, reports.PROVIDER_SPECIALTY_COST_SQL),
    "readmission_within_30_days": (reports.readmission_within_30_days, reports.READMISSION_WITHIN_30_DAYS_SQL),
    "condition_cost_attribution": (reports.condition_cost_attribution, reports.CONDITION_COST_ATTRIBUTION_SQL),
    "payer_member_months_check": (reports.payer_member_months_check, reports.PAYER_MEMBER_MONTHS_CHECK_SQL),
    "parse_encounter_times": (encounters.parse_encounter_times, encounters.PARSE_ENCOUNTER_TIMES_SQL),
    "encounter_duration": (encounters.encounter_duration, encounters.ENCOUNTER_DURATION_SQL),
    "patient_responsibility": (encounters.patient_responsibility, encounters.PATIENT_RESPONSIBILITY_SQL),
    "derive_date_key": (encounters.derive_date_key, encounters.DERIVE_DATE_KEY_SQL),
    "encounter_detail": (encounters.encounter_detail, encounters.ENCOUNTER_DETAIL_SQL),
    "dedupe_encounters": (encounters.dedupe_encounters, encounters.DEDUPE_ENCOUNTERS_SQL),
    "length_of_stay_by_class": (encounters.length_of_stay_by_class, encounters.LENGTH_OF_STAY_BY_CLASS_SQL),
    "row_counts": (quality.row_counts, quality.ROW_COUNTS_SQL),
    "profile_completeness": (quality.profile_completeness, quality.PROFILE_COMPLETENESS_SQL),
    "profile_text_length": (quality.profile_text_length, quality.PROFILE_TEXT_LENGTH_SQL),
    "profile_birthdate_range": (quality.profile_birthdate_range, quality.PROFILE_BIRTHDATE_RANGE_SQL),
    "profile_encounter_cost": (quality.profile_encounter_cost, quality.PROFILE_ENCOUNTER_COST_SQL),
    "gender_share": (quality.gender_share, quality.GENDER_SHARE_SQL),
    "race_frequency": (quality.race_frequency, quality.RACE_FREQUENCY_SQL),
    "distinct_providers": (quality.distinct_providers, quality.DISTINCT_PROVIDERS_SQL),
    "duplicate_keys": (quality.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    "check_hierarchy": (quality.check_hierarchy, quality.CHECK_HIERARCHY_SQL),
    "provider_key_match": (quality.provider_key_match, quality.PROVIDER_KEY_MATCH_SQL),
    "covid_flag": (quality.covid_flag, quality.COVID_FLAG_SQL),
    "profile_staged_sources": (quality.profile_staged_sources, quality.PROFILE_STAGED_SOURCES_SQL),
    "condition_prevalence": (quality.condition_prevalence, quality.CONDITION_PREVALENCE_SQL),
    "check_foreign_keys": (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    "patient_uncovered_debt_top": (analytics.patient_uncovered_debt_top, analytics.PATIENT_UNCOVERED_DEBT_TOP_SQL),
    "medication_cost_by_payer": (analytics.medication_cost_by_payer, analytics.MEDICATION_COST_BY_PAYER_SQL),
    "procedure_volume_by_organization": (analytics.procedure_volume_by_organization, analytics.PROCEDURE_VOLUME_BY_ORGANIZATION_SQL),
    "payer_statistics_reconciliation": (analytics.payer_statistics_reconciliation, analytics.PAYER_STATISTICS_RECONCILIATION_SQL),
    "organization_utilization_check": (analytics.organization_utilization_check, analytics.ORGANIZATION_UTILIZATION_CHECK_SQL),
    "cost_by_age_band": (analytics.cost_by_age_band, analytics.COST_BY_AGE_BAND_SQL),
    "cost_year_over_year": (analytics.cost_year_over_year, analytics.COST_YEAR_OVER_YEAR_SQL),
    "covid_monthly_cost_impact": (analytics.covid_monthly_cost_impact, analytics.COVID_MONTHLY_COST_IMPACT_SQL),
    "approx_top_medications": (analytics.approx_top_medications, analytics.APPROX_TOP_MEDICATIONS_SQL),
    "check_primary_keys": (quality.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    "quarantine_invalid_rows": (quality.quarantine_invalid_rows, quality.QUARANTINE_INVALID_ROWS_SQL),
    "attach_clinical_keys": (loads.attach_clinical_keys, loads.ATTACH_CLINICAL_KEYS_SQL),
    "assign_surrogate_keys": (loads.assign_surrogate_keys, loads.ASSIGN_SURROGATE_KEYS_SQL),
    "new_dimension_keys": (loads.new_dimension_keys, loads.NEW_DIMENSION_KEYS_SQL),
    "existing_dimension_keys": (loads.existing_dimension_keys, loads.EXISTING_DIMENSION_KEYS_SQL),
    "lookup_current_patient": (loads.lookup_current_patient, loads.LOOKUP_CURRENT_PATIENT_SQL),
    "patient_version_audit": (loads.patient_version_audit, loads.PATIENT_VERSION_AUDIT_SQL),
    "load_encounter_fact": (loads.load_encounter_fact, loads.LOAD_ENCOUNTER_FACT_SQL),
    "apply_encounter_completions": (loads.apply_encounter_completions, loads.APPLY_ENCOUNTER_COMPLETIONS_SQL),
    "computed_process_hours": (loads.computed_process_hours, loads.COMPUTED_PROCESS_HOURS_SQL),
    "open_encounters": (loads.open_encounters, loads.OPEN_ENCOUNTERS_SQL),
    "completion_latency_buckets": (loads.completion_latency_buckets, loads.COMPLETION_LATENCY_BUCKETS_SQL),
    "build_cube_summary": (loads.build_cube_summary, loads.BUILD_CUBE_SUMMARY_SQL),
    "evolve_fact_columns": (loads.evolve_fact_columns, loads.EVOLVE_FACT_COLUMNS_SQL),
    "load_condition_dimension": (loads.load_condition_dimension, loads.LOAD_CONDITION_DIMENSION_SQL),
    "load_medication_dimension": (loads.load_medication_dimension, loads.LOAD_MEDICATION_DIMENSION_SQL),
    "load_procedure_dimension": (loads.load_procedure_dimension, loads.LOAD_PROCEDURE_DIMENSION_SQL),
    "load_payer_dimension": (loads.load_payer_dimension, loads.LOAD_PAYER_DIMENSION_SQL),
    "load_organization_dimension": (loads.load_organization_dimension, loads.LOAD_ORGANIZATION_DIMENSION_SQL),
    "load_provider_dimension": (loads.load_provider_dimension, loads.LOAD_PROVIDER_DIMENSION_SQL),
    "delete_organization_rows": (loads.delete_organization_rows, loads.DELETE_ORGANIZATION_ROWS_SQL),
    "stream_debt_alerts": (alerts.stream_debt_alerts, alerts.STREAM_DEBT_ALERTS_SQL),
    "stream_daily_org_cost": (jobs.stream_daily_org_cost, jobs.STREAM_DAILY_ORG_COST_SQL),
    "stream_encounter_fact_append": (jobs.stream_encounter_fact_append, jobs.STREAM_ENCOUNTER_FACT_APPEND_SQL),
    "stream_completions_into_fact": (jobs.stream_completions_into_fact, jobs.STREAM_COMPLETIONS_INTO_FACT_SQL),
    "ingest_clinical_files_stream": (jobs.ingest_clinical_files_stream, jobs.INGEST_CLINICAL_FILES_STREAM_SQL),
}


def _norm(value):
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (datetime, date, str, int, bool)) or value is None:
        return value
    return value


def _rows(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    plan, sql = PAIRS[name]
    got = _rows(plan(spark, folder).collect())
    want = _rows(con.execute(sql).fetchall())
    assert got == want, f"{name}: only in plan {list((got - want).items())[:3]}; only in SQL {list((want - got).items())[:3]}"
