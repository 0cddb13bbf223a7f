"""Every job with a SQL statement of its result is compared with DuckDB on the sample tables."""

import pytest

import lumbung.jobs as jobs
import lumbung.plans.report_sql as report_sql
import lumbung.plans.sql as warehouse_sql
from tests.conftest import assert_same_rows, data_dirs, duck

CASES = [
    (jobs.load_dim_advisor, warehouse_sql.DIM_DOSEN_WALI),
    (jobs.load_dim_student, warehouse_sql.DIM_MAHASISWA),
    (jobs.load_dim_course, warehouse_sql.DIM_MATA_KULIAH),
    (jobs.load_dim_status, warehouse_sql.DIM_STATUS),
    (jobs.load_dim_change_status, warehouse_sql.DIM_STATUS_PERUBAHAN_KELAS),
    (jobs.load_dim_date, warehouse_sql.DIM_WAKTU),
    (jobs.load_fact_enrollment, warehouse_sql.FACT_PENGAMBILAN_KELAS),
    (jobs.load_fact_class_change, warehouse_sql.FACT_PERUBAHAN_KELAS),
    (jobs.load_fact_approval, warehouse_sql.FACT_PERSETUJUAN_FRS),
    (jobs.load_fact_cancellation, warehouse_sql.FACT_PEMBATALAN_FRS),
    (jobs.approvals_by_semester, warehouse_sql.APPROVALS_BY_SEMESTER),
    (jobs.build_warehouse, report_sql.BUILD_WAREHOUSE),
    (jobs.load_fact_enrollment_by_section, report_sql.LOAD_FACT_ENROLLMENT_BY_SECTION),
    (jobs.load_fact_enrollment_distinct_payments, report_sql.LOAD_FACT_ENROLLMENT_DISTINCT_PAYMENTS),
    (jobs.load_fact_enrollment_gpa_per_semester, report_sql.LOAD_FACT_ENROLLMENT_GPA_PER_SEMESTER),
    (jobs.enrollment_credits_by_department_semester, report_sql.ENROLLMENT_CREDITS_BY_DEPARTMENT_SEMESTER),
    (jobs.drop_rate_by_course, report_sql.DROP_RATE_BY_COURSE),
    (jobs.section_demand_vs_capacity, report_sql.SECTION_DEMAND_VS_CAPACITY),
    (jobs.advisor_approval_rates, report_sql.ADVISOR_APPROVAL_RATES),
    (jobs.cancellation_latency_by_semester, report_sql.CANCELLATION_LATENCY_BY_SEMESTER),
    (jobs.unpaid_approved_forms, report_sql.UNPAID_APPROVED_FORMS),
    (jobs.section_daily_actions, report_sql.SECTION_DAILY_ACTIONS),
    (jobs.gpa_by_department_semester, report_sql.GPA_BY_DEPARTMENT_SEMESTER),
    (jobs.top_sections_by_adds, report_sql.TOP_SECTIONS_BY_ADDS),
    (jobs.observed_dates, report_sql.OBSERVED_DATES),
    (jobs.log_day_calendar, report_sql.LOG_DAY_CALENDAR),
    (jobs.out_of_range_dates, report_sql.OUT_OF_RANGE_DATES),
    (jobs.verification_days, report_sql.VERIFICATION_DAYS),
    (jobs.first_action_per_form_section, report_sql.FIRST_ACTION_PER_FORM_SECTION),
    (jobs.latest_log_per_form, report_sql.LATEST_LOG_PER_FORM),
    (jobs.consecutive_action_keys, report_sql.CONSECUTIVE_ACTION_KEYS),
    (jobs.prior_semester_gpa, report_sql.PRIOR_SEMESTER_GPA),
    (jobs.gpa_per_student_semester, report_sql.GPA_PER_STUDENT_SEMESTER),
    (jobs.section_course_lookup, report_sql.SECTION_COURSE_LOOKUP),
    (jobs.add_credits_per_form, report_sql.ADD_CREDITS_PER_FORM),
    (jobs.add_drop_counts, report_sql.ADD_DROP_COUNTS),
    (jobs.paid_flag_per_form, report_sql.PAID_FLAG_PER_FORM),
    (jobs.logs_after_mark, report_sql.LOGS_AFTER_MARK),
    (jobs.course_cleaning_audit, report_sql.COURSE_CLEANING_AUDIT),
    (jobs.enrollment_unmatched_dates, report_sql.ENROLLMENT_UNMATCHED_DATES),
    (jobs.cancellation_row_audit, report_sql.CANCELLATION_ROW_AUDIT),
    (jobs.approval_date_coverage, report_sql.APPROVAL_DATE_COVERAGE),
    (jobs.approval_log_ties, report_sql.APPROVAL_LOG_TIES),
    (jobs.repeated_payments, report_sql.REPEATED_PAYMENTS),
    (jobs.orphan_references, report_sql.ORPHAN_REFERENCES),
    (jobs.repeated_student_numbers, report_sql.REPEATED_STUDENT_NUMBERS),
    (jobs.status_label_collisions, report_sql.STATUS_LABEL_COLLISIONS),
    (jobs.strip_student_names, report_sql.STRIP_STUDENT_NAMES),
    (jobs.normalize_advisor_emails, report_sql.NORMALIZE_ADVISOR_EMAILS),
    (jobs.title_case_student_names, report_sql.TITLE_CASE_STUDENT_NAMES),
    (jobs.capitalize_actions, report_sql.CAPITALIZE_ACTIONS),
    (jobs.clean_course_names, report_sql.CLEAN_COURSE_NAMES),
    (jobs.compact_advisor_degrees, report_sql.COMPACT_ADVISOR_DEGREES),
    (jobs.punctuate_advisor_names, report_sql.PUNCTUATE_ADVISOR_NAMES),
    (jobs.valid_student_emails, report_sql.VALID_STUDENT_EMAILS),
    (jobs.approval_flag_per_log, report_sql.APPROVAL_FLAG_PER_LOG),
    (jobs.action_status_lookup, report_sql.ACTION_STATUS_LOOKUP),
    (jobs.fact_key_coverage, report_sql.FACT_KEY_COVERAGE),
    (jobs.validate_source_tables, report_sql.VALIDATE_SOURCE_TABLES),
    (jobs.class_roster, report_sql.CLASS_ROSTER),
    (jobs.exam_clash_pairs, report_sql.EXAM_CLASH_PAIRS),
    (jobs.section_fill_dates, report_sql.SECTION_FILL_DATES),
    (jobs.form_lifecycle, report_sql.FORM_LIFECYCLE),
    (jobs.intake_retention, report_sql.INTAKE_RETENTION),
    (jobs.quarantine_unloaded_rows, report_sql.QUARANTINE_UNLOADED_ROWS),
]


@pytest.fixture(scope="module", params=data_dirs(), ids=lambda d: d.rstrip("/").split("/")[-1])
def sample(request):
    return request.param, duck(request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_its_sql(spark, sample, job, sql):
    folder, con = sample
    df = job(spark, folder)
    rel = con.sql(sql)
    assert df.columns == list(rel.columns)
    assert_same_rows(df.collect(), rel.fetchall())
