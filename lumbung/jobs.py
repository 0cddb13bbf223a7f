"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

Every job reads the source tables it needs from ``<source_dir>/<table>.parquet`` and returns a
DataFrame; ``build_warehouse`` also writes the warehouse under the session's checkpoint folder.
Dimension keys are numbered by Spark jobs that cut lineage with checkpoints, so the session
needs ``spark.checkpoint.dir`` pointing at a folder every executor can reach.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.functions import (
    capitalize_first,
    clean_email,
    clean_label,
    compact_degrees,
    flag_equals,
    has_at_sign,
    on_day_after,
    punctuate_degrees,
    strip_text,
    title_case,
)
from lumbung.operators.keys import assign_surrogate_keys, nulls_last, pick_row
from lumbung.operators.lookups import lookup_spread
from lumbung.operators.measures import prior_gpa_per_semester, prior_gpa_per_student
from lumbung.operators.quality import export_audit_csvs, profile_table
from lumbung.plans import dimensions as D
from lumbung.plans import facts as FA
from lumbung.plans import reports as R
from lumbung.plans import quarantine, rosters, students
from lumbung.plans.warehouse import build_warehouse as _build_warehouse
from lumbung.session import checkpoint_dir
from lumbung.sources.schemas import SOURCE_TABLES
from lumbung.sources.shared import new_folder, saved
from lumbung.sources.store import Warehouse
from lumbung.sources.tables import read_sources

# Run date of the initial course load.
COURSE_AS_OF = dt.date(2024, 1, 1)
# Mark date of the incremental log slice.
LOG_MARK = dt.date(2022, 1, 1)


def _sources(spark: SparkSession, source_dir: str):
    checkpoint_dir(spark)
    return read_sources(spark, source_dir)


class SnapshotDimensions:
    """The dimensions of one source snapshot, each built on first use.

    Keyed dimensions already read from the files their numbering wrote, so using them
    again costs a projection; the calendar, derived from four scans, is saved too.
    """

    def __init__(self, sources, as_of: dt.date = COURSE_AS_OF):
        self._sources = sources
        self._as_of = as_of

    @cached_property
    def student(self) -> DataFrame:
        s = self._sources
        return D.load_dim_student(s["mahasiswa"], s["jurusan"], s["dosen_wali"])

    @cached_property
    def course(self) -> DataFrame:
        s = self._sources
        return D.load_dim_course(s["mata_kuliah"], s["kelas"], self._as_of)

    @cached_property
    def calendar(self) -> DataFrame:
        return saved(D.load_dim_date(self._sources), "calendar")

    @cached_property
    def change_status(self) -> DataFrame:
        return D.load_dim_change_status(self._sources["detail_frs"])


def dimensions(sources, as_of: dt.date = COURSE_AS_OF) -> SnapshotDimensions:
    """The student, course, calendar and change-status dimensions of a snapshot, built lazily."""
    return SnapshotDimensions(sources, as_of)


# ---------------------------------------------------------------- initial loads


def load_dim_advisor(spark, source_dir) -> DataFrame:
    return D.load_dim_advisor(_sources(spark, source_dir)["dosen_wali"])


def load_dim_student(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return D.load_dim_student(s["mahasiswa"], s["jurusan"], s["dosen_wali"])


def load_dim_course(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return D.load_dim_course(s["mata_kuliah"], s["kelas"], COURSE_AS_OF)


def load_dim_status(spark, source_dir) -> DataFrame:
    return D.load_dim_status(_sources(spark, source_dir)["log_frs"])


def load_dim_change_status(spark, source_dir) -> DataFrame:
    return D.load_dim_change_status(_sources(spark, source_dir)["detail_frs"])


def load_dim_date(spark, source_dir) -> DataFrame:
    return D.load_dim_date(_sources(spark, source_dir))


def load_fact_enrollment(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return FA.load_fact_enrollment(s, dimensions(s))


def load_fact_enrollment_by_section(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return FA.load_fact_enrollment(s, dimensions(s), FA.EnrollmentOptions(course_match="section"))


def load_fact_enrollment_distinct_payments(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return FA.load_fact_enrollment(s, dimensions(s), FA.EnrollmentOptions(payments="distinct"))


def load_fact_enrollment_gpa_per_semester(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return FA.load_fact_enrollment(s, dimensions(s), FA.EnrollmentOptions(gpa="per_semester"))


def load_fact_class_change(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return FA.load_fact_class_change(s, dimensions(s))


def load_fact_approval(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return FA.load_fact_approval(s, dimensions(s))


def load_fact_cancellation(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return FA.load_fact_cancellation(s, dimensions(s))


def build_warehouse(spark, source_dir, warehouse_root: str | None = None) -> DataFrame:
    """Build all ten tables into an empty warehouse; rows per table.

    Without ``warehouse_root`` a fresh folder under the session's checkpoint folder is used.
    """
    s = _sources(spark, source_dir)
    root = warehouse_root or f"{checkpoint_dir(spark)}/warehouse-{uuid.uuid4().hex}"
    store = Warehouse(spark, root)
    return _build_warehouse(spark, s, store, COURSE_AS_OF, audit_dir=f"{root}/audit")


# ---------------------------------------------------------------- warehouse reports


def approvals_by_semester(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return R.approvals_by_semester(s, dimensions(s))


def enrollment_credits_by_department_semester(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return R.enrollment_credits_by_department_semester(s, dimensions(s))


def drop_rate_by_course(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return R.drop_rate_by_course(s, dimensions(s))


def advisor_approval_rates(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return R.advisor_approval_rates(s, dimensions(s))


def cancellation_latency_by_semester(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return R.cancellation_latency_by_semester(s, dimensions(s))


def approx_verification_days_quantiles(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return R.approx_verification_days_quantiles(s, dimensions(s))


def gpa_by_department_semester(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return R.gpa_by_department_semester(s, dimensions(s))


def enrollment_unmatched_dates(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return FA.enrollment_unmatched_dates(s, dimensions(s))


def cancellation_row_audit(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return FA.cancellation_row_audit(s, dimensions(s))


def course_cleaning_audit(spark, source_dir, log_dir: str | None = None) -> DataFrame:
    """The labels that cleaning changes, also written as one CSV file per changed column.

    Without ``log_dir`` the files go to a fresh folder under the session's checkpoint folder.
    """
    s = _sources(spark, source_dir)
    audit = saved(D.course_cleaning_audit(s["mata_kuliah"], s["kelas"]), "course-labels")
    export_audit_csvs(audit, log_dir or new_folder(spark, "typo-logs"), D.CLEANED_COURSE_COLUMNS)
    return audit


def approval_date_coverage(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return R.approval_date_coverage(s, D.load_dim_date(s))


def log_day_calendar(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    return R.log_day_calendar(s, D.load_dim_date(s))


# ---------------------------------------------------------------- source reports


def section_demand_vs_capacity(spark, source_dir) -> DataFrame:
    return R.section_demand_vs_capacity(_sources(spark, source_dir))


def unpaid_approved_forms(spark, source_dir) -> DataFrame:
    return R.unpaid_approved_forms(_sources(spark, source_dir))


def section_daily_actions(spark, source_dir) -> DataFrame:
    return R.section_daily_actions(_sources(spark, source_dir)["detail_frs"])


def top_sections_by_adds(spark, source_dir) -> DataFrame:
    return R.top_sections_by_adds(_sources(spark, source_dir))


def observed_dates(spark, source_dir) -> DataFrame:
    return R.observed_dates(_sources(spark, source_dir))


def out_of_range_dates(spark, source_dir) -> DataFrame:
    return R.out_of_range_dates(_sources(spark, source_dir))


def verification_days(spark, source_dir) -> DataFrame:
    return R.verification_days(_sources(spark, source_dir))


def first_action_per_form_section(spark, source_dir) -> DataFrame:
    detail = _sources(spark, source_dir)["detail_frs"]
    return pick_row(detail, ["frs_id", "kelas_id"], nulls_last("tanggal", "action"))


def latest_log_per_form(spark, source_dir) -> DataFrame:
    return FA.latest_log_per_form(_sources(spark, source_dir)["log_frs"])


def consecutive_action_keys(spark, source_dir) -> DataFrame:
    detail = _sources(spark, source_dir)["detail_frs"]
    return assign_surrogate_keys(
        detail, "row_key", nulls_last("frs_id", "kelas_id", "tanggal", "action")
    ).select("row_key", "frs_id", "kelas_id", "action", "tanggal")


def prior_semester_gpa(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    forms = s["frs"].where(F.col("nrp").isNotNull()).select("nrp", "semester")
    return prior_gpa_per_student(forms, s["nilai_mahasiswa"])


def gpa_per_student_semester(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    forms = s["frs"].where(F.col("nrp").isNotNull()).select("nrp", "semester")
    return prior_gpa_per_semester(forms, s["nilai_mahasiswa"])


def section_course_lookup(spark, source_dir) -> DataFrame:
    return R.section_course_lookup(_sources(spark, source_dir))


def add_credits_per_form(spark, source_dir) -> DataFrame:
    return R.add_credits_per_form(_sources(spark, source_dir))


def student_semester_credits(spark, source_dir) -> DataFrame:
    return R.student_semester_credits(_sources(spark, source_dir))


def add_drop_counts(spark, source_dir) -> DataFrame:
    return R.add_drop_counts(_sources(spark, source_dir))


def paid_flag_per_form(spark, source_dir) -> DataFrame:
    return R.paid_flag_per_form(_sources(spark, source_dir))


def logs_after_mark(spark, source_dir, mark: dt.date | None = LOG_MARK) -> DataFrame:
    logs = _sources(spark, source_dir)["log_frs"]
    return logs.where(on_day_after("tanggal", mark))


def approval_log_ties(spark, source_dir) -> DataFrame:
    return R.approval_log_ties(_sources(spark, source_dir)["log_frs"])


def repeated_payments(spark, source_dir) -> DataFrame:
    return R.repeated_payments(_sources(spark, source_dir)["pembayaran"])


def orphan_references(spark, source_dir) -> DataFrame:
    return R.orphan_references(_sources(spark, source_dir))


def repeated_student_numbers(spark, source_dir) -> DataFrame:
    return R.repeated_student_numbers(_sources(spark, source_dir)["mahasiswa"])


def status_label_collisions(spark, source_dir) -> DataFrame:
    return R.status_label_collisions(_sources(spark, source_dir))


def approx_distinct_students_per_course(spark, source_dir) -> DataFrame:
    return R.approx_distinct_students_per_course(_sources(spark, source_dir))


def validate_source_tables(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    out = None
    for name in SOURCE_TABLES:
        part = profile_table(s[name], name)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- planning


def class_roster(spark, source_dir) -> DataFrame:
    return rosters.class_roster(_sources(spark, source_dir))


def exam_clash_pairs(spark, source_dir) -> DataFrame:
    return rosters.exam_clash_pairs(_sources(spark, source_dir))


def exam_timetable(spark, source_dir) -> DataFrame:
    return rosters.exam_timetable(_sources(spark, source_dir))


def section_fill_dates(spark, source_dir) -> DataFrame:
    return rosters.section_fill_dates(_sources(spark, source_dir))


def forecast_returning_students(spark, source_dir) -> DataFrame:
    return students.forecast_returning_students(_sources(spark, source_dir))


def form_lifecycle(spark, source_dir) -> DataFrame:
    return students.form_lifecycle(_sources(spark, source_dir))


def quarantine_unloaded_rows(spark, source_dir, folder: str | None = None) -> DataFrame:
    """Rows that no fact has, counted per form and reason, and written whole to ``folder``.

    Without ``folder`` they go to a fresh one under the session's checkpoint folder.
    """
    s = _sources(spark, source_dir)
    return quarantine.quarantine_unloaded_rows(s, dimensions(s).calendar, folder or new_folder(spark, "quarantine"))


def intake_retention(spark, source_dir) -> DataFrame:
    return students.intake_retention(_sources(spark, source_dir))


# ---------------------------------------------------------------- column functions


def strip_student_names(spark, source_dir) -> DataFrame:
    m = _sources(spark, source_dir)["mahasiswa"]
    return m.select("nrp", strip_text("nama").alias("nama"))


def normalize_advisor_emails(spark, source_dir) -> DataFrame:
    d = _sources(spark, source_dir)["dosen_wali"]
    return d.select("id", clean_email("email").alias("email"))


def title_case_student_names(spark, source_dir) -> DataFrame:
    m = _sources(spark, source_dir)["mahasiswa"]
    return m.select("nrp", title_case(strip_text("nama")).alias("nama"))


def capitalize_actions(spark, source_dir) -> DataFrame:
    d = _sources(spark, source_dir)["detail_frs"]
    per = d.where(F.col("action").isNotNull()).groupBy(F.col("action").alias("raw_action")).agg(
        F.count(F.lit(1)).alias("action_rows")
    )
    return per.select("raw_action", capitalize_first(strip_text("raw_action")).alias("label"), "action_rows")


def clean_course_names(spark, source_dir) -> DataFrame:
    mk = _sources(spark, source_dir)["mata_kuliah"]
    return mk.select("kode_mata_kuliah", clean_label("nama").alias("nama"))


def compact_advisor_degrees(spark, source_dir) -> DataFrame:
    d = _sources(spark, source_dir)["dosen_wali"]
    return d.select("id", compact_degrees("nama").alias("nama"))


def punctuate_advisor_names(spark, source_dir) -> DataFrame:
    d = _sources(spark, source_dir)["dosen_wali"]
    return d.select("id", punctuate_degrees("nama").alias("nama"))


def valid_student_emails(spark, source_dir) -> DataFrame:
    m = _sources(spark, source_dir)["mahasiswa"]
    cleaned = m.select("nrp", clean_email("email").alias("email"), "jurusan_id", "dosen_wali_id")
    return cleaned.where(has_at_sign("email"))


def approval_flag_per_log(spark, source_dir) -> DataFrame:
    logs = _sources(spark, source_dir)["log_frs"]
    return logs.select("frs_id", "status", "tanggal", flag_equals("status", "DISETUJUI").alias("is_disetujui"))


def action_status_lookup(spark, source_dir) -> DataFrame:
    s = _sources(spark, source_dir)
    status = D.load_dim_change_status(s["detail_frs"]).select(
        "status_perubahan_kelas_id", F.upper(strip_text("status")).alias("__label")
    )
    # Most actions share one label.
    return lookup_spread(s["detail_frs"], status, F.upper(strip_text("action")), F.col("__label")).select(
        "frs_id", "kelas_id", "action", "tanggal", "status_perubahan_kelas_id"
    )


def fact_key_coverage(spark, source_dir) -> DataFrame:
    """Unknown-member and dangling surrogate keys of each fact of a fresh build."""
    s = _sources(spark, source_dir)
    dims = dimensions(s)
    facts = {
        "fact_pengambilan_kelas": FA.enrollment_candidates(s, dims),
        "fact_perubahan_kelas": FA.class_change_candidates(s, dims),
        "fact_persetujuan_frs": FA.approval_candidates(s, dims),
        "fact_pembatalan_frs": FA.cancellation_candidates(s, dims),
    }
    return R.fact_key_coverage(facts, dims)
