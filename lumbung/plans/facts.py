"""Fact loads: the four initial builds, their incremental refreshes, and the data they report.

A fact load takes the source snapshot (``lumbung.sources.Sources``) and the dimension tables
it looks keys up in, and returns DataFrames. The dimension lookups are left joins planned by
Spark; only the calendar, whose size is bounded by a fixed date range, is broadcast by hint.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions import (
    clean_label,
    elapsed_days,
    flag_equals,
    normalized_action,
    null_outside,
    on_day_after,
    strip_text,
)
from lumbung.operators.keys import (
    assign_keys_in_stretches,
    assign_surrogate_keys,
    max_key,
    nulls_last,
    pick_row,
)
from lumbung.operators.lookups import (
    count_matches,
    dealt_by,
    lookup_calendar,
    repeat_per_match,
    tasks_by_rows,
)
from lumbung.operators.measures import prior_gpa_per_semester, prior_gpa_per_student
from lumbung.sources.schemas import WAREHOUSE_SCHEMAS
from lumbung.sources.shared import saved

ENROLLMENT_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["fact_pengambilan_kelas"].fields]
CLASS_CHANGE_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["fact_perubahan_kelas"].fields]
APPROVAL_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["fact_persetujuan_frs"].fields]
CANCELLATION_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["fact_pembatalan_frs"].fields]
FACT_KEY = ["mahasiswa_id", "mata_kuliah_id", "waktu_id"]
CHANGE_GROUP = ["mahasiswa_id", "__code", "semester"]
# Students whose class changes of one course are numbered by one task.
STUDENTS_PER_TASK = 20_000
# Students whose enrollments are numbered together; a task gets many such ranges.
STUDENTS_PER_RANGE = 200
SECTION_COLUMNS = [("mata_kuliah_id", "bigint"), ("sks_diambil", "int")]


@dataclass(frozen=True)
class Dimensions:
    """The dimension tables the facts look up."""

    student: DataFrame
    course: DataFrame
    calendar: DataFrame
    change_status: DataFrame | None = None


@dataclass(frozen=True)
class EnrollmentOptions:
    """Variants of the enrollment fact.

    course_match: "code" joins every course-dimension row of the section's raw code (all
      sections and versions, which multiplies rows); "section" joins the current row of the
      action's own section.
    payments: "all" repeats a row per payment of the student and semester; "distinct" flags once.
    gpa: "student" averages over every (driving row, earlier grade) pair of the student;
      "per_semester" averages the grades before each semester once each.
    """

    course_match: str = "code"
    payments: str = "all"
    gpa: str = "student"


def _key_in_order(df: DataFrame, key: str, columns: list[str], start_after=0) -> DataFrame:
    """Prepend consecutive keys in ascending order of all the other output columns.

    The rows are saved before they are sorted: a sort reads its input twice, once to find the
    ranges of its partitions, and would run the fact's joins again.
    """
    return assign_surrogate_keys(saved(df.select(*columns), "unsorted"), key, nulls_last(*columns), start_after)


def _student_keys(dim_student: DataFrame) -> DataFrame:
    return dim_student.select("mahasiswa_id", F.col("nrp").alias("__s_nrp"))


def _course_by_code(dim_course: DataFrame) -> DataFrame:
    return dim_course.select("mata_kuliah_id", F.col("kode_mata_kuliah").alias("__c_kode"), "sks")


# ---------------------------------------------------------------- enrollment


def section_courses(sources, dims: Dimensions, course_match: str = "code") -> DataFrame:
    """(kelas_id, mata_kuliah_id, sks_diambil): the course rows of every section, NULL if it has none."""
    k = sources["kelas"].select(F.col("id").alias("kelas_id"), "kode_mata_kuliah", "nama_kelas")
    if course_match == "code":
        course = _course_by_code(dims.course)
        same = F.col("kode_mata_kuliah") == F.col("__c_kode")
    elif course_match == "section":
        course = dims.course.where(F.col("current_row_flag") == "Current").select(
            "mata_kuliah_id",
            F.col("kode_mata_kuliah").alias("__c_kode"),
            F.col("nama_kelas").alias("__c_kelas"),
            "sks",
        )
        same = (strip_text("kode_mata_kuliah") == F.col("__c_kode")) & (
            F.upper(clean_label("nama_kelas")) == F.col("__c_kelas")
        )
    else:
        raise ValueError(f"unknown course_match {course_match!r}")
    return k.join(course, same, "left").select("kelas_id", "mata_kuliah_id", F.col("sks").alias("sks_diambil"))


def enrollment_rows_per_form(sources, sections: DataFrame) -> DataFrame:
    """(frs_id, rows): the actions of each form, each counted once per course row of its section."""
    per_section = sections.groupBy("kelas_id").agg(F.count("*").alias("__courses"))
    actions = sources["detail_frs"].select("frs_id", "kelas_id").join(per_section, "kelas_id", "left")
    return actions.groupBy("frs_id").agg(F.sum(F.coalesce("__courses", F.lit(1))).alias("rows"))


def enrollment_candidates(
    sources, dims: Dimensions, options: EnrollmentOptions = EnrollmentOptions()
) -> DataFrame:
    """Enrollment fact rows without keys; rows whose approval date has no calendar row are dropped.

    Everything but the action and the course belongs to the form: student, calendar day, prior GPA
    and payments are looked up once per form, forms without a calendar day go, and the actions
    join what is left. The GPA's weights are counted from the actions per form.
    """
    sections = _saved_sections(sources, dims, options)
    rows = _enrolled_actions(sources, dims, options, sections).join(sections, "kelas_id", "left")
    return repeat_per_match(rows, "__payments", "sudah_bayar_flag").select(*ENROLLMENT_COLUMNS[1:])


def _saved_sections(sources, dims: Dimensions, options: EnrollmentOptions) -> DataFrame:
    """`section_courses`, saved: the planner then sees how small they are and does not shuffle the actions."""
    return saved(section_courses(sources, dims, options.course_match), "sections")


def _enrolled_actions(sources, dims: Dimensions, options: EnrollmentOptions, sections: DataFrame) -> DataFrame:
    """(kelas_id, is_drop) of each action and what its form gives: student, day, GPA and payments."""
    forms = sources["frs"].select(F.col("id").alias("frs_id"), "nrp", "semester", "tanggal_disetujui")
    grades = sources["nilai_mahasiswa"]
    if options.gpa == "student":
        driving = forms.join(enrollment_rows_per_form(sources, sections), "frs_id")
        ipk, by = prior_gpa_per_student(driving, grades, "rows"), ["nrp"]
    elif options.gpa == "per_semester":
        ipk, by = prior_gpa_per_semester(forms, grades).drop("grades"), ["nrp", "semester"]
    else:
        raise ValueError(f"unknown gpa {options.gpa!r}")
    paid = count_matches(sources["pembayaran"], ["nrp", "semester"], "__payments")
    if options.payments == "distinct":
        paid = paid.withColumn("__payments", F.lit(1))
    elif options.payments != "all":
        raise ValueError(f"unknown payments {options.payments!r}")
    forms = lookup_calendar(forms, dims.calendar, "tanggal_disetujui", "waktu_id").where("waktu_id is not null")
    forms = forms.join(ipk, by, "left").join(paid, ["nrp", "semester"], "left")
    forms = forms.join(_student_keys(dims.student), F.col("nrp") == F.col("__s_nrp"), "left").select(
        "frs_id", "mahasiswa_id", "waktu_id", F.coalesce("ipk", F.lit(0.0)).alias("ipk_terakhir"), "__payments"
    )
    actions = sources["detail_frs"].select("frs_id", "kelas_id", flag_equals("action", "DROP").alias("is_drop"))
    actions = dealt_by(actions, "frs_id", sized_by=sources["detail_frs"])
    return actions.join(forms, "frs_id").drop("frs_id")


def _keyed_enrollments(
    sources,
    dims: Dimensions,
    options: EnrollmentOptions,
    start_after,
    fact: DataFrame | None = None,
    loaded_by: list[str] = FACT_KEY,
) -> DataFrame:
    """The enrollments that ``fact`` lacks by ``loaded_by``, NULL matching NULL, with keys after ``start_after``.

    Actions and loaded keys are dealt once, by a range of students. Only there do the actions become a
    row per course version and payment. Those of unknown students, who are one student to the order,
    are multiplied first and dealt by course.
    """
    sections = _saved_sections(sources, dims, options)
    unknown = F.col("mahasiswa_id").isNull()
    rows = _enrolled_actions(sources, dims, options, sections).withColumn("__loaded", F.lit(False))
    rows = _with_courses(rows.withColumns({c: F.lit(None).cast(t) for c, t in SECTION_COLUMNS}), sections, unknown)
    rows = _dealt_with_loaded(
        rows,
        None if fact is None else fact.select(*loaded_by),
        {
            "__students": F.floor(F.col("mahasiswa_id") / STUDENTS_PER_RANGE),
            "__course": F.when(unknown, F.col("mata_kuliah_id")),
        },
        sources["detail_frs"],
    )
    dealt = ["__students", "__course"]
    rows = _with_courses(rows, sections, ~unknown & ~F.col("__loaded"))
    if fact is not None:
        rows = _not_loaded(rows, dealt, loaded_by)
    rows = repeat_per_match(rows, "__payments", "sudah_bayar_flag").select(*ENROLLMENT_COLUMNS[1:], *dealt)
    keyed = assign_keys_in_stretches(rows, "pengambilan_kelas_id", dealt, dealt, ENROLLMENT_COLUMNS[1:], start_after)
    return keyed.select(*ENROLLMENT_COLUMNS)


def _with_courses(rows: DataFrame, sections: DataFrame, where) -> DataFrame:
    """The rows that meet ``where`` once per course row of their section; the others as they are."""
    found = sections.select(F.col("kelas_id").alias("__kelas"), *[F.col(c).alias(f"__{c}") for c, _ in SECTION_COLUMNS])
    joined = rows.join(found, (F.col("kelas_id") == F.col("__kelas")) & where, "left")
    courses = {c: F.coalesce(f"__{c}", c) for c, _ in SECTION_COLUMNS}
    return joined.withColumns(courses).select(*rows.columns)


def _dealt_with_loaded(rows: DataFrame, loaded: DataFrame | None, dealt: dict, actions: DataFrame) -> DataFrame:
    """``rows`` and the ``loaded`` keys, marked by __loaded, dealt by the expressions ``dealt`` in one shuffle.

    A task gets a bounded number of rows, counted from the table of ``actions`` and the loaded keys.
    """
    counted = actions.select(F.lit(1))
    if loaded is not None:
        counted = counted.union(loaded.select(F.lit(1)))
        rows = rows.unionByName(loaded.withColumn("__loaded", F.lit(True)), allowMissingColumns=True)
    tasks = tasks_by_rows(counted)
    return rows.withColumns(dealt).repartition(*([] if tasks is None else [tasks]), *dealt)


def _not_loaded(rows: DataFrame, dealt: list[str], loaded_by: list[str]) -> DataFrame:
    """The rows of `_dealt_with_loaded` whose ``loaded_by`` columns equal those of no loaded key."""
    known = F.max("__loaded").over(Window.partitionBy(*dict.fromkeys([*dealt, *loaded_by])))
    return rows.withColumn("__known", known).where("not __known")


def load_fact_enrollment(
    sources, dims: Dimensions, options: EnrollmentOptions = EnrollmentOptions(), start_after=0
) -> DataFrame:
    """Enrollment fact: one row per action, course-dimension match and payment match."""
    return _keyed_enrollments(sources, dims, options, start_after)


def enrollment_unmatched_dates(sources, dims: Dimensions) -> DataFrame:
    """Approval dates of enrollment rows that find no calendar row, with the rows lost for each."""
    forms = sources["frs"].select(F.col("id").alias("frs_id"), "nrp", "semester", "tanggal_disetujui")
    lost = lookup_calendar(forms, dims.calendar, "tanggal_disetujui", "waktu_id").where("waktu_id is null")
    paid = count_matches(sources["pembayaran"], ["nrp", "semester"], "__payments")
    rows = enrollment_rows_per_form(sources, section_courses(sources, dims))
    counted = lost.join(rows, "frs_id").join(paid, ["nrp", "semester"], "left")
    return counted.groupBy("tanggal_disetujui").agg(
        F.sum(F.col("rows") * F.coalesce("__payments", F.lit(1))).alias("rows_lost")
    )


# ---------------------------------------------------------------- class change


def class_change_candidates(sources, dims: Dimensions) -> DataFrame:
    """Class-change fact rows without keys: one per (student, course version, semester).

    Every join's fan-out is kept and counted, including the status labels that several raw
    spellings produced. Groups with a NULL in the triple keep one row with zero measures.
    """
    rows = dealt_by(_actions_by_student(sources, dims), *CHANGE_GROUP, sized_by=sources["detail_frs"])
    return _changes_per_version(rows, dims, CHANGE_GROUP).select(*CLASS_CHANGE_COLUMNS[1:])


def _actions_by_student(sources, dims: Dimensions) -> DataFrame:
    """(mahasiswa_id, __code, semester, tanggal, __action) of every action; __code is NULL if no course has it."""
    known = _course_by_code(dims.course).select(F.col("__c_kode").alias("__code")).distinct()
    sections = sources["kelas"].select(F.col("id").alias("kelas_id"), F.col("kode_mata_kuliah").alias("__code"))
    forms = sources["frs"].select(F.col("id").alias("frs_id"), "nrp", "semester")
    forms = forms.join(_student_keys(dims.student), F.col("nrp") == F.col("__s_nrp"), "left")
    actions = sources["detail_frs"].select(
        "frs_id", "kelas_id", "tanggal", normalized_action("action").alias("__action")
    )
    actions = dealt_by(actions, "frs_id", sized_by=sources["detail_frs"])
    rows = actions.join(forms.select("frs_id", "mahasiswa_id", "semester"), "frs_id", "left")
    # The planner sees the small size of a saved table and does not shuffle the actions to join it.
    rows = rows.join(saved(sections.join(known, "__code"), "sections"), "kelas_id", "left")
    return rows.select(*CHANGE_GROUP, "tanggal", "__action")


def _changes_per_version(rows: DataFrame, dims: Dimensions, group: list[str]) -> DataFrame:
    """Fact columns and ``group`` for the actions of each group and each version of its course.

    All versions of a course code have the same actions, so actions are counted per (student,
    code, semester), along with the group's first row, and only then does each group become a row
    per version. The calendar and status keys of the first row
    (lowest date, then action) are looked up last. Rows that have a __loaded_course stand for
    a loaded fact row; they keep that course and their __loaded_day.
    """
    course = _course_by_code(dims.course)
    # Every status row whose cleaned label equals an action's multiplies that action's row.
    # The labels are few, so the multiplicity and the lowest status key per label are joined
    # after grouping instead of multiplying the action rows before it.
    labels = dims.change_status.groupBy(F.upper(strip_text("status")).alias("__label")).agg(
        F.count(F.lit(1)).alias("__m"), F.min("status_perubahan_kelas_id").alias("__sid")
    )
    weight = dict(
        labels.where(F.col("__label").isin("ADD", "DROP")).select("__label", "__m").collect()
    )
    first = F.min(
        F.struct(
            F.col("tanggal").isNull(), F.col("tanggal"), F.col("__action").isNull(), F.col("__action").alias("action")
        )
    )
    # Nearly every action is a group of its own, so adding them up before their shuffle would only sort them.
    grouped = rows.groupBy(*group).agg(
        F.count_if(F.col("__action") == "ADD").alias("__adds"),
        F.count_if(F.col("__action") == "DROP").alias("__drops"),
        first.alias("__first"),
    )
    same = F.col("__code") == F.col("__c_kode")
    grouped = grouped.join(course, same & ~F.col("__loaded") if "__loaded" in group else same, "left")
    grouped = grouped.withColumns(
        {"__first_tanggal": F.col("__first.tanggal"), "__first_action": F.col("__first.action")}
    )
    grouped = lookup_calendar(grouped, dims.calendar, "__first_tanggal", "waktu_id")
    grouped = grouped.join(labels, F.col("__first_action") == F.col("__label"), "left")
    adds = F.col("__adds") * F.lit(max(weight.get("ADD", 1), 1))
    drops = F.col("__drops") * F.lit(max(weight.get("DROP", 1), 1))
    complete = (
        F.col("mahasiswa_id").isNotNull()
        & F.col("mata_kuliah_id").isNotNull()
        & F.col("semester").isNotNull()
    )
    return grouped.select(
        "mata_kuliah_id",
        F.col("__sid").alias("status_perubahan_kelas_id"),
        "waktu_id",
        F.when(complete, drops).otherwise(0).cast("bigint").alias("jumlah_drop"),
        F.when(complete, adds).otherwise(0).cast("bigint").alias("jumlah_add"),
        F.when(complete, F.coalesce(F.col("sks"), F.lit(0)) * adds)
        .otherwise(0)
        .cast("bigint")
        .alias("sks_setelah_perubahan"),
        *group,
    )


def _keyed_class_changes(sources, dims: Dimensions, start_after, fact: DataFrame | None = None) -> DataFrame:
    """The class changes that ``fact`` lacks by `FACT_KEY`, NULL matching NULL, with keys after ``start_after``.

    Actions and loaded keys are dealt once, by course code and a range of students. There the actions
    are grouped, become a row per course version, lose what is loaded and are numbered.
    """
    course = saved(dims.course.select("mata_kuliah_id", "kode_mata_kuliah", "sks"), "courses")
    dims = Dimensions(dims.student, course, dims.calendar, dims.change_status)
    rows = _actions_by_student(sources, dims).withColumn("__loaded", F.lit(False))
    rows = rows.withColumns({c: F.lit(None).cast("bigint") for c in ("__loaded_course", "__loaded_day")})
    loaded = None
    if fact is not None:
        codes = dims.course.select("mata_kuliah_id", F.col("kode_mata_kuliah").alias("__code"))
        loaded = fact.select(*FACT_KEY).join(codes, "mata_kuliah_id", "left").select(
            "mahasiswa_id",
            "__code",
            F.col("mata_kuliah_id").alias("__loaded_course"),
            F.col("waktu_id").alias("__loaded_day"),
        )
    dealt = ["__code", "__students"]
    students = F.floor(F.col("mahasiswa_id") / STUDENTS_PER_TASK)
    rows = _dealt_with_loaded(rows, loaded, {"__code": F.col("__code"), "__students": students}, sources["detail_frs"])
    group = [*CHANGE_GROUP, "__students", "__loaded", "__loaded_course", "__loaded_day"]
    changes = _changes_per_version(rows, dims, group)
    if fact is not None:
        for column, kept in (("mata_kuliah_id", "__loaded_course"), ("waktu_id", "__loaded_day")):
            changes = changes.withColumn(column, F.when(F.col("__loaded"), F.col(kept)).otherwise(F.col(column)))
        changes = _not_loaded(changes, dealt, FACT_KEY)
    changes = changes.select(*CLASS_CHANGE_COLUMNS[1:], *dealt)
    keyed = assign_keys_in_stretches(
        changes, "perubahan_kelas_id", dealt, ["mata_kuliah_id", "__students"], CLASS_CHANGE_COLUMNS[2:], start_after
    )
    return keyed.select(*CLASS_CHANGE_COLUMNS)


def load_fact_class_change(sources, dims: Dimensions, start_after=0) -> DataFrame:
    return _keyed_class_changes(sources, dims, start_after)


# ---------------------------------------------------------------- approval


def latest_log_per_form(log_frs: DataFrame) -> DataFrame:
    """(frs_id, status, tanggal): the latest log row per form.

    A NULL time ranks latest; ties on time go to the greatest status, NULL lowest.
    """
    return pick_row(
        log_frs.select("frs_id", "status", "tanggal"),
        ["frs_id"],
        [("tanggal", True), ("status", False)],
        take="max",
    )


def add_credits_by_form(sources, dim_course: DataFrame) -> DataFrame:
    """(frs_id, jumlah_sks): credits of exact 'ADD' actions over every course row of the code.

    The course rows are summed per code first, so an action joins one row per code instead of
    one per section and version of the course.
    """
    d = sources["detail_frs"].where(F.col("action") == "ADD").select("frs_id", "kelas_id")
    k = sources["kelas"].select(F.col("id").alias("__k_id"), F.col("kode_mata_kuliah").alias("__k_kode"))
    per_code = _course_by_code(dim_course).groupBy("__c_kode").agg(F.sum("sks").alias("__code_sks"))
    rows = d.join(k, F.col("kelas_id") == F.col("__k_id"), "inner")
    rows = rows.join(per_code, F.col("__k_kode") == F.col("__c_kode"), "inner")
    return rows.groupBy("frs_id").agg(F.sum("__code_sks").cast("bigint").alias("jumlah_sks"))


def approval_candidates(
    sources, dims: Dimensions, logs: DataFrame | None = None, student_key: bool = True
) -> DataFrame:
    """Approval fact rows without keys, from the latest of ``logs`` (all logs by default).

    With ``student_key=False`` the student lookup is skipped and mahasiswa_id is NULL, for
    reports that only count rows.
    """
    latest = latest_log_per_form(sources["log_frs"] if logs is None else logs).select(
        F.col("frs_id").alias("__l_frs"), "status", F.col("tanggal").alias("__l_time")
    )
    forms = sources["frs"].select(F.col("id").alias("__f_id"), "nrp")
    rows = forms.join(latest, F.col("__f_id") == F.col("__l_frs"), "inner")
    if student_key:
        rows = rows.join(_student_keys(dims.student), F.col("nrp") == F.col("__s_nrp"), "left")
    else:
        rows = rows.withColumn("mahasiswa_id", F.lit(None).cast("bigint"))
    advisors = sources["mahasiswa"].select(F.col("nrp").alias("__m_nrp"), "dosen_wali_id")
    rows = rows.join(advisors, F.col("nrp") == F.col("__m_nrp"), "left")
    rows = lookup_calendar(rows, dims.calendar, "__l_time", "waktu_persetujuan_id")
    credits = add_credits_by_form(sources, dims.course).select(
        F.col("frs_id").alias("__c_frs"), "jumlah_sks"
    )
    rows = rows.join(credits, F.col("__f_id") == F.col("__c_frs"), "left")
    return rows.where(F.col("waktu_persetujuan_id").isNotNull()).select(
        "mahasiswa_id",
        "dosen_wali_id",
        "waktu_persetujuan_id",
        flag_equals("status", "DISETUJUI").alias("is_frs_disetujui"),
        F.coalesce(F.col("jumlah_sks"), F.lit(0)).cast("bigint").alias("jumlah_sks"),
    )


def load_fact_approval(sources, dims: Dimensions, start_after=0) -> DataFrame:
    return _key_in_order(
        approval_candidates(sources, dims), "persetujuan_frs_id", APPROVAL_COLUMNS[1:], start_after
    )


# ---------------------------------------------------------------- cancellation


def cancellation_requests(sources, requests: DataFrame | None = None) -> DataFrame:
    """(nrp, semester, tanggal_pengajuan, tanggal_disetujui) of each request and its form.

    Dates outside the nanosecond range count as missing.
    """
    forms = sources["frs"].select(F.col("id").alias("frs_id"), "nrp", "semester", "tanggal_disetujui")
    rows = (sources["pembatalan_frs"] if requests is None else requests).join(forms, "frs_id", "left")
    return rows.select("nrp", "semester", *[null_outside(c).alias(c) for c in ("tanggal_pengajuan", "tanggal_disetujui")])


def dated_cancellations(sources, requests: DataFrame | None = None) -> DataFrame:
    """The requests of which both dates are known."""
    return cancellation_requests(sources, requests).dropna(subset=["tanggal_pengajuan", "tanggal_disetujui"])


def _cancellation_days(rows: DataFrame, dims: Dimensions) -> DataFrame:
    rows = lookup_calendar(rows, dims.calendar, "tanggal_pengajuan", "waktu_pengajuan_id")
    return lookup_calendar(rows, dims.calendar, "tanggal_disetujui", "waktu_verifikasi_id")


def cancellation_candidates(sources, dims: Dimensions, requests: DataFrame | None = None) -> DataFrame:
    """Cancellation fact rows without keys; the GPA is driven by the requests that have both dates."""
    dated = dated_cancellations(sources, requests)
    ipk = prior_gpa_per_student(dated.select("nrp", "semester"), sources["nilai_mahasiswa"])
    keyed = _cancellation_days(dated, dims).dropna(subset=["waktu_pengajuan_id", "waktu_verifikasi_id"])
    keyed = keyed.join(_student_keys(dims.student), F.col("nrp") == F.col("__s_nrp"), "left")
    return keyed.join(ipk, "nrp", "left").select(
        "mahasiswa_id",
        "waktu_pengajuan_id",
        "waktu_verifikasi_id",
        F.coalesce(F.col("ipk"), F.lit(0.0)).alias("ipk_terakhir"),
        elapsed_days("tanggal_pengajuan", "tanggal_disetujui").alias("lama_verifikasi_pembatalan"),
    )


def load_fact_cancellation(sources, dims: Dimensions, start_after=0) -> DataFrame:
    return _key_in_order(
        cancellation_candidates(sources, dims),
        "pembatalan_frs_id",
        CANCELLATION_COLUMNS[1:],
        start_after,
    )


def cancellation_row_audit(sources, dims: Dimensions) -> DataFrame:
    """Rows entering the cancellation load, dropped by each rule, and loaded.

    Each request is flagged with the rule that drops it and counted in one aggregation, so
    input = missing_date + missing_calendar_key + loaded, and a rule that drops none shows 0.
    """
    rows = _cancellation_days(cancellation_requests(sources), dims)
    no_date = F.col("tanggal_pengajuan").isNull() | F.col("tanggal_disetujui").isNull()
    no_key = F.col("waktu_pengajuan_id").isNull() | F.col("waktu_verifikasi_id").isNull()
    stages = {
        "input": F.lit(True), "missing_date": no_date, "missing_calendar_key": ~no_date & no_key, "loaded": ~no_key
    }
    counts = rows.agg(*[F.count_if(flag).alias(stage) for stage, flag in stages.items()])
    cells = [F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("rows")) for stage in stages]
    return counts.select(F.inline(F.array(*cells)))


# ---------------------------------------------------------------- incremental


def read_high_water_mark(
    fact: DataFrame, calendar: DataFrame, key: str, rule: str = "highest_key"
) -> dt.date | None:
    """The date a fact has been loaded up to, or None when it is empty or the key has no day.

    ``highest_key`` is the date of the fact's highest calendar key; because a back-dated day can
    get a higher key than later days, this may be earlier than the latest loaded date.
    ``max_date`` is the latest date among all the fact's calendar keys.
    """
    keys = fact.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull())
    if rule == "highest_key":
        top = keys.agg(F.max("__key").alias("__key"))
        days = top.join(calendar, F.col("__key") == F.col("waktu_id"), "inner")
        row = days.agg(F.max("tanggal")).first()
    elif rule == "max_date":
        used = keys.distinct()
        days = used.join(F.broadcast(calendar), F.col("__key") == F.col("waktu_id"), "inner")
        row = days.agg(F.max("tanggal")).first()
    else:
        raise ValueError(f"unknown mark rule {rule!r}")
    return row[0] if row is not None else None


def refresh_fact_enrollment(fact: DataFrame, sources, dims: Dimensions, by_action: bool = False):
    """(appended rows, next state) of the enrollment fact.

    With ``by_action`` an add and a drop of one student, course version and day are loaded
    separately, so a drop that comes after its add was loaded is not lost.
    """
    loaded_by = [*FACT_KEY, "is_drop"] if by_action else FACT_KEY
    start_after = max_key(fact, "pengambilan_kelas_id")
    appended = _keyed_enrollments(sources, dims, EnrollmentOptions(), start_after, fact, loaded_by)
    return appended, fact.select(*ENROLLMENT_COLUMNS).unionByName(appended)


def refresh_fact_class_change(fact: DataFrame, sources, dims: Dimensions):
    """(appended rows, next state) of the class-change fact."""
    appended = _keyed_class_changes(sources, dims, max_key(fact, "perubahan_kelas_id"), fact)
    return appended, fact.select(*CLASS_CHANGE_COLUMNS).unionByName(appended)


def refresh_fact_approval(fact: DataFrame, sources, dims: Dimensions, mark_rule: str = "highest_key"):
    """(appended rows or None, next state) from the logs on days after the fact's mark.

    None means no log is past the mark and nothing is to be written. A form whose newer log
    passes the mark gains a second row.
    """
    mark = read_high_water_mark(fact, dims.calendar, "waktu_persetujuan_id", mark_rule)
    logs = sources["log_frs"].where(on_day_after("tanggal", mark))
    if mark is not None:
        logs = logs.where(F.col("tanggal").isNotNull())
    if logs.isEmpty():
        return None, fact.select(*APPROVAL_COLUMNS)
    candidates = approval_candidates(sources, dims, logs)
    appended = _key_in_order(
        candidates, "persetujuan_frs_id", APPROVAL_COLUMNS[1:], max_key(fact, "persetujuan_frs_id")
    )
    return appended, fact.select(*APPROVAL_COLUMNS).unionByName(appended)


def refresh_fact_cancellation(fact: DataFrame, sources, dims: Dimensions):
    """(appended rows or None, next state) from the requests dated after the fact's mark.

    The prior GPA of the appended rows is driven by the new requests only.
    """
    mark = read_high_water_mark(fact, dims.calendar, "waktu_pengajuan_id")
    requests = sources["pembatalan_frs"]
    if mark is not None:
        requests = requests.where(F.col("tanggal_pengajuan") > F.lit(mark))
    if requests.isEmpty():
        return None, fact.select(*CANCELLATION_COLUMNS)
    candidates = cancellation_candidates(sources, dims, requests)
    appended = _key_in_order(
        candidates, "pembatalan_frs_id", CANCELLATION_COLUMNS[1:], max_key(fact, "pembatalan_frs_id")
    )
    return appended, fact.select(*CANCELLATION_COLUMNS).unionByName(appended)
