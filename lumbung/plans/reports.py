"""Reports over the source tables and the warehouse, each a Spark job returning a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions import (
    CALENDAR_RANGE,
    calendar_attributes,
    capitalize_first,
    clean_email,
    has_at_sign,
    normalized_action,
    strip_text,
    title_case,
)
from lumbung.operators.keys import pick_row
from lumbung.operators.lookups import count_matches, dealt_by, repeat_per_match
from lumbung.operators.quality import date_coverage, repeated_groups
from lumbung.plans.dimensions import stacked_dates
from lumbung.plans.facts import (
    Dimensions,
    approval_candidates,
    cancellation_candidates,
    class_change_candidates,
    dated_cancellations,
    enrollment_candidates,
    latest_log_per_form,
)


def _adds(detail: DataFrame) -> DataFrame:
    return detail.where(normalized_action("action") == "ADD")


def _form_actions(actions: DataFrame, sources) -> DataFrame:
    """Actions dealt by form, for what follows per form."""
    return dealt_by(actions, "frs_id", sized_by=sources["detail_frs"])


# ---------------------------------------------------------------- warehouse reports


def approvals_by_semester(sources, dims: Dimensions) -> DataFrame:
    """Forms, approved forms and their added credits per calendar year and half-year."""
    fact = approval_candidates(sources, dims, student_key=False)
    cal = dims.calendar.select("waktu_id", "tahun", "semester_akademik")
    rows = fact.join(F.broadcast(cal), F.col("waktu_persetujuan_id") == F.col("waktu_id"))
    approved = F.col("is_frs_disetujui") == 1
    return rows.groupBy("tahun", "semester_akademik").agg(
        F.count(F.lit(1)).alias("forms"),
        F.count_if(approved).alias("approved_forms"),
        F.coalesce(F.sum(F.when(approved, F.col("jumlah_sks"))), F.lit(0)).cast("bigint").alias("approved_sks"),
        F.coalesce(F.sum("jumlah_sks"), F.lit(0)).cast("bigint").alias("total_sks"),
    )


def enrollment_credits_by_department_semester(sources, dims: Dimensions) -> DataFrame:
    """Enrollment rows, credits added and drops per department and academic half-year."""
    fact = enrollment_candidates(sources, dims)
    students = dims.student.select(F.col("mahasiswa_id").alias("__sid"), "nama_jurusan")
    cal = dims.calendar.select(F.col("waktu_id").alias("__wid"), "tahun", "semester_akademik")
    rows = fact.join(students, F.col("mahasiswa_id") == F.col("__sid"), "left").join(
        F.broadcast(cal), F.col("waktu_id") == F.col("__wid")
    )
    kept = F.col("is_drop") == 0
    return rows.groupBy("nama_jurusan", "tahun", "semester_akademik").agg(
        F.count(F.lit(1)).alias("enrollment_rows"),
        F.coalesce(F.sum(F.when(kept, F.col("sks_diambil"))), F.lit(0)).cast("bigint").alias("added_sks"),
        F.count_if(F.col("is_drop") == 1).alias("drop_rows"),
    )


def drop_rate_by_course(sources, dims: Dimensions) -> DataFrame:
    """Adds, drops and the share dropped per course code, from the class-change fact."""
    fact = class_change_candidates(sources, dims)
    course = dims.course.select(F.col("mata_kuliah_id").alias("__cid"), "kode_mata_kuliah")
    rows = fact.join(course, F.col("mata_kuliah_id") == F.col("__cid"), "left")
    out = rows.groupBy("kode_mata_kuliah").agg(
        F.sum("jumlah_add").cast("bigint").alias("adds"),
        F.sum("jumlah_drop").cast("bigint").alias("drops"),
    )
    return out.withColumn(
        "drop_rate",
        F.when(F.col("adds") != 0, F.col("drops").cast("double") / F.col("adds").cast("double")),
    )


def advisor_approval_rates(sources, dims: Dimensions) -> DataFrame:
    """Forms and approval rate per source advisor id, with the advisor's raw name."""
    fact = approval_candidates(sources, dims, student_key=False)
    per = fact.groupBy("dosen_wali_id").agg(
        F.count(F.lit(1)).alias("forms"),
        F.count_if(F.col("is_frs_disetujui") == 1).alias("approved"),
    )
    names = sources["dosen_wali"].select(F.col("id").alias("__aid"), "nama")
    return per.join(names, F.col("dosen_wali_id") == F.col("__aid"), "left").select(
        "dosen_wali_id",
        "nama",
        "forms",
        "approved",
        (F.col("approved").cast("double") / F.col("forms").cast("double")).alias("approval_rate"),
    )


def _cancellations_by_request_half(sources, dims: Dimensions) -> DataFrame:
    fact = cancellation_candidates(sources, dims)
    cal = dims.calendar.select(F.col("waktu_id").alias("__wid"), "tahun", "semester_akademik")
    return fact.join(F.broadcast(cal), F.col("waktu_pengajuan_id") == F.col("__wid"))


def cancellation_latency_by_semester(sources, dims: Dimensions) -> DataFrame:
    """Requests, mean days to approval and late requests per half-year of the request."""
    rows = _cancellations_by_request_half(sources, dims)
    return rows.groupBy("tahun", "semester_akademik").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(F.col("lama_verifikasi_pembatalan").cast("double")).alias("mean_days"),
        F.count_if(F.col("lama_verifikasi_pembatalan") < 0).alias("negative_requests"),
        F.avg("ipk_terakhir").alias("mean_ipk"),
    )


def approx_verification_days_quantiles(sources, dims: Dimensions, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days to approval per half-year of request.

    ``percentile_approx`` keeps a bounded summary per group (rank error about n/accuracy),
    merged across partitions, so no group is sorted in one task.
    """
    rows = _cancellations_by_request_half(sources, dims)
    q = F.percentile_approx("lama_verifikasi_pembatalan", [0.5, 0.9], accuracy)
    return rows.groupBy("tahun", "semester_akademik").agg(
        F.count(F.lit(1)).alias("requests"), q.alias("__q")
    ).select(
        "tahun",
        "semester_akademik",
        "requests",
        F.col("__q")[0].cast("bigint").alias("p50_days"),
        F.col("__q")[1].cast("bigint").alias("p90_days"),
    )


def gpa_by_department_semester(sources, dims: Dimensions) -> DataFrame:
    """Graded rows, graded students and mean grade per department and semester."""
    grades = sources["nilai_mahasiswa"].where(F.col("nilai").isNotNull())
    students = dims.student.select(F.col("nrp").alias("__nrp"), "nama_jurusan")
    rows = grades.join(students, F.col("nrp") == F.col("__nrp"), "left")
    return rows.groupBy("nama_jurusan", "semester").agg(
        F.count(F.lit(1)).alias("graded_rows"),
        F.count_distinct("nrp").alias("students"),
        F.avg("nilai").alias("mean_nilai"),
    )


# ---------------------------------------------------------------- source reports


def section_demand_vs_capacity(sources) -> DataFrame:
    """Distinct students adding each section per semester, against its capacity."""
    adds = _form_actions(_adds(sources["detail_frs"]).select("frs_id", "kelas_id"), sources)
    forms = sources["frs"].select(F.col("id").alias("__f_id"), "nrp", "semester")
    sections = sources["kelas"].select(F.col("id").alias("__k_id"), "kapasitas")
    rows = adds.join(forms, F.col("frs_id") == F.col("__f_id")).join(
        sections, F.col("kelas_id") == F.col("__k_id")
    )
    per = rows.groupBy("kelas_id", "semester").agg(
        F.count_distinct("nrp").alias("students"), F.max("kapasitas").alias("kapasitas")
    )
    return per.withColumn(
        "over_capacity",
        F.when(F.col("kapasitas").isNotNull() & (F.col("students") > F.col("kapasitas")), 1).otherwise(0),
    )


def unpaid_approved_forms(sources) -> DataFrame:
    """Approved forms whose student has no payment row for the form's semester."""
    latest = latest_log_per_form(sources["log_frs"]).where(F.upper("status") == "DISETUJUI")
    forms = sources["frs"].where(F.col("nrp").isNotNull()).select(
        F.col("id").alias("frs_id_"), "nrp", "semester"
    )
    approved = forms.join(
        latest.select(F.col("frs_id").alias("__l"), F.col("tanggal").alias("approved_at")),
        F.col("frs_id_") == F.col("__l"),
    )
    paid = sources["pembayaran"].select("nrp", "semester").distinct()
    return approved.join(paid, ["nrp", "semester"], "left_anti").select(
        F.col("frs_id_").alias("frs_id"), "nrp", "semester", "approved_at"
    )


def section_daily_actions(detail_frs: DataFrame) -> DataFrame:
    """Adds, drops and all action rows per section and day (NULLs form groups).

    Partial aggregation collapses each task's rows per group before the shuffle, so the one
    section holding a large share of all rows costs one row per task in the exchange.
    """
    act = normalized_action("action")
    return detail_frs.groupBy("kelas_id", "tanggal").agg(
        F.count_if(act == "ADD").alias("adds"),
        F.count_if(act == "DROP").alias("drops"),
        F.count(F.lit(1)).alias("action_rows"),
    )


def top_sections_by_adds(sources, n: int = 10) -> DataFrame:
    """The ``n`` sections with the most add rows per semester, ties by lower section id."""
    adds = _adds(sources["detail_frs"]).where(F.col("kelas_id").isNotNull()).select("frs_id", "kelas_id")
    forms = sources["frs"].select(F.col("id").alias("__f_id"), "semester")
    per = (
        adds.join(forms, F.col("frs_id") == F.col("__f_id"))
        .groupBy("semester", "kelas_id")
        .agg(F.count(F.lit(1)).alias("add_rows"))
    )
    w = Window.partitionBy("semester").orderBy(F.col("add_rows").desc(), F.col("kelas_id").asc())
    return (
        per.withColumn("rank_in_semester", F.row_number().over(w))
        .where(F.col("rank_in_semester") <= n)
        .select("semester", "rank_in_semester", "kelas_id", "add_rows")
    )


def observed_dates(sources) -> DataFrame:
    """Each distinct date of the four registration columns, its occurrences and columns seen."""
    stacked = stacked_dates(sources).where(F.col("tanggal").isNotNull())
    return stacked.groupBy("tanggal").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("column_name").cast("int").alias("columns_seen"),
    )


def log_day_calendar(sources, calendar: DataFrame) -> DataFrame:
    """Calendar attributes of each day with status-log entries, and whether the calendar has it."""
    days = (
        sources["log_frs"]
        .where(F.col("tanggal").isNotNull())
        .groupBy(F.to_date("tanggal").alias("tanggal"))
        .agg(F.count(F.lit(1)).alias("log_rows"))
    )
    cal = calendar.select(F.col("tanggal").alias("__cal_day"), F.lit(1).alias("__in"))
    rows = days.join(F.broadcast(cal), F.col("tanggal") == F.col("__cal_day"), "left")
    return rows.select(
        "tanggal",
        F.date_format("tanggal", "yyyy-MM-dd").alias("day_text"),
        *[v.alias(k) for k, v in calendar_attributes("tanggal").items()],
        F.coalesce(F.col("__in"), F.lit(0)).alias("in_calendar"),
        "log_rows",
    )


def out_of_range_dates(sources, bounds: tuple[dt.date, dt.date] = CALENDAR_RANGE) -> DataFrame:
    """Dates before or after the calendar's supported range, per table and column."""
    log_days = sources["log_frs"].select(
        F.lit("log_frs").alias("table_name"),
        F.lit("tanggal").alias("column_name"),
        F.to_date("tanggal").alias("tanggal"),
    )
    stacked = stacked_dates(sources).unionByName(log_days)
    low, high = bounds
    out = stacked.where((F.col("tanggal") < F.lit(low)) | (F.col("tanggal") > F.lit(high)))
    return out.groupBy("table_name", "column_name", "tanggal").agg(F.count(F.lit(1)).alias("rows"))


def verification_days(sources) -> DataFrame:
    """Days from each cancellation request to its form's approval (negative when later)."""
    forms = sources["frs"].select(F.col("id").alias("__f_id"), "tanggal_disetujui")
    rows = sources["pembatalan_frs"].join(forms, F.col("frs_id") == F.col("__f_id"))
    return rows.select(
        "frs_id",
        "tanggal_pengajuan",
        "tanggal_disetujui",
        F.datediff("tanggal_disetujui", "tanggal_pengajuan").cast("bigint").alias("days"),
    )


def section_course_lookup(sources) -> DataFrame:
    """Each section with every course row of exactly its code; a miss keeps NULL columns."""
    k = sources["kelas"].select("id", "kode_mata_kuliah", "nama_kelas")
    mk = sources["mata_kuliah"].select(F.col("kode_mata_kuliah").alias("__code"), "nama", "sks")
    return k.join(mk, F.col("kode_mata_kuliah") == F.col("__code"), "left").select(
        "id", "kode_mata_kuliah", "nama_kelas", "nama", "sks"
    )


def add_credits_per_form(sources) -> DataFrame:
    """Per form: credits of its exact 'ADD' rows over every course row of the code, and add rows.

    Adds are counted per (form, section) and credits summed per code before the joins, so
    repeated codes and repeated rows multiply counts instead of rows.
    """
    adds = _form_actions(sources["detail_frs"].where(F.col("action") == "ADD").select("frs_id", "kelas_id"), sources)
    adds = adds.groupBy("frs_id", "kelas_id").agg(F.count(F.lit(1)).alias("__n"))
    sections = sources["kelas"].select(F.col("id").alias("__k_id"), F.col("kode_mata_kuliah").alias("__code"))
    credits = (
        sources["mata_kuliah"]
        .groupBy(F.col("kode_mata_kuliah").alias("__mk_code"))
        .agg(F.sum("sks").alias("__sks"))
    )
    per_pair = adds.join(sections, F.col("kelas_id") == F.col("__k_id"), "left").join(
        credits, F.col("__code") == F.col("__mk_code"), "left"
    )
    per_form = per_pair.groupBy(F.col("frs_id").alias("__frs")).agg(
        F.sum(F.col("__n") * F.col("__sks")).alias("__s"), F.sum("__n").alias("__adds")
    )
    forms = sources["frs"].select(F.col("id").alias("frs_id"))
    return forms.join(per_form, F.col("frs_id") == F.col("__frs"), "left").select(
        "frs_id",
        F.coalesce(F.col("__s"), F.lit(0)).cast("bigint").alias("jumlah_sks"),
        F.coalesce(F.col("__adds"), F.lit(0)).cast("bigint").alias("add_rows"),
    )


def add_drop_counts(sources) -> DataFrame:
    """Add and drop counts per (student, stripped course code, semester), NULL groups kept."""
    d = sources["detail_frs"].select("frs_id", "kelas_id", normalized_action("action").alias("__act"))
    d = _form_actions(d, sources)
    k = sources["kelas"].select(F.col("id").alias("__k_id"), strip_text("kode_mata_kuliah").alias("kode_mata_kuliah"))
    f = sources["frs"].select(F.col("id").alias("__f_id"), "nrp", "semester")
    rows = d.join(k, F.col("kelas_id") == F.col("__k_id"), "left").join(
        f, F.col("frs_id") == F.col("__f_id"), "left"
    )
    return rows.groupBy("nrp", "kode_mata_kuliah", "semester").agg(
        F.count_if(F.col("__act") == "ADD").alias("jumlah_add"),
        F.count_if(F.col("__act") == "DROP").alias("jumlah_drop"),
    )


def paid_flag_per_form(sources) -> DataFrame:
    """Each form once per matching payment (flag 1), or once with flag 0."""
    paid = count_matches(sources["pembayaran"], ["nrp", "semester"], "__payments")
    forms = sources["frs"].select(F.col("id").alias("frs_id"), "nrp", "semester")
    rows = forms.join(paid, ["nrp", "semester"], "left")
    return repeat_per_match(rows, "__payments", "sudah_bayar_flag").select(
        "frs_id", "nrp", "semester", "sudah_bayar_flag"
    )


# ---------------------------------------------------------------- quality


def approval_date_coverage(sources, calendar: DataFrame) -> DataFrame:
    """Distinct days, first and last day of the latest logs, the calendar, and logs it lacks."""
    latest = latest_log_per_form(sources["log_frs"])
    days = latest.select(F.lit("latest_log").alias("side"), F.to_date("tanggal").alias("day"))
    return date_coverage(days, calendar, ["latest_log"]).drop("rows")


def cancellation_date_coverage(sources, calendar: DataFrame) -> DataFrame:
    """Days of cancellation requests and of their forms' approvals that ``calendar`` has or lacks.

    Counts the requests whose dates are both known and in range, which is what the cancellation
    fact looks up; ``requests`` is how many of them fall on a side's days.
    """
    dated = dated_cancellations(sources)
    sides = F.array(
        F.struct(F.lit("request").alias("side"), F.col("tanggal_pengajuan").alias("day")),
        F.struct(F.lit("approval").alias("side"), F.col("tanggal_disetujui").alias("day")),
    )
    return date_coverage(dated.select(F.inline(sides)), calendar, ["request", "approval"]).withColumnRenamed(
        "rows", "requests"
    )


def approval_log_ties(log_frs: DataFrame) -> DataFrame:
    """Forms whose latest log time carries two or more distinct statuses (NULL counted)."""
    per_time = log_frs.groupBy("frs_id", "tanggal").agg(
        F.count(F.lit(1)).alias("tied_rows"),
        (
            F.count_distinct("status")
            + F.max(F.when(F.col("status").isNull(), 1).otherwise(0))
        ).cast("bigint").alias("statuses"),
        F.max("status").alias("chosen_status"),
    )
    latest = pick_row(per_time, ["frs_id"], [("tanggal", True)], take="max")
    return latest.where(F.col("statuses") >= 2).select(
        "frs_id", "tanggal", "tied_rows", "statuses", "chosen_status"
    )


def repeated_payments(pembayaran: DataFrame) -> DataFrame:
    """(student, semester) pairs paid more than once."""
    return repeated_groups(
        pembayaran,
        ["nrp", "semester"],
        [
            F.count_distinct("tanggal_bayar").alias("distinct_dates"),
            F.min("tanggal_bayar").alias("first_paid"),
            F.max("tanggal_bayar").alias("last_paid"),
        ],
    ).select(
        "nrp", "semester", F.col("__rows").alias("payments"), "distinct_dates", "first_paid", "last_paid"
    )


REFERENCES = (
    ("mahasiswa", "jurusan_id", "jurusan", "jurusan_id"),
    ("mahasiswa", "dosen_wali_id", "dosen_wali", "id"),
    ("kelas", "kode_mata_kuliah", "mata_kuliah", "kode_mata_kuliah"),
    ("frs", "nrp", "mahasiswa", "nrp"),
    ("pembayaran", "nrp", "mahasiswa", "nrp"),
    ("nilai_mahasiswa", "nrp", "mahasiswa", "nrp"),
    ("detail_frs", "frs_id", "frs", "id"),
    ("log_frs", "frs_id", "frs", "id"),
    ("pembatalan_frs", "frs_id", "frs", "id"),
    ("detail_frs", "kelas_id", "kelas", "id"),
)


def orphan_references(sources) -> DataFrame:
    """Rows, NULL references and unmatched references per referencing column."""
    out = None
    for table, column, target, key in REFERENCES:
        keys = sources[target].select(F.col(key).alias("__key"), F.lit(1).alias("__hit")).distinct()
        refs = sources[table].select(F.col(column).alias("__ref"))
        joined = refs.join(keys, F.col("__ref") == F.col("__key"), "left")
        part = joined.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("__ref").isNull()).alias("null_rows"),
            F.count_if(F.col("__ref").isNotNull() & F.col("__hit").isNull()).alias("orphan_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rows", "null_rows", "orphan_rows")
        out = part if out is None else out.unionByName(part)
    return out


def repeated_student_numbers(mahasiswa: DataFrame) -> DataFrame:
    """Student numbers entered more than once, with copies passing the email rule."""
    return repeated_groups(
        mahasiswa,
        ["nrp"],
        [
            F.count_if(has_at_sign(clean_email("email"))).alias("valid_email_rows"),
            F.count_distinct(title_case(strip_text("nama"))).alias("distinct_names"),
        ],
    ).select("nrp", F.col("__rows").alias("rows"), "valid_email_rows", "distinct_names")


def status_label_collisions(sources) -> DataFrame:
    """Cleaned status labels produced by several raw spellings, per status dimension."""
    parts = []
    for dimension, df, column, clean in (
        ("status", sources["log_frs"], "status", lambda c: title_case(strip_text(c))),
        ("status_perubahan_kelas", sources["detail_frs"], "action", lambda c: capitalize_first(strip_text(c))),
    ):
        per_raw = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw")).agg(
            F.count(F.lit(1)).alias("__rows")
        )
        per_label = per_raw.groupBy(clean(F.col("raw")).alias("label")).agg(
            F.count(F.lit(1)).alias("raw_values"), F.sum("__rows").cast("bigint").alias("source_rows")
        )
        parts.append(per_label.where(F.col("raw_values") >= 2).select(F.lit(dimension).alias("dimension"), "*"))
    return parts[0].unionByName(parts[1])


def approx_distinct_students_per_course(sources, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct students adding each course code per semester.

    A sketch takes kilobytes however few students it counts. So the rows are dealt by course and
    semester first, and one task makes the sketch of a group, not every task that has rows of it.
    """
    adds = _form_actions(_adds(sources["detail_frs"]).select("frs_id", "kelas_id"), sources)
    sections = sources["kelas"].select(F.col("id").alias("__k_id"), F.upper(strip_text("kode_mata_kuliah")).alias("kode_mata_kuliah"))
    forms = sources["frs"].select(F.col("id").alias("__f_id"), "nrp", "semester")
    rows = adds.join(sections, F.col("kelas_id") == F.col("__k_id")).join(forms, F.col("frs_id") == F.col("__f_id"))
    rows = rows.select("kode_mata_kuliah", "semester", "nrp")
    rows = dealt_by(rows, "kode_mata_kuliah", "semester", sized_by=sources["detail_frs"])
    return rows.groupBy("kode_mata_kuliah", "semester").agg(
        F.approx_count_distinct("nrp", rsd).cast("double").alias("students_estimate")
    )


# Surrogate-key columns of each fact and the dimension attribute holding their keys.
FACT_KEY_COLUMNS = {
    "fact_pengambilan_kelas": (("mahasiswa_id", "student"), ("mata_kuliah_id", "course"), ("waktu_id", "calendar")),
    "fact_perubahan_kelas": (
        ("mata_kuliah_id", "course"),
        ("mahasiswa_id", "student"),
        ("status_perubahan_kelas_id", "change_status"),
        ("waktu_id", "calendar"),
    ),
    "fact_persetujuan_frs": (("mahasiswa_id", "student"), ("waktu_persetujuan_id", "calendar")),
    "fact_pembatalan_frs": (
        ("mahasiswa_id", "student"),
        ("waktu_pengajuan_id", "calendar"),
        ("waktu_verifikasi_id", "calendar"),
    ),
}
_DIM_KEY = {
    "student": "mahasiswa_id",
    "course": "mata_kuliah_id",
    "calendar": "waktu_id",
    "change_status": "status_perubahan_kelas_id",
}


def fact_key_coverage(facts: dict[str, DataFrame], dims) -> DataFrame:
    """Per fact and key column: rows, NULL keys, and non-NULL keys with no dimension row.

    Each fact is scanned once. Its rows are counted per column and key before any dimension is
    looked up, so only distinct keys are shuffled and joined, not the fact.
    """
    out = None
    for table, columns in FACT_KEY_COLUMNS.items():
        cells = [F.struct(F.lit(c).alias("key_column"), F.col(c).alias("__key")) for c, _ in columns]
        counted = facts[table].select(F.inline(F.array(*cells))).groupBy("key_column", "__key").agg(F.count("*").alias("rows"))
        known = None
        for c, dim in columns:
            keys = getattr(dims, dim).select(F.lit(c).alias("key_column"), F.col(_DIM_KEY[dim]).alias("__key")).distinct()
            known = keys if known is None else known.unionByName(keys)
        found = counted.join(known.withColumn("__hit", F.lit(True)), ["key_column", "__key"], "left")
        # A fact without rows is reported too.
        names = facts[table].sparkSession.createDataFrame([(c, 0) for c, _ in columns], "key_column string, rows long")
        part = found.unionByName(names, allowMissingColumns=True).groupBy("key_column").agg(
            F.sum("rows").alias("rows"),
            F.sum(F.when(F.col("__key").isNull(), F.col("rows")).otherwise(0)).alias("null_keys"),
            F.sum(F.when(F.col("__key").isNotNull() & F.col("__hit").isNull(), F.col("rows")).otherwise(0)).alias("dangling_keys"),
        )
        part = part.select(F.lit(table).alias("fact_table"), "key_column", "rows", "null_keys", "dangling_keys")
        out = part if out is None else out.unionByName(part)
    return out


def student_semester_credits(sources) -> DataFrame:
    """Per student and semester of the forms: credits added and add actions, each add once.

    Adds are counted per (form, section) first. A code with several course rows has the greatest
    of their credits; an add without section, course or credits brings none.
    """
    adds = _form_actions(_adds(sources["detail_frs"]).select("frs_id", "kelas_id"), sources)
    adds = adds.groupBy("frs_id", "kelas_id").agg(F.count("*").alias("__n"))
    courses = sources["mata_kuliah"].groupBy("kode_mata_kuliah").agg(F.max("sks").alias("__sks"))
    sections = sources["kelas"].join(courses, "kode_mata_kuliah").select(F.col("id").alias("kelas_id"), "__sks")
    per_form = (
        adds.join(sections, "kelas_id", "left")
        .groupBy(F.col("frs_id").alias("id"))
        .agg(F.sum(F.col("__n") * F.col("__sks")).alias("__credits"), F.sum("__n").alias("__adds"))
    )
    forms = sources["frs"].where("nrp is not null").select("id", "nrp", "semester")
    return (
        forms.join(per_form, "id", "left")
        .groupBy("nrp", "semester")
        .agg(
            F.coalesce(F.sum("__credits"), F.lit(0)).cast("bigint").alias("jumlah_sks"),
            F.coalesce(F.sum("__adds"), F.lit(0)).cast("bigint").alias("jumlah_add"),
        )
    )
