"""How forms and students progress: milestones of forms, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions import elapsed_days_exact, flag_equals
from lumbung.plans.dimensions import rebuild_students
from lumbung.plans.facts import latest_log_per_form
from lumbung.sources.shared import saved


def form_lifecycle(sources) -> DataFrame:
    """One row per form with the first date of each milestone, NULL where it was not reached.

    Every table is reduced to a row per form, or per student and semester, before it is joined, so
    repeated rows change nothing.
    """
    approved = F.upper("status") == "DISETUJUI"
    logs = sources["log_frs"].groupBy("frs_id").agg(
        F.min("tanggal").alias("first_logged_at"), F.min(F.when(approved, F.col("tanggal"))).alias("approved_at")
    )
    latest = latest_log_per_form(sources["log_frs"]).select(
        "frs_id", flag_equals("status", "DISETUJUI").alias("is_frs_disetujui")
    )
    actions = sources["detail_frs"].groupBy("frs_id").agg(F.min("tanggal").alias("first_action_date"))
    paid = sources["pembayaran"].groupBy("nrp", "semester").agg(F.min("tanggal_bayar").alias("paid_date"))
    cancelled = sources["pembatalan_frs"].groupBy("frs_id").agg(F.min("tanggal_pengajuan").alias("cancel_requested_date"))
    rows = sources["frs"].select(F.col("id").alias("frs_id"), "nrp", "semester")
    for milestones in (logs, latest, actions, cancelled):
        rows = rows.join(milestones, "frs_id", "left")
    return rows.join(paid, ["nrp", "semester"], "left").select(
        "frs_id",
        "nrp",
        "semester",
        "first_logged_at",
        "approved_at",
        F.coalesce("is_frs_disetujui", F.lit(0)).alias("is_frs_disetujui"),
        elapsed_days_exact("first_logged_at", "approved_at").alias("days_to_approval"),
        "first_action_date",
        "paid_date",
        "cancel_requested_date",
    )


def intake_retention(sources) -> DataFrame:
    """How many students of each department and first semester register in every later semester.

    Students are counted per (department, intake, semester) first. The semesters are few, and every
    group gets a row for each of them from its intake on.
    """
    registered = sources["frs"].where("nrp is not null").select("nrp", "semester").distinct()
    intakes = registered.groupBy("nrp").agg(F.min("semester").alias("intake"))
    students = rebuild_students(sources["mahasiswa"], sources["jurusan"], sources["dosen_wali"])
    groups = intakes.join(students.select("nrp", "nama_jurusan"), "nrp", "left")
    counts = registered.join(groups, "nrp").groupBy("nama_jurusan", "intake", "semester").agg(F.count("*").alias("__n"))
    semesters = sources["frs"].agg(F.sort_array(F.collect_set("semester")).alias("__semesters"))
    began = counts.where("semester = intake").select("nama_jurusan", "intake", F.col("__n").alias("intake_students"))
    every = began.crossJoin(F.broadcast(semesters)).select(
        "nama_jurusan", "intake", F.explode(F.filter("__semesters", lambda s: s >= F.col("intake"))).alias("semester"), "intake_students"
    )
    same = F.lit(True)
    other = counts.select(*[F.col(c).alias(f"__{c}") for c in ("nama_jurusan", "intake", "semester")], "__n")
    for c in ("nama_jurusan", "intake", "semester"):
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    joined = every.join(other, same, "left").withColumn("registered_students", F.coalesce("__n", F.lit(0)))
    return joined.select(
        "nama_jurusan", "intake", "semester", "intake_students", "registered_students",
        (F.col("registered_students") / F.col("intake_students")).alias("retention"),
    )


#: Traits from the coarsest to the finest; each list of values has its own share of returning students.
_TRAITS = ["season", "terms", "missed", "standing"]
_PRIOR_STUDENTS = 20  # weight of the coarser share where few students had the same traits


def _registrations(sources) -> DataFrame:
    """(semester, nrp, number, returned) and traits, one row per student and semester with a form.

    Traits come from the semester itself and earlier ones. Semesters are numbered in order.
    """
    forms = sources["frs"].where("nrp is not null and semester is not null").select("nrp", "semester").distinct()
    # One row per semester.
    numbers = forms.select("semester").distinct().withColumn("number", F.row_number().over(Window.orderBy("semester")))
    grades = sources["nilai_mahasiswa"].groupBy("nrp", "semester").agg(F.avg("nilai").alias("__grade"))
    so_far = Window.partitionBy("nrp").orderBy("number")
    terms = F.row_number().over(so_far)
    return forms.join(F.broadcast(numbers), "semester").join(grades, ["nrp", "semester"], "left").select(
        "semester",
        "nrp",
        "number",
        F.coalesce(F.lead("number").over(so_far) == F.col("number") + 1, F.lit(False)).alias("returned"),
        (F.col("semester") % 10).alias("season"),
        terms.alias("terms"),
        (F.col("number") - F.min("number").over(so_far) + 1 - terms).alias("missed"),
        F.coalesce(F.floor(2 * F.avg("__grade").over(so_far)), F.lit(-1)).alias("standing"),
    )


def forecast_returning_students(sources) -> DataFrame:
    """The chance that a student of the two latest semesters registers in the next one too.

    It is the share of students with the same traits who returned after earlier semesters, drawn
    towards the share of a coarser group where there were few. Outcomes are counted per semester and
    traits first, so what is learned stays small however many students there are. Without earlier
    outcomes the chance is one half.
    """
    rows = saved(_registrations(sources), "registrations")
    last = rows.agg(F.max("number")).first()[0] or 0
    outcomes = rows.where(F.col("number") < last).groupBy("number", *_TRAITS).agg(
        F.count("*").alias("__n"), F.count_if("returned").alias("__back")
    )
    # What followed a semester is known from the next one on.
    known = F.filter(F.array(F.lit(last - 1), F.lit(last)), lambda n: n > F.col("number"))
    outcomes = outcomes.select(F.explode(known).alias("__at"), *_TRAITS, "__n", "__back")
    found = rows.where(F.col("number") >= last - 1).withColumn("__at", F.col("number"))
    found = found.withColumn("return_probability", F.lit(0.5))
    for depth in range(len(_TRAITS) + 1):
        keys = ["__at", *_TRAITS[:depth]]
        shares = outcomes.groupBy(*keys).agg(F.sum("__n").alias("__n"), F.sum("__back").alias("__back"))
        n, back = F.coalesce("__n", F.lit(0)), F.coalesce("__back", F.lit(0))
        share = (back + _PRIOR_STUDENTS * F.col("return_probability")) / (n + _PRIOR_STUDENTS)
        found = found.join(shares, keys, "left").withColumn("return_probability", share).drop("__n", "__back")
    return found.select("semester", "nrp", "return_probability")
