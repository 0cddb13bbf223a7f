"""Who sits in which section: class lists, exam clashes and how sections fill up."""

from __future__ import annotations

from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions import normalized_action, strip_text
from lumbung.operators.lookups import dealt_by
from lumbung.plans.dimensions import rebuild_students

SEAT = ["kelas_id", "semester", "nrp"]
_UNDATED = 1 << 30  # after every day


def seat_actions(sources) -> DataFrame:
    """(kelas_id, semester, nrp, tanggal, is_drop): adds and drops on approved forms of known students."""
    forms = sources["frs"].where("nrp is not null and tanggal_disetujui is not null")
    forms = forms.select(F.col("id").alias("frs_id"), "nrp", "semester")
    actions = sources["detail_frs"].select("frs_id", "kelas_id", "tanggal", normalized_action("action").alias("__action"))
    actions = actions.where(F.col("kelas_id").isNotNull() & F.col("__action").isin("ADD", "DROP"))
    actions = dealt_by(actions, "frs_id", sized_by=sources["detail_frs"])
    return actions.join(forms, "frs_id").select(*SEAT, "tanggal", (F.col("__action") == "DROP").cast("int").alias("is_drop"))


def _rank(day: Column, is_drop: Column) -> Column:
    """Later actions rank higher, undated ones highest; on one day a drop outranks an add."""
    return 2 * F.coalesce(F.unix_date(day), F.lit(_UNDATED)).cast("long") + is_drop


def seats(sources) -> DataFrame:
    """(kelas_id, semester, nrp, tanggal): who is enrolled after all adds and drops, and since when.

    The latest action of each seat is the greatest of one number per action, so a task keeps one
    number per seat and a section that everyone takes is reduced before the shuffle.
    """
    last = seat_actions(sources).groupBy(*SEAT).agg(F.max(_rank(F.col("tanggal"), F.col("is_drop"))).alias("__last"))
    day = F.shiftright("__last", 1).cast("int")
    return last.where(F.col("__last") % 2 == 0).select(
        *SEAT, F.when(day < _UNDATED, F.date_from_unix_date(day)).alias("tanggal")
    )


def class_roster(sources) -> DataFrame:
    """Class lists with the students' names as the student dimension has them."""
    students = rebuild_students(sources["mahasiswa"], sources["jurusan"], sources["dosen_wali"])
    return seats(sources).join(students.select("nrp", "nama"), "nrp", "left").select(*SEAT, "nama", "tanggal")


def courses_taken(sources) -> DataFrame:
    """(semester, nrp, course): each course code a student is enrolled in, once.

    A student's courses of a semester are in one task, and a task has a bounded number of them.
    """
    code = F.upper(strip_text("kode_mata_kuliah"))
    sections = sources["kelas"].select(F.col("id").alias("kelas_id"), code.alias("course")).dropna()
    taken = seats(sources).join(sections, "kelas_id").select("semester", "nrp", "course")
    return dealt_by(taken, "semester", "nrp", sized_by=sources["detail_frs"]).distinct()


def common_students(sources) -> DataFrame:
    """(semester, course_a, course_b, students): students who take both courses.

    A course is also paired with itself, which counts its students. Pairs are listed per student,
    not per course: a student takes a handful of courses, while one course may have nearly every
    student. Each task adds up its pairs before they are shuffled.
    """
    lists = courses_taken(sources).groupBy("semester", "nrp").agg(F.sort_array(F.collect_list("course")).alias("__all"))
    first = lists.select("semester", "__all", F.posexplode("__all").alias("__at", "course_a"))
    later = F.slice("__all", F.col("__at") + 1, F.size("__all"))
    pairs = first.select("semester", "course_a", F.explode(later).alias("course_b"))
    return pairs.groupBy("semester", "course_a", "course_b").agg(F.count("*").alias("students"))


def exam_clash_pairs(sources) -> DataFrame:
    """Pairs of different courses with common students in a semester, and how many."""
    return common_students(sources).where("course_a != course_b")


def _first_free_slots(semester: pa.Table) -> pa.Table:
    """Courses with the most students choose first; each takes the lowest slot without a clash.

    The lists of clashes are read in place: they are by far the largest column, and sorting the
    table would copy them.
    """
    courses = semester.select(["semester", "course", "students"])
    order = pc.sort_indices(courses, sort_keys=[("students", "descending"), ("course", "ascending")])
    ordered, others = courses.take(order), semester["others"]
    slots: dict[str, int] = {}
    for course, row in zip(ordered["course"], order):
        taken = {slots.get(other.as_py()) for other in others[row.as_py()].values or ()}
        slots[course.as_py()] = next(slot for slot in count(1) if slot not in taken)
    slot = pa.array(slots.values(), pa.int32())
    return ordered.add_column(2, "slot", slot)


def exam_timetable(sources) -> DataFrame:
    """An exam slot for every course of a semester, such that no student has two exams in one.

    Students are counted away before the slots are given: a task holds one semester's courses and
    the names of those they clash with, which the course catalogue bounds whatever the number of
    students. No course could sit in an earlier slot.
    """
    a, b = F.col("course_a"), F.col("course_b")
    # Both courses of a pair; a course paired with itself stands there once, without another.
    sides = F.array(*[F.struct(x.alias("course"), F.when(a != b, y).alias("other")) for x, y in ((a, b), (b, a))])
    both = F.slice(sides, 1, F.when(a == b, 1).otherwise(2))
    sides = common_students(sources).select("semester", "students", F.inline(both))
    own = F.max(F.when(F.col("other").isNull(), F.col("students")))
    courses = sides.groupBy("semester", "course").agg(own.alias("students"), F.collect_list("other").alias("others"))
    return courses.groupBy("semester").applyInArrow(
        _first_free_slots, "semester int, course string, slot int, students long"
    )


def section_fill_dates(sources) -> DataFrame:
    """The peak of every section's occupancy, when it was reached, and when the section filled up.

    Each student's days are reduced to changes of occupancy, and those to one row per section and
    day, so the running total goes over days however many students a section has.
    """
    dated = seat_actions(sources).where("tanggal is not null")
    days = dated.groupBy(*SEAT, "tanggal").agg((1 - F.max("is_drop")).alias("__in"))
    before = F.lag("__in", 1, 0).over(Window.partitionBy(*SEAT).orderBy("tanggal"))
    changes = days.select("kelas_id", "semester", "tanggal", (F.col("__in") - before).alias("__change"))
    daily = changes.groupBy("kelas_id", "semester", "tanggal").agg(F.sum("__change").alias("__change"))
    running = Window.partitionBy("kelas_id", "semester").orderBy("tanggal")
    occupied = daily.withColumn("__seats", F.sum("__change").over(running))
    capacity = sources["kelas"].select(F.col("id").alias("kelas_id"), "kapasitas")
    full = F.col("__seats") >= F.col("kapasitas")
    peak = F.max(F.struct("__seats", -F.unix_date("tanggal")))
    return (
        occupied.join(capacity, "kelas_id", "left")
        .groupBy("kelas_id", "semester", "kapasitas")
        .agg(peak.alias("__peak"), F.min(F.when(full, F.col("tanggal"))).alias("full_date"))
        .select(
            "kelas_id", "semester", "kapasitas",
            F.col("__peak")["__seats"].alias("peak_students"),
            F.date_from_unix_date(-F.col("__peak")["col2"]).alias("peak_date"),
            "full_date",
        )
    )
