"""Entry points: build the warehouse from scratch, and refresh it incrementally.

Every step reads the tables committed before it, so each dimension is written before the facts
that look it up, and each write cuts the lineage of the next step's plan.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.operators.quality import export_audit_csvs
from lumbung.plans import dimensions as dims_
from lumbung.plans import facts as facts_
from lumbung.sources.schemas import DIMENSIONS, FACTS
from lumbung.sources.shared import saved
from lumbung.sources.store import Warehouse

ALL_TABLES = DIMENSIONS + FACTS
REFRESHED_TABLES = (
    "dim_dosen_wali",
    "dim_mahasiswa",
    "dim_mata_kuliah",
    "dim_waktu",
    "fact_pengambilan_kelas",
    "fact_perubahan_kelas",
    "fact_persetujuan_frs",
    "fact_pembatalan_frs",
)


class KeyConflict(RuntimeError):
    """Incoming surrogate keys collide with keys already loaded; nothing was written."""

    def __init__(self, report: DataFrame):
        super().__init__("incoming student keys collide with loaded keys")
        self.report = report


def warehouse_dimensions(store: Warehouse) -> facts_.Dimensions:
    return facts_.Dimensions(
        student=store.read("dim_mahasiswa"),
        course=store.read("dim_mata_kuliah"),
        calendar=store.read("dim_waktu"),
        change_status=store.read("dim_status_perubahan_kelas"),
    )


def _counts(spark: SparkSession, store: Warehouse, names, before: dict | None = None) -> DataFrame:
    rows = []
    for name in names:
        n = store.row_count(name)
        rows.append((name, n) if before is None else (name, n, n - before.get(name, 0)))
    if before is None:
        return spark.createDataFrame(rows, "table_name string, row_count bigint")
    return spark.createDataFrame(rows, "table_name string, row_count bigint, rows_added bigint")


def append_students(store: Warehouse, incoming: DataFrame, run_id: str = "") -> DataFrame:
    """Add keyed students to the dimension, unless a key is taken: then KeyConflict, and no write.

    Returns the report of `student_key_conflicts`, which the error carries as well.
    """
    report = saved(dims_.student_key_conflicts(store.read("dim_mahasiswa"), incoming), "student-keys")
    if not report.where(F.col("conflict") == 1).isEmpty():
        raise KeyConflict(report)
    store.append("dim_mahasiswa", incoming, run_id, "load_dim_student")
    return report


def build_warehouse(
    spark: SparkSession,
    sources,
    store: Warehouse,
    as_of: dt.date,
    audit_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the ten initial loads in dependency order; returns rows per table.

    Fails when any target already holds rows. The course cleaning audit is written as one CSV
    file per changed column under ``audit_dir`` when given.
    """
    run_id = run_id or uuid.uuid4().hex
    store.require_empty(ALL_TABLES)
    store.append(
        "dim_dosen_wali",
        dims_.load_dim_advisor(sources["dosen_wali"], store.read("dim_dosen_wali")),
        run_id,
        "load_dim_advisor",
    )
    append_students(
        store, dims_.load_dim_student(sources["mahasiswa"], sources["jurusan"], sources["dosen_wali"]), run_id
    )
    if audit_dir is not None:
        audit = dims_.course_cleaning_audit(sources["mata_kuliah"], sources["kelas"])
        export_audit_csvs(audit, audit_dir, dims_.CLEANED_COURSE_COLUMNS)
    store.append(
        "dim_mata_kuliah",
        dims_.load_dim_course(
            sources["mata_kuliah"], sources["kelas"], as_of, store.read("dim_mata_kuliah")
        ),
        run_id,
        "load_dim_course",
    )
    store.append("dim_status", dims_.load_dim_status(sources["log_frs"]), run_id, "load_dim_status")
    store.append(
        "dim_status_perubahan_kelas",
        dims_.load_dim_change_status(sources["detail_frs"]),
        run_id,
        "load_dim_change_status",
    )
    store.append("dim_waktu", dims_.load_dim_date(sources), run_id, "load_dim_date")
    dims = warehouse_dimensions(store)
    store.append(
        "fact_pengambilan_kelas", facts_.load_fact_enrollment(sources, dims), run_id, "load_fact_enrollment"
    )
    store.append(
        "fact_perubahan_kelas", facts_.load_fact_class_change(sources, dims), run_id, "load_fact_class_change"
    )
    store.append(
        "fact_persetujuan_frs", facts_.load_fact_approval(sources, dims), run_id, "load_fact_approval"
    )
    store.append(
        "fact_pembatalan_frs", facts_.load_fact_cancellation(sources, dims), run_id, "load_fact_cancellation"
    )
    return _counts(spark, store, ALL_TABLES)


def refresh_warehouse(
    spark: SparkSession,
    sources,
    store: Warehouse,
    as_of: dt.date,
    run_id: str,
    before: dict[str, int] | None = None,
) -> DataFrame:
    """Run the eight incremental loads; returns rows per table and rows added by the run.

    A step already committed by ``run_id`` is skipped, so calling again with the same run id
    after a stop resumes where the run ended; additions are counted against the state before
    the run's first commit. Facts look keys up in the dimensions that the run has just written.
    """
    before = before or {name: store.rows_before_run(name, run_id) for name in REFRESHED_TABLES}

    def step(table: str, name: str, compute, mode: str) -> None:
        if store.written_by(table, run_id, name):
            return
        result = compute()
        if result is None:
            return
        if mode == "append":
            store.append(table, result, run_id, name)
        else:
            store.replace(table, result, run_id, name)

    step(
        "dim_dosen_wali",
        "refresh_dim_advisor",
        lambda: dims_.refresh_dim_advisor(store.read("dim_dosen_wali"), sources["dosen_wali"]),
        "replace",
    )
    step(
        "dim_mahasiswa",
        "refresh_dim_student",
        lambda: dims_.refresh_dim_student(
            store.read("dim_mahasiswa"),
            dims_.rebuild_students(sources["mahasiswa"], sources["jurusan"], sources["dosen_wali"]),
        ),
        "replace",
    )
    step(
        "dim_mata_kuliah",
        "refresh_dim_course",
        lambda: dims_.refresh_dim_course(
            store.read("dim_mata_kuliah"), sources["mata_kuliah"], sources["kelas"], as_of
        ),
        "replace",
    )

    def new_dates():
        added = dims_.calendar_additions(store.read("dim_waktu"), sources)
        return None if added.isEmpty() else added

    step("dim_waktu", "refresh_dim_date", new_dates, "append")

    def dims() -> facts_.Dimensions:
        return warehouse_dimensions(store)

    step(
        "fact_pengambilan_kelas",
        "refresh_fact_enrollment",
        lambda: facts_.refresh_fact_enrollment(store.read("fact_pengambilan_kelas"), sources, dims())[0],
        "append",
    )
    step(
        "fact_perubahan_kelas",
        "refresh_fact_class_change",
        lambda: facts_.refresh_fact_class_change(store.read("fact_perubahan_kelas"), sources, dims())[0],
        "append",
    )
    step(
        "fact_persetujuan_frs",
        "refresh_fact_approval",
        lambda: facts_.refresh_fact_approval(store.read("fact_persetujuan_frs"), sources, dims())[0],
        "append",
    )
    step(
        "fact_pembatalan_frs",
        "refresh_fact_cancellation",
        lambda: facts_.refresh_fact_cancellation(store.read("fact_pembatalan_frs"), sources, dims())[0],
        "append",
    )
    return _counts(spark, store, REFRESHED_TABLES, before)


def seed_table(store: Warehouse, table: str, rows: DataFrame, run_id: str = "seed") -> None:
    """Replace a table's content with given rows (an earlier state restored from elsewhere)."""
    store.replace(table, rows, run_id, "seed")
