"""Dimension loads: initial builds and incremental refreshes.

Each function takes DataFrames and returns DataFrames; writing is left to ``lumbung.plans.warehouse``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.functions import (
    CALENDAR_RANGE,
    NANOSECOND_RANGE,
    OPEN_END,
    calendar_attributes,
    capitalize_first,
    clean_email,
    clean_label,
    compact_degrees,
    has_at_sign,
    punctuate_degrees,
    strip_text,
    title_case,
    within,
)
from lumbung.operators.keys import (
    assign_small_keys,
    assign_surrogate_keys,
    max_key,
    nulls_last,
    pick_row,
)
from lumbung.operators.lookups import (
    anti_join_ignore_case,
    anti_join_null_safe,
    join_null_safe,
    semi_join_null_safe,
)
from lumbung.sources.schemas import WAREHOUSE_SCHEMAS

ADVISOR_COLUMNS = ["dosen_wali_id", "nama", "email"]
STUDENT_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["dim_mahasiswa"].fields]
STUDENT_ATTRIBUTES = ["nama", "email", "nama_jurusan", "nama_dosen_wali"]
COURSE_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["dim_mata_kuliah"].fields]
CLEANED_COURSE_COLUMNS = ("nama", "nama_kelas", "dosen")
CALENDAR_COLUMNS = [f.name for f in WAREHOUSE_SCHEMAS["dim_waktu"].fields]


# ---------------------------------------------------------------- advisors


def clean_advisors(dosen_wali: DataFrame) -> DataFrame:
    """(id, nama, email) with the advisor name compacted and the email stripped and lowered."""
    return dosen_wali.select(
        "id", compact_degrees("nama").alias("nama"), clean_email("email").alias("email")
    )


def load_dim_advisor(dosen_wali: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Advisor rows to append: one per cleaned (nama, email), keyed in source-id order.

    Keys continue after the target's highest key and are given before emails already loaded
    (compared without case) are skipped, so skipped rows leave gaps.
    """
    pairs = clean_advisors(dosen_wali).groupBy("nama", "email").agg(F.min("id").alias("id"))
    start = max_key(existing, "dosen_wali_id") if existing is not None else 0
    keyed = assign_surrogate_keys(pairs, "dosen_wali_id", nulls_last("id"), start)
    if existing is not None:
        keyed = anti_join_ignore_case(keyed, existing, "email")
    return keyed.select(*ADVISOR_COLUMNS)


def refresh_dim_advisor(dim: DataFrame, dosen_wali: DataFrame) -> DataFrame:
    """Next advisor state: replace rows of emails whose name changed, then add new emails.

    Incoming rows are one per email (lowest source id). Both sides are cleaned once more before
    comparing, so stored degrees such as ``ST.`` compare as ``St.``. Every stored row of a
    changed email is deleted; the incoming rows of changed emails, then of unseen emails, are
    appended in source-id order with keys after the highest key left. Emails match NULL-safely.
    """
    incoming = pick_row(clean_advisors(dosen_wali), ["email"], nulls_last("id"))
    incoming = incoming.select(
        "id", compact_degrees("nama").alias("nama"), clean_email("email").alias("email")
    )
    stored = dim.select(
        "dosen_wali_id",
        "nama",
        "email",
        compact_degrees("nama").alias("__nama2"),
        clean_email("email").alias("__email2"),
    )
    inc = incoming.select(F.col("email").alias("__email2"), F.col("nama").alias("__inc_nama"))
    both = join_null_safe(stored, inc, ["__email2"], "inner")
    changed = (
        both.where(~F.col("__nama2").eqNullSafe(F.col("__inc_nama")))
        .select("__email2")
        .distinct()
    )
    kept = anti_join_null_safe(stored, changed, ["__email2"])
    start = max_key(kept, "dosen_wali_id")
    inc_flagged = incoming.withColumn("__email2", F.col("email"))
    replaced = semi_join_null_safe(inc_flagged, changed, ["__email2"]).withColumn(
        "__group", F.lit(0)
    )
    unseen = anti_join_null_safe(inc_flagged, stored, ["__email2"]).withColumn(
        "__group", F.lit(1)
    )
    appended = assign_surrogate_keys(
        replaced.unionByName(unseen).select("__group", "id", "nama", "email"),
        "dosen_wali_id",
        nulls_last("__group", "id"),
        start,
    )
    return kept.select(*ADVISOR_COLUMNS).unionByName(appended.select(*ADVISOR_COLUMNS))


# ---------------------------------------------------------------- students


def rebuild_students(mahasiswa: DataFrame, jurusan: DataFrame, dosen_wali: DataFrame) -> DataFrame:
    """One cleaned student row per nrp, without keys.

    Department and advisor names are attached by id (a miss gives NULL). Rows whose cleaned
    email lacks '@' are dropped before choosing, per nrp, the row with the smallest cleaned
    (nama, email, nama_jurusan, nama_dosen_wali), NULLs last.
    """
    m = mahasiswa.alias("m")
    j = jurusan.alias("j")
    d = dosen_wali.alias("d")
    joined = m.join(j, F.col("m.jurusan_id") == F.col("j.jurusan_id"), "left").join(
        d, F.col("m.dosen_wali_id") == F.col("d.id"), "left"
    )
    cleaned = joined.select(
        F.col("m.nrp").cast("string").alias("nrp"),
        title_case(strip_text(F.col("m.nama"))).alias("nama"),
        clean_email(F.col("m.email")).alias("email"),
        title_case(strip_text(F.col("j.nama_jurusan"))).alias("nama_jurusan"),
        punctuate_degrees(F.col("d.nama")).alias("nama_dosen_wali"),
    ).where(has_at_sign("email"))
    return pick_row(cleaned, ["nrp"], nulls_last(*STUDENT_ATTRIBUTES))


def load_dim_student(mahasiswa: DataFrame, jurusan: DataFrame, dosen_wali: DataFrame) -> DataFrame:
    """Student dimension rows keyed 1, 2, ... in ascending nrp (compared as text)."""
    rows = rebuild_students(mahasiswa, jurusan, dosen_wali)
    return assign_surrogate_keys(rows, "mahasiswa_id", nulls_last("nrp")).select(*STUDENT_COLUMNS)


def student_key_conflicts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per incoming row: whether its surrogate key is already taken, and by which row."""
    old = existing.select(
        F.col("mahasiswa_id").alias("__old_id"),
        F.col("nrp").alias("existing_nrp"),
        F.col("nama").alias("existing_nama"),
    )
    joined = incoming.join(old, F.col("mahasiswa_id") == F.col("__old_id"), "left")
    return joined.select(
        "mahasiswa_id",
        F.when(F.col("__old_id").isNotNull(), 1).otherwise(0).alias("conflict"),
        "existing_nrp",
        "existing_nama",
        "nrp",
        "nama",
    )


def student_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(nrp, column_name, old_value, new_value) for each attribute differing NULL-safely."""
    o = old.select("nrp", *[F.col(c).alias(f"__old_{c}") for c in STUDENT_ATTRIBUTES])
    n = new.select(F.col("nrp").alias("__new_nrp"), *[F.col(c).alias(f"__new_{c}") for c in STUDENT_ATTRIBUTES])
    both = o.join(n, F.col("nrp") == F.col("__new_nrp"), "inner")
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__old_{c}").alias("old_value"),
                F.col(f"__new_{c}").alias("new_value"),
            )
            for c in STUDENT_ATTRIBUTES
        ]
    )
    exploded = both.select("nrp", F.inline(cells))
    return exploded.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def refresh_dim_student(dim: DataFrame, incoming: DataFrame, insert_new: bool = False) -> DataFrame:
    """Type 1 refresh: overwrite the four attributes of known students that changed.

    Keys and nrp are kept; NULL incoming values overwrite too. With ``insert_new`` unseen nrp
    values are appended with keys after the highest, in ascending nrp.
    """
    n = incoming.select(
        F.col("nrp").alias("__new_nrp"), *[F.col(c).alias(f"__new_{c}") for c in STUDENT_ATTRIBUTES]
    )
    joined = dim.join(n, F.col("nrp") == F.col("__new_nrp"), "left")
    changed = F.lit(False)
    for c in STUDENT_ATTRIBUTES:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"__new_{c}"))
    changed = F.col("__new_nrp").isNotNull() & changed
    updated = joined.select(
        "mahasiswa_id",
        "nrp",
        *[F.when(changed, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) for c in STUDENT_ATTRIBUTES],
    )
    if not insert_new:
        return updated
    fresh = incoming.join(dim.select("nrp"), "nrp", "left_anti")
    start = max_key(dim, "mahasiswa_id")
    added = assign_surrogate_keys(
        fresh.select("nrp", *STUDENT_ATTRIBUTES), "mahasiswa_id", nulls_last("nrp"), start
    )
    return updated.unionByName(added.select(*STUDENT_COLUMNS))


# ---------------------------------------------------------------- courses


def course_sections(mata_kuliah: DataFrame, kelas: DataFrame) -> DataFrame:
    """Each section with every course row of the same raw code (a miss keeps NULL course columns)."""
    k = kelas.alias("k")
    mk = mata_kuliah.alias("mk")
    return k.join(mk, F.col("k.kode_mata_kuliah") == F.col("mk.kode_mata_kuliah"), "left").select(
        F.col("k.id").alias("kelas_id"),
        F.col("k.kode_mata_kuliah").alias("kode_raw"),
        F.col("mk.nama").alias("nama_raw"),
        F.col("mk.sks").alias("sks"),
        F.col("k.nama_kelas").alias("nama_kelas_raw"),
        F.col("k.dosen").alias("dosen_raw"),
        F.col("k.kapasitas").alias("kapasitas"),
    )


def _open_versions(df: DataFrame, as_of: dt.date) -> DataFrame:
    return df.withColumns(
        {
            "row_effective_date": F.lit(as_of),
            "row_expiration_date": F.lit(OPEN_END),
            "current_row_flag": F.lit("Current"),
        }
    )


def load_dim_course(
    mata_kuliah: DataFrame,
    kelas: DataFrame,
    as_of: dt.date,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Type 2 course rows to append: one per (section, matching course row), opened at ``as_of``.

    Names, sections and lecturers are cleaned (strip, title case, collapse whitespace); the
    section letter is upper-cased. Keys follow kelas id, then course name (NULLs last), after
    the target's highest key; rows whose code is already loaded (ignoring case) are then skipped.
    """
    rows = course_sections(mata_kuliah, kelas).select(
        "kelas_id",
        strip_text("kode_raw").alias("kode_mata_kuliah"),
        clean_label("nama_raw").alias("nama"),
        "sks",
        F.upper(clean_label("nama_kelas_raw")).alias("nama_kelas"),
        clean_label("dosen_raw").alias("dosen"),
        "kapasitas",
    )
    rows = _open_versions(rows, as_of)
    start = max_key(existing, "mata_kuliah_id") if existing is not None else 0
    keyed = assign_surrogate_keys(
        rows,
        "mata_kuliah_id",
        nulls_last("kelas_id", "nama", "sks", "kode_mata_kuliah", "nama_kelas", "dosen", "kapasitas"),
        start,
    )
    if existing is not None:
        keyed = anti_join_ignore_case(keyed, existing, "kode_mata_kuliah")
    return keyed.select(*COURSE_COLUMNS)


def course_cleaning_audit(mata_kuliah: DataFrame, kelas: DataFrame) -> DataFrame:
    """Distinct (column_name, original, cleaned) label pairs that the course cleaning changed.

    The section letter is shown cleaned but before upper-casing; NULL originals are not listed.
    """
    rows = course_sections(mata_kuliah, kelas)
    parts = []
    for name in CLEANED_COURSE_COLUMNS:
        raw = f"{name}_raw"
        parts.append(
            rows.select(
                F.lit(name).alias("column_name"),
                F.col(raw).alias("original"),
                clean_label(raw).alias("cleaned"),
            )
        )
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (
        stacked.where(F.col("original").isNotNull() & (F.col("original") != F.col("cleaned")))
        .distinct()
    )


def refresh_dim_course(
    dim: DataFrame, mata_kuliah: DataFrame, kelas: DataFrame, as_of: dt.date
) -> DataFrame:
    """Type 2 refresh on (kode_mata_kuliah, nama_kelas), tracking dosen and kapasitas.

    A key changes when one of its current rows and an incoming row differ NULL-safely in dosen
    or kapasitas; its current rows expire at ``as_of``. Incoming rows of keys with no current row,
    then of changed keys, are appended in kelas-id order (one per code, section, lecturer and
    capacity), opened at ``as_of`` with keys after the highest. Other rows are kept as they are.
    A change to the course name or credits alone is ignored, and vanished keys stay current.
    """
    key = ["kode_mata_kuliah", "nama_kelas"]
    incoming = course_sections(mata_kuliah, kelas).select(
        "kelas_id",
        strip_text("kode_raw").alias("kode_mata_kuliah"),
        title_case(strip_text("nama_raw")).alias("nama"),
        "sks",
        F.upper(strip_text("nama_kelas_raw")).alias("nama_kelas"),
        title_case(strip_text("dosen_raw")).alias("dosen"),
        "kapasitas",
    )
    current = dim.where(F.col("current_row_flag") == "Current").select(
        *key, F.col("dosen").alias("__cur_dosen"), F.col("kapasitas").alias("__cur_kap")
    )
    inc = incoming.select(*key, "dosen", "kapasitas")
    pairs = join_null_safe(inc, current, key, "inner")
    changed_keys = (
        pairs.where(
            ~F.col("dosen").eqNullSafe(F.col("__cur_dosen"))
            | ~F.col("kapasitas").eqNullSafe(F.col("__cur_kap"))
        )
        .select(*key)
        .distinct()
    )
    new_rows = anti_join_null_safe(incoming, current, key).withColumn("__group", F.lit(0))
    changed_rows = semi_join_null_safe(incoming, changed_keys, key).withColumn(
        "__group", F.lit(1)
    )
    candidates = new_rows.unionByName(changed_rows)
    firsts = pick_row(
        candidates,
        ["kode_mata_kuliah", "nama_kelas", "dosen", "kapasitas"],
        nulls_last("__group", "kelas_id", "nama", "sks"),
    )
    start = max_key(dim, "mata_kuliah_id")
    appended = _open_versions(
        assign_surrogate_keys(
            firsts,
            "mata_kuliah_id",
            nulls_last("__group", "kelas_id", "nama", "sks", "kode_mata_kuliah", "nama_kelas", "dosen", "kapasitas"),
            start,
        ),
        as_of,
    )
    flagged = join_null_safe(dim, changed_keys.withColumn("__expire", F.lit(True)), key, "left")
    expire = F.col("__expire").isNotNull() & (F.col("current_row_flag") == "Current")
    next_rows = flagged.select(
        "mata_kuliah_id",
        "kode_mata_kuliah",
        "nama",
        "sks",
        "nama_kelas",
        "dosen",
        "kapasitas",
        "row_effective_date",
        F.when(expire, F.lit(as_of)).otherwise(F.col("row_expiration_date")).alias("row_expiration_date"),
        F.when(expire, F.lit("Expired")).otherwise(F.col("current_row_flag")).alias("current_row_flag"),
    )
    return next_rows.unionByName(appended.select(*COURSE_COLUMNS))


def course_versions_as_of(dim: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Rows valid on each date: row_effective_date <= date < row_expiration_date."""
    days = dim.sparkSession.createDataFrame([(d,) for d in dates], "as_of_date date")
    # The date list is a handful of caller-given values: broadcast it and join by range.
    joined = dim.join(
        F.broadcast(days),
        (F.col("row_effective_date") <= F.col("as_of_date"))
        & (F.col("as_of_date") < F.col("row_expiration_date")),
    )
    return joined.select(
        "as_of_date", "mata_kuliah_id", "kode_mata_kuliah", "nama_kelas", "dosen", "kapasitas"
    )


# ---------------------------------------------------------------- status labels


def _distinct_raw(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("raw")).where(F.col("raw").isNotNull()).distinct()


def load_dim_status(log_frs: DataFrame) -> DataFrame:
    """One row per distinct raw status, cleaned after deduplication, keyed in raw-value order."""
    raw = _distinct_raw(log_frs, "status")
    keyed = assign_surrogate_keys(raw, "status_id", nulls_last("raw"))
    return keyed.select("status_id", title_case(strip_text("raw")).alias("status"))


def load_dim_change_status(detail_frs: DataFrame) -> DataFrame:
    """One row per distinct raw action, capitalised after deduplication, keyed in raw order."""
    raw = _distinct_raw(detail_frs, "action")
    keyed = assign_surrogate_keys(raw, "status_perubahan_kelas_id", nulls_last("raw"))
    return keyed.select(
        "status_perubahan_kelas_id", capitalize_first(strip_text("raw")).alias("status")
    )


# ---------------------------------------------------------------- calendar

DATE_COLUMNS = (
    ("frs", "tanggal_disetujui"),
    ("pembayaran", "tanggal_bayar"),
    ("detail_frs", "tanggal"),
    ("pembatalan_frs", "tanggal_pengajuan"),
)


def stacked_dates(sources) -> DataFrame:
    """The four registration date columns stacked as (table_name, column_name, tanggal)."""
    parts = [
        sources[t].select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("tanggal")
        )
        for t, c in DATE_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def observed_days(sources, bounds=NANOSECOND_RANGE) -> DataFrame:
    """Distinct non-null dates of the four columns inside ``bounds``."""
    return stacked_dates(sources).where(within("tanggal", *bounds)).select("tanggal").distinct()


def _calendar_rows(days: DataFrame) -> DataFrame:
    return days.select("tanggal", *[v.alias(k) for k, v in calendar_attributes("tanggal").items()])


def load_dim_date(sources) -> DataFrame:
    """Day-grain calendar of every observed date, keyed in ascending date.

    The calendar holds at most one row per day of a fixed range (about 213,000 days), so its
    keys are numbered in a single ordered window.
    """
    rows = _calendar_rows(observed_days(sources))
    return assign_small_keys(rows, "waktu_id", nulls_last("tanggal")).select(*CALENDAR_COLUMNS)


def calendar_additions(dim: DataFrame, sources) -> DataFrame:
    """Calendar rows for unseen dates in 1900-01-01..2262-04-11, keys continuing in date order."""
    days = observed_days(sources).where(within("tanggal", *CALENDAR_RANGE))
    fresh = days.join(dim.select("tanggal"), "tanggal", "left_anti")
    start = max_key(dim, "waktu_id")
    added = assign_small_keys(_calendar_rows(fresh), "waktu_id", nulls_last("tanggal"), start)
    return added.select(*CALENDAR_COLUMNS)


def refresh_dim_date(dim: DataFrame, sources) -> DataFrame:
    """Next calendar: stored rows plus the additions."""
    return dim.select(*CALENDAR_COLUMNS).unionByName(calendar_additions(dim, sources))

