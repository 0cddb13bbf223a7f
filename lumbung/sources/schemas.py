"""Declared schemas of the eleven source tables and the ten warehouse tables.

Every source column is nullable. Warehouse tables list their surrogate key first.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, StructType] = {
    "mahasiswa": _schema(
        ("nrp", StringType()),
        ("nama", StringType()),
        ("email", StringType()),
        ("jurusan_id", LongType()),
        ("dosen_wali_id", LongType()),
    ),
    "jurusan": _schema(("jurusan_id", LongType()), ("nama_jurusan", StringType())),
    "dosen_wali": _schema(("id", LongType()), ("nama", StringType()), ("email", StringType())),
    "mata_kuliah": _schema(
        ("kode_mata_kuliah", StringType()), ("nama", StringType()), ("sks", IntegerType())
    ),
    "kelas": _schema(
        ("id", LongType()),
        ("kode_mata_kuliah", StringType()),
        ("nama_kelas", StringType()),
        ("dosen", StringType()),
        ("kapasitas", IntegerType()),
    ),
    "frs": _schema(
        ("id", LongType()),
        ("nrp", StringType()),
        ("semester", IntegerType()),
        ("tanggal_disetujui", DateType()),
    ),
    "detail_frs": _schema(
        ("frs_id", LongType()),
        ("kelas_id", LongType()),
        ("action", StringType()),
        ("tanggal", DateType()),
    ),
    "log_frs": _schema(
        ("frs_id", LongType()), ("status", StringType()), ("tanggal", TimestampNTZType())
    ),
    "pembayaran": _schema(
        ("nrp", StringType()), ("semester", IntegerType()), ("tanggal_bayar", DateType())
    ),
    "pembatalan_frs": _schema(("frs_id", LongType()), ("tanggal_pengajuan", DateType())),
    "nilai_mahasiswa": _schema(
        ("nrp", StringType()), ("semester", IntegerType()), ("nilai", DoubleType())
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_dosen_wali": _schema(
        ("dosen_wali_id", LongType()), ("nama", StringType()), ("email", StringType())
    ),
    "dim_mahasiswa": _schema(
        ("mahasiswa_id", LongType()),
        ("nrp", StringType()),
        ("nama", StringType()),
        ("email", StringType()),
        ("nama_jurusan", StringType()),
        ("nama_dosen_wali", StringType()),
    ),
    "dim_mata_kuliah": _schema(
        ("mata_kuliah_id", LongType()),
        ("kode_mata_kuliah", StringType()),
        ("nama", StringType()),
        ("sks", IntegerType()),
        ("nama_kelas", StringType()),
        ("dosen", StringType()),
        ("kapasitas", IntegerType()),
        ("row_effective_date", DateType()),
        ("row_expiration_date", DateType()),
        ("current_row_flag", StringType()),
    ),
    "dim_status": _schema(("status_id", LongType()), ("status", StringType())),
    "dim_status_perubahan_kelas": _schema(
        ("status_perubahan_kelas_id", LongType()), ("status", StringType())
    ),
    "dim_waktu": _schema(
        ("waktu_id", LongType()),
        ("tanggal", DateType()),
        ("hari", StringType()),
        ("bulan", StringType()),
        ("tahun", IntegerType()),
        ("semester_akademik", StringType()),
    ),
    "fact_pengambilan_kelas": _schema(
        ("pengambilan_kelas_id", LongType()),
        ("mahasiswa_id", LongType()),
        ("mata_kuliah_id", LongType()),
        ("waktu_id", LongType()),
        ("sks_diambil", IntegerType()),
        ("ipk_terakhir", DoubleType()),
        ("sudah_bayar_flag", IntegerType()),
        ("is_drop", IntegerType()),
    ),
    "fact_perubahan_kelas": _schema(
        ("perubahan_kelas_id", LongType()),
        ("mata_kuliah_id", LongType()),
        ("mahasiswa_id", LongType()),
        ("status_perubahan_kelas_id", LongType()),
        ("waktu_id", LongType()),
        ("jumlah_drop", LongType()),
        ("jumlah_add", LongType()),
        ("sks_setelah_perubahan", LongType()),
    ),
    "fact_persetujuan_frs": _schema(
        ("persetujuan_frs_id", LongType()),
        ("mahasiswa_id", LongType()),
        ("dosen_wali_id", LongType()),
        ("waktu_persetujuan_id", LongType()),
        ("is_frs_disetujui", IntegerType()),
        ("jumlah_sks", LongType()),
    ),
    "fact_pembatalan_frs": _schema(
        ("pembatalan_frs_id", LongType()),
        ("mahasiswa_id", LongType()),
        ("waktu_pengajuan_id", LongType()),
        ("waktu_verifikasi_id", LongType()),
        ("ipk_terakhir", DoubleType()),
        ("lama_verifikasi_pembatalan", LongType()),
    ),
}

DIMENSIONS: tuple[str, ...] = (
    "dim_dosen_wali",
    "dim_mahasiswa",
    "dim_mata_kuliah",
    "dim_status",
    "dim_status_perubahan_kelas",
    "dim_waktu",
)
FACTS: tuple[str, ...] = (
    "fact_pengambilan_kelas",
    "fact_perubahan_kelas",
    "fact_persetujuan_frs",
    "fact_pembatalan_frs",
)


def conform(df, schema: StructType):
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
