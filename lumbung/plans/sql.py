"""What the warehouse loads compute, stated as DuckDB SQL over the source tables.

Each constant is a complete SELECT over views named after the source tables. The tests run
them in DuckDB and compare with the Spark jobs row for row. They pair rows naively (every
driving row with every earlier grade, every payment row) where the Spark plans pre-aggregate.
"""

from __future__ import annotations

from lumbung.plans.sql_text import capitalize, compact, email, in_range, label, punctuate, strip, title

DIM_DOSEN_WALI = f"""
select row_number() over (order by id)::bigint as dosen_wali_id, nama, email
from (
  select nama, email, min(id) as id
  from (select id, {compact('nama')} as nama, {email('email')} as email from dosen_wali)
  group by nama, email
)
"""

DIM_MAHASISWA = f"""
select row_number() over (order by nrp)::bigint as mahasiswa_id,
       nrp, nama, email, nama_jurusan, nama_dosen_wali
from (
  select *, row_number() over (
      partition by nrp
      order by nama nulls last, email nulls last, nama_jurusan nulls last,
               nama_dosen_wali nulls last) as rn
  from (
    select m.nrp, {title(strip('m.nama'))} as nama, {email('m.email')} as email,
           {title(strip('j.nama_jurusan'))} as nama_jurusan,
           {punctuate('d.nama')} as nama_dosen_wali
    from mahasiswa m
    left join jurusan j on m.jurusan_id = j.jurusan_id
    left join dosen_wali d on m.dosen_wali_id = d.id
  )
  where coalesce(contains(email, '@'), false)
)
where rn = 1
"""


def dim_mata_kuliah(as_of: str) -> str:
    return f"""
select row_number() over (
         order by kelas_id, nama nulls last, sks nulls last, kode_mata_kuliah nulls last,
                  nama_kelas nulls last, dosen nulls last, kapasitas nulls last)::bigint
         as mata_kuliah_id,
       kode_mata_kuliah, nama, sks, nama_kelas, dosen, kapasitas,
       DATE '{as_of}' as row_effective_date, DATE '9999-12-31' as row_expiration_date,
       'Current' as current_row_flag
from (
  select k.id as kelas_id, {strip('k.kode_mata_kuliah')} as kode_mata_kuliah,
         {label('mk.nama')} as nama, mk.sks, upper({label('k.nama_kelas')}) as nama_kelas,
         {label('k.dosen')} as dosen, k.kapasitas
  from kelas k left join mata_kuliah mk on k.kode_mata_kuliah = mk.kode_mata_kuliah
)
"""


DIM_MATA_KULIAH = dim_mata_kuliah("2024-01-01")

DIM_STATUS = f"""
select row_number() over (order by raw)::bigint as status_id, {title(strip('raw'))} as status
from (select distinct status as raw from log_frs where status is not null)
"""

DIM_STATUS_PERUBAHAN_KELAS = f"""
select row_number() over (order by raw)::bigint as status_perubahan_kelas_id,
       {capitalize(strip('raw'))} as status
from (select distinct action as raw from detail_frs where action is not null)
"""

DIM_WAKTU = f"""
select row_number() over (order by t)::bigint as waktu_id, t as tanggal,
       strftime(t, '%A') as hari, strftime(t, '%B') as bulan, year(t)::int as tahun,
       case when month(t) <= 6 then 'Genap' else 'Ganjil' end as semester_akademik
from (
  select distinct {in_range('t')} as t from (
    select tanggal_disetujui as t from frs
    union all select tanggal_bayar from pembayaran
    union all select tanggal from detail_frs
    union all select tanggal_pengajuan from pembatalan_frs)
)
where t is not null
"""

DIMENSION_CTES = f"""
dim_mahasiswa as ({DIM_MAHASISWA}),
dim_mata_kuliah as ({DIM_MATA_KULIAH}),
dim_waktu as ({DIM_WAKTU}),
dim_status_perubahan_kelas as ({DIM_STATUS_PERUBAHAN_KELAS})
"""

ENROLLMENT_ROWS = """
drv as (
  select f.nrp, f.semester, f.tanggal_disetujui, s.mahasiswa_id, c.mata_kuliah_id,
         c.sks as sks_diambil, case when upper(d.action) = 'DROP' then 1 else 0 end as is_drop
  from detail_frs d
  left join kelas k on d.kelas_id = k.id
  left join dim_mata_kuliah c on k.kode_mata_kuliah = c.kode_mata_kuliah
  join frs f on d.frs_id = f.id
  left join dim_mahasiswa s on f.nrp = s.nrp
),
gpa as (
  select drv.nrp, round_even(sum(round(g.nilai * 1000000)::hugeint)::double / (count(g.nilai) * 1000000)::double * 100, 0) / 100 as ipk
  from drv join nilai_mahasiswa g on drv.nrp = g.nrp and g.semester < drv.semester
  group by drv.nrp
),
pre as (
  select drv.*, coalesce(gpa.ipk, 0.0) as ipk_terakhir,
         case when p.nrp is not null then 1 else 0 end as sudah_bayar_flag
  from drv
  left join gpa on drv.nrp = gpa.nrp
  left join pembayaran p on drv.nrp = p.nrp and drv.semester = p.semester
)
"""

FACT_PENGAMBILAN_KELAS = f"""
with {DIMENSION_CTES}, {ENROLLMENT_ROWS},
fin as (
  select r.mahasiswa_id, r.mata_kuliah_id, w.waktu_id, r.sks_diambil, r.ipk_terakhir,
         r.sudah_bayar_flag, r.is_drop
  from pre r join dim_waktu w on r.tanggal_disetujui = w.tanggal
)
select row_number() over (
         order by mahasiswa_id nulls last, mata_kuliah_id nulls last, waktu_id nulls last,
                  sks_diambil nulls last, ipk_terakhir nulls last, sudah_bayar_flag, is_drop)::bigint
         as pengambilan_kelas_id, *
from fin
"""

FACT_PERUBAHAN_KELAS = f"""
with {DIMENSION_CTES},
r as (
  select s.mahasiswa_id, c.mata_kuliah_id, f.semester, c.sks, d.tanggal,
         upper({strip('d.action')}) as act, st.status_perubahan_kelas_id, w.waktu_id
  from detail_frs d
  left join kelas k on d.kelas_id = k.id
  left join dim_mata_kuliah c on k.kode_mata_kuliah = c.kode_mata_kuliah
  left join frs f on d.frs_id = f.id
  left join dim_mahasiswa s on f.nrp = s.nrp
  left join dim_waktu w on d.tanggal = w.tanggal
  left join dim_status_perubahan_kelas st on upper({strip('st.status')}) = upper({strip('d.action')})
),
g as (
  select mahasiswa_id, mata_kuliah_id, semester,
         count(*) filter (where act = 'ADD') as adds,
         count(*) filter (where act = 'DROP') as drops,
         max(sks) as sks
  from r group by mahasiswa_id, mata_kuliah_id, semester
),
firsts as (
  select * from (
    select mahasiswa_id, mata_kuliah_id, semester, waktu_id, status_perubahan_kelas_id,
           row_number() over (partition by mahasiswa_id, mata_kuliah_id, semester
                              order by tanggal nulls last, act nulls last,
                                       status_perubahan_kelas_id nulls last) as rn
    from r)
  where rn = 1
),
fin as (
  select g.mata_kuliah_id, g.mahasiswa_id, f.status_perubahan_kelas_id, f.waktu_id,
         (case when complete then drops else 0 end)::bigint as jumlah_drop,
         (case when complete then adds else 0 end)::bigint as jumlah_add,
         (case when complete then coalesce(sks, 0) * adds else 0 end)::bigint
           as sks_setelah_perubahan
  from (select *, mahasiswa_id is not null and mata_kuliah_id is not null
                  and semester is not null as complete from g) g
  join firsts f
    on g.mahasiswa_id is not distinct from f.mahasiswa_id
   and g.mata_kuliah_id is not distinct from f.mata_kuliah_id
   and g.semester is not distinct from f.semester
)
select row_number() over (
         order by mata_kuliah_id nulls last, mahasiswa_id nulls last,
                  status_perubahan_kelas_id nulls last, waktu_id nulls last, jumlah_drop,
                  jumlah_add, sks_setelah_perubahan)::bigint as perubahan_kelas_id, *
from fin
"""

LATEST_LOG = """
latest as (
  select frs_id, status, tanggal from (
    select *, row_number() over (partition by frs_id
                                 order by tanggal desc nulls first, status desc nulls last) as rn
    from log_frs)
  where rn = 1
)
"""

FACT_PERSETUJUAN_FRS = f"""
with {DIMENSION_CTES}, {LATEST_LOG},
credits as (
  select d.frs_id, sum(c.sks) as jumlah_sks
  from detail_frs d
  join kelas k on d.kelas_id = k.id
  join dim_mata_kuliah c on k.kode_mata_kuliah = c.kode_mata_kuliah
  where d.action = 'ADD'
  group by d.frs_id
),
fin as (
  select s.mahasiswa_id, m.dosen_wali_id, w.waktu_id as waktu_persetujuan_id,
         case when upper(l.status) = 'DISETUJUI' then 1 else 0 end as is_frs_disetujui,
         coalesce(cr.jumlah_sks, 0)::bigint as jumlah_sks
  from frs f
  join latest l on f.id = l.frs_id
  left join dim_mahasiswa s on f.nrp = s.nrp
  left join mahasiswa m on f.nrp = m.nrp
  join dim_waktu w on cast(l.tanggal as date) = w.tanggal
  left join credits cr on cr.frs_id = f.id
)
select row_number() over (
         order by mahasiswa_id nulls last, dosen_wali_id nulls last, waktu_persetujuan_id,
                  is_frs_disetujui, jumlah_sks)::bigint as persetujuan_frs_id, *
from fin
"""

CANCELLATION_ROWS = f"""
r as (
  select f.nrp, f.semester, {in_range('p.tanggal_pengajuan')} as tp,
         {in_range('f.tanggal_disetujui')} as td
  from pembatalan_frs p left join frs f on p.frs_id = f.id
),
dd as (select * from r where tp is not null and td is not null),
gpa as (
  select dd.nrp, round_even(sum(round(g.nilai * 1000000)::hugeint)::double / (count(g.nilai) * 1000000)::double * 100, 0) / 100 as ipk
  from dd join nilai_mahasiswa g on dd.nrp = g.nrp and g.semester < dd.semester
  group by dd.nrp
),
fin as (
  select s.mahasiswa_id, w1.waktu_id as waktu_pengajuan_id, w2.waktu_id as waktu_verifikasi_id,
         coalesce(gpa.ipk, 0.0) as ipk_terakhir, (dd.td - dd.tp)::bigint as lama_verifikasi_pembatalan
  from dd
  left join dim_mahasiswa s on dd.nrp = s.nrp
  left join gpa on dd.nrp = gpa.nrp
  join dim_waktu w1 on dd.tp = w1.tanggal
  join dim_waktu w2 on dd.td = w2.tanggal
)
"""

FACT_PEMBATALAN_FRS = f"""
with {DIMENSION_CTES}, {CANCELLATION_ROWS}
select row_number() over (
         order by mahasiswa_id nulls last, waktu_pengajuan_id, waktu_verifikasi_id,
                  ipk_terakhir, lama_verifikasi_pembatalan)::bigint as pembatalan_frs_id, *
from fin
"""

APPROVALS_BY_SEMESTER = f"""
with {DIMENSION_CTES}, {LATEST_LOG},
credits as (
  select d.frs_id, sum(c.sks) as jumlah_sks
  from detail_frs d
  join kelas k on d.kelas_id = k.id
  join dim_mata_kuliah c on k.kode_mata_kuliah = c.kode_mata_kuliah
  where d.action = 'ADD'
  group by d.frs_id
),
fact as (
  select w.tahun, w.semester_akademik,
         case when upper(l.status) = 'DISETUJUI' then 1 else 0 end as ok,
         coalesce(cr.jumlah_sks, 0)::bigint as jumlah_sks
  from frs f
  join latest l on f.id = l.frs_id
  left join mahasiswa m on f.nrp = m.nrp
  join dim_waktu w on cast(l.tanggal as date) = w.tanggal
  left join credits cr on cr.frs_id = f.id
)
select tahun, semester_akademik, count(*)::bigint as forms,
       count(*) filter (where ok = 1)::bigint as approved_forms,
       coalesce(sum(jumlah_sks) filter (where ok = 1), 0)::bigint as approved_sks,
       coalesce(sum(jumlah_sks), 0)::bigint as total_sks
from fact group by tahun, semester_akademik
"""

WAREHOUSE_TABLES = {
    "dim_dosen_wali": DIM_DOSEN_WALI,
    "dim_mahasiswa": DIM_MAHASISWA,
    "dim_mata_kuliah": DIM_MATA_KULIAH,
    "dim_status": DIM_STATUS,
    "dim_status_perubahan_kelas": DIM_STATUS_PERUBAHAN_KELAS,
    "dim_waktu": DIM_WAKTU,
    "fact_pengambilan_kelas": FACT_PENGAMBILAN_KELAS,
    "fact_perubahan_kelas": FACT_PERUBAHAN_KELAS,
    "fact_persetujuan_frs": FACT_PERSETUJUAN_FRS,
    "fact_pembatalan_frs": FACT_PEMBATALAN_FRS,
}
