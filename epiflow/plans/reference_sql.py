"""Reference SQL for the standard jobs, written for DuckDB over the landed tables.

Each constant states, in plain SQL over views named after the landed tables
(``hospital_records``, ``secretary_records``, ``who_reports``, ``deliveries``,
``regions``, ``feed_messages``), what the job of the same name returns. The
test suite runs them with DuckDB and compares with the Spark jobs, so the
parsing and validity rules are written out a second time, independently of
the Spark column expressions.

Jobs whose result depends on a solve (regressions) or on encoded text
(message encoding) have no SQL here; they are tested against NumPy and by
decoding.
"""

from __future__ import annotations

# ---------------------------------------------------------------------------
# Parsing and validity, as SQL text.

_BLANKS = "chr(32) || chr(9)"


def _trimmed(col: str) -> str:
    return f"trim({col}, {_BLANKS})"


def _int(col: str, kind: str = "INTEGER") -> str:
    t = _trimmed(col)
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS {kind}) END)"


def _date(col: str) -> str:
    t = _trimmed(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%d-%m-%Y') AS DATE) END)"
    )


def _region_ok(col: str) -> str:
    return f"({col} // 1000 BETWEEN 11 AND 30 AND {col} % 1000 BETWEEN 1 AND 5 AND {col} > 0)"


HOSPITAL_TYPED_SELECT = f"""
SELECT delivery_id, line_no,
  {_int('hospital_id')} AS hospital_id, {_date('report_date')} AS report_date,
  {_int('admitted')} AS admitted, {_int('age')} AS age, {_int('sex')} AS sex, {_int('cep')} AS cep,
  {_int('symptom1')} AS symptom1, {_int('symptom2')} AS symptom2,
  {_int('symptom3')} AS symptom3, {_int('symptom4')} AS symptom4
FROM hospital_records"""

SECRETARY_TYPED_SELECT = f"""
SELECT delivery_id, line_no, record_id,
  {_int('diagnosed')} AS diagnosed, {_int('vaccinated')} AS vaccinated, {_int('cep')} AS cep,
  {_int('education')} AS education, {_int('population', 'BIGINT')} AS population,
  {_date('report_date')} AS report_date
FROM secretary_records"""

WHO_TYPED_SELECT = f"""
SELECT delivery_id, line_no,
  {_int('deaths')} AS deaths, {_int('population', 'BIGINT')} AS population, {_int('island')} AS island,
  {_int('recovered')} AS recovered, {_int('vaccinated_count', 'BIGINT')} AS vaccinated_count,
  {_date('report_date')} AS report_date
FROM who_reports"""

HOSPITAL_VALID = (
    "hospital_id IS NOT NULL AND report_date IS NOT NULL AND admitted IS NOT NULL AND age IS NOT NULL "
    "AND sex IS NOT NULL AND cep IS NOT NULL AND symptom1 IS NOT NULL AND symptom2 IS NOT NULL "
    "AND symptom3 IS NOT NULL AND symptom4 IS NOT NULL AND hospital_id > 0 AND admitted IN (0, 1) "
    "AND sex IN (0, 1) AND symptom1 IN (0, 1) AND symptom2 IN (0, 1) AND symptom3 IN (0, 1) "
    f"AND symptom4 IN (0, 1) AND age BETWEEN 0 AND 100 AND {_region_ok('cep')}"
)

SECRETARY_VALID = (
    "diagnosed IN (0, 1) AND vaccinated IN (0, 1) AND education BETWEEN 0 AND 5 AND population > 0 "
    f"AND report_date IS NOT NULL AND cep IS NOT NULL AND {_region_ok('cep')}"
)

WHO_VALID = (
    "deaths >= 0 AND recovered >= 0 AND population > 0 AND vaccinated_count >= 0 "
    "AND vaccinated_count <= population AND island BETWEEN 11 AND 30 AND report_date IS NOT NULL"
)

# Common table expressions: typed rows, valid lines (each once) with island.
VALID_LINES_CTES = f"""
h_typed AS ({HOSPITAL_TYPED_SELECT}),
s_typed AS ({SECRETARY_TYPED_SELECT}),
w_typed AS ({WHO_TYPED_SELECT}),
h AS (SELECT DISTINCT ON (delivery_id, line_no) *, CAST(cep // 1000 AS INTEGER) AS island
      FROM h_typed WHERE {HOSPITAL_VALID}),
s AS (SELECT DISTINCT ON (delivery_id, line_no) *, CAST(cep // 1000 AS INTEGER) AS island
      FROM s_typed WHERE {SECRETARY_VALID}),
w AS (SELECT DISTINCT ON (delivery_id, line_no) * FROM w_typed WHERE {WHO_VALID})"""


def _with(body: str) -> str:
    return f"WITH {VALID_LINES_CTES}\n{body}"


# ---------------------------------------------------------------------------
# Conform, clean, rejects.

CONFORM_HOSPITAL = HOSPITAL_TYPED_SELECT
CONFORM_SECRETARY = SECRETARY_TYPED_SELECT
CONFORM_WHO = WHO_TYPED_SELECT

CLEAN_HOSPITAL = f"SELECT * FROM ({HOSPITAL_TYPED_SELECT}) WHERE {HOSPITAL_VALID}"
CLEAN_SECRETARY = f"SELECT * FROM ({SECRETARY_TYPED_SELECT}) WHERE {SECRETARY_VALID}"
CLEAN_WHO = f"SELECT * FROM ({WHO_TYPED_SELECT}) WHERE {WHO_VALID}"


def _reason(name: str, parsed: str, in_range: str) -> str:
    return (
        f"CASE WHEN {parsed} IS NULL THEN '{name}:missing' "
        f"WHEN NOT coalesce({in_range}, false) THEN '{name}:range' END"
    )


_H = {
    "hospital_id": (_int("r.hospital_id"), "{v} > 0"),
    "report_date": (_date("r.report_date"), "true"),
    "admitted": (_int("r.admitted"), "{v} IN (0, 1)"),
    "age": (_int("r.age"), "{v} BETWEEN 0 AND 100"),
    "sex": (_int("r.sex"), "{v} IN (0, 1)"),
    "cep": (_int("r.cep"), _region_ok("{v}")),
    "symptom1": (_int("r.symptom1"), "{v} IN (0, 1)"),
    "symptom2": (_int("r.symptom2"), "{v} IN (0, 1)"),
    "symptom3": (_int("r.symptom3"), "{v} IN (0, 1)"),
    "symptom4": (_int("r.symptom4"), "{v} IN (0, 1)"),
}
_S = {
    "diagnosed": (_int("r.diagnosed"), "{v} IN (0, 1)"),
    "vaccinated": (_int("r.vaccinated"), "{v} IN (0, 1)"),
    "cep": (_int("r.cep"), _region_ok("{v}")),
    "education": (_int("r.education"), "{v} BETWEEN 0 AND 5"),
    "population": (_int("r.population", "BIGINT"), "{v} > 0"),
    "report_date": (_date("r.report_date"), "true"),
}
_W_POP = _int("r.population", "BIGINT")
_W = {
    "deaths": (_int("r.deaths"), "{v} >= 0"),
    "population": (_W_POP, "{v} > 0"),
    "island": (_int("r.island"), "{v} BETWEEN 11 AND 30"),
    "recovered": (_int("r.recovered"), "{v} >= 0"),
    "vaccinated_count": (
        _int("r.vaccinated_count", "BIGINT"),
        f"{{v}} >= 0 AND ({_W_POP} IS NULL OR {{v}} <= {_W_POP})",
    ),
    "report_date": (_date("r.report_date"), "true"),
}


def _rejects_sql(table: str, ids: str, spec: dict) -> str:
    reasons = [_reason(n, p, rng.format(v=p)) for n, (p, rng) in spec.items()]
    valid = " AND ".join(f"({p} IS NOT NULL AND {rng.format(v=p)})" for p, rng in spec.values())
    return f"""
SELECT {ids}, {', '.join('r.' + n for n in spec)},
  list_filter([{', '.join(reasons)}], lambda x: x IS NOT NULL) AS reasons
FROM {table} r
WHERE NOT coalesce(({valid}), false)"""


REJECTS_HOSPITAL = _rejects_sql("hospital_records", "r.delivery_id, r.line_no", _H)
REJECTS_SECRETARY = _rejects_sql("secretary_records", "r.delivery_id, r.line_no, r.record_id", _S)
REJECTS_WHO = _rejects_sql("who_reports", "r.delivery_id, r.line_no", _W)

REJECT_REASON_COUNTS = f"""
WITH rej AS (
  SELECT 'hospital' AS feed, delivery_id, line_no, reasons FROM ({REJECTS_HOSPITAL})
  UNION ALL SELECT 'secretary', delivery_id, line_no, reasons FROM ({REJECTS_SECRETARY})
  UNION ALL SELECT 'who', delivery_id, line_no, reasons FROM ({REJECTS_WHO})),
pairs AS (SELECT DISTINCT feed, delivery_id, line_no, unnest(reasons) AS reason FROM rej)
SELECT feed, reason, count(*) AS lines, count(DISTINCT delivery_id) AS deliveries
FROM pairs GROUP BY feed, reason"""

PARSE_DATES = f"""
WITH t AS (
  SELECT report_date AS raw_text FROM hospital_records
  UNION ALL SELECT report_date FROM secretary_records
  UNION ALL SELECT report_date FROM who_reports)
SELECT raw_text, {_date('raw_text')} AS report_date, count(*) AS landed_rows
FROM t GROUP BY raw_text"""

# ---------------------------------------------------------------------------
# Landing.

INGEST_HOSPITAL = _with("""
SELECT h.delivery_id, h.line_no, hospital_id, report_date, admitted, age, sex, cep, island,
  symptom1, symptom2, symptom3, symptom4, d.layout, d.source_file
FROM h LEFT JOIN deliveries d USING (delivery_id)""")

INGEST_SECRETARY = _with("""
SELECT s.delivery_id, s.line_no, record_id, diagnosed, vaccinated, cep, island, education,
  population, report_date, d.layout
FROM s LEFT JOIN deliveries d USING (delivery_id)""")

INGEST_WHO = _with("""
SELECT w.delivery_id, w.line_no, island, report_date, deaths, population, recovered,
  vaccinated_count, d.layout
FROM w LEFT JOIN deliveries d USING (delivery_id)""")

UNION_DELIVERIES = _with("""
SELECT 'hospital' AS feed, h.delivery_id, h.line_no, d.layout, report_date, island, cep,
  CAST(NULL AS BIGINT) AS population, admitted, CAST(NULL AS INTEGER) AS diagnosed,
  CAST(NULL AS INTEGER) AS vaccinated, CAST(NULL AS INTEGER) AS deaths
FROM h LEFT JOIN deliveries d USING (delivery_id)
UNION ALL
SELECT 'secretary', s.delivery_id, s.line_no, d.layout, report_date, island, cep, population,
  NULL, diagnosed, vaccinated, NULL
FROM s LEFT JOIN deliveries d USING (delivery_id)
UNION ALL
SELECT 'who', w.delivery_id, w.line_no, d.layout, report_date, island, NULL, population,
  NULL, NULL, NULL, deaths
FROM w LEFT JOIN deliveries d USING (delivery_id)""")

DROP_REDELIVERIES = f"""
WITH t AS ({SECRETARY_TYPED_SELECT})
SELECT * FROM (SELECT DISTINCT ON (delivery_id, record_id) * FROM t WHERE record_id IS NOT NULL)
UNION ALL SELECT * FROM t WHERE record_id IS NULL"""

PUBLISH_LATEST = _with("""
SELECT island,
  arg_max(report_date, struct_pack(report_date, ra, delivery_id, line_no)) AS report_date,
  arg_max(deaths, struct_pack(report_date, ra, delivery_id, line_no)) AS deaths,
  arg_max(population, struct_pack(report_date, ra, delivery_id, line_no)) AS population,
  arg_max(recovered, struct_pack(report_date, ra, delivery_id, line_no)) AS recovered,
  arg_max(vaccinated_count, struct_pack(report_date, ra, delivery_id, line_no)) AS vaccinated_count,
  arg_max(delivery_id, struct_pack(report_date, ra, delivery_id, line_no)) AS delivery_id,
  arg_max(line_no, struct_pack(report_date, ra, delivery_id, line_no)) AS line_no
FROM (SELECT w.*, coalesce(d.received_at, TIMESTAMPTZ '0001-01-01 00:00:00+00') AS ra
      FROM w LEFT JOIN deliveries d USING (delivery_id))
GROUP BY island""")

LOAD_WEEK = _with("""
, batches AS (
  SELECT batch_id, max(received_at) AS last_received FROM deliveries WHERE feed = 'hospital'
  GROUP BY batch_id),
lines AS (
  SELECT d.batch_id, h.* FROM h JOIN deliveries d USING (delivery_id) WHERE d.feed = 'hospital'),
ranked AS (
  SELECT l.*, rank() OVER (PARTITION BY report_date ORDER BY b.last_received DESC, b.batch_id DESC) AS rk
  FROM lines l JOIN batches b USING (batch_id))
SELECT batch_id, delivery_id, line_no, report_date, hospital_id, admitted, age, sex, cep,
  symptom1, symptom2, symptom3, symptom4
FROM ranked WHERE rk = 1""")

# ---------------------------------------------------------------------------
# Merge, grouping, surveillance.

_MERGE_BODY = """
, hs AS (
  SELECT cep, report_date, count(*) AS patients, sum(admitted) AS admitted, sum(symptom1) AS symptom1,
    sum(symptom2) AS symptom2, sum(symptom3) AS symptom3, sum(symptom4) AS symptom4, avg(age) AS avg_age
  FROM h GROUP BY cep, report_date),
ss AS (
  SELECT cep, report_date, count(*) AS records, sum(diagnosed) AS diagnosed, sum(vaccinated) AS vaccinated,
    avg(education) AS avg_education, avg(population) AS avg_population
  FROM s GROUP BY cep, report_date),
m AS (
  SELECT coalesce(hs.cep, ss.cep) AS cep, coalesce(hs.report_date, ss.report_date) AS report_date,
    CAST(coalesce(hs.cep, ss.cep) // 1000 AS INTEGER) AS island,
    coalesce(patients, 0) AS patients, CAST(hs.admitted AS BIGINT) AS admitted,
    CAST(symptom1 AS BIGINT) AS symptom1, CAST(symptom2 AS BIGINT) AS symptom2,
    CAST(symptom3 AS BIGINT) AS symptom3, CAST(symptom4 AS BIGINT) AS symptom4, avg_age,
    coalesce(records, 0) AS records, CAST(diagnosed AS BIGINT) AS diagnosed,
    CAST(vaccinated AS BIGINT) AS vaccinated, avg_education, avg_population
  FROM hs FULL JOIN ss ON hs.cep = ss.cep AND hs.report_date = ss.report_date)"""

MERGE_FEEDS = _with(_MERGE_BODY + "\nSELECT * FROM m")

MERGE_ISLANDS = _with(_MERGE_BODY + """
, r AS (
  SELECT island, report_date, sum(patients) AS patients, sum(admitted) AS admitted, sum(records) AS records,
    sum(diagnosed) AS diagnosed, sum(vaccinated) AS vaccinated,
    sum(CASE WHEN records > 0 THEN avg_population END) AS region_population
  FROM m GROUP BY island, report_date),
wi AS (
  SELECT island, report_date, count(*) AS who_reports, sum(deaths) AS deaths, sum(recovered) AS recovered,
    avg(population) AS who_population, sum(vaccinated_count) / sum(population) AS coverage
  FROM w GROUP BY island, report_date)
SELECT coalesce(r.island, wi.island) AS island, coalesce(r.report_date, wi.report_date) AS report_date,
  CAST(coalesce(patients, 0) AS BIGINT) AS patients, CAST(admitted AS BIGINT) AS admitted,
  CAST(coalesce(records, 0) AS BIGINT) AS records, CAST(diagnosed AS BIGINT) AS diagnosed,
  CAST(vaccinated AS BIGINT) AS vaccinated, region_population,
  coalesce(who_reports, 0) AS who_reports, CAST(deaths AS BIGINT) AS deaths,
  CAST(recovered AS BIGINT) AS recovered, who_population, coverage
FROM r FULL JOIN wi ON r.island = wi.island AND r.report_date = wi.report_date""")

_SPAN = "DATE '2026-01-05' AND DATE '2026-03-29'"
_GRID = """
grid AS (
  SELECT cep, island, CAST(d AS DATE) AS report_date
  FROM regions, range(DATE '2026-01-05', DATE '2026-03-30', INTERVAL 1 DAY) t(d))"""

COMPLETE_GRID = _with(f""",{_GRID},
hc AS (SELECT cep, report_date, count(*) AS n FROM h GROUP BY ALL),
sc AS (SELECT cep, report_date, count(*) AS n FROM s GROUP BY ALL)
SELECT g.cep, g.island, g.report_date, coalesce(hc.n, 0) AS patients, coalesce(sc.n, 0) AS records,
  coalesce(hc.n, 0) + coalesce(sc.n, 0) > 0 AS reported
FROM grid g LEFT JOIN hc USING (cep, report_date) LEFT JOIN sc USING (cep, report_date)""")

GROUP_COLUMNS = _with("""
SELECT hospital_id, report_date, count(*) AS patients, count(DISTINCT cep) AS regions,
  CAST(sum(admitted) AS BIGINT) AS admitted, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age
FROM h GROUP BY hospital_id, report_date""")

GEO_ROLLUP = _with("""
SELECT CAST(grouping(island, cep) AS INTEGER) AS level, island, cep, count(*) AS patients,
  CAST(sum(admitted) AS BIGINT) AS admitted
FROM h GROUP BY ROLLUP (island, cep)""")

DIAGNOSIS_FREQUENCY = _with("""
SELECT diagnosed, count(*) AS records, count(*) / sum(count(*)) OVER () AS share
FROM s GROUP BY diagnosed""")

TOP_REGIONS_BY_DIAGNOSIS = _with("""
SELECT CAST(row_number() OVER (ORDER BY diagnosed DESC, records DESC, cep, report_date) AS INTEGER) AS rank,
  cep, report_date, diagnosed, records
FROM (SELECT cep, report_date, CAST(sum(diagnosed) AS BIGINT) AS diagnosed, count(*) AS records
      FROM s GROUP BY cep, report_date)
ORDER BY rank LIMIT 10""")

MOVING_AVERAGE_INFECTIONS = _with("""
, daily AS (SELECT cep, report_date, CAST(sum(diagnosed) AS BIGINT) AS daily_total FROM s GROUP BY ALL)
SELECT a.cep, a.report_date, a.daily_total, avg(b.daily_total) AS moving_avg,
  CAST(count(*) AS INTEGER) AS days_in_window
FROM daily a JOIN daily b ON a.cep = b.cep AND b.report_date BETWEEN a.report_date - 6 AND a.report_date
GROUP BY a.cep, a.report_date, a.daily_total""")

MOVING_AVERAGE_ZERO_FILL = _with(f""",{_GRID},
daily AS (SELECT cep, report_date, CAST(sum(diagnosed) AS BIGINT) AS n FROM s
          WHERE report_date BETWEEN {_SPAN} GROUP BY ALL),
filled AS (SELECT g.cep, g.report_date, coalesce(n, 0) AS daily_total
           FROM grid g LEFT JOIN daily USING (cep, report_date))
SELECT a.cep, a.report_date, a.daily_total, avg(b.daily_total) AS moving_avg,
  CAST(count(*) AS INTEGER) AS days_in_window
FROM filled a JOIN filled b ON a.cep = b.cep AND b.report_date BETWEEN a.report_date - 6 AND a.report_date
GROUP BY a.cep, a.report_date, a.daily_total""")

POPULATION_ALERTS_RATE = _with("""
, daily AS (SELECT island, report_date, CAST(sum(deaths) AS BIGINT) AS total, avg(population) AS population
            FROM w GROUP BY ALL),
scored AS (
  SELECT *, 100000.0 * total / population AS observed,
    100000.0 * sum(total) OVER (PARTITION BY report_date) / sum(population) OVER (PARTITION BY report_date)
      AS baseline
  FROM daily)
SELECT *, round(observed, 6) > round(baseline, 6) AS alert FROM scored""")

POPULATION_ALERTS_MEAN = _with("""
, daily AS (SELECT cep, report_date, CAST(sum(diagnosed) AS BIGINT) AS total, avg(population) AS population
            FROM s GROUP BY ALL),
scored AS (SELECT *, CAST(total AS DOUBLE) AS observed,
             avg(CAST(total AS DOUBLE)) OVER (PARTITION BY report_date) AS baseline FROM daily)
SELECT *, round(observed, 6) > round(baseline, 6) AS alert FROM scored""")

ALERT_EPISODES = f"""
WITH alerts AS ({POPULATION_ALERTS_MEAN}),
starts AS (
  SELECT a.*, NOT EXISTS (SELECT 1 FROM alerts b WHERE b.cep = a.cep AND b.report_date = a.report_date - 1 AND b.alert) AS first
  FROM alerts a WHERE alert),
numbered AS (
  SELECT *, sum(CAST(first AS INTEGER)) OVER (PARTITION BY cep ORDER BY report_date) AS episode,
    round(observed - baseline, 6) AS above FROM starts),
runs AS (
  SELECT cep, min(report_date) AS start_date, max(report_date) AS end_date, CAST(count(*) AS INTEGER) AS days,
    CAST(sum(total) AS BIGINT) AS total, sum(observed - baseline) AS excess,
    first(report_date ORDER BY above DESC, report_date) AS peak_date
  FROM numbered GROUP BY cep, episode)
SELECT *, NOT EXISTS (SELECT 1 FROM alerts a WHERE a.cep = runs.cep AND a.report_date > end_date) AS ongoing FROM runs"""

FILTER_RECORDS = _with("""
SELECT delivery_id, line_no, report_date, island, cep, age, admitted FROM h
WHERE report_date BETWEEN DATE '2026-02-02' AND DATE '2026-02-15' AND island IN (11, 12, 17) AND age >= 65""")

_PEARSON = (
    "CASE WHEN regr_sxx(vaccinated, education) > 0 AND regr_syy(vaccinated, education) > 0 "
    "THEN regr_sxy(vaccinated, education) / sqrt(regr_sxx(vaccinated, education) "
    "* regr_syy(vaccinated, education)) END"
)

CORRELATION_VACCINATION_EDUCATION = _with(f"SELECT count(*) AS n, {_PEARSON} AS r FROM s")

CORRELATION_BY_ISLAND = _with(f"SELECT island, count(*) AS n, {_PEARSON} AS r FROM s GROUP BY island")

_SPREAD = (
    "count(*) AS n, avg(v) AS mean, CASE WHEN count(*) > 1 THEN stddev_samp(v) END AS stddev_samp, "
    "stddev_pop(v) AS stddev_pop"
)

REGIONAL_STDDEV = _with(f"""
SELECT cep, {_SPREAD}
FROM (SELECT cep, report_date, CAST(sum(diagnosed) AS DOUBLE) AS v FROM s GROUP BY ALL) GROUP BY cep""")

NIGHTLY_REGION_BOARD = f"""
WITH merged AS ({MERGE_FEEDS}), average AS ({MOVING_AVERAGE_INFECTIONS}), alerts AS ({POPULATION_ALERTS_MEAN}),
spread AS ({REGIONAL_STDDEV})
SELECT m.cep, m.report_date, CAST(m.cep // 1000 AS INTEGER) AS island, m.patients, m.admitted, m.records, m.diagnosed,
  m.vaccinated, a.moving_avg, a.days_in_window, p.baseline, p.alert, r.mean AS region_mean, r.stddev_samp AS region_stddev
FROM merged m LEFT JOIN average a ON a.cep = m.cep AND a.report_date = m.report_date
LEFT JOIN alerts p ON p.cep = m.cep AND p.report_date = m.report_date LEFT JOIN spread r ON r.cep = m.cep"""

REGION_WEEKLY_TREND = _with("""
, weekly AS (
  SELECT cep, CAST(date_trunc('week', report_date) AS DATE) AS week_start, count(*) AS records,
    CAST(sum(diagnosed) AS BIGINT) AS diagnosed
  FROM s GROUP BY ALL)
SELECT a.cep, a.week_start, a.records, a.diagnosed, b.diagnosed AS previous_diagnosed,
  a.diagnosed - b.diagnosed AS change, (a.diagnosed - b.diagnosed) / nullif(b.diagnosed, 0) AS change_ratio
FROM weekly a LEFT JOIN weekly b ON a.cep = b.cep AND b.week_start = a.week_start - 7""")

STDDEV_BETWEEN_REGIONS = _with(f"""
SELECT island, {_SPREAD}
FROM (SELECT cep, any_value(island) AS island, CAST(sum(diagnosed) AS DOUBLE) AS v FROM s GROUP BY cep)
GROUP BY island""")

VACCINATION_BY_EDUCATION = _with("""
SELECT education, count(*) AS records, CAST(sum(vaccinated) AS BIGINT) AS vaccinated,
  CAST(sum(diagnosed) AS BIGINT) AS diagnosed, sum(vaccinated) / count(*) AS vaccination_rate,
  sum(diagnosed) / count(*) AS diagnosis_rate
FROM s GROUP BY education""")

HOSPITAL_DAILY_LOAD = _with("""
SELECT cep, report_date, count(*) AS patients, CAST(sum(admitted) AS BIGINT) AS admitted,
  sum(admitted) / count(*) AS admission_rate, count(DISTINCT hospital_id) AS hospitals
FROM h GROUP BY cep, report_date""")

_BAND = "CAST(least(age // 10 * 10, 90) AS INTEGER)"

SYMPTOM_PREVALENCE_BY_AGE_BAND = _with(f"""
SELECT {_BAND} AS age_band, count(*) AS patients, avg(symptom1) AS symptom1_rate,
  avg(symptom2) AS symptom2_rate, avg(symptom3) AS symptom3_rate, avg(symptom4) AS symptom4_rate,
  avg(admitted) AS admitted_rate
FROM h GROUP BY 1""")

ADMISSION_RATE_BY_SYMPTOM_COUNT = _with("""
SELECT CAST(symptom1 + symptom2 + symptom3 + symptom4 AS INTEGER) AS symptom_count, count(*) AS patients,
  CAST(sum(admitted) AS BIGINT) AS admitted, sum(admitted) / count(*) AS admission_rate
FROM h GROUP BY 1""")

PATIENT_FEATURES = _with("""
SELECT delivery_id, line_no, CASE sex WHEN 1 THEN 'female' WHEN 0 THEN 'male' END AS sex_label,
  list_filter(['symptom1', 'symptom2', 'symptom3', 'symptom4'],
              lambda x, i: [symptom1, symptom2, symptom3, symptom4][i] = 1) AS symptoms,
  CAST(symptom1 + symptom2 + symptom3 + symptom4 AS INTEGER) AS symptom_count
FROM h""")

AGE_SEX_PROFILE = _with(f"""
SELECT island, CASE sex WHEN 1 THEN 'female' WHEN 0 THEN 'male' END AS sex_label, {_BAND} AS age_band,
  count(*) AS patients, CAST(sum(admitted) AS BIGINT) AS admitted
FROM h GROUP BY 1, 2, 3""")

WEEKLY_ISLAND_REPORT = _with("""
, hw AS (SELECT island, date_trunc('week', report_date)::DATE AS week_start, count(*) AS patients,
           sum(admitted) AS admitted FROM h GROUP BY 1, 2),
sw AS (SELECT island, date_trunc('week', report_date)::DATE AS week_start, count(*) AS records,
         sum(diagnosed) AS diagnosed, sum(vaccinated) AS vaccinated FROM s GROUP BY 1, 2),
ww AS (SELECT island, date_trunc('week', report_date)::DATE AS week_start, count(*) AS who_reports,
         sum(deaths) AS deaths, sum(vaccinated_count) / sum(population) AS coverage FROM w GROUP BY 1, 2),
k AS (SELECT island, week_start FROM hw UNION SELECT island, week_start FROM sw
      UNION SELECT island, week_start FROM ww)
SELECT k.island, k.week_start, coalesce(patients, 0) AS patients, CAST(admitted AS BIGINT) AS admitted,
  coalesce(records, 0) AS records, CAST(diagnosed AS BIGINT) AS diagnosed,
  CAST(vaccinated AS BIGINT) AS vaccinated, coalesce(who_reports, 0) AS who_reports,
  CAST(deaths AS BIGINT) AS deaths, coverage
FROM k LEFT JOIN hw USING (island, week_start) LEFT JOIN sw USING (island, week_start)
  LEFT JOIN ww USING (island, week_start)""")

# ---------------------------------------------------------------------------
# Audits.

_LINES = f"""
lines AS (
  SELECT 'hospital' AS feed, delivery_id, line_no, count(*) AS copies, bool_or({HOSPITAL_VALID}) AS ok
  FROM h_typed GROUP BY delivery_id, line_no
  UNION ALL
  SELECT 'secretary', delivery_id, line_no, count(*), bool_or({SECRETARY_VALID})
  FROM s_typed GROUP BY delivery_id, line_no
  UNION ALL
  SELECT 'who', delivery_id, line_no, count(*), bool_or(coalesce({WHO_VALID}, false))
  FROM w_typed GROUP BY delivery_id, line_no),
per_delivery AS (
  SELECT feed, delivery_id, sum(copies) AS landed_rows, count(*) AS landed_lines,
    sum(CASE WHEN coalesce(ok, false) THEN 1 ELSE 0 END) AS valid_lines,
    sum(CASE WHEN coalesce(ok, false) THEN 0 ELSE 1 END) AS invalid_lines
  FROM lines GROUP BY feed, delivery_id)"""

DELIVERY_RECONCILIATION = _with(f""",{_LINES}
SELECT d.delivery_id, d.feed, d.declared_rows,
  CAST(coalesce(landed_rows, 0) AS BIGINT) AS landed_rows, coalesce(landed_lines, 0) AS landed_lines,
  CAST(coalesce(landed_rows, 0) - coalesce(landed_lines, 0) AS BIGINT) AS repeated_rows,
  CAST(coalesce(valid_lines, 0) AS BIGINT) AS valid_lines,
  CAST(coalesce(invalid_lines, 0) AS BIGINT) AS invalid_lines,
  CASE WHEN d.declared_rows IS NULL THEN 'undeclared'
       WHEN coalesce(landed_lines, 0) < d.declared_rows THEN 'short'
       WHEN coalesce(landed_lines, 0) > d.declared_rows THEN 'excess' ELSE 'ok' END AS status
FROM deliveries d LEFT JOIN per_delivery p ON p.delivery_id = d.delivery_id AND p.feed = d.feed""")

QUALITY_SCORECARD = _with(f""",{_LINES}
SELECT p.feed, d.layout, d.week_start, count(*) AS deliveries,
  CAST(sum(landed_lines) AS BIGINT) AS landed_lines, CAST(sum(valid_lines) AS BIGINT) AS valid_lines,
  CAST(sum(invalid_lines) AS BIGINT) AS invalid_lines, sum(invalid_lines) / sum(landed_lines) AS invalid_share
FROM per_delivery p JOIN deliveries d ON p.delivery_id = d.delivery_id
GROUP BY p.feed, d.layout, d.week_start""")

_ALL_VALID = """
v AS (
  SELECT 'hospital' AS feed, delivery_id, line_no, island, cep, report_date FROM h
  UNION ALL SELECT 'secretary', delivery_id, line_no, island, cep, report_date FROM s
  UNION ALL SELECT 'who', delivery_id, line_no, island, NULL, report_date FROM w)"""

LATE_REPORT_AUDIT = _with(f""",{_ALL_VALID}
SELECT d.delivery_id, d.feed, d.week_start,
  sum(CASE WHEN report_date BETWEEN d.week_start AND d.week_start + 6 THEN 1 ELSE 0 END) AS lines_in_week,
  sum(CASE WHEN report_date < d.week_start THEN 1 ELSE 0 END) AS lines_before,
  sum(CASE WHEN report_date > d.week_start + 6 THEN 1 ELSE 0 END) AS lines_after,
  CAST(max(CASE WHEN report_date < d.week_start THEN d.week_start - report_date END) AS INTEGER)
    AS max_days_before
FROM v JOIN deliveries d ON v.delivery_id = d.delivery_id AND v.feed = d.feed
WHERE d.week_start IS NOT NULL
GROUP BY d.delivery_id, d.feed, d.week_start""")

FEED_FRESHNESS = _with(f""",{_ALL_VALID}
SELECT v.feed, island, count(*) AS lines, max(report_date) AS latest_report_date,
  max(d.received_at) AS latest_received_at
FROM v LEFT JOIN deliveries d ON v.delivery_id = d.delivery_id
GROUP BY v.feed, island""")

WEEKS_BACK_PROFILE = _with(f""",{_ALL_VALID}
SELECT feed, CAST(floor((DATE '2026-03-30' - report_date - 1) / 7) AS INTEGER) AS weeks_back,
  min(date_trunc('week', report_date))::DATE AS week_start, count(*) AS lines,
  min(report_date) AS first_day, max(report_date) AS last_day
FROM v GROUP BY 1, 2""")

MISSING_REPORTS = _with(f""",{_GRID},{_ALL_VALID},
rep AS (SELECT DISTINCT cep, report_date FROM v WHERE cep IS NOT NULL)
SELECT g.cep, g.island, g.report_date,
  (SELECT max(r.report_date) FROM rep r WHERE r.cep = g.cep AND r.report_date < g.report_date)
    AS last_reported
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM rep r WHERE r.cep = g.cep AND r.report_date = g.report_date)""")


def _dup(feed: str, table: str, cols: list[str]) -> str:
    c = ", ".join(cols)
    return f"""
SELECT delivery_id, '{feed}' AS feed, repeated_lines, extra_rows, coalesce(same_value_lines, 0) AS svl
FROM (SELECT delivery_id, sum(CASE WHEN copies > 1 THEN 1 ELSE 0 END) AS repeated_lines,
        sum(copies - 1) AS extra_rows
      FROM (SELECT delivery_id, line_no, count(*) AS copies FROM {table} GROUP BY ALL) GROUP BY delivery_id)
LEFT JOIN (
  SELECT delivery_id, sum(n) AS same_value_lines
  FROM (SELECT delivery_id, {c}, count(*) AS n
        FROM (SELECT DISTINCT ON (delivery_id, line_no) * FROM {table}) GROUP BY ALL)
  WHERE n > 1 GROUP BY delivery_id) USING (delivery_id)"""


DUPLICATE_LINE_AUDIT = f"""
SELECT delivery_id, feed, CAST(repeated_lines AS BIGINT) AS repeated_lines,
  CAST(extra_rows AS BIGINT) AS extra_rows, CAST(svl AS BIGINT) AS same_value_lines
FROM ({_dup('hospital', 'hospital_records', ['hospital_id', 'report_date', 'admitted', 'age', 'sex', 'cep',
                                              'symptom1', 'symptom2', 'symptom3', 'symptom4'])}
      UNION ALL {_dup('secretary', 'secretary_records', ['diagnosed', 'vaccinated', 'cep', 'education',
                                                        'population', 'report_date'])}
      UNION ALL {_dup('who', 'who_reports', ['deaths', 'population', 'island', 'recovered',
                                            'vaccinated_count', 'report_date'])})
WHERE repeated_lines > 0 OR svl > 0"""

# ---------------------------------------------------------------------------
# File layouts: what each export reads back.

HOSPITAL_CSV_ROUNDTRIP = _with("""
SELECT h.delivery_id, CAST(row_number() OVER (PARTITION BY h.delivery_id ORDER BY h.line_no) AS INTEGER) AS line_no,
  hospital_id, report_date, admitted, age, sex, cep, symptom1, symptom2, symptom3, symptom4
FROM h JOIN deliveries d ON h.delivery_id = d.delivery_id WHERE d.layout = 'csv'""")

WHO_TSV_ROUNDTRIP = _with("""
SELECT w.delivery_id, CAST(row_number() OVER (PARTITION BY w.delivery_id ORDER BY w.line_no) AS INTEGER) AS line_no,
  deaths, population, island, recovered, vaccinated_count, report_date
FROM w JOIN deliveries d ON w.delivery_id = d.delivery_id WHERE d.layout = 'tsv'""")

JSON_LAYOUT_ROUNDTRIP = _with("""
SELECT s.delivery_id, CAST(row_number() OVER (PARTITION BY s.delivery_id ORDER BY s.line_no) AS INTEGER) AS line_no,
  diagnosed, vaccinated, cep, education, population, report_date
FROM s JOIN deliveries d ON s.delivery_id = d.delivery_id WHERE d.layout = 'json' AND d.feed = 'secretary'""")

EXPORT_FEEDS_JSONL = _with("""
SELECT 'hospital' AS feed, report_date, cep, island, hospital_id, admitted, age, sex,
  symptom1, symptom2, symptom3, symptom4, CAST(NULL AS INTEGER) AS diagnosed,
  CAST(NULL AS INTEGER) AS vaccinated, CAST(NULL AS INTEGER) AS education, CAST(NULL AS BIGINT) AS population,
  CAST(NULL AS INTEGER) AS deaths, CAST(NULL AS INTEGER) AS recovered, CAST(NULL AS BIGINT) AS vaccinated_count
FROM h
UNION ALL
SELECT 'secretary', report_date, cep, island, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  diagnosed, vaccinated, education, population, NULL, NULL, NULL
FROM s
UNION ALL
SELECT 'who', report_date, NULL, island, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  NULL, NULL, NULL, population, deaths, recovered, vaccinated_count
FROM w""")

SQLITE_SNAPSHOT_SCAN = _with("""
SELECT DISTINCT ON (s.delivery_id, record_id) s.delivery_id, record_id, diagnosed, vaccinated, cep,
  education, population, report_date
FROM s JOIN deliveries d ON s.delivery_id = d.delivery_id
WHERE d.layout = 'sqlite' AND d.feed = 'secretary' AND record_id IS NOT NULL
ORDER BY s.delivery_id, record_id, s.line_no""")

# ---------------------------------------------------------------------------
# Messages.


def _jint(key: str, kind: str = "INTEGER") -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{key}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract(doc, '$.{key}') AS {kind}) END"
    )


def _jdate(key: str) -> str:
    txt = f"json_extract_string(doc, '$.{key}')"
    return (
        f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' AND regexp_full_match({txt}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({txt}, '%d-%m-%Y') AS DATE) END"
    )


def _on(topic: str, expr: str) -> str:
    return f"CASE WHEN topic = '{topic}' THEN {expr} END"


DECODE_MESSAGES = f"""
WITH t AS (
  SELECT *, try(decode(value)) AS txt FROM feed_messages),
j AS (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS js FROM t),
p AS (
  SELECT *, coalesce(json_type(js) = 'OBJECT', false) AS parsed,
    CASE WHEN json_type(js) = 'OBJECT' THEN js END AS doc
  FROM j)
SELECT topic, "partition", "offset", decode(key) AS msg_key, "timestamp" AS published_at, parsed,
  coalesce({_on('hospital', _jdate('Data'))}, {_on('secretary', _jdate('Data'))}, {_on('who', _jdate('Data'))})
    AS report_date,
  coalesce({_on('hospital', _jint('CEP'))}, {_on('secretary', _jint('CEP'))}) AS cep,
  {_on('who', _jint('CEP'))} AS island,
  {_on('hospital', _jint('ID_Hospital'))} AS hospital_id,
  {_on('hospital', _jint('Internado'))} AS admitted,
  {_on('hospital', _jint('Idade'))} AS age,
  {_on('hospital', _jint('Sexo'))} AS sex,
  {_on('hospital', _jint('Sintoma1'))} AS symptom1,
  {_on('hospital', _jint('Sintoma2'))} AS symptom2,
  {_on('hospital', _jint('Sintoma3'))} AS symptom3,
  {_on('hospital', _jint('Sintoma4'))} AS symptom4,
  {_on('secretary', _jint('Diagnostico'))} AS diagnosed,
  {_on('secretary', _jint('Vacinado'))} AS vaccinated,
  {_on('secretary', _jint('Escolaridade'))} AS education,
  coalesce({_on('secretary', _jint('Populacao', 'BIGINT'))}, {_on('who', _jint('Populacao', 'BIGINT'))})
    AS population,
  {_on('who', _jint('N_obitos'))} AS deaths,
  {_on('who', _jint('N_recuperados'))} AS recovered,
  {_on('who', _jint('N_vacinados', 'BIGINT'))} AS vaccinated_count
FROM p"""
