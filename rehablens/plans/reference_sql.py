"""Reference SQL for DuckDB, used to test the Spark jobs.

Each constant is a complete DuckDB query over views named after the source
tables (``treatment_records``, ``record_revisions``).  They state what a job
returns in plain SQL, independent of the Spark implementation, and are
compared with the job's output on the same Parquet tables.
"""

from __future__ import annotations

_MODE_COLUMNS = (
    "sex, blood_type, nationality, chronic_conditions, department, allergies, "
    "diagnoses, treatment_duration, body_sites, session_duration"
)
_MODE_LIST = [c.strip() for c in _MODE_COLUMNS.split(",")]


def _fold(expr: str) -> str:
    """DuckDB folding: strip_accents plus the letters it leaves alone."""
    out = f"strip_accents({expr})"
    for a, b in (("ı", "i"), ("ß", "ss"), ("æ", "ae"), ("œ", "oe"), ("ø", "o"), ("đ", "d"),
                 ("ð", "d"), ("ł", "l"), ("þ", "th"), ("ħ", "h"), ("ŧ", "t"), ("ŋ", "ng")):
        out = f"replace({out}, '{a}', '{b}')"
    return out


def _normalize(expr: str) -> str:
    ws = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
    return f"trim({_fold(f'regexp_replace(lower({expr}), {chr(39)}{ws}{chr(39)}, {chr(39)} {chr(39)}, {chr(39)}g{chr(39)})')})"


def _clean_treatment(expr: str) -> str:
    removed = f"regexp_replace({_normalize(expr)}, '\\b(sağ|sol)\\b', '', 'g')"
    return f"trim(regexp_replace({removed}, '\\s+', ' ', 'g'))"


def _clean_sql(source: str) -> str:
    """Cleaned rows of ``source``, a table or subquery with the export's columns."""
    return f"""
SELECT record_id, patient_id, age, sex, blood_type, nationality, chronic_conditions,
       department, allergies, diagnoses,
       treatment AS treatment_raw,
       {_clean_treatment('treatment')} AS treatment,
       treatment_duration, body_sites, session_duration,
       TRY_CAST(regexp_extract(treatment_duration, '([0-9]+)', 1) AS DOUBLE) AS sessions,
       TRY_CAST(regexp_extract(session_duration, '([0-9]+)', 1) AS DOUBLE) AS minutes,
       CAST(len(list_filter(string_split(coalesce(chronic_conditions, ''), ','),
                            lambda t: regexp_replace(t, '^\\s+|\\s+$', '', 'g') <> '')) AS INTEGER)
         AS n_conditions,
       entered_at, exported_at
FROM {source}
"""


CLEAN_RECORDS_SQL = _clean_sql("treatment_records")


def _collapse(source: str, keys: list[str], means: list[str]) -> str:
    """Group ``source`` by ``keys``: means, and modes with ties to the smallest value."""
    k = ", ".join(keys)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    mean_sel = ", ".join(f"avg({m})::DOUBLE AS {m}" for m in means)
    pick = ", ".join(f"max(val) FILTER (WHERE col = '{c}') AS {c}" for c in _MODE_LIST)
    join = " AND ".join(f"b.{c} = m.{c}" for c in keys)
    return f"""
keyed AS (SELECT * FROM ({source}) WHERE {nn}),
base AS (SELECT {k}, {mean_sel} FROM keyed GROUP BY {k}),
long AS (UNPIVOT (SELECT {k}, {_MODE_COLUMNS} FROM keyed)
         ON {_MODE_COLUMNS} INTO NAME col VALUE val),
cnt AS (SELECT {k}, col, val, count(*) AS n FROM long GROUP BY ALL),
best AS (SELECT {k}, col, first(val ORDER BY n DESC, val ASC) AS val FROM cnt GROUP BY {k}, col),
modes AS (SELECT {k}, {pick} FROM best GROUP BY {k}),
collapsed AS (
  SELECT {", ".join("b." + c for c in keys)}, {", ".join("b." + m for m in means)},
         {", ".join("m." + c for c in _MODE_LIST)}
  FROM base b LEFT JOIN modes m ON {join}
)"""


EPISODES_CTE = _collapse(
    CLEAN_RECORDS_SQL, ["treatment", "sessions", "patient_id"], ["age", "minutes", "n_conditions"]
)
MODEL_GRAIN_CTE = _collapse(
    CLEAN_RECORDS_SQL, ["patient_id", "treatment"], ["sessions", "age", "minutes", "n_conditions"]
)

EPISODE_TABLE_SQL = f"WITH {EPISODES_CTE}\nSELECT * FROM collapsed"

MODEL_GRAIN_TABLE_SQL = f"WITH {MODEL_GRAIN_CTE}\nSELECT * FROM collapsed"

EPISODE_ANOMALIES_SQL = f"""
WITH {EPISODES_CTE},
stats AS (
  SELECT treatment, count(*) AS n, avg(sessions) AS sessions_mean,
         stddev_samp(sessions) AS sessions_std, avg(minutes) AS minutes_mean,
         avg(age) AS age_mean, avg(n_conditions) AS n_conditions_mean
  FROM collapsed GROUP BY treatment HAVING count(*) > 10
),
scored AS (
  SELECT e.treatment, e.sessions, e.patient_id, e.age, e.minutes, e.n_conditions,
         s.sessions_mean, s.sessions_std, s.minutes_mean, s.age_mean, s.n_conditions_mean,
         abs(e.sessions - s.sessions_mean) AS diff,
         e.sessions / nullif(s.sessions_mean, 0) AS ratio,
         (e.sessions - s.sessions_mean) / nullif(s.sessions_std, 0) AS zscore
  FROM collapsed e JOIN stats s USING (treatment)
)
SELECT * FROM scored WHERE abs(zscore) > 3 OR ratio > 2
"""

# Episodes of treatments with more than ten episodes, per treatment.
FREQUENT_TREATMENTS_SQL = f"""
WITH {EPISODES_CTE}
SELECT treatment, count(*) AS n_episodes FROM collapsed GROUP BY treatment HAVING count(*) > 10
"""

# Mean and spread of sessions and other means per frequent treatment.
TREATMENT_GROUP_STATS_SQL = f"""
WITH {EPISODES_CTE}
SELECT treatment, count(*) AS n_episodes, avg(sessions) AS sessions_mean,
       stddev_samp(sessions) AS sessions_std, avg(minutes) AS minutes_mean,
       avg(age) AS age_mean, avg(n_conditions) AS n_conditions_mean
FROM collapsed GROUP BY treatment HAVING count(*) > 10
"""

# Mean sessions per department, a missing department counted as unknown.
MEAN_SESSIONS_BY_DEPARTMENT_SQL = f"""
WITH {EPISODES_CTE}
SELECT coalesce(department, 'Bilinmiyor') AS department, count(*) AS n_episodes,
       avg(sessions) AS sessions_mean
FROM collapsed GROUP BY ALL
"""

# Mean sessions per distinct (possibly fractional) condition count.
MEAN_SESSIONS_BY_CONDITION_COUNT_SQL = f"""
WITH {EPISODES_CTE}
SELECT n_conditions, count(*) AS n_episodes, avg(sessions) AS sessions_mean
FROM collapsed GROUP BY n_conditions
"""

# Share of episodes planned at exactly fifteen sessions.
SESSIONS_SHARE_15_SQL = f"""
WITH {EPISODES_CTE}
SELECT count(*) AS n_episodes, count(*) FILTER (WHERE sessions = 15) AS n_at_15,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE sessions = 15))::DOUBLE / count(*) END AS share
FROM collapsed
"""

# One copy of each distinct export row.
DEDUPE_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM treatment_records"

# Nationality groups by exact comparison.
RECODE_NATIONALITY_SQL = """
SELECT record_id, nationality,
       CASE WHEN nationality IN ('Tokelau', 'Azerbaycan', 'Libya', 'Arnavutluk') THEN 'Yabancı'
            WHEN nationality = 'Türkiye' THEN 'Türk'
            ELSE 'Diğer' END AS nationality_group
FROM treatment_records
"""


def _conflicts_sql(more_than: int) -> str:
    """Distinct diagnoses under each episode key with more than ``more_than`` of them."""
    return f"""
WITH cleaned AS ({CLEAN_RECORDS_SQL}),
pairs AS (
  SELECT DISTINCT patient_id, treatment, sessions, diagnoses FROM cleaned
  WHERE patient_id IS NOT NULL AND treatment IS NOT NULL AND sessions IS NOT NULL
),
counted AS (
  SELECT *, count(diagnoses) OVER (PARTITION BY patient_id, treatment, sessions) AS n_diagnoses
  FROM pairs
)
SELECT * FROM counted WHERE n_diagnoses > {more_than}
"""


# Every diagnosis of episode keys with any diagnosis.
FIND_CONFLICTS_SQL = _conflicts_sql(0)
# Every diagnosis of episode keys with two or more different diagnoses.
FIND_TRUE_CONFLICTS_SQL = _conflicts_sql(1)

# Distinct non-null values of each categorical episode column.
DISTINCT_COUNTS_SQL = f"""
WITH {EPISODES_CTE},
e AS (SELECT * REPLACE (coalesce(department, 'Bilinmiyor') AS department) FROM collapsed)
SELECT column_name AS "column", n_distinct, n_rows FROM (
  SELECT 'treatment' AS column_name, count(DISTINCT treatment) AS n_distinct, count(*) AS n_rows FROM e
  UNION ALL SELECT 'sex', count(DISTINCT sex), count(*) FROM e
  UNION ALL SELECT 'blood_type', count(DISTINCT blood_type), count(*) FROM e
  UNION ALL SELECT 'nationality', count(DISTINCT nationality), count(*) FROM e
  UNION ALL SELECT 'chronic_conditions', count(DISTINCT chronic_conditions), count(*) FROM e
  UNION ALL SELECT 'department', count(DISTINCT department), count(*) FROM e
  UNION ALL SELECT 'allergies', count(DISTINCT allergies), count(*) FROM e
  UNION ALL SELECT 'diagnoses', count(DISTINCT diagnoses), count(*) FROM e
  UNION ALL SELECT 'body_sites', count(DISTINCT body_sites), count(*) FROM e
)
"""

# Python's white-space set, as a DuckDB (RE2) character class.
_WS_CLASS = (
    r"[\t\n\x{0b}\f\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# Right-closed age bands of the episode's mean age, with their order.
_AGE_BAND_CASE = """CASE WHEN age > 0 AND age <= 18 THEN 1 WHEN age > 18 AND age <= 30 THEN 2
            WHEN age > 30 AND age <= 50 THEN 3 WHEN age > 50 AND age <= 60 THEN 4
            WHEN age > 60 AND age <= 70 THEN 5 WHEN age > 70 AND age <= 120 THEN 6 END"""
_AGE_BAND_LABELS = (
    "(VALUES (1, 'Çocuk (0-18)'), (2, 'Genç (19-30)'), (3, 'Orta yaş (30-50)'), "
    "(4, '50-60'), (5, '60-70'), (6, '70+')) AS l(band_order, age_band)"
)

AGE_BANDS_SQL = f"""
WITH {EPISODES_CTE},
banded AS (SELECT treatment, sessions, patient_id, age, ({_AGE_BAND_CASE})::INTEGER AS band_order
           FROM collapsed)
SELECT b.treatment, b.sessions, b.patient_id, b.age, l.age_band, b.band_order
FROM banded b LEFT JOIN {_AGE_BAND_LABELS} ON b.band_order = l.band_order
"""

# Mean sessions per age band, all six bands listed.
MEAN_SESSIONS_BY_AGE_BAND_SQL = f"""
WITH {EPISODES_CTE},
banded AS (SELECT sessions, ({_AGE_BAND_CASE})::INTEGER AS band_order FROM collapsed)
SELECT l.band_order::INTEGER AS band_order, l.age_band, count(b.sessions) AS n_episodes,
       avg(b.sessions) AS sessions_mean
FROM {_AGE_BAND_LABELS} LEFT JOIN banded b ON b.band_order = l.band_order
GROUP BY l.band_order, l.age_band
"""

# Each episode against its own treatment's mean and spread.
GROUP_DEVIATION_SQL = f"""
WITH {EPISODES_CTE},
stats AS (SELECT treatment, avg(sessions) AS sessions_mean, stddev_samp(sessions) AS sessions_std
          FROM collapsed GROUP BY treatment)
SELECT e.treatment, e.sessions, e.patient_id, s.sessions_mean, s.sessions_std,
       abs(e.sessions - s.sessions_mean) AS diff,
       e.sessions / nullif(s.sessions_mean, 0) AS ratio,
       (e.sessions - s.sessions_mean) / nullif(s.sessions_std, 0) AS zscore
FROM collapsed e JOIN stats s USING (treatment)
"""

# Mean sessions of domestic and foreign rows per treatment, where both exist.
COMPARE_NATIONALITY_COHORTS_SQL = f"""
WITH cleaned AS ({CLEAN_RECORDS_SQL}),
grouped AS (
  SELECT treatment, sessions,
         CASE WHEN nationality IN ('Tokelau', 'Azerbaycan', 'Libya', 'Arnavutluk') THEN 'Yabancı'
              WHEN nationality = 'Türkiye' THEN 'Türk' ELSE 'Diğer' END AS grp
  FROM cleaned WHERE treatment IS NOT NULL
),
means AS (
  SELECT treatment, avg(sessions) FILTER (WHERE grp = 'Türk') AS mean_turk,
         avg(sessions) FILTER (WHERE grp = 'Yabancı') AS mean_foreign
  FROM grouped GROUP BY treatment
)
SELECT * FROM means WHERE mean_turk IS NOT NULL AND mean_foreign IS NOT NULL
"""


def _explode_conditions_sql(fill_missing: bool) -> str:
    """One row per comma-separated condition token, with its 1-based position."""
    value = "coalesce(chronic_conditions, 'Bilinmiyor')" if fill_missing else "chronic_conditions"
    where = "" if fill_missing else "WHERE chronic_conditions IS NOT NULL"
    return f"""
WITH cleaned AS ({CLEAN_RECORDS_SQL}),
lists AS (SELECT record_id, patient_id, treatment, sessions, string_split({value}, ',') AS l
          FROM cleaned {where})
SELECT record_id, patient_id, treatment, sessions,
       unnest(generate_series(1, len(l)))::INTEGER AS position, unnest(l) AS token
FROM lists
"""


# Condition tokens of every row, a missing list read as unknown.
EXPLODE_CONDITIONS_SQL = _explode_conditions_sql(True)
# Condition tokens of the rows that have a condition list.
EXPLODE_CONDITIONS_PRESENT_SQL = _explode_conditions_sql(False)

# Frequency table of every raw text column, ranked within the column.
_COUNTED_COLUMNS = [
    "sex", "blood_type", "nationality", "chronic_conditions", "department", "allergies",
    "diagnoses", "treatment", "treatment_duration", "body_sites", "session_duration",
]
CATEGORY_COUNTS_SQL = """
WITH counts AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM treatment_records "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in _COUNTED_COLUMNS
) + """
)
SELECT column_name AS "column", value, n,
       (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC))::INTEGER AS rank
FROM counts
"""

# Exact quartiles of sessions per treatment, interpolated linearly.
SESSIONS_QUANTILES_BY_TREATMENT_SQL = f"""
WITH {EPISODES_CTE}
SELECT treatment, count(*) AS n, quantile_cont(sessions, 0.25) AS q25,
       quantile_cont(sessions, 0.5) AS q50, quantile_cont(sessions, 0.75) AS q75
FROM collapsed GROUP BY treatment
"""

# Mean position of each distinct sessions value among all episodes.
MIDRANKS_SESSIONS_SQL = f"""
WITH {EPISODES_CTE},
counts AS (SELECT sessions, count(*) AS n FROM collapsed GROUP BY sessions)
SELECT sessions, n,
       sum(n) OVER (ORDER BY sessions ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         - (n - 1) / 2.0 AS midrank
FROM counts
"""

# Mean sessions per trimmed body-site token, ranked from shortest to longest mean.
BODY_SITE_SUMMARY_SQL = f"""
WITH {EPISODES_CTE},
sites AS (
  SELECT regexp_replace(unnest(string_split(coalesce(body_sites, 'Bilinmiyor'), ',')),
                        '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS site, sessions
  FROM collapsed
),
means AS (SELECT site, count(*) AS n, avg(sessions) AS sessions_mean FROM sites GROUP BY site)
SELECT site, n, sessions_mean,
       (row_number() OVER (ORDER BY sessions_mean ASC, site ASC))::INTEGER AS rank
FROM means
"""

# Episode columns summarised by the describe, fence and outlier queries.
_DESCRIBED = ["age", "minutes", "n_conditions", "sessions"]
_FENCED = ["age", "sessions", "minutes"]


def _long_values(columns: list[str]) -> str:
    """Episode values of ``columns`` as (column_name, v) rows, nulls dropped."""
    return "\n  UNION ALL\n".join(
        f"  SELECT '{c}' AS column_name, {c}::DOUBLE AS v FROM collapsed WHERE {c} IS NOT NULL"
        for c in columns
    )


def _listed(columns: list[str]) -> str:
    return "(VALUES " + ", ".join(f"('{c}')" for c in columns) + ") AS c(column_name)"


# Count, mean, spread and quartiles of each numeric episode column.
DESCRIBE_NUMERIC_SQL = f"""
WITH {EPISODES_CTE},
vals AS (
{_long_values(_DESCRIBED)}
),
stats AS (
  SELECT column_name, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn,
         quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
         quantile_cont(v, 0.75) AS q75, max(v) AS mx
  FROM vals GROUP BY column_name
)
SELECT c.column_name AS "column", coalesce(s.n, 0) AS count, s.mean, s.std, s.mn AS min,
       s.q25, s.q50, s.q75, s.mx AS max
FROM {_listed(_DESCRIBED)} LEFT JOIN stats s USING (column_name)
"""

_FENCES_CTE = f"""
vals AS (
{_long_values(_FENCED)}
),
quart AS (
  SELECT column_name, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM vals GROUP BY column_name
),
fences AS (
  SELECT column_name, n, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM quart
)"""

# Share of values outside the 1.5 interquartile-range fences per column.
OUTLIER_RATES_SQL = f"""
WITH {EPISODES_CTE},{_FENCES_CTE},
outside AS (
  SELECT f.column_name, count(*) FILTER (WHERE v.v < f.lower OR v.v > f.upper) AS n_outliers
  FROM fences f JOIN vals v USING (column_name) GROUP BY f.column_name
)
SELECT c.column_name AS "column", coalesce(f.n, 0) AS n, f.lower, f.upper,
       coalesce(o.n_outliers, 0) AS n_outliers,
       CASE WHEN coalesce(f.n, 0) = 0 THEN NULL ELSE 100.0 * o.n_outliers / f.n END AS pct
FROM {_listed(_FENCED)} LEFT JOIN fences f USING (column_name)
LEFT JOIN outside o USING (column_name)
"""

# Episodes whose value lies outside its column's fences, one row per column.
IQR_OUTLIERS_SQL = f"""
WITH {EPISODES_CTE},{_FENCES_CTE},
episode_vals AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT treatment, sessions, patient_id, '{c}' AS column_name, {c}::DOUBLE AS value "
    f"FROM collapsed WHERE {c} IS NOT NULL"
    for c in _FENCED
) + """
)
SELECT e.treatment, e.sessions, e.patient_id, e.column_name AS "column", e.value, f.lower, f.upper
FROM episode_vals e JOIN fences f USING (column_name)
WHERE e.value < f.lower OR e.value > f.upper
"""

# Thirty equal-width bins of sessions, the largest value in the last bin.
SESSIONS_HISTOGRAM_SQL = f"""
WITH {EPISODES_CTE},
rng AS (
  SELECT CASE WHEN min(sessions) = max(sessions) THEN min(sessions) - 0.5 ELSE min(sessions) END AS lo,
         CASE WHEN min(sessions) = max(sessions) THEN max(sessions) + 0.5 ELSE max(sessions) END AS hi
  FROM collapsed
),
grid AS (
  SELECT g.i::INTEGER AS bin, r.lo + (g.i - 1) * ((r.hi - r.lo) / 30.0) AS lower,
         r.lo + g.i * ((r.hi - r.lo) / 30.0) AS upper
  FROM rng r, generate_series(1, 30) AS g(i) WHERE r.lo IS NOT NULL
)
SELECT g.bin, g.lower, g.upper,
       (SELECT count(*) FROM collapsed e
        WHERE e.sessions >= g.lower AND (e.sessions < g.upper OR g.bin = 30)) AS n
FROM grid g
"""

# Episode keys with more distinct diagnoses than each threshold, and their rows.
CONFLICT_SUMMARY_SQL = f"""
WITH cleaned AS ({CLEAN_RECORDS_SQL}),
per_key AS (
  SELECT count(DISTINCT diagnoses) AS n_distinct, count(*) AS n_rows FROM cleaned
  WHERE patient_id IS NOT NULL AND treatment IS NOT NULL AND sessions IS NOT NULL
  GROUP BY patient_id, treatment, sessions
)
SELECT t.threshold::INTEGER AS threshold, count(p.n_rows) AS n_keys,
       coalesce(sum(p.n_rows), 0)::BIGINT AS n_rows
FROM (VALUES (0), (1)) AS t(threshold) LEFT JOIN per_key p ON p.n_distinct > t.threshold
GROUP BY t.threshold
"""

# Counts of the dirty values in the cleaned rows.
QUALITY_REPORT_SQL = f"""
WITH cleaned AS ({CLEAN_RECORDS_SQL}),
c AS (
  SELECT count(*) AS "rows",
         count(*) FILTER (WHERE patient_id IS NULL) AS null_patient_id,
         count(*) FILTER (WHERE treatment IS NULL) AS null_treatment,
         count(*) FILTER (WHERE treatment = '') AS empty_treatment,
         count(*) FILTER (WHERE sessions IS NULL) AS null_sessions,
         count(*) FILTER (WHERE minutes IS NULL) AS null_minutes,
         count(*) FILTER (WHERE age IS NULL) AS null_age,
         count(*) FILTER (WHERE age = 0) AS age_zero,
         count(*) FILTER (WHERE age > 120) AS age_over_120,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM treatment_records)) AS repeated_rows
  FROM cleaned
)
UNPIVOT c ON COLUMNS(*) INTO NAME "check" VALUE n
"""

_SHEET = (
    "patient_id, age, sex, blood_type, nationality, chronic_conditions, department, allergies, "
    "diagnoses, treatment, treatment_duration, body_sites, session_duration"
)

# Current records: the latest revision of each record applied as an upsert.
MERGE_RECORD_REVISIONS_SQL = f"""
WITH recs AS (SELECT DISTINCT * FROM treatment_records),
revs AS (SELECT DISTINCT * FROM record_revisions),
latest AS (
  SELECT * FROM revs
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT r.record_id,
""" + ",\n".join(
    f"       CASE WHEN l.revision_id IS NULL THEN r.{c} ELSE l.{c} END AS {c}"
    for c in [c.strip() for c in _SHEET.split(",")]
) + """,
       r.entered_at, r.exported_at, l.revision_id AS last_revision_id
FROM recs r LEFT JOIN latest l USING (record_id)
WHERE l.change_type IS DISTINCT FROM 'D'
"""

# One-off treatments and diagnoses planned at fifteen sessions relabelled as other.
LUMP_RARE_CATEGORIES_SQL = f"""
WITH {MODEL_GRAIN_CTE},
tc AS (SELECT treatment, count(*) AS n FROM collapsed WHERE treatment IS NOT NULL GROUP BY treatment),
dc AS (SELECT diagnoses, count(*) AS n FROM collapsed WHERE diagnoses IS NOT NULL GROUP BY diagnoses)
SELECT m.patient_id, m.treatment, m.sessions, m.diagnoses,
       CASE WHEN tc.n = 1 AND m.sessions = 15 THEN 'Diğer' ELSE m.treatment END AS treatment_lumped,
       CASE WHEN dc.n = 1 AND m.sessions = 15 THEN 'Diğer' ELSE m.diagnoses END AS diagnoses_lumped
FROM collapsed m LEFT JOIN tc USING (treatment) LEFT JOIN dc USING (diagnoses)
"""

# The six free-text columns of every row, normalised (no words removed).
NORMALIZE_TEXT_COLUMNS_SQL = "SELECT record_id, " + ", ".join(
    f"{_normalize(c)} AS {c}"
    for c in ["treatment", "diagnoses", "body_sites", "department", "allergies", "chronic_conditions"]
) + " FROM treatment_records"


def _modes_by(source: str, key: str, columns: list[str]) -> str:
    """Per ``key``: the most frequent non-null value of each column, ties to the smallest."""
    parts = []
    for c in columns:
        parts.append(
            f"m_{c} AS (SELECT {key}, first({c} ORDER BY n DESC, {c} ASC) AS mode_{c} FROM "
            f"(SELECT {key}, {c}, count(*) AS n FROM {source} WHERE {c} IS NOT NULL GROUP BY ALL) "
            f"GROUP BY {key})"
        )
    return ",\n".join(parts)


_GROUP_FILLED = ["diagnoses", "body_sites", "department"]

# Missing diagnoses, body sites and departments filled with their treatment's mode.
FILL_BY_GROUP_MODE_SQL = f"""
WITH {MODEL_GRAIN_CTE},
{_modes_by("collapsed", "treatment", _GROUP_FILLED)}
SELECT g.patient_id, g.treatment,
""" + ",\n".join(
    f"       coalesce(g.{c}, m_{c}.mode_{c}, 'Bilinmiyor') AS {c}" for c in _GROUP_FILLED
) + "\nFROM collapsed g\n" + "\n".join(
    f"LEFT JOIN m_{c} USING (treatment)" for c in _GROUP_FILLED
) + "\n"

# The episode table rebuilt on the current records after the revision merge.
CURRENT_EPISODE_TABLE_SQL = "WITH " + _collapse(
    _clean_sql(f"({MERGE_RECORD_REVISIONS_SQL})"),
    ["treatment", "sessions", "patient_id"], ["age", "minutes", "n_conditions"],
) + "\nSELECT * FROM collapsed"

# Episodes whose records carry the last discharge form filed on them.
EPISODE_OUTCOME_TABLE_SQL = f"""
WITH forms AS (
  SELECT record_id, arg_max(struct_pack(s := sessions_attended, o := outcome),
                            struct_pack(f := filed_at, d := discharge_id)) AS form
  FROM treatment_discharges GROUP BY record_id
),
widened AS (
  SELECT c.*, form.s AS sessions_attended, form.o AS outcome
  FROM ({CLEAN_RECORDS_SQL}) c LEFT JOIN forms USING (record_id)
  WHERE treatment IS NOT NULL AND sessions IS NOT NULL AND patient_id IS NOT NULL
),
attended AS (
  SELECT treatment, sessions, patient_id, avg(sessions_attended)::DOUBLE AS sessions_attended
  FROM widened GROUP BY ALL
),
outcomes AS (
  SELECT treatment, sessions, patient_id, first(outcome ORDER BY n DESC, outcome) AS outcome
  FROM (SELECT treatment, sessions, patient_id, outcome, count(*) AS n FROM widened
        WHERE outcome IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
),
{EPISODES_CTE}
SELECT collapsed.*, sessions_attended, outcome FROM collapsed
JOIN attended USING (treatment, sessions, patient_id)
LEFT JOIN outcomes USING (treatment, sessions, patient_id)
"""

PLANNED_VS_ATTENDED_SQL = f"""
SELECT treatment, count(*) AS n_episodes, count(sessions_attended) AS n_known,
       avg(sessions) FILTER (WHERE sessions_attended IS NOT NULL) AS planned_mean,
       avg(sessions_attended) AS attended_mean,
       avg((sessions_attended < sessions)::INT) AS share_short
FROM ({EPISODE_OUTCOME_TABLE_SQL}) GROUP BY treatment
"""

# Every pair of frequent conditions held together, against all episodes.
CONDITION_PAIR_EFFECTS_SQL = f"""
WITH {EPISODES_CTE},
held AS (
  SELECT sessions, list_distinct(list_filter(string_split(coalesce(chronic_conditions, ''), ','), lambda t: t <> '')) AS tokens
  FROM collapsed
),
frequent AS (
  SELECT token FROM (SELECT unnest(tokens) AS token FROM held) GROUP BY token HAVING count(*) > 5
),
grouped AS (
  SELECT a.token AS token_a, b.token AS token_b, sessions,
         list_contains(tokens, a.token) AS with_a, list_contains(tokens, b.token) AS with_b
  FROM frequent a JOIN frequent b ON a.token < b.token CROSS JOIN held
),
means AS (
  SELECT token_a, token_b,
         count(*) FILTER (WHERE with_a AND with_b) AS n_both, count(*) FILTER (WHERE with_a AND NOT with_b) AS n_only_a,
         count(*) FILTER (WHERE with_b AND NOT with_a) AS n_only_b, count(*) FILTER (WHERE NOT with_a AND NOT with_b) AS n_neither,
         avg(sessions) FILTER (WHERE with_a AND with_b) AS mean_both, avg(sessions) FILTER (WHERE with_a AND NOT with_b) AS mean_only_a,
         avg(sessions) FILTER (WHERE with_b AND NOT with_a) AS mean_only_b, avg(sessions) FILTER (WHERE NOT with_a AND NOT with_b) AS mean_neither
  FROM grouped GROUP BY ALL
)
SELECT *, mean_both - mean_neither AS effect, mean_both - mean_only_a - mean_only_b + mean_neither AS interaction
FROM means WHERE n_both > 0
"""

# One summary row per treatment, with its count of anomalous episodes.
TREATMENT_PROFILE_SQL = f"""
WITH anomalies AS ({EPISODE_ANOMALIES_SQL}),
{EPISODES_CTE},
per_treatment AS (
  SELECT treatment, count(*) AS n_episodes, count(DISTINCT patient_id) AS n_patients,
         avg(sessions) AS sessions_mean, stddev_samp(sessions) AS sessions_std,
         quantile_cont(sessions, 0.25) AS q1, quantile_cont(sessions, 0.5) AS median,
         quantile_cont(sessions, 0.75) AS q3,
         (count(*) FILTER (WHERE sessions = 15))::DOUBLE / count(*) AS share_15,
         avg(minutes) AS minutes_mean
  FROM collapsed GROUP BY treatment
),
flagged AS (SELECT treatment, count(*) AS n FROM anomalies GROUP BY treatment)
SELECT p.*, CASE WHEN p.n_episodes > 10 THEN coalesce(f.n, 0) END AS n_anomalies
FROM per_treatment p LEFT JOIN flagged f USING (treatment)
"""

_PREP_NORMALIZED = ["diagnoses", "body_sites", "department", "allergies", "chronic_conditions"]

# The model table: sentinels, lumping, normalisation and group-mode filling, in that order.
PREPARE_MODEL_TABLE_SQL = f"""
WITH {MODEL_GRAIN_CTE},
s1 AS (SELECT * REPLACE (coalesce(chronic_conditions, 'Bilinmiyor') AS chronic_conditions,
                          coalesce(allergies, 'Bilinmiyor') AS allergies),
              treatment AS treatment_key
       FROM collapsed),
tc AS (SELECT treatment, count(*) AS n FROM s1 WHERE treatment IS NOT NULL GROUP BY treatment),
s2 AS (SELECT s1.* REPLACE (CASE WHEN tc.n = 1 AND s1.sessions = 15 THEN 'Diğer'
                                 ELSE s1.treatment END AS treatment)
       FROM s1 LEFT JOIN tc USING (treatment)),
dc AS (SELECT diagnoses, count(*) AS n FROM s2 WHERE diagnoses IS NOT NULL GROUP BY diagnoses),
s3 AS (SELECT s2.* REPLACE (CASE WHEN dc.n = 1 AND s2.sessions = 15 THEN 'Diğer'
                                 ELSE s2.diagnoses END AS diagnoses)
       FROM s2 LEFT JOIN dc USING (diagnoses)),
s4 AS (SELECT * REPLACE ({", ".join(f"{_normalize(c)} AS {c}" for c in _PREP_NORMALIZED)}) FROM s3),
{_modes_by("s4", "treatment", _GROUP_FILLED)}
SELECT s4.patient_id, s4.treatment_key, s4.treatment, s4.sessions, s4.age, s4.minutes,
       s4.n_conditions,
""" + ",\n".join(
    f"       coalesce(s4.{c}, m_{c}.mode_{c}, 'Bilinmiyor') AS {c}" for c in _GROUP_FILLED
) + """,
       s4.allergies, s4.chronic_conditions
FROM s4
""" + "\n".join(f"LEFT JOIN m_{c} USING (treatment)" for c in _GROUP_FILLED) + """
WHERE s4.sessions IS NOT NULL
"""

# Row count, distinct patients and mean sessions per cleaned treatment.
STREAM_TREATMENT_STATS_SQL = f"""
WITH cleaned AS ({CLEAN_RECORDS_SQL})
SELECT treatment, count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients,
       avg(sessions) AS sessions_mean
FROM cleaned WHERE treatment IS NOT NULL GROUP BY treatment
"""

# Box-plot numbers of sessions overall and per age band, sex, department and blood type.
BOX_STATS_SESSIONS_SQL = f"""
WITH {EPISODES_CTE},
banded AS (SELECT *, ({_AGE_BAND_CASE})::INTEGER AS band_order FROM collapsed),
labelled AS (SELECT b.*, l.age_band FROM banded b LEFT JOIN {_AGE_BAND_LABELS} USING (band_order)),
grouped AS (
  SELECT 'all' AS grouping, 'all' AS grp, sessions AS v FROM labelled
  UNION ALL SELECT 'age_band', age_band, sessions FROM labelled WHERE age_band IS NOT NULL
  UNION ALL SELECT 'sex', sex, sessions FROM labelled WHERE sex IS NOT NULL
  UNION ALL SELECT 'department', coalesce(department, 'Bilinmiyor'), sessions FROM labelled
  UNION ALL SELECT 'blood_type', blood_type, sessions FROM labelled WHERE blood_type IS NOT NULL
),
quart AS (
  SELECT grouping, grp, count(*) AS n, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM grouped GROUP BY grouping, grp
),
fenced AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM quart)
SELECT f.grouping, f.grp, f.n, f.q1, f.median, f.q3,
       min(g.v) FILTER (WHERE g.v >= f.lo) AS whisker_low,
       max(g.v) FILTER (WHERE g.v <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE g.v < f.lo OR g.v > f.hi) AS n_beyond
FROM fenced f JOIN grouped g USING (grouping, grp)
GROUP BY f.grouping, f.grp, f.n, f.q1, f.median, f.q3
"""

# Episode counts per distinct (x, sessions) point, x being age or minutes.
SCATTER_POINTS_SQL = f"""
WITH {EPISODES_CTE}
SELECT 'age' AS pair, age::DOUBLE AS x, sessions AS y, count(*) AS n
FROM collapsed WHERE age IS NOT NULL GROUP BY age, sessions
UNION ALL
SELECT 'minutes', minutes::DOUBLE, sessions, count(*)
FROM collapsed WHERE minutes IS NOT NULL GROUP BY minutes, sessions
"""

_CORRELATED = ["age", "minutes", "n_conditions", "sessions"]

# Pearson correlations of every ordered pair over episodes where both values are present.
CORRELATION_MATRIX_SQL = f"""
WITH {EPISODES_CTE}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, n,
       CASE WHEN n < 2 OR va = 0 OR vb = 0 THEN NULL {"WHEN TRUE THEN 1.0 " if a == b else ""}ELSE r END AS r
FROM (SELECT count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
             var_pop({a}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS va,
             var_pop({b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS vb,
             corr({a}, {b}) AS r
      FROM collapsed)"""
    for a in _CORRELATED for b in _CORRELATED
) + "\n"

# Gaussian kernel density of sessions on 200 points, with Scott's bandwidth.
SESSIONS_DENSITY_SQL = f"""
WITH {EPISODES_CTE},
st AS (SELECT count(*)::DOUBLE AS n, stddev_samp(sessions) AS s, min(sessions) AS lo,
              max(sessions) AS hi FROM collapsed),
par AS (SELECT n, s * pow(n, -0.2) AS h, lo, hi FROM st WHERE n >= 2 AND s > 0),
grid AS (SELECT g.j::INTEGER AS point, p.lo + g.j * ((p.hi - p.lo) / 199.0) AS x, p.n, p.h, p.lo, p.hi
         FROM par p, generate_series(0, 199) AS g(j)),
dens AS (
  SELECT g.point, g.x, g.n, g.h, g.lo, g.hi,
         sum(exp(-pow((g.x - e.sessions) / g.h, 2) / 2.0)) / (g.n * g.h * sqrt(2 * pi())) AS density
  FROM grid g, collapsed e GROUP BY g.point, g.x, g.n, g.h, g.lo, g.hi
)
SELECT point, x, density, density * n * (hi - lo) / 30.0 AS scaled, h AS bandwidth FROM dens
"""

# Per condition count: a kernel density of sessions on 100 points and the quartiles.
VIOLIN_BY_CONDITION_COUNT_SQL = f"""
WITH {EPISODES_CTE},
st AS (
  SELECT n_conditions, count(*) AS n, stddev_samp(sessions) AS s, min(sessions) AS lo,
         max(sessions) AS hi, quantile_cont(sessions, 0.25) AS q1,
         quantile_cont(sessions, 0.5) AS median, quantile_cont(sessions, 0.75) AS q3
  FROM collapsed GROUP BY n_conditions
),
par AS (
  SELECT *, s * pow(n::DOUBLE, -0.2) AS h FROM st WHERE n >= 2 AND s > 0
),
grid AS (
  SELECT p.*, g.j::INTEGER AS point,
         (p.lo - 2.0 * p.h) + g.j * (((p.hi + 2.0 * p.h) - (p.lo - 2.0 * p.h)) / 99.0) AS x
  FROM par p, generate_series(0, 99) AS g(j)
)
SELECT g.n_conditions, g.point, g.x,
       sum(exp(-pow((g.x - e.sessions) / g.h, 2) / 2.0)) / (g.n * g.h * sqrt(2 * pi())) AS density,
       g.n, g.h AS bandwidth, g.q1, g.median, g.q3
FROM grid g JOIN collapsed e USING (n_conditions)
GROUP BY g.n_conditions, g.point, g.x, g.n, g.h, g.q1, g.median, g.q3
"""

# Indicator rows of chronic-condition tokens against the sorted token vocabulary.
MULTI_HOT_CONDITIONS_SQL = f"""
WITH {EPISODES_CTE},
held AS (
  SELECT DISTINCT treatment, sessions, patient_id, token FROM (
    SELECT treatment, sessions, patient_id, unnest(string_split(chronic_conditions, ',')) AS token
    FROM collapsed WHERE chronic_conditions IS NOT NULL
  ) WHERE token <> ''
),
vocabulary AS (
  SELECT token, (row_number() OVER (ORDER BY token) - 1)::INTEGER AS token_index
  FROM (SELECT DISTINCT token FROM held)
)
SELECT h.treatment, h.sessions, h.patient_id, h.token, v.token_index
FROM held h JOIN vocabulary v USING (token)
"""

# Each export column's position, Spark SQL type name, row count and non-null count.
PROFILE_COLUMNS_SQL = """
WITH nn AS (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM treatment_records) ON COLUMNS(*)
  INTO NAME column_name VALUE non_null
),
cols AS (SELECT column_name, ordinal_position, data_type FROM information_schema.columns
         WHERE table_name = 'treatment_records')
SELECT c.column_name AS "column", c.ordinal_position::INTEGER AS position,
       CASE WHEN c.data_type = 'BIGINT' THEN 'bigint' WHEN c.data_type = 'INTEGER' THEN 'int'
            WHEN c.data_type = 'VARCHAR' THEN 'string' WHEN c.data_type = 'DOUBLE' THEN 'double'
            WHEN c.data_type = 'BOOLEAN' THEN 'boolean' WHEN c.data_type = 'BLOB' THEN 'binary'
            WHEN c.data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(c.data_type) END AS type,
       (SELECT count(*) FROM treatment_records) AS "rows", n.non_null
FROM cols c JOIN nn n USING (column_name)
"""
