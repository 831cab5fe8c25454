"""DuckDB reference SQL for the survey queries."""

_CELLS_CTE = r"""
header AS (
    SELECT line_no AS header_no, string_split(line, ',') AS names
    FROM survey_lines ORDER BY line_no LIMIT 1),
header_columns AS (
    SELECT column_no, name,
           CASE WHEN column_no = 0 THEN NULL
                WHEN regexp_matches(name, '^t(01|03|11|1801|1803)') THEN 'primary_needs'
                WHEN regexp_matches(name, '^t(05|1805)') THEN 'work'
                WHEN regexp_matches(name, '^t(0[2-9]|1[0-68])') THEN 'other' END AS family
    FROM (SELECT unnest(names) AS name, unnest(range(len(names))) AS column_no FROM header)),
respondents AS (
    SELECT line_no, string_split(line, ',') AS fields
    FROM survey_lines JOIN header ON line_no > header_no
    WHERE len(string_split(line, ',')) = len(names)
      AND regexp_full_match(line, '[^,]*(,[+-]?[0-9]+(\.[0-9]+)?)*')),
cells AS (
    SELECT line_no, case_id, column_no, name, family, if(column_no > 0, cell, NULL) AS cell
    FROM (SELECT line_no, fields[1] AS case_id, unnest(fields) AS cell,
                 unnest(range(len(fields))) AS column_no FROM respondents)
    JOIN header_columns USING (column_no))
"""

_ACTIVITY_FAMILIES = ("primary_needs", "work", "other")

_MINUTES_EXPRS = ", ".join(
    f"coalesce(sum(cell::DECIMAL(38, 12)) FILTER (family = '{name}'), 0) AS {name}"
    for name in _ACTIVITY_FAMILIES
)
_SURVEY_CODE_EXPRS = ", ".join(
    f"arg_min(cell::DOUBLE, column_no) FILTER (name = '{name}') AS {name}"
    for name in ("telfs", "tesex", "teage")
)
_RESPONDENTS_CTE = f"""{_CELLS_CTE},
described AS (
    SELECT *, if(trunc(telfs) IN (1, 2), 'working', 'not working') AS working,
           if(trunc(tesex) = 1, 'male', 'female') AS sex,
           CASE WHEN trunc(teage) BETWEEN 15 AND 22 THEN 'young'
                WHEN trunc(teage) BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age
    FROM (SELECT line_no, case_id, {_SURVEY_CODE_EXPRS}, {_MINUTES_EXPRS} FROM cells GROUP BY 1, 2))
"""
_HOURS_EXPRS = ", ".join(
    f"{name}::DOUBLE / 60 AS {name}" for name in _ACTIVITY_FAMILIES
)
_MEAN_HOURS_EXPRS = ", ".join(
    f"sign(sum({name})) * (floor(abs(sum({name})) + 3 * count(*))::HUGEINT // (6 * count(*))) / 10"
    f" AS {name}"
    for name in _ACTIVITY_FAMILIES
)

COLUMN_PROFILE = f"""
WITH {_CELLS_CTE}
SELECT column_no::INT AS column_no, name AS column_name,
       if(column_no = 0, 'string', 'double') AS data_type, count(line_no) AS respondents,
       sum(cell::DOUBLE) AS total, min(cell::DOUBLE) AS smallest, max(cell::DOUBLE) AS largest
FROM header_columns LEFT JOIN cells USING (column_no, name) GROUP BY column_no, name
"""

ACTIVITIES = f"""
WITH {_CELLS_CTE}
SELECT line_no, name AS activity, case_id, family, cell::DOUBLE AS minutes
FROM cells WHERE family IS NOT NULL AND cell::DOUBLE != 0
"""

FAMILY_HOURS = f"WITH {_RESPONDENTS_CTE} SELECT line_no, {_HOURS_EXPRS} FROM described"

COHORT_LABELS = (
    f"WITH {_RESPONDENTS_CTE} SELECT line_no, working, sex, age FROM described"
)

RESPONDENT_SUMMARY = f"""
WITH {_RESPONDENTS_CTE}
SELECT line_no, case_id, working, sex, age, {_HOURS_EXPRS} FROM described WHERE telfs <= 4
"""

SUMMARY_RECORDS = f"SELECT * EXCLUDE (line_no, case_id) FROM ({RESPONDENT_SUMMARY})"

COHORT_MEANS = f"""
WITH {_RESPONDENTS_CTE}
SELECT working, sex, age, {_MEAN_HOURS_EXPRS} FROM described WHERE telfs <= 4 GROUP BY 1, 2, 3
"""

RANKED_COHORT_MEANS = f"""
SELECT *, row_number() OVER (ORDER BY working, sex, age)::INT AS rank FROM ({COHORT_MEANS})
"""
