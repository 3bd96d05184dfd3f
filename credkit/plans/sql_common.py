"""Reference SQL shared by the jobs' own SQL checks.

These statements state, in plain DuckDB SQL over the raw tables (registered
as views under their table names), what several jobs compute. Tests compare
each job with its statement.
"""

APPLICATION_COLUMN_LIST = (
    "ID, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL, NAME_INCOME_TYPE, "
    "NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, DAYS_BIRTH, DAYS_EMPLOYED, FLAG_MOBIL, "
    "FLAG_WORK_PHONE, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS"
)

# The application-credit join: ID, the 17 attributes, MONTHS_BALANCE, STATUS.
JOINED_CTE = """joined AS (
  SELECT a.ID, a.CODE_GENDER, a.FLAG_OWN_CAR, a.FLAG_OWN_REALTY, a.CNT_CHILDREN, a.AMT_INCOME_TOTAL,
         a.NAME_INCOME_TYPE, a.NAME_EDUCATION_TYPE, a.NAME_FAMILY_STATUS, a.NAME_HOUSING_TYPE,
         a.DAYS_BIRTH, a.DAYS_EMPLOYED, a.FLAG_MOBIL, a.FLAG_WORK_PHONE, a.FLAG_PHONE, a.FLAG_EMAIL,
         a.OCCUPATION_TYPE, a.CNT_FAM_MEMBERS, c.MONTHS_BALANCE, c.STATUS
  FROM application_record a JOIN credit_record c ON a.ID = c.ID
)"""

# Status codes ranked by joined row count, ties by text, and the derived label.
LABELLED_CTE = (
    JOINED_CTE
    + """,
status_codes AS (
  SELECT STATUS, CAST(row_number() OVER (ORDER BY count(*) DESC, STATUS) - 1 AS INTEGER) AS status_code
  FROM joined WHERE STATUS IS NOT NULL GROUP BY STATUS
),
labelled AS (
  SELECT j.*, s.status_code, CASE WHEN s.status_code <= 1 THEN 1 ELSE 0 END AS label
  FROM joined j JOIN status_codes s ON j.STATUS = s.STATUS
)"""
)

# Labelled rows scored with the fixed rule (2 for ID mod 97 = 0, else income >= 150000).
SCORED_CTE = (
    LABELLED_CTE
    + """,
scored AS (
  SELECT *, CASE WHEN ID % 97 = 0 THEN 2
                 WHEN AMT_INCOME_TOTAL IS NOT NULL AND NOT isnan(AMT_INCOME_TOTAL)
                      AND AMT_INCOME_TOTAL >= 150000 THEN 1
                 ELSE 0 END AS prediction
  FROM labelled
)"""
)

# The join order used by the split: ID, month descending, then every other column.
JOINED_ORDER_SQL = (
    "ID ASC NULLS FIRST, MONTHS_BALANCE DESC NULLS LAST, CODE_GENDER ASC NULLS FIRST, "
    "FLAG_OWN_CAR ASC NULLS FIRST, FLAG_OWN_REALTY ASC NULLS FIRST, CNT_CHILDREN ASC NULLS FIRST, "
    "AMT_INCOME_TOTAL ASC NULLS FIRST, NAME_INCOME_TYPE ASC NULLS FIRST, NAME_EDUCATION_TYPE ASC NULLS FIRST, "
    "NAME_FAMILY_STATUS ASC NULLS FIRST, NAME_HOUSING_TYPE ASC NULLS FIRST, DAYS_BIRTH ASC NULLS FIRST, "
    "DAYS_EMPLOYED ASC NULLS FIRST, FLAG_MOBIL ASC NULLS FIRST, FLAG_WORK_PHONE ASC NULLS FIRST, "
    "FLAG_PHONE ASC NULLS FIRST, FLAG_EMAIL ASC NULLS FIRST, OCCUPATION_TYPE ASC NULLS FIRST, "
    "CNT_FAM_MEMBERS ASC NULLS FIRST, STATUS ASC NULLS FIRST"
)

# The joined rows with SPLIT: the first floor((8n + 5) / 10) rows in the join order are train.
SPLIT_CTE = (
    JOINED_CTE
    + f""",
numbered AS (
  SELECT *, row_number() OVER (ORDER BY {JOINED_ORDER_SQL}) AS rn, count(*) OVER () AS n_all FROM joined
),
split AS (
  SELECT * EXCLUDE (rn, n_all),
         CASE WHEN rn <= (8 * n_all + 5) // 10 THEN 'train' ELSE 'test' END AS SPLIT
  FROM numbered
)"""
)
