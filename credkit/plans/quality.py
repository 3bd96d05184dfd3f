"""Cleaning and validation jobs for the raw application and credit tables.

Every job groups by its natural key with map-side partial aggregation first,
so a hot key (a bulk test account may hold a large share of the credit rows,
mostly verbatim repeats) is reduced to a few rows per partition before any
shuffle; no job collects a key's rows into one list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credkit.functions.columns import DIGIT_STATUS_CODES, VALID_STATUS_CODES, is_number, normalized_status, normalized_text, whole_seconds_between
from credkit.sources.storage import new_run_dir, write_output, write_tables
from credkit.sources.tables import (
    APPLICATION_ATTRIBUTES,
    APPLICATION_COLUMNS,
    applications,
    credit_records,
    read_table,
)

_VALID_SQL = ", ".join(f"'{c}'" for c in VALID_STATUS_CODES)


# ---------------------------------------------------------------- credit records


def dedupe_credit(credit: DataFrame) -> DataFrame:
    """One row per distinct (ID, MONTHS_BALANCE, STATUS) with n_copies and a conflict flag."""
    combos = credit.groupBy("ID", "MONTHS_BALANCE", "STATUS").agg(F.count(F.lit(1)).alias("n_copies"))
    per_pair = combos.groupBy("ID", "MONTHS_BALANCE").agg(F.count(F.lit(1)).alias("_n_status"))
    return combos.join(per_pair, ["ID", "MONTHS_BALANCE"]).select(
        "ID", "MONTHS_BALANCE", "STATUS", F.col("n_copies").cast("long"), (F.col("_n_status") >= 2).alias("conflicting")
    )


def dedupe_credit_records(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Verbatim repeats of monthly credit rows collapsed, with conflicting months marked; the table is written."""
    out = output_dir or new_run_dir(spark, "dedupe_credit_records")
    write_output(dedupe_credit(credit_records(spark, data_dir)), out)
    return spark.read.parquet(out)


DEDUPE_CREDIT_RECORDS_SQL = """WITH combos AS (
  SELECT ID, MONTHS_BALANCE, STATUS, count(*) AS n_copies FROM credit_record GROUP BY ID, MONTHS_BALANCE, STATUS
)
SELECT ID, MONTHS_BALANCE, STATUS, n_copies,
       count(*) OVER (PARTITION BY ID, MONTHS_BALANCE) >= 2 AS conflicting
FROM combos"""


def status_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly credit rows by month and normalized status ('INVALID' for bad codes), with each month's share."""
    credit = credit_records(spark, data_dir).where(F.col("MONTHS_BALANCE") <= 0)
    status = F.coalesce(normalized_status("STATUS"), F.lit("INVALID"))
    counts = credit.groupBy("MONTHS_BALANCE", status.alias("status")).agg(F.count(F.lit(1)).alias("n"))
    per_month = counts.groupBy("MONTHS_BALANCE").agg(F.sum("n").alias("_month"))
    return counts.join(per_month, "MONTHS_BALANCE").select(
        "MONTHS_BALANCE", "status", "n", (F.col("n") / F.col("_month")).alias("share")
    )


STATUS_MIX_BY_MONTH_SQL = f"""WITH c AS (
  SELECT MONTHS_BALANCE, CASE WHEN upper(trim(STATUS)) IN ({_VALID_SQL}) THEN upper(trim(STATUS)) ELSE 'INVALID' END AS status
  FROM credit_record WHERE MONTHS_BALANCE <= 0
), g AS (SELECT MONTHS_BALANCE, status, count(*) AS n FROM c GROUP BY MONTHS_BALANCE, status)
SELECT MONTHS_BALANCE, status, n, n / sum(n) OVER (PARTITION BY MONTHS_BALANCE) AS share FROM g"""


def account_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: months covered, first and last month, worst delinquency and paid-off / no-loan months."""
    credit = credit_records(spark, data_dir)
    valid = credit.select("ID", "MONTHS_BALANCE", normalized_status("STATUS").alias("s")).where(
        F.col("s").isNotNull() & (F.col("MONTHS_BALANCE") <= 0)
    )
    per_month = valid.groupBy("ID", "MONTHS_BALANCE").agg(
        F.max(F.when(F.col("s").isin(*DIGIT_STATUS_CODES), F.col("s").cast("int"))).alias("worst"),
        F.max(F.when(F.col("s") == "C", 1).otherwise(0)).alias("paid"),
        F.max(F.when(F.col("s") == "X", 1).otherwise(0)).alias("none"),
    )
    return per_month.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.min("MONTHS_BALANCE").alias("first_month"),
        F.max("MONTHS_BALANCE").alias("last_month"),
        F.max("worst").cast("int").alias("worst_code"),
        F.sum("paid").cast("long").alias("n_paid_off"),
        F.sum("none").cast("long").alias("n_no_loan"),
    )


ACCOUNT_STATUS_SUMMARY_SQL = f"""WITH v AS (
  SELECT DISTINCT ID, MONTHS_BALANCE, upper(trim(STATUS)) AS s FROM credit_record
  WHERE upper(trim(STATUS)) IN ({_VALID_SQL}) AND MONTHS_BALANCE <= 0
)
SELECT ID, count(DISTINCT MONTHS_BALANCE) AS n_months, min(MONTHS_BALANCE) AS first_month, max(MONTHS_BALANCE) AS last_month,
       CAST(max(CASE WHEN s IN ('0','1','2','3','4','5') THEN CAST(s AS INTEGER) END) AS INTEGER) AS worst_code,
       count(DISTINCT CASE WHEN s = 'C' THEN MONTHS_BALANCE END) AS n_paid_off,
       count(DISTINCT CASE WHEN s = 'X' THEN MONTHS_BALANCE END) AS n_no_loan
FROM v GROUP BY ID"""


BAD_STATUS_CODES = ["2", "3", "4", "5"]  # 60 or more days past due
_BAD_SQL = ", ".join(f"'{c}'" for c in BAD_STATUS_CODES)


def monthly_outcomes(credit: DataFrame) -> DataFrame:
    """One row per applicant and month with a valid status: ID, MONTHS_BALANCE, bad (1 if 60 or more days past due)."""
    status = normalized_status("STATUS")
    known = credit.where(status.isNotNull() & (F.col("MONTHS_BALANCE") <= 0))
    bad = F.max(F.when(status.isin(*BAD_STATUS_CODES), 1).otherwise(0)).alias("bad")
    return known.groupBy("ID", "MONTHS_BALANCE").agg(bad)


def applicant_bad_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each applicant was ever 60 or more days past due; applicants without a valid month have no row."""
    outcomes = monthly_outcomes(credit_records(spark, data_dir))
    return outcomes.groupBy("ID").agg(F.max("bad").alias("bad_flag"))


APPLICANT_BAD_FLAG_SQL = f"""SELECT ID, CAST(max(CASE WHEN upper(trim(STATUS)) IN ({_BAD_SQL}) THEN 1 ELSE 0 END) AS INTEGER) AS bad_flag
FROM credit_record WHERE upper(trim(STATUS)) IN ({_VALID_SQL}) AND MONTHS_BALANCE <= 0 GROUP BY ID"""


def vintages(credit: DataFrame, months: int = 12) -> DataFrame:
    """Applicants by first month on record, and how many went bad within ``months`` of it."""
    bad_month = F.min(F.when(F.col("bad") == 1, F.col("MONTHS_BALANCE"))).alias("bad_month")
    per_id = monthly_outcomes(credit).groupBy("ID").agg(F.min("MONTHS_BALANCE").alias("first_month"), bad_month)
    early = F.when(F.col("bad_month") <= F.col("first_month") + months, 1).otherwise(0)
    counts = per_id.groupBy("first_month").agg(F.count(F.lit(1)).alias("n_applicants"), F.sum(early).alias("n_bad"))
    return counts.withColumn("bad_share", F.col("n_bad") / F.col("n_applicants"))


def vintage_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of applicants 60 or more days past due within 12 months, by month of first credit record."""
    return vintages(credit_records(spark, data_dir))


VINTAGE_DELINQUENCY_SQL = f"""WITH v AS (
  SELECT ID, MONTHS_BALANCE AS m, upper(trim(STATUS)) IN ({_BAD_SQL}) AS bad FROM credit_record
  WHERE upper(trim(STATUS)) IN ({_VALID_SQL}) AND MONTHS_BALANCE <= 0
), f AS (SELECT ID, min(m) AS first_month FROM v GROUP BY ID),
b AS (
  SELECT f.ID, first_month, EXISTS (SELECT 1 FROM v WHERE v.ID IS NOT DISTINCT FROM f.ID AND v.bad AND v.m <= first_month + 12) AS bad FROM f
)
SELECT first_month, count(*) AS n_applicants, count(*) FILTER (WHERE bad) AS n_bad, count(*) FILTER (WHERE bad) / count(*) AS bad_share
FROM b GROUP BY first_month"""


def roll_rates(credit: DataFrame) -> DataFrame:
    """How often a status is followed by each status in the next month, and the share of each among its successors.

    Months without a valid status, and months with several different ones, have
    no status; nothing is counted across them.
    """
    status = normalized_status("STATUS")
    known = credit.where(status.isNotNull() & (F.col("MONTHS_BALANCE") <= 0))
    months = known.groupBy("ID", "MONTHS_BALANCE").agg(F.min(status).alias("status"), F.max(status).alias("other"))
    # At most one row per month is left of an applicant, however many were reported.
    by_month = Window.partitionBy("ID").orderBy("MONTHS_BALANCE")
    clear = F.when(F.col("status") == F.col("other"), F.col("status"))
    steps = months.select(
        clear.alias("from_status"),
        F.lead(clear).over(by_month).alias("to_status"),
        (F.lead("MONTHS_BALANCE").over(by_month) - F.col("MONTHS_BALANCE")).alias("gap"),
    )
    steps = steps.where("gap = 1 AND from_status IS NOT NULL AND to_status IS NOT NULL")
    counts = steps.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))
    # One row per pair of status codes.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("from_status")))


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-month moves between repayment statuses: how often arrears worsen, stay or are cured."""
    return roll_rates(credit_records(spark, data_dir))


STATUS_ROLL_RATES_SQL = f"""WITH v AS (
  SELECT ID, MONTHS_BALANCE AS m, min(upper(trim(STATUS))) AS s FROM credit_record
  WHERE upper(trim(STATUS)) IN ({_VALID_SQL}) AND MONTHS_BALANCE <= 0
  GROUP BY ID, MONTHS_BALANCE HAVING count(DISTINCT upper(trim(STATUS))) = 1
), g AS (
  SELECT a.s AS from_status, b.s AS to_status, count(*) AS n FROM v a JOIN v b ON a.ID = b.ID AND b.m = a.m + 1 GROUP BY ALL
)
SELECT from_status, to_status, n, n / sum(n) OVER (PARTITION BY from_status) AS share FROM g"""


def late_periods(credit: DataFrame) -> DataFrame:
    """Each longest run of consecutive months in which an applicant was 30 or more days past due.

    A month without a valid status ends a run. outcome is 'cured' if the next
    month has a valid status, 'open' if no later month has, else 'unknown'.
    """
    status = normalized_status("STATUS")
    known = credit.where(status.isNotNull() & (F.col("MONTHS_BALANCE") <= 0))
    worst = F.max(F.when(status.isin(*DIGIT_STATUS_CODES), status.cast("int"))).alias("worst")
    # At most one row per month is left of an applicant, however many were reported.
    months = known.groupBy("ID", "MONTHS_BALANCE").agg(worst)
    by_month = Window.partitionBy("ID").orderBy("MONTHS_BALANCE")
    late = months.withColumn("next_month", F.lead("MONTHS_BALANCE").over(by_month)).where("worst >= 1")
    # Consecutive months keep their distance from their place among the late ones.
    runs = late.withColumn("run", F.col("MONTHS_BALANCE") - F.row_number().over(by_month))
    periods = runs.groupBy("ID", "run").agg(
        F.min("MONTHS_BALANCE").alias("first_month"),
        F.max("MONTHS_BALANCE").alias("last_month"),
        F.count(F.lit(1)).alias("n_months"),
        F.max("worst").alias("worst_code"),
        F.max_by("next_month", "MONTHS_BALANCE").alias("next_month"),
    )
    cured = F.when(F.col("next_month").isNull(), "open").when(F.col("next_month") == F.col("last_month") + 1, "cured").otherwise("unknown")
    return periods.withColumn("outcome", cured).drop("run", "next_month")


def arrears_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken period of an applicant in arrears, how bad it got and whether it was cured."""
    return late_periods(credit_records(spark, data_dir))


ARREARS_EPISODES_SQL = f"""WITH v AS (
  SELECT ID, MONTHS_BALANCE AS m, max(TRY_CAST(upper(trim(STATUS)) AS INTEGER)) AS worst FROM credit_record
  WHERE upper(trim(STATUS)) IN ({_VALID_SQL}) AND MONTHS_BALANCE <= 0 GROUP BY ALL
), late AS (SELECT * FROM v WHERE worst >= 1),
firsts AS (SELECT a.ID, a.m FROM late a ANTI JOIN late b ON a.ID = b.ID AND b.m = a.m - 1),
lasts AS (SELECT a.ID, a.m FROM late a ANTI JOIN late b ON a.ID = b.ID AND b.m = a.m + 1),
spans AS (SELECT f.ID, f.m AS first_month, min(l.m) AS last_month FROM firsts f JOIN lasts l ON f.ID = l.ID AND l.m >= f.m GROUP BY ALL)
SELECT s.ID, first_month, last_month, CAST(last_month - first_month + 1 AS BIGINT) AS n_months,
       (SELECT max(worst) FROM late WHERE late.ID = s.ID AND late.m BETWEEN first_month AND last_month) AS worst_code,
       CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.ID = s.ID AND v.m = last_month + 1) THEN 'cured'
            WHEN NOT EXISTS (SELECT 1 FROM v WHERE v.ID = s.ID AND v.m > last_month) THEN 'open' ELSE 'unknown' END AS outcome
FROM spans s"""


def credit_violations(credit: DataFrame, apps: DataFrame) -> DataFrame:
    """(ID, MONTHS_BALANCE, rule, n) for every rule an applicant-month breaks."""
    s = normalized_status("STATUS")
    norm = normalized_text("STATUS")
    pairs = credit.groupBy("ID", "MONTHS_BALANCE").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(s.isNull(), 1).otherwise(0)).alias("n_bad_status"),
        F.min(norm).alias("lo"),
        F.max(norm).alias("hi"),
        F.count(norm).alias("n_nonnull"),
    )
    known = apps.where(F.col("ID").isNotNull()).select("ID").distinct().withColumn("_known", F.lit(True))
    pairs = pairs.join(known, "ID", "left")
    conflict = (F.col("lo") != F.col("hi")) | ((F.col("n_nonnull") > 0) & (F.col("n_nonnull") < F.col("n_rows")))
    checks = [
        ("status", F.col("n_bad_status") > 0, F.col("n_bad_status")),
        ("month", F.col("MONTHS_BALANCE") > 0, F.col("n_rows")),
        ("conflict", conflict, F.col("n_rows")),
        ("repeat", F.col("n_rows") > 1, F.col("n_rows")),
        ("orphan", F.col("_known").isNull(), F.col("n_rows")),
    ]
    broken = F.array(
        *[F.when(cond, F.struct(F.lit(name).alias("rule"), n.cast("long").alias("n"))) for name, cond, n in checks]
    )
    return (
        pairs.select("ID", "MONTHS_BALANCE", F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("v"))
        .select("ID", "MONTHS_BALANCE", "v.rule", "v.n")
    )


def validate_credit_records(spark: SparkSession, data_dir: str, output_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Rule violations per applicant-month; rows with a bad status or month are quarantined."""
    credit = credit_records(spark, data_dir)
    violations = credit_violations(credit, applications(spark, data_dir))
    out = output_dir or new_run_dir(spark, "validate_credit_records")
    bad = normalized_status("STATUS").isNull() | (F.col("MONTHS_BALANCE") > 0)
    write_tables({"violations": violations, "quarantine": credit.where(bad)}, out, overwrite=overwrite)
    return spark.read.parquet(f"{out}/violations")


VALIDATE_CREDIT_RECORDS_SQL = f"""WITH c AS (
  SELECT ID, MONTHS_BALANCE, upper(trim(STATUS)) AS ns, upper(trim(STATUS)) IN ({_VALID_SQL}) AS ok FROM credit_record
), p AS (
  SELECT ID, MONTHS_BALANCE, count(*) AS n_rows,
         count(*) FILTER (WHERE ok IS NULL OR NOT ok) AS n_bad,
         count(DISTINCT ns) + CASE WHEN count(ns) < count(*) THEN 1 ELSE 0 END AS n_distinct
  FROM c GROUP BY ID, MONTHS_BALANCE
)
SELECT ID, MONTHS_BALANCE, 'status' AS rule, n_bad AS n FROM p WHERE n_bad > 0
UNION ALL SELECT ID, MONTHS_BALANCE, 'month', n_rows FROM p WHERE MONTHS_BALANCE > 0
UNION ALL SELECT ID, MONTHS_BALANCE, 'conflict', n_rows FROM p WHERE n_distinct >= 2
UNION ALL SELECT ID, MONTHS_BALANCE, 'repeat', n_rows FROM p WHERE n_rows > 1
UNION ALL SELECT ID, MONTHS_BALANCE, 'orphan', n_rows FROM p WHERE ID NOT IN (SELECT ID FROM application_record)"""


# ---------------------------------------------------------------- applications


def _row_struct() -> Column:
    return F.struct(*[F.col(c) for c in APPLICATION_COLUMNS])


def application_agreement(apps: DataFrame) -> DataFrame:
    """Per ID: row count and whether all its rows are equal (nulls equal, NaN equal).

    Smallest and largest whole row per ID are equal exactly when the rows
    agree; both are kept in the map-side partial aggregate, so each ID costs
    two rows per partition whatever its volume.
    """
    return apps.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(_row_struct()).alias("lo"),
        F.max(_row_struct()).alias("hi"),
    ).withColumn("agree", F.col("lo").eqNullSafe(F.col("hi")))


def resolve_applications(apps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(resolved rows: one per agreeing ID, quarantined rows: every row of a disagreeing ID)."""
    agreement = application_agreement(apps)
    resolved = agreement.where(F.col("agree")).select("lo.*")
    bad_ids = agreement.where(~F.col("agree")).select("ID")
    quarantined = apps.join(bad_ids, "ID", "left_semi")
    return resolved.select(*APPLICATION_COLUMNS), quarantined


def resolve_duplicate_applications(spark: SparkSession, data_dir: str, output_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """One application row per applicant whose rows agree; IDs with disagreeing rows are quarantined."""
    resolved, quarantined = resolve_applications(applications(spark, data_dir))
    out = output_dir or new_run_dir(spark, "resolve_duplicate_applications")
    write_tables({"resolved": resolved, "quarantine": quarantined}, out, overwrite=overwrite)
    return spark.read.parquet(f"{out}/resolved")


_APP_COLS_SQL = ", ".join(APPLICATION_COLUMNS)
RESOLVE_DUPLICATE_APPLICATIONS_SQL = f"""WITH d AS (SELECT DISTINCT {_APP_COLS_SQL} FROM application_record),
ok AS (SELECT ID FROM d GROUP BY ID HAVING count(*) = 1)
SELECT d.* FROM d JOIN ok USING (ID)"""


def _application_rules() -> list[tuple[str, Column]]:
    def not_in(c: str, allowed: list[str]) -> Column:
        v = normalized_text(c)
        return v.isNull() | ~v.isin(*allowed)

    flags = [F.col(c) for c in ("FLAG_MOBIL", "FLAG_WORK_PHONE", "FLAG_PHONE", "FLAG_EMAIL")]
    bad_flag = F.lit(False)
    for f in flags:
        bad_flag = bad_flag | f.isNull() | ~f.isin(0, 1)
    income, fam = F.col("AMT_INCOME_TOTAL"), F.col("CNT_FAM_MEMBERS")
    employed = F.col("DAYS_EMPLOYED")
    return [
        ("gender", not_in("CODE_GENDER", ["F", "M"])),
        ("own_car", not_in("FLAG_OWN_CAR", ["Y", "N"])),
        ("own_realty", not_in("FLAG_OWN_REALTY", ["Y", "N"])),
        ("children", F.col("CNT_CHILDREN").isNull() | (F.col("CNT_CHILDREN") < 0)),
        ("income", ~is_number(income) | (income <= 0)),
        ("birth", F.col("DAYS_BIRTH").isNull() | (F.col("DAYS_BIRTH") >= 0)),
        ("employed", employed.isNull() | ((employed > 0) & (employed != 999999))),
        ("flags", bad_flag),
        ("family", ~is_number(fam) | (fam < 1)),
    ]


def application_violations(apps: DataFrame) -> DataFrame:
    """(ID, rule, n) for each applicant and broken rule; duplicate_id counts all the ID's rows."""
    rules = _application_rules()
    flagged = apps.select("ID", *[F.when(cond, 1).otherwise(0).alias(f"r_{name}") for name, cond in rules])
    per_id = flagged.groupBy("ID").agg(*[F.sum(f"r_{name}").alias(f"r_{name}") for name, _ in rules])
    agreement = application_agreement(apps).select("ID", "n_rows", "agree")
    per_id = per_id.join(agreement, "ID")
    cells = [F.when(F.col(f"r_{name}") > 0, F.struct(F.lit(name).alias("rule"), F.col(f"r_{name}").cast("long").alias("n"))) for name, _ in rules]
    cells.append(F.when(~F.col("agree"), F.struct(F.lit("duplicate_id").alias("rule"), F.col("n_rows").cast("long").alias("n"))))
    return per_id.select("ID", F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("v")).select(
        "ID", "v.rule", "v.n"
    )


def validate_applications(spark: SparkSession, data_dir: str, output_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Field-rule violations per applicant and rule; rows breaking nothing are written as the clean table."""
    apps = applications(spark, data_dir)
    violations = application_violations(apps)
    out = output_dir or new_run_dir(spark, "validate_applications")
    any_rule = F.lit(False)
    for _, cond in _application_rules():
        any_rule = any_rule | cond
    duplicated = application_agreement(apps).where(~F.col("agree")).select("ID")
    clean = apps.where(~any_rule).join(duplicated, "ID", "left_anti")
    write_tables({"violations": violations, "clean": clean}, out, overwrite=overwrite)
    return spark.read.parquet(f"{out}/violations")


VALIDATE_APPLICATIONS_SQL = f"""WITH r AS (
  SELECT ID,
    CASE WHEN upper(trim(CODE_GENDER)) IN ('F','M') THEN 0 ELSE 1 END AS gender,
    CASE WHEN upper(trim(FLAG_OWN_CAR)) IN ('Y','N') THEN 0 ELSE 1 END AS own_car,
    CASE WHEN upper(trim(FLAG_OWN_REALTY)) IN ('Y','N') THEN 0 ELSE 1 END AS own_realty,
    CASE WHEN CNT_CHILDREN IS NULL OR CNT_CHILDREN < 0 THEN 1 ELSE 0 END AS children,
    CASE WHEN AMT_INCOME_TOTAL IS NULL OR isnan(AMT_INCOME_TOTAL) OR AMT_INCOME_TOTAL <= 0 THEN 1 ELSE 0 END AS income,
    CASE WHEN DAYS_BIRTH IS NULL OR DAYS_BIRTH >= 0 THEN 1 ELSE 0 END AS birth,
    CASE WHEN DAYS_EMPLOYED IS NULL OR (DAYS_EMPLOYED > 0 AND DAYS_EMPLOYED <> 999999) THEN 1 ELSE 0 END AS employed,
    CASE WHEN FLAG_MOBIL IS NULL OR FLAG_MOBIL NOT IN (0, 1) OR FLAG_WORK_PHONE IS NULL OR FLAG_WORK_PHONE NOT IN (0, 1)
              OR FLAG_PHONE IS NULL OR FLAG_PHONE NOT IN (0, 1) OR FLAG_EMAIL IS NULL OR FLAG_EMAIL NOT IN (0, 1) THEN 1 ELSE 0 END AS flags,
    CASE WHEN CNT_FAM_MEMBERS IS NULL OR isnan(CNT_FAM_MEMBERS) OR CNT_FAM_MEMBERS < 1 THEN 1 ELSE 0 END AS family
  FROM application_record
), u AS (
  UNPIVOT r ON gender, own_car, own_realty, children, income, birth, employed, flags, family INTO NAME rule VALUE broken
), d AS (
  SELECT ID FROM (SELECT DISTINCT {_APP_COLS_SQL} FROM application_record) GROUP BY ID HAVING count(*) > 1
)
SELECT ID, rule, CAST(sum(broken) AS BIGINT) AS n FROM u GROUP BY ID, rule HAVING sum(broken) > 0
UNION ALL
SELECT ID, 'duplicate_id', count(*) FROM application_record WHERE ID IN (SELECT ID FROM d) GROUP BY ID"""


def merge_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest upsert or delete per ID to ``target`` (columns of application_record).

    Repeated CHANGE_IDs count once; the winner per ID has the latest
    CHANGED_AT, ties by larger CHANGE_ID. 'U' replaces (or creates) the row,
    'D' removes it; IDs without changes keep their row.
    """
    distinct_changes = changes.dropDuplicates(["CHANGE_ID"])
    latest = distinct_changes.groupBy("ID").agg(
        F.max(F.struct("CHANGED_AT", "CHANGE_ID", F.upper(F.col("OP")).alias("OP"), *APPLICATION_ATTRIBUTES)).alias("w")
    )
    winners = latest.select("ID", "w.*")
    upserts = winners.where(F.col("OP") == "U").select(*APPLICATION_COLUMNS)
    untouched = target.join(winners.select("ID"), "ID", "left_anti")
    return untouched.select(*APPLICATION_COLUMNS).unionByName(upserts)


def upsert_application_changes(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Resolved applications merged with the change feed (latest change per ID wins).

    See :mod:`credkit.plans.changes` for the incremental, restartable form that
    keeps the table in place and records applied change IDs.
    """
    from credkit.plans.changes import ChangeMergedTable

    resolved, _ = resolve_applications(applications(spark, data_dir))
    table = ChangeMergedTable(spark, output_dir or new_run_dir(spark, "upsert_application_changes"))
    table.initialize(resolved)
    table.apply(read_table(spark, data_dir, "application_changes"))
    return table.current()


UPSERT_APPLICATION_CHANGES_SQL = f"""WITH d AS (SELECT DISTINCT {_APP_COLS_SQL} FROM application_record),
resolved AS (SELECT d.* FROM d JOIN (SELECT ID FROM d GROUP BY ID HAVING count(*) = 1) ok USING (ID)),
ch AS (SELECT DISTINCT ON (CHANGE_ID) * FROM application_changes),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY CHANGED_AT DESC, CHANGE_ID DESC) AS rn FROM ch) WHERE rn = 1)
SELECT r.* FROM resolved r WHERE r.ID NOT IN (SELECT ID FROM w)
UNION ALL
SELECT {_APP_COLS_SQL} FROM w WHERE upper(OP) = 'U'"""


# ---------------------------------------------------------------- bureau feed


def first_arrivals(feed: DataFrame) -> DataFrame:
    """One row per EVENT_ID: its columns with INGESTED_AT set to the earliest arrival."""
    cols = ["ID", "MONTHS_BALANCE", "STATUS", "REPORTED_AT", "SOURCE"]
    first = feed.groupBy("EVENT_ID").agg(F.min(F.struct("INGESTED_AT", *cols)).alias("f"))
    return first.select("EVENT_ID", *[F.col(f"f.{c}").alias(c) for c in cols], F.col("f.INGESTED_AT").alias("INGESTED_AT"))


def late_reports(feed: DataFrame, max_delay_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Events whose first arrival came more than ``max_delay_seconds`` after REPORTED_AT."""
    events = first_arrivals(feed).withColumnRenamed("INGESTED_AT", "first_ingested_at")
    delay_micros = F.unix_micros("first_ingested_at") - F.unix_micros("REPORTED_AT")
    late = events.where(F.col("REPORTED_AT").isNotNull() & (delay_micros > F.lit(max_delay_seconds * 1_000_000)))
    return late.select(
        "EVENT_ID",
        "ID",
        "MONTHS_BALANCE",
        "SOURCE",
        "REPORTED_AT",
        "first_ingested_at",
        whole_seconds_between("REPORTED_AT", "first_ingested_at").alias("delay_seconds"),
    )


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau events that first arrived more than seven days after they were reported."""
    return late_reports(read_table(spark, data_dir, "status_feed"))


# Rows sharing an EVENT_ID are one event; its values are those of the earliest arrival.
FIRST_ARRIVALS_CTE = """first_arrivals AS (
  SELECT EVENT_ID, ID, MONTHS_BALANCE, STATUS, REPORTED_AT, INGESTED_AT, SOURCE FROM (
    SELECT *, row_number() OVER (PARTITION BY EVENT_ID ORDER BY INGESTED_AT, ID, MONTHS_BALANCE, STATUS NULLS FIRST,
                                 REPORTED_AT NULLS FIRST, SOURCE) AS rn
    FROM status_feed
  ) WHERE rn = 1
)"""

LATE_REPORT_AUDIT_SQL = f"""WITH {FIRST_ARRIVALS_CTE}
SELECT EVENT_ID, ID, MONTHS_BALANCE, SOURCE, REPORTED_AT, INGESTED_AT AS first_ingested_at,
       CAST(floor((epoch_us(INGESTED_AT) - epoch_us(REPORTED_AT)) / 1000000) AS BIGINT) AS delay_seconds
FROM first_arrivals WHERE REPORTED_AT IS NOT NULL AND epoch_us(INGESTED_AT) - epoch_us(REPORTED_AT) > 604800000000"""


STREAM_DEDUPE_EVENTS_SQL = f"WITH {FIRST_ARRIVALS_CTE} SELECT * FROM first_arrivals"

LATEST_STATUS_CTE = f"""{FIRST_ARRIVALS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ID, MONTHS_BALANCE ORDER BY REPORTED_AT DESC NULLS LAST, EVENT_ID DESC) AS rn,
         count(*) OVER (PARTITION BY ID, MONTHS_BALANCE) AS n_reports
  FROM first_arrivals
),
latest AS (SELECT ID, MONTHS_BALANCE, STATUS, REPORTED_AT, EVENT_ID, n_reports FROM ranked WHERE rn = 1)"""

STREAM_LATEST_MONTHLY_STATUS_SQL = f"WITH {LATEST_STATUS_CTE} SELECT * FROM latest"

STREAM_STATUS_COUNTS_BY_DAY_SQL = f"""WITH {FIRST_ARRIVALS_CTE}
SELECT CAST(timezone('UTC', REPORTED_AT) AS DATE) AS report_date, lower(trim(SOURCE)) AS source,
       count(*) AS n_events, count(DISTINCT ID) AS n_ids,
       count(*) FILTER (WHERE STATUS IS NULL OR upper(trim(STATUS)) NOT IN ({_VALID_SQL})) AS n_bad_status
FROM first_arrivals WHERE REPORTED_AT IS NOT NULL GROUP BY 1, 2"""

APPEND_FEED_TO_CREDIT_RECORD_SQL = f"""WITH {LATEST_STATUS_CTE}
SELECT c.ID, c.MONTHS_BALANCE, c.STATUS FROM credit_record c
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.ID = c.ID AND l.MONTHS_BALANCE = c.MONTHS_BALANCE)
UNION ALL SELECT ID, MONTHS_BALANCE, STATUS FROM latest"""

RECONCILE_FEED_WITH_RECORDS_SQL = f"""WITH {LATEST_STATUS_CTE},
f AS (SELECT ID, MONTHS_BALANCE, upper(trim(STATUS)) AS feed_status FROM latest),
r AS (
  SELECT ID, MONTHS_BALANCE, upper(trim(STATUS)) AS record_status, count(*) AS n_records FROM credit_record GROUP BY ALL
)
SELECT r.ID, r.MONTHS_BALANCE, 'conflict' AS difference, feed_status, record_status, n_records
FROM r JOIN f ON r.ID = f.ID AND r.MONTHS_BALANCE = f.MONTHS_BALANCE WHERE feed_status IS DISTINCT FROM record_status
UNION ALL
SELECT ID, MONTHS_BALANCE, 'not_in_feed', NULL, record_status, n_records FROM r ANTI JOIN f USING (ID, MONTHS_BALANCE)
UNION ALL
SELECT ID, MONTHS_BALANCE, 'not_in_records', feed_status, NULL, 0 FROM f ANTI JOIN r USING (ID, MONTHS_BALANCE)"""
