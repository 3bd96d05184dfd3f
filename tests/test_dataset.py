"""Dataset jobs against their reference SQL on the generated tables."""

import pytest

from table_checks import assert_same_rows, duck
from credkit.plans import dataset

CASES = [
    ("join_records", dataset.join_records, dataset.JOIN_RECORDS_SQL),
    ("good_bad_record_counts", dataset.good_bad_record_counts, dataset.GOOD_BAD_RECORD_COUNTS_SQL),
    ("derive_label", dataset.derive_label, dataset.DERIVE_LABEL_SQL),
    ("encode_categories", dataset.encode_categories, dataset.ENCODE_CATEGORIES_SQL),
    ("project_columns", dataset.project_columns, dataset.PROJECT_COLUMNS_SQL),
    ("drop_sparse_rows", dataset.drop_sparse_rows, dataset.DROP_SPARSE_ROWS_SQL),
    ("drop_incomplete_rows", dataset.drop_incomplete_rows, dataset.DROP_INCOMPLETE_ROWS_SQL),
    ("cast_columns", dataset.cast_columns, dataset.CAST_COLUMNS_SQL),
    ("row_index", dataset.row_index, dataset.ROW_INDEX_SQL),
    ("ordered_split", dataset.ordered_split, dataset.ORDERED_SPLIT_SQL),
    ("split_overlap_applicants", dataset.split_overlap_applicants, dataset.SPLIT_OVERLAP_APPLICANTS_SQL),
    ("zip_by_position", dataset.zip_by_position, dataset.ZIP_BY_POSITION_SQL),
    ("quarantine_orphan_records", dataset.quarantine_orphan_records, dataset.QUARANTINE_ORPHAN_RECORDS_SQL),
    ("label_rate_by_category", dataset.label_rate_by_category, dataset.LABEL_RATE_BY_CATEGORY_SQL),
    ("build_train_test_tables", dataset.build_train_test_tables, dataset.BUILD_TRAIN_TEST_TABLES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), sql)
