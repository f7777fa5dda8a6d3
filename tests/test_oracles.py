"""Each query with DuckDB SQL stating its result agrees with DuckDB on the test tables."""

import pytest

from foldgrade.plans import catalog, images, labels, metrics
from tests.helpers import assert_same_rows, duck, rows_of


CATALOG_CASES = [
    (catalog.structure_scan, catalog.STRUCTURE_SCAN_SQL),
    (catalog.structure_rejects, catalog.STRUCTURE_REJECTS_SQL),
    (catalog.build_candidate_catalog, catalog.BUILD_CANDIDATE_CATALOG_SQL),
    (catalog.duplicate_candidate_ids, catalog.DUPLICATE_CANDIDATE_IDS_SQL),
    (catalog.unmatched_models_and_reports, catalog.UNMATCHED_MODELS_AND_REPORTS_SQL),
    (catalog.catalog_reconciliation, catalog.CATALOG_RECONCILIATION_SQL),
    (labels.target_split, labels.TARGET_SPLIT_SQL),
    (labels.quality_bucket, labels.QUALITY_BUCKET_SQL),
    (labels.quality_bucket_higher_is_better, labels.QUALITY_BUCKET_HIGHER_IS_BETTER_SQL),
    (labels.label_balance, labels.LABEL_BALANCE_SQL),
    (labels.score_histogram_casp8, labels.SCORE_HISTOGRAM_CASP8_SQL),
    (labels.score_histogram_by_round, labels.SCORE_HISTOGRAM_BY_ROUND_SQL),
    (images.image_export_rejects, images.IMAGE_EXPORT_REJECTS_SQL),
    (images.export_training_images, images.EXPORT_TRAINING_IMAGES_SQL),
    (metrics.confusion_counts, metrics.CONFUSION_COUNTS_SQL),
    (metrics.holdout_accuracy, metrics.HOLDOUT_ACCURACY_SQL),
    (metrics.lookup_candidates_by_target, metrics.LOOKUP_CANDIDATES_BY_TARGET_SQL),
    (metrics.candidate_lookup_batch, metrics.CANDIDATE_LOOKUP_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CATALOG_CASES, ids=[c[0].__name__ for c in CATALOG_CASES])
def test_catalog_matches_duckdb(spark, odd, job, sql):
    assert_same_rows(rows_of(job(spark, odd)), duck(odd, sql))
