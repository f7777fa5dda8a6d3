"""Plan shape: no Python in built-in jobs, pruned and pushed-down scans."""

import os
import re

from foldgrade.plans import catalog, common, images, labels
from foldgrade.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_jobs_stay_in_the_jvm(spark, sf001):
    for job in (catalog.round_quality_counts, catalog.report_scores, catalog.candidate_score_join,
                catalog.structure_scan, catalog.catalog_reconciliation):
        text = plan(job(spark, sf001))
        assert "EvalPython" not in text and "MapInArrow" not in text, job.__name__


def test_score_reads_never_compute_maps(spark, sf001):
    text = plan(labels.score_histogram_by_round(spark, sf001))
    assert "MapInArrow" not in text


def test_catalog_jobs_read_the_structure_lines_once(spark, odd):
    for job in (labels.label_balance, labels.target_split, labels.quality_bucket, labels.score_histogram_casp8,
                labels.score_histogram_by_round, catalog.duplicate_candidate_ids, catalog.structure_scan,
                catalog.catalog_reconciliation, images.image_export_rejects):
        text = plan(job(spark, odd))
        assert len(re.findall(r"FileScan parquet .*structure_lines", text)) == 1, job.__name__


def test_stored_residues_replace_second_reads_of_the_catalog(spark, odd):
    assert "structure_lines" not in plan(catalog.build_candidate_catalog(spark, odd))


def test_image_export_reads_the_structure_lines_once(spark, data_root, tmp_path, monkeypatch):
    read = []
    monkeypatch.setattr(common, "read_table", lambda session, folder, name: read.append(name) or read_table(session, folder, name))
    images.export_images(spark, os.path.join(data_root, "sf0.001"), f"{tmp_path}/images")
    assert read.count("structure_lines") == 1


def test_filters_on_quality_labels_read_few_scores(spark, odd):
    text = images.image_export_rejects(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < text.count("regexp_extract_all(") <= 6
