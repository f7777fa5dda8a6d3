"""Jobs that parse keys and reports, scan structures and build the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.operators import catalog as cat
from foldgrade.operators import keys as K
from foldgrade.operators import labels as L
from foldgrade.operators import reports as R
from foldgrade.operators import structures as S
from foldgrade.plans import common
from foldgrade.sources.tables import read_table

# DuckDB SQL stating the expected result of the key parsers: strip, split, count segments.
KEY_PARTS_SQL = """
WITH m AS (
  SELECT list_round, key, trim(key, ' ' || chr(9) || chr(13) || chr(10)) AS stripped_key
  FROM model_keys),
mp AS (SELECT *, string_split(stripped_key, '/') AS parts FROM m),
n AS (
  SELECT key, trim(key, ' ' || chr(9) || chr(13) || chr(10)) AS stripped_key FROM native_keys),
np AS (SELECT *, string_split(stripped_key, '/') AS parts FROM n)
"""

CANDIDATE_KEYS_SQL = KEY_PARTS_SQL + """
SELECT list_round, stripped_key, parts[3] AS candidate_source, parts[4] AS protein_id,
       parts[5] AS candidate_id
FROM mp WHERE len(parts) = 5 AND parts[5] <> ''
"""

NATIVE_KEYS_SQL = KEY_PARTS_SQL + """
SELECT stripped_key, parts[4] AS candidate_id, parts[3] AS candidate_source, 100.0::DOUBLE AS score
FROM np WHERE len(parts) = 4 AND parts[4] <> ''
"""

KEY_REJECTS_SQL = KEY_PARTS_SQL + """
SELECT 'model_keys' AS source_table, list_round, key,
       CASE WHEN len(parts) <> 5 THEN 'segments' ELSE 'empty_id' END AS reason
FROM mp WHERE len(parts) <> 5 OR parts[5] = ''
UNION ALL
SELECT 'native_keys', NULL, key, CASE WHEN len(parts) <> 4 THEN 'segments' ELSE 'empty_id' END
FROM np WHERE len(parts) <> 4 OR parts[4] = ''
"""

# DuckDB SQL stating the expected report fields and the 75-character summary window.
REPORT_FIELDS_SQL = """
WITH f AS (
  SELECT path, body, modified,
         string_split(path, '/') AS segs,
         string_split(path, '/')[-1] AS file_name
  FROM gdt_reports),
g AS (
  SELECT *, segs[2] AS report_round,
         CASE WHEN len(string_split(file_name, '.')) >= 2 THEN string_split(file_name, '.')[-2] END
           AS candidate_id,
         CASE WHEN strpos(body, 'SUMMARY(GDT)') > 0
              THEN regexp_extract_all(substr(body, strpos(body, 'SUMMARY(GDT)'), 75),
                                      '[^ \\t\\r\\n\\x0B\\f]+') END AS runs
  FROM f),
h AS (
  SELECT *, CASE WHEN len(runs) >= 3 THEN runs[-3] END AS tok FROM g),
r AS (
  SELECT *,
         CASE WHEN regexp_full_match(tok, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(tok, '[nN][aA][nN]')
              THEN TRY_CAST(tok AS DOUBLE) END AS score
  FROM h)
"""

REPORT_ID_SQL = REPORT_FIELDS_SQL + """
SELECT path, report_round, file_name, candidate_id FROM r
"""

GDT_SCORE_SQL = REPORT_FIELDS_SQL + """
SELECT path, score FROM r
"""

REPORT_SCORES_SQL = REPORT_FIELDS_SQL + """
SELECT report_round, candidate_id, score, path, modified FROM r
WHERE candidate_id IS NOT NULL AND score IS NOT NULL
"""

REPORT_REJECTS_SQL = REPORT_FIELDS_SQL + """
SELECT path, report_round,
       CASE WHEN candidate_id IS NULL THEN 'no_dot'
            WHEN strpos(body, 'SUMMARY(GDT)') = 0 THEN 'no_marker'
            ELSE 'bad_score' END AS reason
FROM r WHERE candidate_id IS NULL OR score IS NULL
"""

PAIRS_SQL = ("WITH keys AS (" + CANDIDATE_KEYS_SQL + "), scores AS (" + REPORT_SCORES_SQL + ")\n")

CANDIDATE_SCORE_JOIN_SQL = PAIRS_SQL + """
SELECT k.list_round, k.candidate_id, k.protein_id, k.candidate_source, k.stripped_key, s.score, s.path
FROM keys k JOIN scores s ON k.list_round = s.report_round AND k.candidate_id = s.candidate_id
"""

ROUND_QUALITY_COUNTS_SQL = PAIRS_SQL + """
, labelled AS (
  SELECT k.candidate_source,
         CASE WHEN isnan(s.score) THEN NULL
              WHEN s.score > -0.1 AND s.score <= 25 THEN 4
              WHEN s.score > 25 AND s.score <= 50 THEN 3
              WHEN s.score > 50 AND s.score <= 75 THEN 2
              WHEN s.score > 75 AND s.score <= 100 THEN 1 END AS label
  FROM keys k JOIN scores s ON k.list_round = s.report_round AND k.candidate_id = s.candidate_id)
SELECT candidate_source, CAST(label AS INT) AS label, CAST(count(*) AS BIGINT) AS count
FROM labelled WHERE label IS NOT NULL GROUP BY ALL
"""


def candidate_key_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted model manifest lines split into round, target and candidate id."""
    return common.model_keys(spark, tables_dir)


def native_key_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted native manifest lines with the fixed native score."""
    return common.native_keys(spark, tables_dir)


def key_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest lines the key parsers refuse, with the reason."""
    return K.reject_keys(read_table(spark, tables_dir, "model_keys"),
                         read_table(spark, tables_dir, "native_keys"))


def report_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round and candidate id of every report, from its path."""
    return R.report_ids(read_table(spark, tables_dir, "gdt_reports"))


def gdt_score_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GDT_TS of every report from the first summary window (NULL if none)."""
    return R.extract_scores(read_table(spark, tables_dir, "gdt_reports"))


def report_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scores view: scored reports keyed by round and candidate id."""
    return common.scores(spark, tables_dir)


def report_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that give no score, with the reason."""
    return R.reject_reports(read_table(spark, tables_dir, "gdt_reports"))


def structure_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One first-model C-alpha atom per residue of every listed structure file."""
    return S.scan_residues(read_table(spark, tables_dir, "structure_lines"),
                           common.listed_paths(spark, tables_dir))


def structure_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted keys whose structure gives no residue: missing file or no C-alpha."""
    return S.structure_rejects(read_table(spark, tables_dir, "structure_lines"),
                               common.accepted_keys(spark, tables_dir))


def candidate_score_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted line paired with each scored report of its round and id."""
    return common.pairs(spark, tables_dir)


def round_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored pairs per (source, quality label), without materializing the pairs."""
    keys = cat.key_counts(common.model_keys(spark, tables_dir), "candidate_source")
    labelled = common.scores(spark, tables_dir).withColumn("label", L.quality_label(F.col("score")))
    reports = cat.score_counts(labelled.where(F.col("label").isNotNull()), "label")
    return (keys.join(reports, ["round", "candidate_id"])
            .groupBy("candidate_source", "label")
            .agg(F.sum(F.col("key_rows") * F.col("report_rows")).cast("bigint").alias("count")))


def build_candidate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored model with a usable structure, plus every native, with maps."""
    return common.catalog(spark, tables_dir)


def duplicate_candidate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate ids on more than one catalog row."""
    return cat.duplicate_ids(common.narrow_catalog(spark, tables_dir))


def unmatched_models_and_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines with no scored report, and scored reports with no line."""
    return cat.unmatched(common.model_keys(spark, tables_dir), common.scores(spark, tables_dir))


def catalog_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round: lines, accepted keys, reports, scores, pairs, catalog rows, leftovers."""
    raw_keys = read_table(spark, tables_dir, "model_keys")
    raw_reports = read_table(spark, tables_dir, "gdt_reports")
    keys = common.model_keys(spark, tables_dir)
    scores = common.scores(spark, tables_dir)
    usable = common.paths_with_residues(spark, tables_dir).withColumnRenamed("path", "stripped_key")

    per_key = cat.key_counts(keys, "stripped_key")
    per_report = cat.score_counts(scores)
    paired = per_key.join(per_report, ["round", "candidate_id"])
    paired = paired.withColumn("_pairs", F.col("key_rows") * F.col("report_rows"))
    catalogued = paired.join(usable, "stripped_key", "left_semi")
    key_ids = per_key.groupBy("round", "candidate_id").agg(F.sum("key_rows").alias("key_rows"))

    def count_by(df: DataFrame, round_col, name: str, value=None) -> DataFrame:
        agg = F.count(F.lit(1)) if value is None else F.sum(value)
        return df.groupBy(round_col.alias("round")).agg(agg.cast("bigint").alias(name))

    parts = [
        count_by(raw_keys, F.col("list_round"), "manifest_lines"),
        count_by(keys, F.col("list_round"), "accepted_keys"),
        count_by(raw_reports, R.report_round(F.col("path")), "report_records"),
        count_by(scores, F.col("report_round"), "scored_reports"),
        count_by(paired, F.col("round"), "paired_rows", F.col("_pairs")),
        count_by(catalogued, F.col("round"), "catalog_rows", F.col("_pairs")),
        count_by(key_ids.join(per_report, ["round", "candidate_id"], "left_anti"),
                 F.col("round"), "unreported_keys", F.col("key_rows")),
        count_by(per_report.join(key_ids, ["round", "candidate_id"], "left_anti"),
                 F.col("round"), "unlisted_reports", F.col("report_rows")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "round", "full_outer")
    out = out.where(F.col("round").isNotNull())
    cols = ["manifest_lines", "accepted_keys", "report_records", "scored_reports",
            "paired_rows", "catalog_rows", "unreported_keys", "unlisted_reports"]
    return out.select("round", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quarantined input row counted by table, round and reason."""
    from foldgrade.plans import maps as M

    def segment3(c):
        return F.try_element_at(F.split(c, "/", -1), F.lit(3))

    keys = key_rejects(spark, tables_dir).select(
        "source_table", F.col("list_round").alias("round"), "reason")
    reports = report_rejects(spark, tables_dir).select(
        F.lit("gdt_reports").alias("source_table"), F.col("report_round").alias("round"), "reason")
    structures = structure_rejects(spark, tables_dir).select(
        F.lit("structure_lines").alias("source_table"), segment3(F.col("stripped_key")).alias("round"),
        "reason")
    texts = M.matrix_text_rejects(spark, tables_dir).select(
        F.lit("contact_text").alias("source_table"), segment3(F.col("key")).alias("round"), "reason")
    return (keys.unionByName(reports).unionByName(structures).unionByName(texts)
            .groupBy("source_table", "round", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


# DuckDB SQL stating the expected structures and catalog, written the direct way:
# window dedup of C-alpha lines and a residue self-join for the maps.
STRUCTURE_CTES = ("WITH keys AS (" + CANDIDATE_KEYS_SQL + "), natives AS (" + NATIVE_KEYS_SQL
                  + "), scores AS (" + REPORT_SCORES_SQL + ")" + """,
listed AS (SELECT stripped_key AS path FROM keys UNION SELECT stripped_key FROM natives),
l AS (SELECT path, line_no, regexp_replace(line, '\\r$', '') AS line FROM structure_lines),
ends AS (SELECT path, min(line_no) AS first_end FROM l WHERE starts_with(line, 'ENDMDL') GROUP BY path),
ca AS (
  SELECT l.path, l.line_no,
         TRY_CAST(trim(substr(line, 23, 4)) AS INT) AS residue_no,
         TRY_CAST(trim(substr(line, 31, 8)) AS DOUBLE) AS x,
         TRY_CAST(trim(substr(line, 39, 8)) AS DOUBLE) AS y,
         TRY_CAST(trim(substr(line, 47, 8)) AS DOUBLE) AS z
  FROM l LEFT JOIN ends USING (path)
  WHERE starts_with(line, 'ATOM  ') AND trim(substr(line, 13, 4)) = 'CA' AND length(line) >= 54
    AND (first_end IS NULL OR l.line_no < first_end)),
res_all AS (
  SELECT path, residue_no, x, y, z FROM (
    SELECT *, row_number() OVER (PARTITION BY path, residue_no ORDER BY line_no) AS rn FROM ca
    WHERE residue_no IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL) WHERE rn = 1),
res AS (SELECT * FROM res_all WHERE path IN (SELECT path FROM listed)),
pairs_w AS (
  SELECT a.path, a.residue_no AS ra, b.residue_no AS rb,
         greatest(0.0, 25.5 - sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)
                                   + (a.z - b.z) * (a.z - b.z))) AS w
  FROM res a JOIN res b USING (path)),
maps AS (
  SELECT path, string_split(path, '/')[-1] AS candidate_id,
         CAST(count(DISTINCT ra) AS INT) AS n, list(w ORDER BY ra, rb) AS contact_map
  FROM pairs_w GROUP BY path),
cat_rows AS (
  SELECT k.stripped_key AS path, k.candidate_id, k.protein_id, k.candidate_source, s.score,
         false AS is_native
  FROM keys k JOIN scores s ON k.list_round = s.report_round AND k.candidate_id = s.candidate_id
  UNION ALL
  SELECT stripped_key, candidate_id, NULL, candidate_source, score, true FROM natives),
catalog AS (
  SELECT r.candidate_id, r.protein_id, r.candidate_source, r.score, m.n, m.contact_map, r.is_native,
         count(*) OVER (PARTITION BY r.candidate_id) > 1 AS dup_id
  FROM cat_rows r JOIN maps m USING (path))
""")

STRUCTURE_SCAN_SQL = STRUCTURE_CTES + """
SELECT path, string_split(path, '/')[-1] AS candidate_id, residue_no, x, y, z FROM res
"""

STRUCTURE_REJECTS_SQL = STRUCTURE_CTES + """
, accepted AS (
  SELECT DISTINCT stripped_key, 'model' AS kind FROM keys
  UNION SELECT DISTINCT stripped_key, 'native' FROM natives)
SELECT stripped_key, kind,
       CASE WHEN stripped_key IN (SELECT path FROM structure_lines) THEN 'no_ca' ELSE 'no_file' END AS reason
FROM accepted WHERE stripped_key NOT IN (SELECT path FROM res)
"""

BUILD_CANDIDATE_CATALOG_SQL = STRUCTURE_CTES + """
SELECT * FROM catalog
"""

DUPLICATE_CANDIDATE_IDS_SQL = STRUCTURE_CTES + """
SELECT candidate_id, count(*) AS rows, count(DISTINCT score) AS distinct_scores,
       list_sort(list(DISTINCT candidate_source)) AS sources
FROM catalog GROUP BY candidate_id HAVING count(*) > 1
"""

UNMATCHED_MODELS_AND_REPORTS_SQL = PAIRS_SQL + """
SELECT DISTINCT 'model' AS side, list_round AS round, candidate_id, stripped_key AS detail FROM keys k
WHERE NOT EXISTS (SELECT 1 FROM scores s WHERE s.report_round = k.list_round AND s.candidate_id = k.candidate_id)
UNION ALL
SELECT DISTINCT 'report', report_round, candidate_id, path FROM scores s
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE s.report_round = k.list_round AND s.candidate_id = k.candidate_id)
"""

CATALOG_RECONCILIATION_SQL = STRUCTURE_CTES + """
, paired AS (
  SELECT k.list_round AS round, k.stripped_key FROM keys k
  JOIN scores s ON k.list_round = s.report_round AND k.candidate_id = s.candidate_id),
rounds AS (
  SELECT list_round AS round FROM model_keys
  UNION SELECT string_split(path, '/')[2] FROM gdt_reports WHERE string_split(path, '/')[2] IS NOT NULL)
SELECT r.round,
  (SELECT count(*) FROM model_keys m WHERE m.list_round = r.round) AS manifest_lines,
  (SELECT count(*) FROM keys k WHERE k.list_round = r.round) AS accepted_keys,
  (SELECT count(*) FROM gdt_reports g WHERE string_split(g.path, '/')[2] = r.round) AS report_records,
  (SELECT count(*) FROM scores s WHERE s.report_round = r.round) AS scored_reports,
  (SELECT count(*) FROM paired p WHERE p.round = r.round) AS paired_rows,
  (SELECT count(*) FROM paired p WHERE p.round = r.round AND p.stripped_key IN (SELECT path FROM maps))
    AS catalog_rows,
  (SELECT count(*) FROM keys k WHERE k.list_round = r.round AND NOT EXISTS (
     SELECT 1 FROM scores s WHERE s.report_round = k.list_round AND s.candidate_id = k.candidate_id))
    AS unreported_keys,
  (SELECT count(*) FROM scores s WHERE s.report_round = r.round AND NOT EXISTS (
     SELECT 1 FROM keys k WHERE s.report_round = k.list_round AND s.candidate_id = k.candidate_id))
    AS unlisted_reports
FROM rounds r
"""

