"""Declared schemas of every input and stored table.

Inputs are always read with these schemas (no inference), so a job never
starts an extra inference pass and a drifting file fails loudly.
"""

from pyspark.sql import types as T

MODEL_KEYS = T.StructType([
    T.StructField("list_round", T.StringType()),
    T.StructField("key", T.StringType()),
])

NATIVE_KEYS = T.StructType([
    T.StructField("key", T.StringType()),
])

STRUCTURE_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

GDT_REPORTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("modified", T.TimestampType()),
])

CONTACT_TEXT = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("text", T.StringType()),
])

IMAGE_NETWORKS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("model", T.BinaryType()),
])

INPUTS = {
    "model_keys": MODEL_KEYS,
    "native_keys": NATIVE_KEYS,
    "structure_lines": STRUCTURE_LINES,
    "gdt_reports": GDT_REPORTS,
    "contact_text": CONTACT_TEXT,
    "image_networks": IMAGE_NETWORKS,
}

# The stored candidate catalog (one row per model pair or native).
CATALOG = T.StructType([
    T.StructField("candidate_id", T.StringType()),
    T.StructField("protein_id", T.StringType()),
    T.StructField("candidate_source", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("contact_map", T.ArrayType(T.DoubleType())),
    T.StructField("is_native", T.BooleanType()),
    T.StructField("dup_id", T.BooleanType()),
])

# The relational layout of the candidates table (maps as packed bytes).
LEGACY_CANDIDATES = T.StructType([
    T.StructField("candidate_id", T.StringType()),
    T.StructField("protein_id", T.StringType()),
    T.StructField("contact_map", T.BinaryType()),
    T.StructField("candidate_source", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

PREDICTIONS = T.StructType([
    T.StructField("candidate_id", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
])
