"""foldgrade: grade simulated protein structures with Spark DataFrames.

The package turns raw inputs (model and native manifests, structure files as
lines, GDT evaluation reports, maps printed by an external contact-map tool)
into a candidate catalog with weighted contact maps, renders the maps as gray
images, trains and applies a four-class quality classifier with MLlib, and
answers target/class lookups.  Every step is a DataFrame transformation that
Spark plans, partitions and shuffles; Python runs on executors only where a
byte format (PNG, packed float64) needs it.

Layout:
    sources/    readers and writers (parquet tables, text, images, JDBC)
    functions/  Column-level building blocks (key parsing, PDB columns, gray)
    operators/  DataFrame -> DataFrame operators that compose with .transform
    plans/      table-level jobs: read inputs by name, run operators, store
    streaming/  Structured Streaming versions of the incremental jobs
"""

__all__ = ["schemas"]
