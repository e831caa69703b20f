"""Reference implementations of the queries in plain DuckDB SQL, over the tables of a data folder.

The SQL uses brute-force comparisons and shares no code with the Spark jobs. Trained models, random
orderings and packing have no reference SQL.
"""

from pathlib import Path


def _load_sql(name: str) -> str:
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


BACKOFF_SCORES = _load_sql("backoff_scores")
BENCHMARK_OVERLAP = _load_sql("benchmark_overlap")
BEST_INNER_PRODUCTS = _load_sql("best_inner_products")
NEAR_DUPLICATE_CLASSES = _load_sql("near_duplicate_classes")
PASSAGE_REMOVALS = _load_sql("passage_removals")
