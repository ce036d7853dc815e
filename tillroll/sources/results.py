"""Named report results saved as JSON records, one folder per result.

Results are read back only with a declared schema, so a saved folder is a
stable interface: types do not depend on inference, and a missing folder is
an error rather than an empty result.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "ignoreNullFields": "false",
}


def save_result(df: DataFrame, folder: str) -> int:
    """Write ``df`` as JSON records into a new ``folder``; return the number
    of rows written, counted by the write itself (no second pass)."""
    observed = Observation()
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.options(**JSON_OPTIONS).json(folder)
    return int(observed.get["rows"])


def save_results(spark: SparkSession, results: dict, root: str, parallel: int = 8) -> DataFrame:
    """Save each named result under ``root/<name>``; one row per result
    with the number of rows written.

    The results are independent Spark jobs, so up to ``parallel`` of them
    are submitted at once from separate threads and share the cluster.
    """
    names = list(results)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(lambda n: save_result(results[n], f"{root}/{n}"), names))
    return spark.createDataFrame(list(zip(names, counts)), "result string, rows_written bigint")


def load_result(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Read a saved result with its declared DDL schema; fails when missing."""
    path = f"{root}/{name}"
    try:
        df = spark.read.options(**JSON_OPTIONS).schema(schema).json(path)
        df.schema  # resolves the path now, so a missing result fails here
    except AnalysisException as err:
        raise FileNotFoundError(f"saved result {name!r} is missing under {root}") from err
    return df
