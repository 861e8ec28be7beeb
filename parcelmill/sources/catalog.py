"""Save results as catalog tables so they can be queried by name in SQL."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod


def replace_table(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    base_dir: str,
    num_buckets: int | None = None,
) -> DataFrame:
    """Save a DataFrame as an external catalog table, bucketed and sorted by its lookup keys.

    Joins and aggregations on the keys then need no shuffle, and a lookup reads a single bucket.
    A skewed bucket is written by multiple tasks. Files are written to a new directory under
    ``base_dir``; the replaced table's files are not deleted.
    """
    spark = df.sparkSession
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} is not an external table; replacing it would delete its data"
        )
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket_id = pmod(F.hash(*keys), lit(num_buckets))
    rebalanced_df = (
        df.withColumn("_bucket", bucket_id).hint("rebalance", "_bucket").drop("_bucket")
    )
    writer = rebalanced_df.write.bucketBy(num_buckets, *keys).sortBy(*keys)
    writer.saveAsTable(
        name, "parquet", "overwrite", path=f"{base_dir}/{uuid.uuid4().hex}"
    )
    return spark.table(name)
