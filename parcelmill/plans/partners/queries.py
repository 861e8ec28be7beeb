"""Partner queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from parcelmill.run import Run
from parcelmill.settings import DEFAULT_SETTINGS, Settings
