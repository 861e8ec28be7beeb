"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the source table
directory. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from parcelmill.llm.decontamination import decontaminate
from parcelmill.llm.jaccard_join import drop_near_duplicates
from parcelmill.llm.line_dedup import remove_copied_lines
from parcelmill.llm.queries import build_packing_plan, fit_toxicity_model
from parcelmill.llm.tables import pack_rows, read_table, settle, settled, unpack_rows
from parcelmill.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the source labels.

    Rows are scored independently, so duplicate rows, null ids and null or empty texts are kept.
    """
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks duplicated from an earlier document, and drop documents left blank.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or empty are kept.
    From this stage on, null ids are dropped and rows are deduplicated by id, keeping the max text.
    """
    deduped_df = remove_copied_lines(pack_rows(docs))
    is_modified = col("removed_lines") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("row.n_chars"))
    filtered_df = deduped_df.filter(~is_modified | col("text").rlike(r"\S"))
    derived_cols = {"n_chars": n_chars} if "n_chars" in docs.columns else {}
    return unpack_rows(filtered_df, text=col("text"), **derived_cols)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Texts with no words never match and are kept.
    """
    return drop_near_duplicates(docs, words=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a source benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null or empty text becomes one EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    return _apply_stages(read_table(spark, sf_dir, "documents"), sf_dir)


@settled
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    for _, stage in STAGES:
        docs = settle(stage(docs.sparkSession, docs, sf_dir))
    return docs
