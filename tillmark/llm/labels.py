"""Holdout split and bounded training sample of labelled documents for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.columns import text_or_empty
from tillmark.workspace import materialize

MAX_TRAINING_ROWS = 50_000


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifiers."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by id hash, returning (doc_id, text, label).

    Labels other than 0 and 1 are ignored. Ids with conflicting labels are excluded, as are ids
    duplicated in `docs`, since it is unclear which text was labelled.
    """
    label = F.col(label_col).cast("int")
    id_hash = F.xxhash64("doc_id")
    binary_labels = labels.filter(label.isin(0, 1)).select(
        "doc_id", label.alias("label")
    )
    combined = binary_labels.unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    is_unambiguous = (F.min("label") == F.max("label")) & (
        F.count_if(F.isnull("label")) == 1
    )
    doc_labels = combined.groupBy("doc_id").agg(
        F.when(is_unambiguous, F.min("label")).alias("label")
    )
    valid_labels = materialize(doc_labels.dropna())
    # Downsample first so the final sort and limit stay small regardless of the partition count.
    fraction = min((2 * max_rows + 100) / max(valid_labels.count(), 1), 1.0)
    downsampled = valid_labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
    sample = materialize(downsampled.orderBy(id_hash, "doc_id").limit(max_rows))
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
