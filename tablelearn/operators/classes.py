"""Index and one-hot encode class labels.

Classes are ordered by their UTF-8 bytes, so the indices depend on neither frequency nor row order.
Fit the index on the training set only, then apply it to all other data.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablelearn.operators.lookup import join_lookup
from tablelearn.operators.ordering import NumberedRows, number_rows


def index_labels(df: DataFrame, label_col: str) -> NumberedRows:
    """Return each distinct label with its zero-based ``class_index`` and its count, ``n_rows``."""
    counts_df = df.groupBy(label_col).agg(expr("count(*) AS n_rows"))
    indexed_df, n_classes = number_rows(counts_df, [label_col], "class_index")
    return NumberedRows(
        indexed_df.selectExpr(label_col, "int(class_index)", "n_rows"), n_classes
    )


def one_hot_encode(df: DataFrame, label_col: str, classes: NumberedRows) -> DataFrame:
    """Add ``class_index`` and ``one_hot``. Unseen labels get the next index and a zero vector."""
    indexed_df = join_lookup(
        df, classes.rows.select(label_col, "class_index"), label_col, "left"
    )
    return indexed_df.fillna({"class_index": classes.n_rows}).selectExpr(
        "*",
        f"transform(array_repeat(0, {classes.n_rows}), (zero, i) -> int(i = class_index)) one_hot",
    )
