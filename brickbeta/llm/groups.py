"""Group linked near-duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull

from brickbeta.operators.components import connected_components
from brickbeta.operators.lookups import join_lookup


def merge_labels(labels: np.ndarray, linked_rows: np.ndarray) -> None:
    """Merge the components of a tile's ``linked_rows`` in place, assigning their smallest label to all members."""
    linked_labels = labels[linked_rows]
    if (min_label := linked_labels.min()) < linked_labels.max():
        labels[np.isin(labels, linked_labels[linked_labels > min_label])] = min_label


def with_components(df: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id reachable through the (``node``, ``root``) edges, and a ``kept`` flag.

    A row is kept if its id equals its component id. A row with a null id belongs to no component and is also kept.
    """
    roots = connected_components(edges, "node", "root").withColumnRenamed(
        "node", id_col
    )
    joined = join_lookup(df, roots, [id_col], "left")
    return joined.withColumns(
        {"component_id": coalesce("root", id_col), "kept": isnull("root")}
    ).drop("root")
