"""Row count reconciliation for jobs that split their input into multiple outputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from spanloom.operators.combine import union_with_source_label, union_by_name


class RowCountMismatchError(RuntimeError):
    """Raised when a job's total output row count differs from its total input row count."""


def reconcile_row_counts(
    inputs: Iterable[DataFrame], outputs: Iterable[DataFrame]
) -> None:
    """Raise if input and output row counts differ. Pass outputs read back from storage to verify what was persisted."""
    dfs_by_side = {"read": inputs, "written": outputs}
    labeled_df = union_with_source_label(
        {
            side: union_by_name([df.select() for df in dfs])
            for side, dfs in dfs_by_side.items()
        },
        "side",
    )
    counts = dict(labeled_df.groupBy("side").count().collect())
    if counts.get("read") != counts.get("written"):
        raise RowCountMismatchError(
            f"{counts.get('read', 0)} rows were read, but {counts.get('written', 0)} are stored"
        )
