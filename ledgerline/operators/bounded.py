"""Small derived tables: materialized once, broadcast only with a proven size.

Load tables, per-partition offsets and similar summaries have one row per
batch, per partition or per run, not per transaction. They are checkpointed
to the session's shared checkpoint folder, which fixes their values
(windows over them are then computed exactly once) and cuts the lineage.
The checkpointed row count is then known, and the table is broadcast only
when that count is below the limit; above it the join stays a shuffle join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir, storing

# Derived rows are small (an id or path and a few numbers), so this keeps a
# broadcast near 20 MB per executor.
BROADCAST_ROW_LIMIT = 200_000


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` reliably and return the materialized DataFrame.

    The shuffle files it took are deleted at once.
    """
    checkpoint_dir(df.sparkSession)
    with storing(df.sparkSession):
        # A plan follows the settings under which it was made.
        return df.select("*").checkpoint(eager=True)


def driver_columns(df: DataFrame) -> dict[str, np.ndarray]:
    """The columns of a table of bounded size, on the driver.

    They arrive as columns: a million rows of three numbers take 24 MB, not
    the hundreds that as many row objects need.
    """
    with storing(df.sparkSession):
        table = df.select("*").toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


def small_side(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialize ``df`` and mark it for broadcast if it has few rows
    (at most ``max_rows``, by default ``BROADCAST_ROW_LIMIT``)."""
    limit = BROADCAST_ROW_LIMIT if max_rows is None else max_rows
    frozen = materialize(df)
    return F.broadcast(frozen) if frozen.count() <= limit else frozen
