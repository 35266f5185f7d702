"""Newest-row-wins selection per key.

The whole winning row is kept, its NULL cells included: a newer issue that
lacks a value does not borrow one from an older issue.

Implemented as one aggregate of ``max(struct(order..., row))`` per key rather
than a ranked window: the aggregate combines partially before the shuffle, so
an archive where each key has many issues only ships one candidate per key
per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep per ``keys`` the row that is greatest in ``order`` (compared left to
    right, each ascending: put greater-is-newer expressions here).

    ``columns`` are the output columns besides the keys (default: all).
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    # Columns that decide the order are part of the row: they are kept once.
    decides = {o: f"_w._o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    order_fields = [
        (F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)
    ]
    rest = [F.struct(*others).alias("_row")] if (others := [c for c in columns if c not in decides]) else []
    winner = F.max(F.struct(*order_fields, *rest)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(decides.get(c, f"_w._row.{c}")).alias(c) for c in columns]
    )
