"""Change specification: how a change table encodes its metadata.

A change table carries one row per captured row change.  Besides the row
image (the payload) it has a commit offset shared by all rows of one
transaction, a sequence value ordering statements inside the transaction and
an operation code.  ``ChangeSpec`` names those columns, the operation codes
and the key of the row image, so every operator in the package works on any
layout, not just one capture format.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metadata columns written by a log-based capture process, in table order.
CAPTURE_METADATA = (
    "cdc_start_lsn",
    "cdc_end_lsn",
    "cdc_seqval",
    "cdc_operation",
    "cdc_update_mask",
    "cdc_command_id",
)

# Operation codes of that capture process.
OP_DELETE = 1
OP_INSERT = 2
OP_UPDATE_BEFORE = 3
OP_UPDATE_AFTER = 4


@dataclass(frozen=True)
class ChangeSpec:
    """Names and codes of a change table.

    keys        -- key columns of the row image, compared by plain equality
    offset      -- commit offset; all rows of one transaction share it
    sequence    -- order of a statement inside its transaction
    operation   -- operation code column
    upsert_ops  -- codes whose row image is written (insert, update after image)
    delete_ops  -- codes that remove the key
    metadata    -- columns that are not part of the row image
    """

    keys: tuple[str, ...]
    offset: str = "cdc_start_lsn"
    sequence: str | None = "cdc_seqval"
    operation: str = "cdc_operation"
    upsert_ops: tuple[int, ...] = (OP_INSERT, OP_UPDATE_AFTER)
    delete_ops: tuple[int, ...] = (OP_DELETE,)
    metadata: tuple[str, ...] = field(default=CAPTURE_METADATA)

    def __post_init__(self):
        if not self.keys:
            raise ValueError("a change spec needs at least one key column")
        object.__setattr__(self, "keys", tuple(self.keys))
        object.__setattr__(self, "metadata", tuple(self.metadata))

    @property
    def applied_ops(self) -> tuple[int, ...]:
        return tuple(self.upsert_ops) + tuple(self.delete_ops)

    def order_columns(self) -> list[str]:
        """Columns that give the total offset order of events, oldest first.

        The operation code is the last tie-breaker so that exact copies and
        the two images of one update sort deterministically.
        """
        cols = [self.offset]
        if self.sequence:
            cols.append(self.sequence)
        cols.append(self.operation)
        return cols

    def order_key(self) -> Column:
        """One orderable struct of the offset order (binary compares unsigned)."""
        return F.struct(*[F.col(c) for c in self.order_columns()])

    def payload_columns(self, df: DataFrame) -> list[str]:
        """Row-image columns of ``df``: every column not named as metadata."""
        meta = set(self.metadata) | {self.offset, self.operation}
        if self.sequence:
            meta.add(self.sequence)
        return [c for c in df.columns if c not in meta]

    def with_keys(self, *keys: str) -> "ChangeSpec":
        return replace(self, keys=tuple(keys))


def capture_spec(*keys: str) -> ChangeSpec:
    """Spec of the ``cdc_*`` capture layout with the given key columns."""
    return ChangeSpec(keys=tuple(keys))


def parse_key_list(text: str, columns: list[str]) -> tuple[str, ...]:
    """Resolve a comma-separated key list against real column names.

    Names are trimmed and matched case-insensitively, so ``' C_CUSTKEY '``
    resolves to ``c_custkey``.  Unknown names raise, because a silently
    missing key would merge unrelated rows.
    """
    by_lower = {c.lower(): c for c in columns}
    keys = []
    for part in text.split(","):
        name = part.strip()
        if not name:
            continue
        if name.lower() not in by_lower:
            raise ValueError(f"key column {name!r} is not a column of the table")
        keys.append(by_lower[name.lower()])
    if not keys:
        raise ValueError("empty key column list")
    return tuple(keys)


# Key of the adjustment table: an adjustment id alone is not unique.
ADJUSTMENT_KEYS = ("client_id", "bill_ent_id", "adj_id")
ADJUSTMENT_SPEC = capture_spec(*ADJUSTMENT_KEYS)
CUSTOMER_SPEC = capture_spec("c_custkey")
