"""Apply a batch of changes to a keyed table.

The ordered apply (``mode="ordered"``) is the core of the package: after a
batch, every key holds its last change in offset order, or is absent if that
change was a delete.  It is one declarative plan:

    last   = newest event per key among upserts and deletes
    result = (target ANTI JOIN last ON keys) UNION ALL (payload of last WHERE not a delete)

It is equivalent to replaying the events one by one, and idempotent: applying
the same batch twice leaves the same table, so a replayed batch after a
restart is harmless.  The two order-blind modes exist for callers that
knowingly want them:

    deletes_first  -- remove every deleted key, then put the newest upserts;
                      a key with both is present
    upserts_first  -- put the newest upserts, then remove every deleted key;
                      a key with both is absent

Join strategy is left to Catalyst and adaptive execution: the changed keys
are usually far smaller than the target, and AQE turns the anti join into a
broadcast join only when the measured size of the changed keys is under
``spark.sql.autoBroadcastJoinThreshold``; otherwise it stays a sort-merge
join with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..spec import ChangeSpec
from . import changes as ch

MODES = ("ordered", "deletes_first", "upserts_first")


def null_keys(keys) -> F.Column:
    """Whether any key column of a row is null."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def upsert(target: DataFrame, rows: DataFrame, keys) -> DataFrame:
    """Replace whole rows of ``target`` by key and insert unmatched ones.

    ``rows`` must hold at most one row per key (see ``changes.conflate``).
    """
    keys = list(keys)
    kept = target.join(rows.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(rows.select(*target.columns))


def delete_keys(target: DataFrame, gone: DataFrame, keys) -> DataFrame:
    """Rows of ``target`` whose key is not in ``gone``; absent keys are a no-op.

    Plain equality on every key column, so a null key never matches.
    """
    keys = list(keys)
    return target.join(gone.select(*keys).distinct(), keys, "left_anti").select(*target.columns)


def latest_changes(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The winning event per key: newest among upserts and deletes."""
    return ch.conflate(ch.applied(changes, spec), spec)


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    spec: ChangeSpec,
    mode: str = "ordered",
) -> DataFrame:
    """The target after the batch ``changes``; see the module docstring."""
    if mode not in MODES:
        raise ValueError(f"unknown apply mode {mode!r}; expected one of {MODES}")
    keys = list(spec.keys)
    cols = target.columns
    if mode == "ordered":
        last = latest_changes(changes, spec)
        kept = target.join(last.select(*keys), keys, "left_anti").select(*cols)
        put = ch.upserts(last, spec).select(*cols)
        return kept.unionByName(put)
    newest_upserts = ch.conflate(ch.upserts(changes, spec), spec).select(*cols)
    if mode == "deletes_first":
        return upsert(delete_keys(target, ch.deletes(changes, spec), keys), newest_upserts, keys)
    return delete_keys(upsert(target, newest_upserts, keys), ch.deletes(changes, spec), keys)


def apply_split(
    targets: dict[str, tuple[DataFrame, list[str]]],
    changes: DataFrame,
    spec: ChangeSpec,
) -> dict[str, DataFrame]:
    """Apply one batch to several targets that each keep a column subset.

    ``targets`` maps a name to ``(current table, payload columns)``.  The
    winning events are computed once and every target is derived from them,
    so all targets always hold the same keys.
    """
    keys = list(spec.keys)
    last = latest_changes(changes, spec)
    out = {}
    for name, (table, columns) in targets.items():
        cols = keys + [c for c in columns if c not in keys]
        kept = table.select(*cols).join(last.select(*keys), keys, "left_anti").select(*cols)
        out[name] = kept.unionByName(ch.upserts(last, spec).select(*cols))
    return out


def split_null_keys(df: DataFrame, keys) -> tuple[DataFrame, DataFrame]:
    """(rows with every key column set, rows with a null key column).

    Null keys never match in the joins, so they are set aside rather than
    applied.
    """
    bad = null_keys(keys)
    return df.where(~bad), df.where(bad)
