"""Row-level changes expressed as functions from DataFrames to a table's next state.

Plain Parquet has no MERGE, UPDATE or DELETE, so each change computes the rows the
table should hold afterwards; the caller writes them back (see ``tables.table``).

MERGE follows the standard rules: unmatched target rows stay, unmatched source rows
are inserted (duplicates included), a key compared with ``=`` never matches NULL, and
two source rows matching one target row is an error rather than a double update.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_T = "__tgt_present"
_S = "__src_present"
_SRC = "__src__"


class AmbiguousMergeError(ValueError):
    """Raised when more than one source row matches the same target row."""


def _key_match(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool, how: str) -> DataFrame:
    """Semi or anti join of ``target`` against ``source`` on ``keys``."""
    src = source.select([F.col(k).alias(f"{_SRC}{k}") for k in keys])
    conds = [
        (
            F.col(k).eqNullSafe(F.col(f"{_SRC}{k}"))
            if null_safe
            else F.col(k) == F.col(f"{_SRC}{k}")
        )
        for k in keys
    ]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return target.join(src, cond, how)


def semi_join(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``target`` whose key occurs in ``source``."""
    return _key_match(target, source, keys, null_safe, "left_semi")


def anti_join(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Rows of ``target`` whose key does not occur in ``source``."""
    return _key_match(target, source, keys, null_safe, "left_anti")


def check_unambiguous(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> None:
    """Raise when two source rows share a key that matches a target row.

    Runs as one distributed aggregate over the source keys; only a yes/no reaches the
    driver.
    """
    repeated = source.groupBy(*keys).count().where(F.col("count") > 1).drop("count")
    if not null_safe:
        repeated = repeated.dropna(subset=list(keys))
    clash = semi_join(repeated, target, keys, null_safe)
    if clash.limit(1).count() > 0:
        raise AmbiguousMergeError(
            f"more than one source row matches the same target row on {list(keys)}"
        )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    keep_unchanged: Sequence[str] = (),
    check: bool = True,
) -> DataFrame:
    """MERGE that updates every column of matched rows and inserts the rest.

    Equivalent to ``source ∪ (target rows whose key is not in source)``, planned as one
    anti join and a union rather than a full outer join. With ``keep_unchanged`` (audit
    columns such as the load time), a matched row whose other columns are identical
    keeps its stored values, so replaying a delivery leaves the table as it was.
    """
    if check:
        check_unambiguous(target, source, keys, null_safe)
    source = source.select(target.columns)
    if keep_unchanged:
        payload = [c for c in target.columns if c not in set(keep_unchanged)]
        changed = anti_join(source, target, payload, null_safe=True)
        return anti_join(target, changed, keys, null_safe).unionByName(changed)
    return anti_join(target, source, keys, null_safe).unionByName(source)


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update: Mapping[str, Column | str] | None = None,
    insert: Mapping[str, Column | str] | None = None,
    null_safe: bool = False,
    check: bool = True,
) -> DataFrame:
    """General MERGE with separate update and insert assignments.

    ``update`` maps target columns to expressions evaluated against the old row (plain
    column names) and the source row (``src("name")``); unassigned columns keep their
    old values. ``insert`` maps target columns to expressions over the source row
    (``src("name")``); unassigned columns are NULL. Either may be ``None`` to skip that
    clause (``update=None`` is an insert-only merge). Presence flags, not ``coalesce``,
    decide which side a row comes from, so a NULL in the source overwrites a value.
    """
    def as_col(e: Column | str) -> Column:
        return F.expr(e) if isinstance(e, str) else e

    types = dict(target.dtypes)
    if update is None:
        # insert-only: matched target rows stay exactly as they were
        if insert is None:
            return target
        fresh = anti_join(source, target, keys, null_safe)
        fresh = fresh.select([F.col(c).alias(f"{_SRC}{c}") for c in source.columns])
        return target.unionByName(
            fresh.select(
                [
                    (as_col(insert[c]) if c in insert else F.lit(None)).cast(types[c]).alias(c)
                    for c in target.columns
                ]
            )
        )
    if check:
        check_unambiguous(target, source, keys, null_safe)
    tgt = target.withColumn(_T, F.lit(True))
    srcdf = source.select(
        [F.col(c).alias(f"{_SRC}{c}") for c in source.columns]
    ).withColumn(_S, F.lit(True))
    conds = [
        (
            F.col(k).eqNullSafe(F.col(f"{_SRC}{k}"))
            if null_safe
            else F.col(k) == F.col(f"{_SRC}{k}")
        )
        for k in keys
    ]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = tgt.join(srcdf, cond, "full_outer")
    matched = F.col(_T).isNotNull() & F.col(_S).isNotNull()
    target_only = F.col(_T).isNotNull() & F.col(_S).isNull()
    out = []
    for c in target.columns:
        old = F.col(c)
        new_matched = as_col(update[c]) if c in update else old
        new_insert = as_col(insert[c]) if insert is not None and c in insert else F.lit(None)
        out.append(
            F.when(matched, new_matched)
            .when(target_only, old)
            .otherwise(new_insert)
            .cast(types[c])
            .alias(c)
        )
    keep = F.col(_T).isNotNull()
    if insert is not None:
        keep = keep | F.col(_T).isNull()
    return joined.where(keep).select(out)


def src(name: str) -> Column:
    """Reference a source column inside ``merge`` assignments."""
    return F.col(f"{_SRC}{name}")


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Insert-only merge: source rows whose key is absent from the target are added."""
    return target.unionByName(anti_join(source.select(target.columns), target, keys, null_safe))


def update_where(df: DataFrame, condition: Column | str, assignments: Mapping[str, Column | str]) -> DataFrame:
    """UPDATE: assign new values where ``condition`` is true; a NULL condition keeps the row."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    hit = F.coalesce(cond, F.lit(False))
    types = dict(df.dtypes)
    cols = []
    for c in df.columns:
        if c in assignments:
            e = assignments[c]
            new = F.expr(e) if isinstance(e, str) else e
            cols.append(F.when(hit, new.cast(types[c])).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(cols)


def delete_where(df: DataFrame, condition: Column | str) -> DataFrame:
    """DELETE: drop rows where ``condition`` is true; a NULL condition keeps the row."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.where(~F.coalesce(cond, F.lit(False)))
