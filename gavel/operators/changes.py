"""Carrying deletions and key changes across related tables.

The declared references say what a deletion does to referencing rows: cascade (delete them too),
restrict (block the deletion) or set NULL (keep them, clear the reference). Cascade paths have no
cycles and are short, so one pass over the tables in parent-first order is enough. Key sets of
deleted rows are reduced to distinct values before they meet the large child tables, and
references are compared through equi-joins (broadcast when the runtime size allows).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.schema import TABLES, Snapshot, carried_references
from gavel.sources.tables import ensure_checkpoint_dir


def _references(db: Snapshot):
    return carried_references(list(db.frames))


def _single_key(table: str) -> str:
    return TABLES[table].key[0]


def delete_restrict(db: Snapshot, requests: DataFrame) -> DataFrame:
    """Requested deletions (table_name, requested_key) and the references that block them.

    A restricting reference blocks directly; a cascading one passes the deletion on to the
    referencing rows, whose own restricting references then block the original key.
    """
    refs = _references(db)
    blockers = []

    def walk(root_table: str, table: str, doomed: DataFrame):
        # doomed: _root and the columns of `table` that its children reference
        for ref in refs:
            if ref.parent != table or ref.child == table:
                continue
            child_cols = sorted({r.parent_column for r in refs if r.parent == ref.child and r.child != ref.child})
            child = db[ref.child].where(F.col(ref.column).isNotNull()).select(
                F.col(ref.column).alias("_ref"), *child_cols
            ).distinct()
            hit = child.join(doomed.select("_root", F.col(ref.parent_column).alias("_ref")).distinct(), "_ref")
            if ref.on_delete == "restrict":
                blockers.append(hit.select(
                    F.lit(root_table).alias("_table"), "_root", F.lit(f"{ref.child}.{ref.column}").alias("_by")
                ).distinct())
            elif ref.on_delete == "cascade" and child_cols:
                walk(root_table, ref.child, hit.select("_root", *child_cols))

    for table in sorted({r.parent for r in refs}):
        referenced = sorted({r.parent_column for r in refs if r.parent == table and r.child != table})
        if not referenced:
            continue
        keys = requests.where(F.col("table_name") == table).select(F.col("requested_key").alias("_root")).distinct()
        key = _single_key(table)
        rows = db[table].select(*sorted(set(referenced) | {key})).distinct()
        doomed = rows.join(keys, rows[key] == keys["_root"]).select("_root", *referenced)
        walk(table, table, doomed)
    if blockers:
        found = reduce(DataFrame.unionByName, blockers).groupBy("_table", "_root").agg(
            F.sort_array(F.collect_set("_by")).alias("blocked_by")
        )
    else:
        found = requests.sparkSession.createDataFrame([], "_table string, _root bigint, blocked_by array<string>")
    req = requests.select("table_name", "requested_key").distinct()
    out = req.join(
        found, (req.table_name == found._table) & (req.requested_key == found._root), "left"
    )
    return out.select(
        "table_name", "requested_key",
        F.coalesce(F.size("blocked_by") > 0, F.lit(False)).alias("blocked"),
        F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by"),
    )


def _parent_first(names: list[str], refs) -> list[str]:
    order, seen = [], set()

    def visit(n):
        if n in seen:
            return
        seen.add(n)
        for r in refs:
            if r.child == n and r.parent != n and r.parent in names:
                visit(r.parent)
        order.append(n)

    for n in sorted(names):
        visit(n)
    return order


def apply_deletions(db: Snapshot, keys: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Delete the given (table_name, key) rows with their cascades and clear set-NULL references.

    Returns the new snapshot and per (table_name, column_name) statistics: rows_before,
    rows_deleted and rows_nulled (column_name is NULL on the table's own row).
    """
    refs = _references(db)
    ensure_checkpoint_dir(keys.sparkSession)
    dead: dict[str, DataFrame] = {}
    new_frames, stats = {}, []
    for table in _parent_first(list(db.frames), refs):
        df = db[table]
        conds = []
        own = keys.where(F.col("table_name") == table).select(F.col("key").alias("_k")).distinct()
        flagged = df.join(own.withColumn("_own", F.lit(True)), df[_single_key(table)] == own["_k"], "left").drop("_k")
        conds.append(F.coalesce("_own", F.lit(False)))
        tmp_cols = ["_own"]
        for i, ref in enumerate(r for r in refs if r.child == table and r.on_delete == "cascade" and r.parent in dead):
            name = f"_c{i}"
            vals = dead[ref.parent].select(F.col(ref.parent_column).alias(f"{name}_v")).distinct().withColumn(name, F.lit(True))
            flagged = flagged.join(vals, flagged[ref.column] == vals[f"{name}_v"], "left").drop(f"{name}_v")
            conds.append(F.coalesce(name, F.lit(False)))
            tmp_cols.append(name)
        deleted = reduce(lambda a, b: a | b, conds)
        flagged = flagged.withColumn("_deleted", deleted).drop(*tmp_cols)
        pointed_at = sorted({r.parent_column for r in refs if r.parent == table})
        if pointed_at:
            # Only the deleted rows' keys are stored, for the tables that refer to them.
            dead[table] = flagged.where("_deleted").select(*pointed_at).distinct().checkpoint()
        nulls = []
        for i, ref in enumerate(r for r in refs if r.child == table and r.on_delete == "set_null" and r.parent in dead):
            name = f"_n{i}"
            vals = dead[ref.parent].select(F.col(ref.parent_column).alias(f"{name}_v")).distinct().withColumn(name, F.lit(True))
            flagged = flagged.join(vals, flagged[ref.column] == vals[f"{name}_v"], "left").drop(f"{name}_v")
            flagged = flagged.withColumn(name, F.coalesce(name, F.lit(False)) & ~F.col("_deleted"))
            nulls.append((ref.column, name))
        kept = flagged.where(~F.col("_deleted"))
        for column, name in nulls:
            kept = kept.withColumn(column, F.when(F.col(name), F.lit(None)).otherwise(F.col(column)))
        new_frames[table] = kept.select(*df.columns)
        any_null = reduce(lambda a, b: a | b, [F.col(n) for _, n in nulls], F.lit(False))
        counts = flagged.agg(
            F.count("*").alias("rows_before"), F.count_if("_deleted").alias("_gone"), F.count_if(any_null).alias("_nulled"),
            *[F.count_if(name).alias(name) for _, name in nulls],
        )
        lines = [(F.lit(None).cast("string"), F.col("_gone"), F.col("_nulled"))]
        lines += [(F.lit(column), F.lit(0).cast("bigint"), F.col(name)) for column, name in nulls]
        stats.append(counts.select(F.lit(table).alias("table_name"), "rows_before", F.inline(F.array(*[
            F.struct(c.alias("column_name"), gone.alias("rows_deleted"), nulled.alias("rows_nulled")) for c, gone, nulled in lines
        ]))))
    return Snapshot(new_frames), reduce(DataFrame.unionByName, stats)


def delete_cascade(db: Snapshot, requests: DataFrame) -> tuple[Snapshot, DataFrame, DataFrame]:
    """Delete the unblocked requested keys with everything that cascades from them.

    Returns the new snapshot, per-table counts and the restriction verdicts of every request.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    # Judged once; every table's pass reads the stored verdicts.
    verdicts = delete_restrict(db, requests).checkpoint()
    go = verdicts.where(~F.col("blocked")).select("table_name", F.col("requested_key").alias("key"))
    new_db, stats = apply_deletions(db, go)
    counts = stats.where(F.col("column_name").isNull()).select(
        "table_name", "rows_before", "rows_deleted", "rows_nulled",
        (F.col("rows_before") - F.col("rows_deleted")).alias("rows_after"),
    )
    return new_db, counts, verdicts


def delete_set_null(db: Snapshot, requests: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Delete rows whose dependants only lose their reference; rows cleared per reference."""
    keys = requests.select("table_name", F.col("requested_key").alias("key"))
    new_db, stats = apply_deletions(db, keys)
    return new_db, stats.where(F.col("column_name").isNotNull()).select("table_name", "column_name", "rows_nulled")


def rekey_cascade(db: Snapshot, mapping: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Change primary keys and carry them along references that follow key changes.

    mapping: table_name, old_key, new_key. A key is blocked when a reference that does not follow
    key changes points at it, when its new value already exists in its table, or when several keys
    would get the same new value.
    """
    refs = _references(db)
    checks = []
    for table in sorted(db.frames):
        m = mapping.where(F.col("table_name") == table).select("old_key", "new_key").distinct()
        key = _single_key(table)
        existing = db[table].select(F.col(key).alias("_existing")).distinct()
        collide = m.join(existing, m.new_key == existing._existing, "left_semi").select("old_key")
        shared = m.join(m.groupBy("new_key").agg(F.count("*").alias("_n")).where("_n > 1"), "new_key", "left_semi").select("old_key")
        pinned = [
            db[r.child].where(F.col(r.column).isNotNull()).select(F.col(r.column).alias("old_key")).distinct()
            .join(m.select("old_key"), "old_key", "left_semi")
            for r in refs if r.parent == table and not r.follows_key_change
        ]
        blocked = reduce(DataFrame.unionByName, [collide, shared, *pinned]).distinct().withColumn("_blocked", F.lit(True))
        checks.append(
            m.join(blocked, "old_key", "left").select(
                F.lit(table).alias("table_name"), "old_key", "new_key",
                F.when(F.col("_blocked"), F.lit("blocked")).otherwise(F.lit("applied")).alias("status"),
            )
        )
    ensure_checkpoint_dir(mapping.sparkSession)
    verdicts = reduce(DataFrame.unionByName, checks).checkpoint()
    return _move_keys(db, verdicts), verdicts


def _move_keys(db: Snapshot, verdicts: DataFrame) -> Snapshot:
    """The tables with all applied key changes made at once, in keys and in the references that follow them."""
    refs = _references(db)
    applied = verdicts.where(F.col("status") == "applied")
    new_frames = {}
    for table in db.frames:
        df = db[table]
        moves = [(_single_key(table), table)] + [
            (r.column, r.parent) for r in refs if r.child == table and r.follows_key_change
        ]
        for i, (column, parent) in enumerate(moves):
            m = applied.where(F.col("table_name") == parent).select(
                F.col("old_key").alias(f"_o{i}"), F.col("new_key").alias(f"_n{i}")
            )
            df = df.join(m, df[column] == m[f"_o{i}"], "left").withColumn(
                column, F.coalesce(f"_n{i}", column)
            ).drop(f"_o{i}", f"_n{i}")
        new_frames[table] = df.select(*db[table].columns)
    return Snapshot(new_frames)


def rekey_permutation(db: Snapshot, mapping: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Changes primary keys like ``rekey_cascade``, but a key may take the place of one that moves away.

    So keys can be swapped or shifted. A key whose new place is held by a blocked one is blocked too. That
    passes along chains of keys, however long, in steps that double: each key looks at the one whose place it
    needs, then at the one two places on, then four, until no further key is blocked.
    """
    refs, spark = _references(db), mapping.sparkSession
    ensure_checkpoint_dir(spark)
    moves = []
    for table in sorted(db.frames):
        m = mapping.where(F.col("table_name") == table).select("old_key", "new_key").distinct()
        stored = db[table].select(F.col(_single_key(table)).alias("new_key")).distinct().withColumn("_held", F.lit(True))
        leaving = m.select(F.col("old_key").alias("new_key"), F.lit(True).alias("_leaving")).distinct()
        once = lambda by: m.groupBy(by).agg((F.count("*") > 1).alias(f"_{by}_shared"))
        m = m.join(stored, "new_key", "left").join(leaving, "new_key", "left").join(once("new_key"), "new_key").join(once("old_key"), "old_key")
        blocked = F.col("_new_key_shared") | F.col("_old_key_shared") | (F.col("_held").isNotNull() & F.col("_leaving").isNull())
        for i, r in enumerate(r for r in refs if r.parent == table and not r.follows_key_change):
            used = db[r.child].select(F.col(r.column).alias("old_key"), F.lit(True).alias(f"_used{i}")).distinct()
            m = m.join(used, "old_key", "left")
            blocked = blocked | F.col(f"_used{i}").isNotNull()
        moves.append(m.select(F.lit(table).alias("table_name"), "old_key", "new_key", blocked.alias("blocked"),
                              F.when(F.col("_held"), F.col("new_key")).alias("needs")))
    moves = reduce(DataFrame.unionByName, moves).checkpoint()
    count = moves.where("blocked").count()
    while count:
        ahead = moves.groupBy("table_name", F.col("old_key").alias("needs")).agg(F.max("blocked").alias("_blocked"), F.max("needs").alias("_needs"))
        moves = moves.join(ahead, ["table_name", "needs"], "left").select(
            "table_name", "old_key", "new_key", (F.col("blocked") | F.coalesce("_blocked", F.lit(False))).alias("blocked"), F.col("_needs").alias("needs")
        ).checkpoint()
        before, count = count, moves.where("blocked").count()
        if count == before:
            break
    verdicts = moves.select("table_name", "old_key", "new_key", F.when(F.col("blocked"), "blocked").otherwise("applied").alias("status"))
    return _move_keys(db, verdicts), verdicts
