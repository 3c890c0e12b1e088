"""Whole-table audits of the declared rules.

Violations come back as (table_name, rule, row_key): row_key is the row's primary key as text
(parts joined by '|', NULL parts empty). Each audit reads a table once: every rule of the table
becomes one conditional rule name in an array, and the failures are exploded from it.
"""

from __future__ import annotations

import unicodedata
from functools import partial, reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from gavel.functions.columns import row_key
from gavel.schema import ENUMS, ROW_RULES, TABLES, Snapshot, carried_references
from gavel.sources.tables import new_output_path, side_by_side, write_table

def failures(name: str, df: DataFrame, flagged: list[tuple[str, object]], *kept: str) -> DataFrame | None:
    """One scan of df: rule names whose condition holds, exploded, distinct. ``kept`` columns come last."""
    if not flagged:
        return None
    t = TABLES[name]
    rules = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in flagged])
    return (
        df.select(row_key(df.schema, t.key).alias("row_key"), F.explode(F.array_compact(rules)).alias("rule"), *kept)
        .select(F.lit(name).alias("table_name"), "rule", "row_key", *kept)
        .distinct()
    )


def _union(frames) -> DataFrame:
    frames = [f for f in frames if f is not None]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def required_rules(name: str) -> list[tuple[str, F.Column]]:
    return [(f"not_null:{c.name}", F.col(c.name).isNull()) for c in TABLES[name].columns if c.required]


def domain_rules(name: str) -> list[tuple[str, F.Column]]:
    return [(f"enum:{column}", ~F.col(column).isin(*values)) for (table, column), values in ENUMS.items() if table == name]


def row_rules(name: str) -> list[tuple[str, F.Column]]:
    return [(rule, ~F.expr(predicate)) for table, rule, predicate in ROW_RULES if table == name]


def check_not_null(db) -> DataFrame:
    """Required columns holding NULL, key columns included."""
    return _union([failures(name, db[name], required_rules(name)) for name in db.frames])


def check_enums(db) -> DataFrame:
    """State and kind values outside their declared domains; exact, case-sensitive; NULL passes."""
    return _union([failures(name, db[name], domain_rules(name)) for name in db.frames])


def check_type_bounds(db) -> DataFrame:
    """Texts longer than their declared bound, counted in characters; NULL never violates."""
    out = []
    for name in db.frames:
        t = TABLES[name]
        rules = [(f"length:{c.name}", F.char_length(c.name) > c.bound) for c in t.columns if c.bound]
        out.append(failures(name, db[name], rules))
    return _union(out)


def check_number_bounds(db) -> DataFrame:
    """Numbers too large for their column's declared type, in tables read as they were delivered.

    rule is 'range:' and the column. Decimals with more places than declared only lose those places and pass,
    as do NULL and columns that a table lacks.
    """
    out = []
    for name in db.frames:
        df = db[name]
        numbers = [c for c in TABLES[name].columns if isinstance(c.dtype, T.NumericType) and c.name in df.columns]
        out.append(failures(name, df, [(f"range:{c.name}", F.col(c.name).isNotNull() & F.col(c.name).try_cast(c.dtype).isNull()) for c in numbers]))
    return _union(out)


def check_row_rules(db) -> DataFrame:
    """Declared row checks that evaluate to false (NULL passes)."""
    return _union([failures(name, db[name], row_rules(name)) for name in db.frames])


def _row_digest(df: DataFrame) -> list[F.Column]:
    """Two 64-bit hashes that tell rows apart. Hashing skips NULLs, so their places are hashed too."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
    return [F.xxhash64(F.lit(seed), nulls, *df.columns).alias(f"_digest{seed}") for seed in (1, 2)]


def _suspects(frames: list[DataFrame]) -> list[DataFrame]:
    """Keys that an audit has yet to look up, stored. They are few in sound tables, and from stored ones Spark
    knows how few: it then sends them to the rows, or skips the rows if there are none."""
    spark = frames[0].sparkSession
    out = new_output_path(spark, "audit")
    return side_by_side(spark, [partial(write_table, df, f"{out}/{i}") for i, df in enumerate(frames)])


def check_primary_keys(db) -> DataFrame:
    """Keys held by more than one stored row: how many rows, and how many distinct rows.

    Repeated keys are found from the key columns alone; only their rows are read whole and counted per
    key and row digest, then per key. Keys with NULL parts are grouped as values.
    """
    repeated = _suspects([
        df.groupBy(*[F.col(k).alias(f"_{k}") for k in TABLES[name].key]).agg(F.count("*").alias("_rows")).where("_rows > 1")
        for name, df in db.frames.items()
    ])
    out = []
    for name, keys in zip(db.frames, repeated):
        t = TABLES[name]
        df = db[name]
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in t.key])
        rows = df.join(keys, same, "left_semi").select(*t.key, *_row_digest(df)).groupBy(*t.key, "_digest1", "_digest2").agg(F.count("*").alias("_copies"))
        per_key = rows.groupBy(*t.key).agg(F.sum("_copies").alias("rows"), F.count("*").alias("distinct_rows"))
        out.append(per_key.where(F.col("rows") > 1).select(
            F.lit(name).alias("table_name"), row_key(df.schema, t.key).alias("row_key"), "rows", "distinct_rows"
        ))
    return _union(out)


def check_unique(db) -> DataFrame:
    """Values of unique columns held by two or more different keys; NULL never clashes."""
    out = []
    for name in db.frames:
        t = TABLES[name]
        df = db[name]
        for cols in t.unique:
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            pairs = df.where(present).select(*cols, *t.key).distinct()
            clashing = pairs.groupBy(*cols).agg(F.count("*").alias("_keys")).where(F.col("_keys") > 1)
            hit = pairs.join(clashing.select(*cols), list(cols), "left_semi")
            out.append(hit.select(
                F.lit(name).alias("table_name"), F.lit("unique:" + ",".join(cols)).alias("rule"),
                row_key(df.schema, t.key).alias("row_key"),
            ).distinct())
    return _union(out)


def check_wallets_and_addresses(db) -> DataFrame:
    """Audits addresses, the wallets' ledger and shipments' addresses, with user_account and payment_transaction
    as parents: dangling references, kinds and states outside their domains, amounts not above 0, and users
    with several wallets."""
    ledger = Snapshot({"wallet_transaction": db["wallet_transaction"]})
    wallets = Snapshot({"wallet": db["wallet_transaction"].select("wallet_id", "user_id").distinct()})
    return _union([check_foreign_keys(db), check_enums(ledger), check_row_rules(ledger), check_unique(wallets)])


def check_foreign_keys(db) -> DataFrame:
    """Non-NULL references without a parent row, on every reference among the given tables.

    Each reference's distinct values, which are combined before they are shuffled, give the missing parents;
    only the rows that refer to those are looked up.
    """
    refs = carried_references(list(db.frames))
    missing = _suspects([
        db[ref.child].where(F.col(ref.column).isNotNull()).select(F.col(ref.column).alias("_parent")).distinct()
        .join(db[ref.parent].select(F.col(ref.parent_column).alias("_parent")), "_parent", "left_anti")
        for ref in refs
    ])
    out = []
    for ref, parents in zip(refs, missing):
        child, t = db[ref.child], TABLES[ref.child]
        out.append(child.join(parents, F.col(ref.column) == F.col("_parent"), "left_semi").select(
            F.lit(ref.child).alias("table_name"), F.lit(f"fk:{ref.column}").alias("rule"), row_key(child.schema, t.key).alias("row_key")
        ).distinct())
    return _union(out)


@pandas_udf(T.StringType())
def mailbox_key(email: pd.Series) -> pd.Series:
    """Email with surrounding white space removed, NFKC-normalised and lower-cased."""
    return email.map(
        lambda e: None if e is None else unicodedata.normalize("NFKC", e.strip()).lower()
    )


def duplicate_accounts(user_account: DataFrame) -> DataFrame:
    """Accounts whose emails are the same mailbox once case, blanks and Unicode form are ignored."""
    keyed = (
        user_account.where(F.col("email").isNotNull())
        .select("user_id", mailbox_key("email").alias("email_key")).distinct()
    )
    per_key = keyed.groupBy("email_key").agg(F.count("*").alias("accounts")).where(F.col("accounts") >= 2)
    members = keyed.join(per_key.select("email_key"), "email_key", "left_semi")
    return members.groupBy("email_key").agg(
        F.sort_array(F.collect_list("user_id")).alias("user_ids"),
        F.count("*").cast("int").alias("accounts"),
    )
