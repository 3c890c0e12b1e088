"""Rule violations as they open and close while rows arrive.

Every cause of a violation holds from the day its row arrives: for good where a row breaks a rule by itself,
until the parent arrives where a reference dangles, and until the next state where a cart is active. Written
as +1 and -1 per day, causes add up to the violations of any day, so what a day's load opens and closes
follows from the days before it without auditing the tables again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import row_key
from gavel.operators.quality import domain_rules, failures, required_rules, row_rules
from gavel.schema import TABLES, Snapshot, carried_references

VIOLATION = ["table_name", "rule", "row_key"]


def _signed(causes: DataFrame, until: Column | None = None) -> DataFrame:
    """Causes with a load_day on which they begin, and maybe one on which they end, as signed changes."""
    steps = [F.struct("load_day", F.lit(1).alias("n"))]
    if until is not None:
        steps.append(F.when(until.isNotNull(), F.struct(until.alias("load_day"), F.lit(-1).alias("n"))))
    return causes.select(*VIOLATION, F.inline(F.array_compact(F.array(*steps))))


def signed_violations(db: Snapshot) -> DataFrame:
    """table_name, rule, row_key, load_day, n over tables whose rows carry the load_day on which they arrived.

    n is what the day adds to a violation's causes. Covers required values, domains, row rules, references and
    users with several active carts; of the last, the first cart is no violation yet and counts as -1 from the start.
    """
    out = []
    for name, df in db.frames.items():
        rules = required_rules(name) + domain_rules(name) + row_rules(name)
        out.append(_signed(failures(name, df, rules, "load_day").groupBy(*VIOLATION).agg(F.min("load_day").alias("load_day"))))
    for ref in carried_references(list(db.frames)):
        child = db[ref.child].where(F.col(ref.column).isNotNull())
        parents = db[ref.parent].groupBy(F.col(ref.parent_column).alias("_parent")).agg(F.min("load_day").alias("_until"))
        dangling = child.select(
            F.lit(ref.child).alias("table_name"), F.lit(f"fk:{ref.column}").alias("rule"),
            row_key(child.schema, TABLES[ref.child].key).alias("row_key"), F.col(ref.column).alias("_parent"), "load_day",
        ).join(parents, "_parent", "left").where("_until IS NULL OR _until > load_day")
        out.append(_signed(dangling, F.col("_until")))
    if "cart" in db:
        states = db["cart"].dropDuplicates(["cart_id", "updated_at"])
        following = F.lead("load_day").over(Window.partitionBy("cart_id").orderBy("updated_at"))
        active = states.withColumn("_until", following).where("status = 'active' AND (_until IS NULL OR _until > load_day)").select(
            F.lit("cart").alias("table_name"), F.lit("one_active_cart").alias("rule"), F.col("user_id").cast("string").alias("row_key"), "load_day", "_until")
        first = active.groupBy(*VIOLATION).agg(F.min("load_day").alias("load_day")).withColumn("n", F.lit(-1))
        out += [_signed(active, F.col("_until")), first]
    return reduce(DataFrame.unionByName, out).groupBy(*VIOLATION, "load_day").agg(F.sum("n").alias("n"))


def current_violations(signed: DataFrame) -> DataFrame:
    """The violations that all changes so far leave open."""
    return signed.groupBy(*VIOLATION).agg(F.sum("n").alias("causes")).where("causes > 0")


def violation_changes(signed: DataFrame, first_day) -> DataFrame:
    """batch_day, table_name, rule, row_key, change: what each day from first_day on opened or closed."""
    days = Window.partitionBy(*VIOLATION).orderBy("load_day")
    causes = F.sum("n").over(days.rowsBetween(Window.unboundedPreceding, 0))
    changed = signed.withColumn("_now", causes).where((F.col("_now") > 0) != (F.col("_now") - F.col("n") > 0)).where(F.col("load_day") >= F.lit(first_day))
    return changed.select(F.col("load_day").alias("batch_day"), *VIOLATION, F.when(F.col("_now") > 0, "opened").otherwise("closed").alias("change"))
