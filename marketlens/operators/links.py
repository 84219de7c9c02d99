"""Audit of the keys that connect the marketplace tables: what joins would lose."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.features import normalise_category
from marketlens.sources.tables import DEFAULT_TABLE_NAMES


@dataclass(frozen=True)
class Link:
    """A column of ``child`` that names rows of ``parent`` (logical table names)."""

    child: str
    child_column: str
    parent: str
    parent_column: str = ""
    category: bool = False

    def key(self, column: str) -> Column:
        return normalise_category(column) if self.category else F.col(column)


LINKS = [
    Link("orders", "customer_id", "customers"),
    Link("items", "order_id", "orders"),
    Link("payments", "order_id", "orders"),
    Link("reviews", "order_id", "orders"),
    Link("items", "product_id", "products"),
    Link("items", "seller_id", "sellers"),
    Link("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    Link("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    Link("products", "product_category_name", "translation", category=True),
]


def audit_table_links(tables: dict[str, DataFrame], links: list[Link] | None = None) -> DataFrame:
    """Per link: child rows, those without a key, those whose key has no partner, and partners that no row names.

    Keys match as exact text, category names without outer spaces and in lower case. Each key is first
    reduced to its number of child rows and whether the parent has it, on the side where it is read. So a key
    that many rows share travels once per task, and all links take one shuffle.
    """
    links = links or LINKS
    sides = []
    for i, link in enumerate(links):
        child = tables[link.child].select(F.lit(i).alias("link"), link.key(link.child_column).alias("key"),
                                          F.lit(1).alias("rows"), F.lit(0).alias("known"))
        parent = link.parent_column or link.child_column
        known = tables[link.parent].select(F.lit(i), link.key(parent), F.lit(0), F.lit(1))
        sides += [child, known]
    keys = (reduce(DataFrame.union, sides).groupBy("link", "key")
            .agg(F.sum("rows").alias("rows"), F.max("known").alias("known")))
    missing, orphan = F.col("key").isNull(), F.col("key").isNotNull() & (F.col("known") == 0)
    unused = F.col("key").isNotNull() & (F.col("known") == 1) & (F.col("rows") == 0)
    counts = keys.groupBy("link").agg(
        F.sum("rows").alias("child_rows"), F.sum(F.when(missing, F.col("rows"))).alias("null_rows"),
        F.sum(F.when(orphan, F.col("rows"))).alias("orphan_rows"), F.count(F.when(orphan, 1)).alias("orphan_keys"),
        F.count(F.when(unused, 1)).alias("unused_keys"))
    names = keys.sparkSession.createDataFrame(
        [(i, DEFAULT_TABLE_NAMES[x.child], x.child_column, DEFAULT_TABLE_NAMES[x.parent]) for i, x in enumerate(links)],
        "link int, child_table string, child_column string, parent_table string")
    return names.join(counts, "link", "left").na.fill(0).drop("link")


def _link_sql(link: Link) -> str:
    child, parent = DEFAULT_TABLE_NAMES[link.child], DEFAULT_TABLE_NAMES[link.parent]
    form = "lower(trim({}, ' '))" if link.category else "{}"
    return f"""
SELECT '{child}' AS child_table, '{link.child_column}' AS child_column, '{parent}' AS parent_table,
       count(*) AS child_rows, count(*) FILTER (k IS NULL) AS null_rows,
       count(*) FILTER (k IS NOT NULL AND k NOT IN (SELECT p FROM parent WHERE p IS NOT NULL)) AS orphan_rows,
       count(DISTINCT k) FILTER (k NOT IN (SELECT p FROM parent WHERE p IS NOT NULL)) AS orphan_keys,
       (SELECT count(DISTINCT p) FROM parent WHERE p NOT IN (SELECT k FROM child WHERE k IS NOT NULL)) AS unused_keys
FROM child""".replace("FROM parent", f"FROM (SELECT {form.format(link.parent_column or link.child_column)} AS p FROM {parent})"
                      ).replace("FROM child", f"FROM (SELECT {form.format(link.child_column)} AS k FROM {child})")


AUDIT_TABLE_LINKS_SQL = "\nUNION ALL".join(map(_link_sql, LINKS))
