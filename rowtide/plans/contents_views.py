"""Views over the current contents of captured tables.

Every function takes ``(spark, data_dir)``: ``data_dir`` holds the stored
change topics (``source_records``) and the capture configuration
(``connections``). Results equal the plain SQL query evaluated on each
environment's current contents, with bag semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.catalog import column_names
from rowtide.functions.reference_sql import signed_rows_sql
from rowtide.operators import aggregates as A
from rowtide.operators.changelog import W, as_bag, net_weights
from rowtide.operators.contents import current, signed_rows
from rowtide.operators.joins import has_match, join_contents
from rowtide.operators.ordered import bucket_of, running_sum_through, with_previous
from rowtide.operators.ranking import top_n
from rowtide.operators.setops import except_all, intersect_all, union_all

# Reference SQL of each environment's order-row count and units over current orders.
ORDER_TOTALS_SQL = f"""
WITH signed AS ({signed_rows_sql("orders")}),
net AS (SELECT env_id, order_number, purchaser, quantity, product_id, sum(w) AS w
        FROM signed GROUP BY env_id, order_number, purchaser, quantity, product_id)
SELECT env_id, CAST(coalesce(sum(CASE WHEN w > 0 THEN w END), 0) AS BIGINT) AS order_rows,
       CAST(sum(CASE WHEN w > 0 THEN quantity * w END) AS BIGINT) AS units
FROM net GROUP BY env_id
"""


def _contents_sql(table: str, cols: str) -> str:
    return (f"SELECT env_id, {cols}, sum(w) AS n FROM ({signed_rows_sql(table)}) s "
            f"GROUP BY env_id, {cols} HAVING sum(w) > 0")


ORDER_COLS = "order_number, purchaser, quantity, product_id"
STOCK_COLS = "quantity, product_id"
CUSTOMER_COLS = "id, first_name, last_name, email"

# Reference SQL of rows, orders and units per product over current orders.
PRODUCT_DEMAND_SQL = f"""
SELECT env_id, product_id, CAST(sum(n) AS BIGINT) AS rows,
       CAST(coalesce(sum(CASE WHEN order_number IS NOT NULL THEN n END), 0) AS BIGINT) AS orders,
       CAST(sum(quantity * n) AS BIGINT) AS ordered
FROM ({_contents_sql("orders", ORDER_COLS)}) c GROUP BY env_id, product_id
"""

# Reference SQL of the smallest and largest current stock quantity per environment.
STOCK_EXTREMES_SQL = f"""
SELECT env_id, CAST(sum(n) AS BIGINT) AS rows, min(quantity) AS min_quantity, max(quantity) AS max_quantity
FROM ({_contents_sql("products_on_hand", STOCK_COLS)}) c GROUP BY env_id
"""

# Reference SQL of current stock rows holding 0 to 2 units, repeated rows repeated.
NEARLY_EMPTY_BINS_SQL = f"""
SELECT env_id, product_id, quantity
FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i
      FROM ({_contents_sql("products_on_hand", STOCK_COLS)}) c WHERE quantity BETWEEN 0 AND 2) b
"""

# Reference SQL of current customer-order pairs on id = purchaser.
CUSTOMER_ORDER_PAIRS_SQL = f"""
WITH cust AS ({_contents_sql("customers", CUSTOMER_COLS)}),
ord AS ({_contents_sql("orders", ORDER_COLS)})
SELECT env_id, order_number, purchaser, email, quantity
FROM (SELECT o.env_id, o.order_number, o.purchaser, c.email, o.quantity,
             unnest(range(CAST(c.n * o.n AS BIGINT))) AS i
      FROM cust c JOIN ord o ON c.env_id = o.env_id AND c.id = o.purchaser) p
"""

# Reference SQL of the ten leading emails per environment by ordered quantity.
TOP_BUYERS_SQL = f"""
WITH cust AS ({_contents_sql("customers", CUSTOMER_COLS)}),
ord AS ({_contents_sql("orders", ORDER_COLS)}),
g AS (SELECT c.env_id, c.email,
             CAST(coalesce(sum(CASE WHEN o.order_number IS NOT NULL THEN c.n * o.n END), 0) AS BIGINT) AS orderCount,
             CAST(sum(o.quantity * c.n * o.n) AS BIGINT) AS orderQuantity
      FROM cust c JOIN ord o ON c.env_id = o.env_id AND c.id = o.purchaser GROUP BY c.env_id, c.email),
r AS (SELECT *, row_number() OVER (PARTITION BY env_id ORDER BY orderQuantity DESC NULLS LAST,
                                   email ASC NULLS LAST) AS rank FROM g)
SELECT env_id, CAST(rank AS INTEGER) AS rank, email, orderCount, orderQuantity FROM r WHERE rank <= 10
"""

# Reference SQL of product ids over stock rows and the catalogue, UNION ALL multiplicities.
PRODUCT_IDS_UNION_SQL = f"""
SELECT env_id, product_id, CAST(sum(n) AS BIGINT) AS copies
FROM (SELECT env_id, product_id, n FROM ({_contents_sql("products_on_hand", STOCK_COLS)}) s
      UNION ALL
      SELECT env_id, id AS product_id, n FROM ({_contents_sql("products", "id, name, description, weight")}) p) u
GROUP BY env_id, product_id
"""

_ID_COUNTS = f"""
SELECT env_id, product_id, sum(s) AS s, sum(c) AS c
FROM (SELECT env_id, product_id, n AS s, 0 AS c FROM ({_contents_sql("products_on_hand", STOCK_COLS)}) a
      UNION ALL
      SELECT env_id, id AS product_id, 0 AS s, n AS c
      FROM ({_contents_sql("products", "id, name, description, weight")}) b) u
GROUP BY env_id, product_id
"""

# Reference SQL of product ids in both stock rows and the catalogue, INTERSECT ALL multiplicities.
PRODUCT_IDS_INTERSECT_SQL = f"""
SELECT env_id, product_id, CAST(least(s, c) AS BIGINT) AS copies FROM ({_ID_COUNTS}) t WHERE least(s, c) >= 1
"""

# Reference SQL of catalogue product ids without matching stock rows, EXCEPT ALL multiplicities.
CATALOGUE_WITHOUT_STOCK_SQL = f"""
SELECT env_id, product_id, CAST(c - s AS BIGINT) AS copies FROM ({_ID_COUNTS}) t WHERE c - s >= 1
"""

# Reference SQL of distinct current purchasers and customer emails per environment.
DISTINCT_COUNTS_SQL = f"""
WITH o AS (SELECT env_id, count(DISTINCT purchaser) AS purchasers
           FROM ({_contents_sql("orders", ORDER_COLS)}) a GROUP BY env_id),
c AS (SELECT env_id, count(DISTINCT email) AS emails
      FROM ({_contents_sql("customers", CUSTOMER_COLS)}) b GROUP BY env_id)
SELECT coalesce(o.env_id, c.env_id) AS env_id, CAST(coalesce(purchasers, 0) AS BIGINT) AS purchasers,
       CAST(coalesce(emails, 0) AS BIGINT) AS emails
FROM o FULL OUTER JOIN c ON o.env_id = c.env_id
"""

# Reference SQL of ordered units rolled up per product, per environment and overall.
UNITS_ROLLUP_SQL = f"""
SELECT env_id, product_id, CAST(GROUPING(env_id, product_id) AS INTEGER) AS level,
       CAST(sum(quantity * n) AS BIGINT) AS units
FROM ({_contents_sql("orders", ORDER_COLS)}) c GROUP BY ROLLUP (env_id, product_id)
"""

# Reference SQL of size bands, filled units, blanked buyers and safe casts of current orders.
ORDER_BANDS_SQL = f"""
SELECT env_id, order_number,
       CASE WHEN quantity IS NULL THEN 'unknown' WHEN quantity < 5 THEN 'small'
            WHEN quantity < 20 THEN 'medium' ELSE 'large' END AS band,
       CAST(coalesce(quantity, 0) AS BIGINT) AS units, CAST(nullif(purchaser, 0) AS INTEGER) AS buyer,
       TRY_CAST(quantity AS INTEGER) AS units_int
FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i FROM ({_contents_sql("orders", ORDER_COLS)}) c) b
"""

# Reference SQL of current stock rows under five units with their product names.
LOW_STOCK_SQL = f"""
WITH s AS ({_contents_sql("products_on_hand", STOCK_COLS)}),
p AS ({_contents_sql("products", "id, name, description, weight")})
SELECT env_id, product_id, name, quantity
FROM (SELECT s.env_id, s.product_id, p.name, s.quantity, unnest(range(CAST(s.n * p.n AS BIGINT))) AS i
      FROM s JOIN p ON s.env_id = p.env_id AND s.product_id = p.id WHERE s.quantity < 5) j
"""

# Reference SQL of current orders projected to units and a bulk flag, as a bag.
ORDER_PROJECTION_SQL = f"""
SELECT env_id, order_number, product_id AS item, quantity AS units, quantity >= 20 AS bulk
FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i FROM ({_contents_sql("orders", ORDER_COLS)}) c) b
"""

# Reference SQL of purchasers with at least three current orders and their bulk orders.
REPEAT_BUYERS_SQL = f"""
SELECT env_id, purchaser, CAST(sum(n) AS BIGINT) AS orders,
       CAST(coalesce(sum(CASE WHEN quantity >= 20 THEN n END), 0) AS BIGINT) AS bulk_orders
FROM ({_contents_sql("orders", ORDER_COLS)}) c
WHERE purchaser IS NOT NULL GROUP BY env_id, purchaser HAVING sum(n) >= 3
"""

def _bag_sql(table: str, cols: str) -> str:
    return (f"SELECT env_id, {cols} FROM (SELECT *, unnest(range(CAST(n AS BIGINT))) AS i "
            f"FROM ({_contents_sql(table, cols)}) c) b")


_CUSTOMERS_AND_ORDERS = f"""
WITH c AS ({_bag_sql("customers", CUSTOMER_COLS)}),
o AS ({_bag_sql("orders", ORDER_COLS)})"""

# Reference SQL of mean, variance and standard deviation of current order quantities.
QUANTITY_MOMENTS_SQL = f"""
SELECT env_id, count(quantity) AS n, avg(quantity) AS mean, var_pop(quantity) AS var_pop,
       var_samp(quantity) AS var_samp, stddev_pop(quantity) AS stddev_pop, stddev_samp(quantity) AS stddev_samp
FROM ({_bag_sql("orders", ORDER_COLS)}) b GROUP BY env_id
"""

# Reference SQL of the ascending order numbers of each customer email.
ORDER_NUMBERS_PER_EMAIL_SQL = f"""{_CUSTOMERS_AND_ORDERS}
SELECT c.env_id, email, coalesce(list(order_number ORDER BY order_number) FILTER (order_number IS NOT NULL), [])
       AS order_numbers
FROM c JOIN o ON c.env_id = o.env_id AND id = purchaser WHERE email IS NOT NULL GROUP BY c.env_id, email
"""

# Reference SQL of the three biggest purchasers of each product by units.
TOP_PURCHASERS_SQL = f"""
SELECT env_id, product_id, CAST(rank AS INTEGER) AS rank, purchaser, units
FROM (SELECT *, row_number() OVER (PARTITION BY env_id, product_id
                                   ORDER BY units DESC NULLS LAST, purchaser) AS rank
      FROM (SELECT env_id, product_id, purchaser, CAST(sum(quantity) AS BIGINT) AS units
            FROM ({_bag_sql("orders", ORDER_COLS)}) b
            WHERE product_id IS NOT NULL AND purchaser IS NOT NULL GROUP BY env_id, product_id, purchaser) g) r
WHERE rank <= 3
"""

# Reference SQL of running units by order number and the gap to the previous number.
RUNNING_UNITS_SQL = f"""
SELECT env_id, order_number, quantity,
       CAST(sum(quantity) OVER (PARTITION BY env_id ORDER BY order_number
                                RANGE UNBOUNDED PRECEDING) AS BIGINT) AS running_units,
       order_number - max(order_number) OVER (PARTITION BY env_id ORDER BY order_number
                                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
FROM ({_bag_sql("orders", ORDER_COLS)}) b WHERE order_number IS NOT NULL
"""

# Reference SQL of customers and orders, fully outer-joined.
CUSTOMERS_ORDERS_OUTER_SQL = f"""{_CUSTOMERS_AND_ORDERS}
SELECT coalesce(c.env_id, o.env_id) AS env_id, id, email, order_number, quantity
FROM c FULL OUTER JOIN o ON c.env_id = o.env_id AND c.id = o.purchaser
"""

# Reference SQL of current customers with a mark on those that an order names.
CUSTOMERS_WITH_ORDERS_SQL = f"""{_CUSTOMERS_AND_ORDERS}
SELECT env_id, id, email,
       id IS NOT NULL AND (env_id, id) IN (SELECT (env_id, purchaser) FROM o WHERE purchaser IS NOT NULL) AS has_orders
FROM c
"""

# Reference SQL of orders that ask for more units than a stock row of the product holds.
OVERSOLD_ORDERS_SQL = f"""
SELECT o.env_id, order_number, o.product_id, o.quantity AS ordered, s.quantity AS on_hand
FROM ({_bag_sql("orders", ORDER_COLS)}) o JOIN ({_bag_sql("products_on_hand", STOCK_COLS)}) s
  ON o.env_id = s.env_id AND o.product_id = s.product_id AND o.quantity > s.quantity
"""

# Reference SQL of orders, units and product names of every current customer with orders.
CUSTOMER_ORDER_SUMMARY_SQL = f"""{_CUSTOMERS_AND_ORDERS},
names AS (SELECT o.env_id, purchaser, list_sort(list(DISTINCT name)) AS products
          FROM o JOIN ({_bag_sql("products", "id, name, description, weight")}) p
            ON o.env_id = p.env_id AND o.product_id = p.id AND name IS NOT NULL GROUP BY o.env_id, purchaser),
sums AS (SELECT env_id, purchaser, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units
         FROM o GROUP BY env_id, purchaser)
SELECT c.env_id, c.id, c.email, orders, units, coalesce(products, []) AS products
FROM c JOIN sums ON c.env_id = sums.env_id AND c.id = sums.purchaser
LEFT JOIN names ON c.env_id = names.env_id AND c.id = names.purchaser
"""

# Reference SQL of grams, ceilings, logarithms and square roots of current product weights.
WEIGHT_MATH_SQL = f"""
SELECT env_id, id, weight, CAST(round(weight * 1000) AS BIGINT) AS weight_g, CAST(ceil(weight) AS BIGINT) AS weight_ceil,
       CASE WHEN weight > 0 THEN ln(weight) END AS log_weight, CASE WHEN weight >= 0 THEN sqrt(weight) END AS sqrt_weight
FROM ({_bag_sql("products", "id, name, description, weight")}) b
"""

# Width of order_number ranges that split one environment's ordered scan.
ORDER_NUMBER_BUCKET = 1_000_000


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per environment with any valid orders message: order_rows and units (agg_global_sum)."""
    cols = column_names("orders")
    net = net_weights(signed_rows(spark, data_dir, "orders", cols), ["env_id"], cols)
    live = F.col(W) > 0
    return net.groupBy("env_id").agg(
        F.coalesce(F.sum(F.when(live, F.col(W))), F.lit(0)).cast("bigint").alias("order_rows"),
        F.sum(F.when(live, F.col("quantity") * F.col(W))).cast("bigint").alias("units"),
    )


def product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (env, product_id): rows, non-null orders and ordered units (agg_group_sum)."""
    c = current(spark, data_dir, "orders")
    return c.groupBy("env_id", "product_id").agg(
        A.rows().alias("rows"),
        A.count_nonnull("order_number").alias("orders"),
        A.total("quantity").alias("ordered"),
    )


def quantity_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, variance and standard deviation of current order quantities (agg_moments)."""
    c = current(spark, data_dir, "orders", ["quantity"])
    m = A.moments("quantity")
    sums = c.groupBy("env_id").agg(*[v.alias(k) for k, v in m.items()])
    fin = A.finish_moments()
    return sums.select("env_id", *[v.alias(k) for k, v in fin.items()])


def stock_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest current stock quantity per environment (agg_min_max)."""
    c = current(spark, data_dir, "products_on_hand")
    return c.groupBy("env_id").agg(
        A.rows().alias("rows"),
        F.min("quantity").cast("int").alias("min_quantity"),
        F.max("quantity").cast("int").alias("max_quantity"),
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct purchasers and emails per environment (agg_distinct)."""
    o = (current(spark, data_dir, "orders", ["purchaser"]).groupBy("env_id")
         .agg(F.count_distinct("purchaser").alias("purchasers")))
    c = (current(spark, data_dir, "customers", ["email"]).groupBy("env_id")
         .agg(F.count_distinct("email").alias("emails")))
    j = o.join(c, "env_id", "full")
    return j.select("env_id",
                    F.coalesce("purchasers", F.lit(0)).cast("bigint").alias("purchasers"),
                    F.coalesce("emails", F.lit(0)).cast("bigint").alias("emails"))


def repeat_buyers(spark: SparkSession, data_dir: str, min_orders: int = 3,
                  bulk_units: int = 20) -> DataFrame:
    """Purchasers with at least ``min_orders`` current orders and their bulk orders."""
    c = current(spark, data_dir, "orders", ["purchaser", "quantity"])
    g = (c.where(F.col("purchaser").isNotNull())
         .groupBy("env_id", "purchaser")
         .agg(A.rows().alias("orders"),
              A.count_where(F.col("quantity") >= bulk_units).alias("bulk_orders")))
    return g.where(F.col("orders") >= min_orders).select(
        "env_id", F.col("purchaser").cast("int"), "orders", "bulk_orders")


def units_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered units per product, per environment and overall, as a rollup."""
    c = current(spark, data_dir, "orders", ["product_id", "quantity"])
    r = c.rollup("env_id", "product_id").agg(
        F.grouping_id().alias("level"), A.total("quantity").alias("units"))
    return r.select("env_id", "product_id", F.col("level").cast("int"),
                    F.col("units").cast("bigint"))


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers joined to their current orders (compact, ``n`` per pair)."""
    cust = current(spark, data_dir, "customers", ["id", "email"])
    orders = current(spark, data_dir, "orders", ["order_number", "purchaser", "quantity"])
    return join_contents(cust, orders, "id", "purchaser")


def order_numbers_per_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-null email, the ascending array of its current order numbers (agg_collect)."""
    j = customer_orders(spark, data_dir).where(F.col("l_email").isNotNull())
    return (j.groupBy("env_id", F.col("l_email").alias("email"))
            .agg(A.collect_repeated("r_order_number").cast("array<bigint>").alias("order_numbers")))


def buyer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per environment and email as stored: orderCount and orderQuantity of joined orders."""
    j = customer_orders(spark, data_dir)
    return (j.groupBy("env_id", F.col("l_email").alias("email"))
            .agg(A.count_nonnull("r_order_number").alias("orderCount"),
                 A.total("r_quantity").alias("orderQuantity")))


def buyer_order() -> list:
    """Leader order: largest orderQuantity first, nulls last, ties to the smallest email."""
    return [F.col("orderQuantity").desc_nulls_last(), F.col("email").asc_nulls_last()]


def top_buyers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` leading emails per environment by ordered quantity (top_n)."""
    g = buyer_groups(spark, data_dir)
    return top_n(g, ["env_id"], buyer_order(), k).select(
        "env_id", F.col("rank").cast("int"), "email", "orderCount", "orderQuantity")


def top_purchasers_per_product(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` biggest purchasers of each product by units ordered."""
    c = current(spark, data_dir, "orders", ["product_id", "purchaser", "quantity"])
    units = (c.where(F.col("product_id").isNotNull() & F.col("purchaser").isNotNull())
             .groupBy("env_id", "product_id", "purchaser")
             .agg(A.total("quantity").alias("units")))
    order = [F.col("units").desc_nulls_last(), F.col("purchaser").asc()]
    return top_n(units, ["env_id", "product_id"], order, k).select(
        "env_id", "product_id", F.col("rank").cast("int"),
        F.col("purchaser").cast("int"), F.col("units").cast("bigint"))


def running_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of units by order number and the gap to the previous order number."""
    c = current(spark, data_dir, "orders", ["order_number", "quantity"]) \
        .where(F.col("order_number").isNotNull())
    per_number = c.groupBy("env_id", "order_number").agg(A.total("quantity").alias("_units"))
    bucket = bucket_of("order_number", ORDER_NUMBER_BUCKET)
    run = running_sum_through(per_number, ["env_id"], "order_number", "_units", bucket,
                              "running_units")
    prev = with_previous(run.select("env_id", "order_number", "running_units"),
                         ["env_id"], ["order_number"], ["order_number"], bucket)
    keyed = prev.select("env_id", "order_number", "running_units",
                        (F.col("order_number") - F.col("prev_order_number")).alias("gap"))
    out = as_bag(c).join(keyed, ["env_id", "order_number"], "inner")
    return out.select("env_id", "order_number", "quantity", "running_units",
                      F.col("gap").cast("bigint"))


def order_projection(spark: SparkSession, data_dir: str, bulk_units: int = 20) -> DataFrame:
    """Current orders as renamed and computed columns (view_select)."""
    c = current(spark, data_dir, "orders")
    return as_bag(c.select("env_id", "order_number", F.col("product_id").alias("item"),
                           F.col("quantity").alias("units"),
                           (F.col("quantity") >= bulk_units).alias("bulk"), "n"))


def nearly_empty_bins(spark: SparkSession, data_dir: str, low: int = 0, high: int = 2) -> DataFrame:
    """Current stock rows with ``low <= quantity <= high`` (view_filter)."""
    c = current(spark, data_dir, "products_on_hand")
    return as_bag(c.where(F.col("quantity").between(low, high))
                  .select("env_id", "product_id", "quantity", "n"))


def customer_order_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customer-order pairs on customers.id = orders.purchaser (join_inner)."""
    j = customer_orders(spark, data_dir)
    return as_bag(j.select("env_id", F.col("r_order_number").alias("order_number"),
                           F.col("r_purchaser").alias("purchaser"),
                           F.col("l_email").alias("email"),
                           F.col("r_quantity").alias("quantity"), "n"))


def customers_orders_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and orders fully outer-joined within each environment (join_outer)."""
    cust = current(spark, data_dir, "customers", ["id", "email"])
    orders = current(spark, data_dir, "orders", ["order_number", "purchaser", "quantity"])
    j = join_contents(cust, orders, "id", "purchaser", how="full")
    return as_bag(j.select("env_id", F.col("l_id").alias("id"), F.col("l_email").alias("email"),
                           F.col("r_order_number").alias("order_number"),
                           F.col("r_quantity").alias("quantity"), "n"))


def customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current customer row with has_orders (join_semi_anti)."""
    cust = current(spark, data_dir, "customers", ["id", "email"])
    orders = current(spark, data_dir, "orders", ["purchaser"])
    j = has_match(cust, orders, "id", "purchaser", flag="has_orders")
    return as_bag(j.select("env_id", "id", "email", "has_orders", "n"))


def oversold_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders asking for more units than the product's current stock row holds."""
    orders = current(spark, data_dir, "orders", ["order_number", "product_id", "quantity"])
    stock = current(spark, data_dir, "products_on_hand")
    stock = stock.withColumn("_pid", F.col("product_id").cast("bigint"))
    j = join_contents(orders, stock, "product_id", "_pid",
                      where=F.col("l_quantity") > F.col("r_quantity"))
    return as_bag(j.select("env_id", F.col("l_order_number").alias("order_number"),
                           F.col("l_product_id").alias("product_id"),
                           F.col("l_quantity").alias("ordered"),
                           F.col("r_quantity").cast("int").alias("on_hand"), "n"))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current customer row with orders: order count, units and product names."""
    cust = current(spark, data_dir, "customers", ["id", "email"]).where(F.col("id").isNotNull())
    orders = current(spark, data_dir, "orders", ["order_number", "purchaser", "quantity", "product_id"])
    products = current(spark, data_dir, "products", ["id", "name"])
    # Per purchaser: order count and units, each order row once.
    per_buyer = (orders.where(F.col("purchaser").isNotNull())
                 .groupBy("env_id", "purchaser")
                 .agg(A.rows().alias("orders"), A.total("quantity").alias("units")))
    # Per purchaser: distinct names of the products its orders meet.
    names = (orders.where(F.col("purchaser").isNotNull() & F.col("product_id").isNotNull())
             .select("env_id", "purchaser", "product_id").distinct()
             .join(products.where(F.col("name").isNotNull())
                   .select("env_id", F.col("id").cast("bigint").alias("product_id"), "name")
                   .distinct(),
                   ["env_id", "product_id"], "inner")
             .groupBy("env_id", "purchaser")
             .agg(F.array_sort(F.collect_set("name")).alias("products")))
    summary = per_buyer.join(names, ["env_id", "purchaser"], "left")
    j = cust.join(summary.withColumnRenamed("purchaser", "id"), ["env_id", "id"], "inner")
    return as_bag(j.select("env_id", "id", "email", "orders", F.col("units").cast("bigint"),
                           F.coalesce(F.col("products"), F.array().cast("array<string>")).alias("products"),
                           "n"))


def low_stock_products(spark: SparkSession, data_dir: str, below: int = 5) -> DataFrame:
    """Current stock rows under ``below`` units joined to the product's name."""
    stock = current(spark, data_dir, "products_on_hand").where(F.col("quantity") < below)
    products = current(spark, data_dir, "products", ["id", "name"])
    j = join_contents(stock, products, "product_id", "id")
    return as_bag(j.select("env_id", F.col("l_product_id").alias("product_id"),
                           F.col("r_name").alias("name"), F.col("l_quantity").alias("quantity"), "n"))


def _product_ids(spark, data_dir):
    stock = current(spark, data_dir, "products_on_hand", ["product_id"])
    cat = current(spark, data_dir, "products", ["id"]).withColumnRenamed("id", "product_id")
    return stock, cat


def product_ids_union(spark: SparkSession, data_dir: str) -> DataFrame:
    stock, cat = _product_ids(spark, data_dir)
    return union_all(stock, cat, ["env_id"], "product_id").select(
        "env_id", F.col("product_id").cast("int"), F.col("copies").cast("bigint"))


def product_ids_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    stock, cat = _product_ids(spark, data_dir)
    return intersect_all(stock, cat, ["env_id"], "product_id").select(
        "env_id", F.col("product_id").cast("int"), F.col("copies").cast("bigint"))


def catalogue_without_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    stock, cat = _product_ids(spark, data_dir)
    return except_all(cat, stock, ["env_id"], "product_id").select(
        "env_id", F.col("product_id").cast("int"), F.col("copies").cast("bigint"))


def customer_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised emails, domains, name lengths and full names of current customers."""
    c = current(spark, data_dir, "customers")
    # simple case mapping, one character for one: lower() alone maps a final sigma and a dotted I otherwise
    norm = F.lower(F.translate(F.btrim(F.col("email"), F.lit(" ")), "\u03A3\u0130", "\u03C3i"))
    at = F.locate("@", F.reverse(norm))
    domain = F.when(at > 0, F.substring_index(norm, "@", -1))
    return as_bag(c.select(
        "env_id", "id", norm.alias("email_norm"), domain.alias("domain"),
        F.char_length("first_name").cast("int").alias("name_chars"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"), "n"))


def weight_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded grams, ceilings, logarithms and square roots of current product weights."""
    c = current(spark, data_dir, "products", ["id", "weight"])
    w = F.col("weight")
    return as_bag(c.select(
        "env_id", "id", "weight",
        F.round(w * 1000).cast("bigint").alias("weight_g"),
        F.ceil(w).cast("bigint").alias("weight_ceil"),
        F.when(w > 0, F.ln(w)).alias("log_weight"),
        F.when(w >= 0, F.sqrt(w)).alias("sqrt_weight"), "n"))


def order_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size bands, filled units, blanked buyers and safe casts of current orders."""
    c = current(spark, data_dir, "orders", ["order_number", "purchaser", "quantity"])
    q = F.col("quantity")
    band = (F.when(q.isNull(), "unknown").when(q < 5, "small").when(q < 20, "medium")
            .otherwise("large"))
    return as_bag(c.select(
        "env_id", "order_number", band.alias("band"),
        F.coalesce(q, F.lit(0)).cast("bigint").alias("units"),
        F.nullif(F.col("purchaser"), F.lit(0)).cast("int").alias("buyer"),
        q.try_cast("int").alias("units_int"), "n"))
