"""Tenant reports, isolation audits and sales analytics.

Reports over all tenants aggregate each side by tenant before joining to the
tenants lookup, so no join ever fans out orders by customers. Top-k reports
sort with an ``id`` tie-breaker and NULLs placed explicitly; Spark plans them as
a partial top-k per task followed by a small merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantry import model
from tenantry.functions.columns import distinct_ids, orders_and_lines, utc_day, utc_month
from tenantry.functions.joins import skew_safe_join, small
from tenantry.operators import tenancy
from tenantry.sources.tables import Dataset

REVENUE = "decimal(29,2)"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _positioned(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the (already limited) rows 1..k in ``order``; runs on k rows only."""
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def tenant_directory(tenants: DataFrame) -> DataFrame:
    """All tenants, inactive ones included, by name then id, whatever the caller's tenant."""
    return tenants.select("id", "name", "slug", "domain", "active").orderBy(
        F.col("name").asc_nulls_last(), F.col("id").asc()
    )


def customer_listing(shoppers: DataFrame, t: int | None, k: int = 10) -> DataFrame:
    order = [F.col("lastname").asc_nulls_last(), F.col("firstname").asc_nulls_last(), F.col("id").asc()]
    top = tenancy.scope_direct(shoppers, t).select("id", "firstname", "lastname", "email", "tenant_id").orderBy(*order).limit(k)
    return _positioned(top, order).select("position", "id", "firstname", "lastname", "email", "tenant_id")


def recent_orders(orders: DataFrame, shoppers: DataFrame, t: int | None, k: int = 10) -> DataFrame:
    """The k newest orders of tenant t whose shopper is also t's, with the shopper's name.

    Candidates are filtered with a semi join, cut to k, and only then joined to
    the shoppers for names, so the name join touches k rows.
    """
    visible_shoppers = tenancy.scope_direct(shoppers, t)
    cands = distinct_ids(tenancy.scope_direct(orders, t), "customerid", "total", "ordertimestamp")
    cands = skew_safe_join(cands, visible_shoppers.select(F.col("id").alias("_vid")), "customerid", "_vid", "left_semi")
    order = [F.col("ordertimestamp").desc_nulls_first(), F.col("id").asc()]
    top = cands.orderBy(*order).limit(k)
    names = visible_shoppers.select(F.col("id").alias("_sid"), "firstname", "lastname")
    top = top.join(names, top["customerid"] == names["_sid"], "inner")
    return _positioned(top, order).select("position", "id", "firstname", "lastname", "total", "ordertimestamp")


def product_listing(products: DataFrame, brands: DataFrame, t: int | None, k: int = 10) -> DataFrame:
    """The first k products of tenant t by name; the brand name only when the brand is t's too.

    Both sides are scoped before the left join, so a foreign brand blanks the
    name instead of dropping the product.
    """
    order = [F.col("name").asc_nulls_last(), F.col("id").asc()]
    top = tenancy.scope_direct(products, t).select("id", "name", "category", "labelid").orderBy(*order).limit(k)
    b = tenancy.scope_direct(brands, t).select(F.col("id").alias("_bid"), F.col("name").alias("label_name"))
    out = top.join(b, top["labelid"] == b["_bid"], "left")
    return _positioned(out, order).select("position", "id", "name", "category", "label_name")


def revenue_by_tenant(tenants: DataFrame, shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers, orders and revenue per tenant, each aggregated on its own before the join."""
    cust = shoppers.where(F.col("tenant_id").isNotNull()).groupBy("tenant_id").agg(F.count("*").alias("_c"))
    ords = (
        distinct_ids(orders.where(F.col("tenant_id").isNotNull()), "tenant_id", "total")
        .groupBy("tenant_id")
        .agg(F.count("*").alias("_o"), F.sum("total").alias("_r"))
    )
    t = tenants.select(F.col("id").alias("tenant_id"), F.col("name").alias("tenant_name"))
    out = t.join(cust, "tenant_id", "left").join(ords, "tenant_id", "left")
    return out.select(
        "tenant_id",
        "tenant_name",
        F.coalesce("_c", F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce("_o", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("_r", F.lit(0)).cast(REVENUE).alias("total_revenue"),
    ).orderBy(F.col("total_revenue").desc(), F.col("tenant_id").asc())


def revenue_by_tenant_fanout(tenants: DataFrame, shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """The revenue report as the two independent left joins compute it.

    Joining tenants to shoppers and to orders repeats every order row once per
    shopper row of its tenant. The same figure is computed without the fan-out:
    the tenant's revenue over stored order rows times its shopper row count.
    """
    cust = shoppers.where(F.col("tenant_id").isNotNull()).groupBy("tenant_id").agg(
        F.count("*").alias("_rows"), F.countDistinct("id").alias("_c")
    )
    stored = orders.where(F.col("tenant_id").isNotNull()).groupBy("tenant_id").agg(F.sum("total").alias("_r"))
    ords = distinct_ids(orders.where(F.col("tenant_id").isNotNull()), "tenant_id").groupBy("tenant_id").agg(
        F.count("*").alias("_o")
    )
    t = tenants.select(F.col("id").alias("tenant_id"), F.col("name").alias("tenant_name"))
    out = t.join(cust, "tenant_id", "left").join(stored, "tenant_id", "left").join(ords, "tenant_id", "left")
    factor = F.greatest(F.coalesce("_rows", F.lit(0)), F.lit(1)).cast("decimal(20,0)")
    return out.select(
        "tenant_id",
        "tenant_name",
        F.coalesce("_c", F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce("_o", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("_r").cast("decimal(38,2)") * factor, F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
    ).orderBy(F.col("total_revenue").desc(), F.col("tenant_id").asc())


def visible_row_counts(ds: Dataset, t: int | None, tables: list[str] | None = None) -> DataFrame:
    """Rows of each protected table as tenant t sees them; zero counts still give a row."""
    scoped = tenancy.scope_dataset(ds, t)
    names = tables or model.PROTECTED_TABLES
    return _union(
        [scoped[n].agg(F.count("*").alias("count")).select(F.lit(n).alias("table_name"), "count") for n in names]
    )


def rows_per_tenant(ds: Dataset, tables: list[str] | None = None) -> DataFrame:
    """Rows per tenant_id in each tenant-keyed table, unscoped; NULL is its own group."""
    names = tables or model.TENANT_KEYED
    return _union(
        [
            ds[n].groupBy("tenant_id").count().select(F.lit(n).alias("table_name"), "tenant_id", "count")
            for n in names
        ]
    )


def entity_sample(products: DataFrame, shoppers: DataFrame, t: int | None, k: int = 3) -> DataFrame:
    """A few products and customers of tenant t in one list; each branch is limited on its own."""
    p = tenancy.scope_direct(products, t).select(F.lit("product").alias("type"), "id", "name").orderBy("id").limit(k)
    c = (
        tenancy.scope_direct(shoppers, t)
        .select(F.lit("customer").alias("type"), "id", F.concat("firstname", F.lit(" "), "lastname").alias("name"))
        .orderBy("id")
        .limit(k)
    )
    return p.unionByName(c)


def _line_order_article(lines: DataFrame, orders: DataFrame, articles: DataFrame) -> DataFrame:
    """Stored lines with their order's and article's own tenant; unjoined lines drop.

    The lines are joined to the orders (one row per order id) and then reduced to
    counts per (article, order tenant) before the article join, so the hot
    article collapses to a handful of rows instead of a skewed join key.
    """
    o = distinct_ids(orders, "tenant_id").select(F.col("id").alias("_oid"), F.col("tenant_id").alias("order_tenant"))
    lo = lines.select("orderid", "articleid").join(o, F.col("orderid") == o["_oid"])
    per_article = lo.groupBy("articleid", "order_tenant").agg(F.count("*").alias("_n"))
    a = articles.select(F.col("id").alias("_aid"), F.col("tenant_id").alias("article_tenant"))
    return per_article.join(a, per_article["articleid"] == a["_aid"])


def consistency_audit(lines: DataFrame, orders: DataFrame, articles: DataFrame, name: str = "Order-Article Consistency") -> DataFrame:
    """How many joined lines have the same, and how many a different, tenant on order and article."""
    j = _line_order_article(lines, orders, articles)
    same = F.col("order_tenant") == F.col("article_tenant")
    return j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("sample_size"),
        F.coalesce(F.sum(F.when(same, F.col("_n"))), F.lit(0)).cast("bigint").alias("consistent"),
        F.coalesce(F.sum(F.when(~same, F.col("_n"))), F.lit(0)).cast("bigint").alias("inconsistent"),
    ).select(F.lit(name).alias("check_name"), "sample_size", "consistent", "inconsistent")


def sampled_consistency_check(lines: DataFrame, orders: DataFrame, articles: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """The consistency audit on a Bernoulli sample of the stored lines, with the mismatch share."""
    sample = lines.select("orderid", "articleid").sample(withReplacement=False, fraction=fraction, seed=seed)
    audit = consistency_audit(sample, orders, articles)
    return audit.select(
        "sample_size",
        "consistent",
        "inconsistent",
        F.when(F.col("sample_size") > 0, F.col("inconsistent") / F.col("sample_size")).cast("double").alias("inconsistent_share"),
    )


def consistency_scoped(ds: Dataset, t: int | None) -> DataFrame:
    """Within tenant t's view: joined lines, and those with t's order, t's article, and matching tenants."""
    s = tenancy.scope_dataset(ds, t)
    j = _line_order_article(s["order_positions"], s["shop_orders"], s["articles"])
    tv = tenancy.tenant_value(t)
    return j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_order_positions"),
        F.coalesce(F.sum(F.when(F.col("order_tenant") == tv, F.col("_n"))), F.lit(0)).cast("bigint").alias("tenant_orders"),
        F.coalesce(F.sum(F.when(F.col("article_tenant") == tv, F.col("_n"))), F.lit(0)).cast("bigint").alias("tenant_articles"),
        F.coalesce(F.sum(F.when(F.col("order_tenant") == F.col("article_tenant"), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("consistent_matches"),
    )


def cross_tenant_line_details(lines: DataFrame, orders: DataFrame, articles: DataFrame) -> DataFrame:
    """Each distinct line whose order and article both have a tenant, and the two differ."""
    o, l = orders_and_lines(orders.where(F.col("tenant_id").isNotNull()), lines, ["tenant_id"], ["articleid"])
    o = o.select(F.col("id").alias("_oid"), F.col("tenant_id").alias("order_tenant"))
    a = articles.where(F.col("tenant_id").isNotNull()).select(F.col("id").alias("_aid"), F.col("tenant_id").alias("article_tenant"))
    j = skew_safe_join(l.join(o, l["orderid"] == o["_oid"]), a, "articleid", "_aid", sample_from=lines)
    return j.where(F.col("order_tenant") != F.col("article_tenant")).select(
        "id", "orderid", "articleid", "order_tenant", "article_tenant"
    )


def isolation_audit(tenants: DataFrame, products: DataFrame) -> DataFrame:
    """For every tenant as viewer, its visible products grouped by owner; other owners are leaks.

    Products are counted per tenant once and then joined to the viewers, instead
    of scanning the products once per viewer.
    """
    per_owner = products.where(F.col("tenant_id").isNotNull()).groupBy("tenant_id").count()
    viewers = small(tenants.select(F.col("id").alias("viewer")))
    return viewers.join(per_owner, viewers["viewer"] == per_owner["tenant_id"]).select("viewer", "tenant_id", "count")


def isolation_test_suite(ds: Dataset, extra_viewers: tuple[int | None, ...] = (None, 99)) -> DataFrame:
    """What every viewer sees in each protected table, and how much of it is another tenant's.

    Each table is labelled with its owning tenant in one pass and reduced to
    counts per (owner, own tenant); the viewers are then matched against those
    few rows. Viewers not in ``tenants`` (no tenant, unknown ids) see nothing.
    """
    counts = owner_counts(ds)
    known = ds["tenants"].select(F.col("id").alias("viewer"), F.lit(True).alias("_known"))
    extra = ds["tenants"].sparkSession.createDataFrame(
        [(v,) for v in extra_viewers], "viewer int"
    ).join(known.select("viewer"), "viewer", "left_anti").withColumn("_known", F.lit(False))
    viewers = known.unionByName(extra)
    tables = F.explode(F.array(*[F.lit(n) for n in model.PROTECTED_TABLES])).alias("table_name")
    grid = viewers.select("viewer", "_known", tables)
    j = grid.join(
        counts,
        (grid["table_name"] == counts["table_name"]) & (grid["viewer"] == counts["_viewer"]) & grid["_known"],
        "left",
    ).drop(counts["table_name"])
    foreign = F.when(F.col("_own").isNotNull() & (F.col("_own") != F.col("viewer")), F.col("_n"))
    return j.groupBy("viewer", "table_name").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("visible_rows"),
        F.coalesce(F.sum(foreign), F.lit(0)).cast("bigint").alias("foreign_rows"),
    )


def scope_summary(ds: Dataset, t: int | None) -> DataFrame:
    """Per table of the scoped dataset: visible stored rows and the min and max visible id."""
    scoped = tenancy.scope_dataset(ds, t)
    return _union(
        [
            scoped[n].agg(F.count("*").alias("visible_rows"), F.min("id").cast("bigint").alias("min_id"), F.max("id").cast("bigint").alias("max_id"))
            .select(F.lit(n).alias("table_name"), "visible_rows", "min_id", "max_id")
            for n in model.SHOP_TABLES
            if n in scoped
        ]
    )


def owner_counts(ds: Dataset) -> DataFrame:
    """(table_name, _viewer, _own, _n): stored rows per protected table, owning tenant and own tenant_id.

    Every table is labelled with its owner in one pass of joins and reduced to a
    handful of rows, so checks over many viewers never rescan the data per viewer.
    """
    owned = tenancy.owner_columns(ds)
    parts = []
    for name in model.PROTECTED_TABLES:
        own = F.col("tenant_id") if "tenant_id" in ds[name].columns else F.lit(None).cast("int")
        parts.append(
            owned[name].where(F.col("_owner").isNotNull())
            .groupBy(F.col("_owner").alias("_viewer"), own.alias("_own"))
            .agg(F.count("*").alias("_n"))
            .select(F.lit(name).alias("table_name"), "_viewer", "_own", "_n")
        )
    return _union(parts)


def resolve_settings(settings: DataFrame, tenants: DataFrame) -> DataFrame:
    """(setting, viewer): the tenant a text setting names, NULL unless it is digits naming a tenant."""
    ids = small(tenants.select(F.col("id").alias("_tid")).distinct())
    cand = settings.withColumn(
        "_t", F.when(F.col("setting").rlike("^[0-9]+$"), F.col("setting").try_cast("int"))
    )
    return cand.join(ids, cand["_t"] == ids["_tid"], "left").select("setting", F.col("_tid").alias("viewer"))


def scope_no_context(ds: Dataset, settings: tuple[str | None, ...] = (None, "", "x", "99", "1")) -> DataFrame:
    """Visible rows per table for several text tenant settings.

    A setting counts only if it is digits naming an id in ``tenants``; anything
    else hides every protected table while the shared tables stay complete.
    """
    spark = ds["tenants"].sparkSession
    resolved = resolve_settings(spark.createDataFrame([(x,) for x in settings], "setting string"), ds["tenants"])
    tables = F.explode(F.array(*[F.lit(n) for n in model.PROTECTED_TABLES])).alias("table_name")
    grid = resolved.select("setting", "viewer", tables)
    counts = owner_counts(ds).groupBy("table_name", "_viewer").agg(F.sum("_n").alias("_n"))
    protected = grid.join(
        counts, (grid["table_name"] == counts["table_name"]) & (grid["viewer"] == counts["_viewer"]), "left"
    ).select("setting", grid["table_name"], F.coalesce("_n", F.lit(0)).cast("bigint").alias("visible_rows"))
    shared = _union([ds[n].agg(F.count("*").alias("visible_rows")).select(F.lit(n).alias("table_name"), "visible_rows") for n in model.SHARED_TABLES])
    shared = resolved.select(
        "setting", F.explode(F.array(*[F.lit(n) for n in model.SHARED_TABLES])).alias("table_name")
    ).join(small(shared, len(model.SHARED_TABLES)), "table_name")
    return protected.unionByName(shared.select("setting", "table_name", "visible_rows"))


# Sales analytics -----------------------------------------------------------------


def daily_sales_by_tenant(orders: DataFrame) -> DataFrame:
    """Orders and revenue per tenant and UTC day; each order id counts once."""
    o = distinct_ids(orders.where(F.col("ordertimestamp").isNotNull()), "tenant_id", "ordertimestamp", "total")
    return o.groupBy("tenant_id", utc_day("ordertimestamp").alias("day")).agg(
        F.count("*").alias("orders"), F.sum("total").cast(REVENUE).alias("revenue")
    )


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Per customer id found in the orders: orders, amount spent, first and last order time."""
    o = distinct_ids(orders.where(F.col("customerid").isNotNull()), "customerid", "total", "ordertimestamp")
    return o.groupBy("customerid").agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(REVENUE).alias("spent"),
        F.min("ordertimestamp").alias("first_order"),
        F.max("ordertimestamp").alias("last_order"),
    )


def top_articles_by_tenant(lines: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The k articles with most units per tenant.

    Units are summed per (tenant, article) first; the per-tenant ranking then
    uses a window limited to k rows, which Spark runs as a partial top-k before
    the shuffle, so a tenant owning most of the data never lands in one task whole.
    """
    o, l = orders_and_lines(
        orders.where(F.col("tenant_id").isNotNull()), lines.where(F.col("articleid").isNotNull()), ["tenant_id"], ["articleid", "amount"]
    )
    o = o.select(F.col("id").alias("_oid"), "tenant_id")
    units = l.join(o, l["orderid"] == o["_oid"]).groupBy("tenant_id", "articleid").agg(
        F.sum("amount").cast("bigint").alias("units")
    )
    w = Window.partitionBy("tenant_id").orderBy(F.col("units").desc_nulls_last(), F.col("articleid").asc())
    return (
        units.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("tenant_id", "position", "articleid", "units")
    )


def brand_sales_by_tenant(lines: DataFrame, orders: DataFrame, articles: DataFrame, products: DataFrame, brands: DataFrame) -> DataFrame:
    """Line revenue per order tenant and brand, through article and product.

    Lines are summed per (order tenant, article) before the article join, which
    removes the hot article from the join keys.
    """
    o, l = orders_and_lines(orders, lines, ["tenant_id"], ["articleid", "price"])
    o = o.select(F.col("id").alias("_oid"), "tenant_id")
    per_article = (
        l.join(o, l["orderid"] == o["_oid"])
        .groupBy("tenant_id", "articleid")
        .agg(F.count("*").alias("_lines"), F.sum("price").alias("_rev"))
    )
    a = articles.select(F.col("id").alias("_aid"), "productid")
    p = products.select(F.col("id").alias("_pid"), F.col("labelid").alias("brand_id"))
    j = per_article.join(a, per_article["articleid"] == a["_aid"]).join(p, F.col("productid") == p["_pid"])
    per_brand = j.groupBy("tenant_id", "brand_id").agg(
        F.sum("_lines").cast("bigint").alias("lines"), F.sum("_rev").cast(REVENUE).alias("revenue")
    )
    b = brands.select(F.col("id").alias("_bid"), F.col("name").alias("brand_name"))
    return per_brand.join(b, per_brand["brand_id"] == b["_bid"], "left").select(
        "tenant_id", "brand_id", "brand_name", "lines", "revenue"
    )


def category_sales_monthly(lines: DataFrame, orders: DataFrame, articles: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly units and line revenue per product category (as stored)."""
    o, l = orders_and_lines(orders.where(F.col("ordertimestamp").isNotNull()), lines, ["ordertimestamp"], ["articleid", "amount", "price"])
    o = o.select(F.col("id").alias("_oid"), utc_month("ordertimestamp").alias("month"))
    per_article = (
        l.join(o, l["orderid"] == o["_oid"])
        .groupBy("month", "articleid")
        .agg(F.sum("amount").alias("_units"), F.sum("price").alias("_rev"))
    )
    a = articles.select(F.col("id").alias("_aid"), "productid")
    p = products.select(F.col("id").alias("_pid"), "category")
    j = per_article.join(a, per_article["articleid"] == a["_aid"]).join(p, F.col("productid") == p["_pid"])
    return j.groupBy("month", "category").agg(
        F.sum("_units").cast("bigint").alias("units"), F.sum("_rev").cast(REVENUE).alias("revenue")
    )


def out_of_stock_articles(articles: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """Active articles of active products whose stock adds up to nothing (or has no row)."""
    active_products = products.where(F.col("currentlyactive") == F.lit(True)).select(F.col("id").alias("_pid"))
    cands = articles.where(F.col("currentlyactive") == F.lit(True)).select("id", "productid")
    cands = cands.join(active_products, cands["productid"] == active_products["_pid"], "left_semi")
    totals = stock.groupBy(F.col("articleid").alias("_aid")).agg(F.sum("count").cast("bigint").alias("stock_total"))
    j = cands.join(totals, cands["id"] == totals["_aid"], "left")
    return j.where(F.col("stock_total").isNull() | (F.col("stock_total") <= 0)).select("id", "productid", "stock_total")


def stock_value_by_tenant(stock: DataFrame, articles: DataFrame, products: DataFrame) -> DataFrame:
    """Units on hand and their value at the current price, per tenant of the article's product.

    Stock is summed per article before the joins; the current price is the
    reduced price when set, else the original price. Articles without a product
    count under a NULL tenant; negative counts are kept as stored.
    """
    per_article = stock.where(F.col("articleid").isNotNull()).groupBy(F.col("articleid").alias("_aid")).agg(
        F.sum("count").alias("_units")
    )
    a = articles.select(F.col("id").alias("_aid"), "productid", F.coalesce("reducedprice", "originalprice").alias("_price"))
    p = products.select(F.col("id").alias("_pid"), "tenant_id")
    j = per_article.join(a, "_aid").join(p, F.col("productid") == p["_pid"], "left")
    return j.groupBy("tenant_id").agg(
        F.count("*").alias("articles"),
        F.sum("_units").cast("bigint").alias("units"),
        F.sum(F.col("_units") * F.col("_price")).cast("decimal(38,2)").alias("stock_value"),
    )


def tenant_churn_monthly(orders: DataFrame, quiet_days: int = 90) -> DataFrame:
    """Per tenant and month: shoppers whose last order fell in that month and who then stayed
    away for ``quiet_days`` before the newest order in the data.

    Orders count once per id; shoppers are tracked per (tenant, customer).
    """
    o = distinct_ids(
        orders.where(F.col("tenant_id").isNotNull() & F.col("customerid").isNotNull() & F.col("ordertimestamp").isNotNull()),
        "tenant_id", "customerid", "ordertimestamp",
    )
    horizon = o.agg(F.max("ordertimestamp")).first()[0]
    if horizon is None:
        return o.sparkSession.createDataFrame([], "tenant_id int, month date, churned bigint")
    last = o.groupBy("tenant_id", "customerid").agg(F.max("ordertimestamp").alias("_last"))
    cutoff = F.lit(horizon).cast("timestamp") - F.expr(f"INTERVAL {int(quiet_days)} DAYS")
    return (
        last.where(F.col("_last") < cutoff)
        .groupBy("tenant_id", utc_month("_last").alias("month"))
        .agg(F.count("*").alias("churned"))
    )


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Revenue and orders per tenant and month with subtotals per tenant and a grand total.

    ``level`` names the grouping: 'month', 'tenant' or 'all'. Orders count once per id.
    """
    o = distinct_ids(
        orders.where(F.col("tenant_id").isNotNull() & F.col("ordertimestamp").isNotNull()), "tenant_id", "ordertimestamp", "total"
    ).withColumn("month", utc_month("ordertimestamp"))
    r = o.rollup("tenant_id", "month").agg(
        F.count("*").alias("orders"), F.sum("total").cast(REVENUE).alias("revenue"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "tenant").otherwise("all")
    return r.select(level.alias("level"), "tenant_id", "month", "orders", "revenue")


def _top_per_tenant(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of every tenant in ``order``, numbered 1..k as ``position``.

    The limited window runs as a partial top-k in each task before the shuffle,
    so a tenant owning most rows never reaches one task whole.
    """
    w = Window.partitionBy("tenant_id").orderBy(*order)
    return df.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)


def customer_listings(shoppers: DataFrame, k: int = 10) -> DataFrame:
    """:func:`customer_listing` for every tenant at once."""
    order = [F.col("lastname").asc_nulls_last(), F.col("firstname").asc_nulls_last(), F.col("id").asc()]
    s = shoppers.where(F.col("tenant_id").isNotNull()).select("id", "firstname", "lastname", "email", "tenant_id")
    return _top_per_tenant(s, order, k)


def recent_orders_all(orders: DataFrame, shoppers: DataFrame, k: int = 10) -> DataFrame:
    """:func:`recent_orders` for every tenant at once: orders whose shopper is the order's tenant's."""
    s = shoppers.where(F.col("tenant_id").isNotNull()).select(
        F.col("id").alias("_sid"), F.col("tenant_id").alias("_stenant"), "firstname", "lastname"
    )
    o = distinct_ids(orders.where(F.col("tenant_id").isNotNull()), "tenant_id", "customerid", "total", "ordertimestamp")
    j = o.join(s, (o["customerid"] == s["_sid"]) & (o["tenant_id"] == s["_stenant"]))
    order = [F.col("ordertimestamp").desc_nulls_first(), F.col("id").asc()]
    return _top_per_tenant(j, order, k).select("tenant_id", "position", "id", "firstname", "lastname", "total", "ordertimestamp")


def product_listings(products: DataFrame, brands: DataFrame, k: int = 10) -> DataFrame:
    """:func:`product_listing` for every tenant at once; the brand name only when it is the same tenant's."""
    p = products.where(F.col("tenant_id").isNotNull()).select("id", "name", "category", "labelid", "tenant_id")
    top = _top_per_tenant(p, [F.col("name").asc_nulls_last(), F.col("id").asc()], k)
    b = brands.where(F.col("tenant_id").isNotNull()).select(
        F.col("id").alias("_bid"), F.col("tenant_id").alias("_btenant"), F.col("name").alias("label_name")
    )
    j = top.join(b, (top["labelid"] == b["_bid"]) & (top["tenant_id"] == b["_btenant"]), "left")
    return j.select("tenant_id", "position", "id", "name", "category", "label_name")
