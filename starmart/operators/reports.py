"""The twelve warehouse reports, each a lazy DataFrame over a warehouse state.

``star`` is anything with ``table(name)`` returning the newest snapshot of a warehouse
table (a :class:`~starmart.plans.warehouse.Warehouse` or a pinned state of one).
Sales are fact rows whose status is neither 'canceled' nor 'unavailable' (exact match),
and revenue is the sum of ``price``.  Dimensions are joined by surrogate key; the
planner broadcasts those whose measured size allows it and shuffles the rest, with
adaptive skew handling for hot keys such as the unknown member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.parsing import date_key_to_date
from starmart.functions.rounding import ratio_half_up
from starmart.operators.facts import NON_SALES_STATUSES

REVENUE = "decimal(20,2)"


def fact(star) -> DataFrame:
    return star.table("fact_sales").select(*S.FACT_COLUMNS)


def sales(star, years: tuple[int, ...] | None = None) -> DataFrame:
    """Sales rows, optionally only those ordered in ``years`` (pushed to the scan)."""
    f = star.table("fact_sales")
    if years:
        cond = None
        for y in sorted(set(years)):
            c = F.col("order_date_key").between(y * 10000 + 101, y * 10000 + 1231)
            if "order_month" in f.columns:
                # The month partition column lets Spark skip whole folders.
                c = c & F.col("order_month").between(y * 100 + 1, y * 100 + 12)
            cond = c if cond is None else cond | c
        f = f.filter(cond)
    return f.select(*S.FACT_COLUMNS).filter(~F.col("order_status").isin(*NON_SALES_STATUSES))


def month_of(key: Column) -> Column:
    return F.make_date((key / 10000).cast("int"), ((key / 100).cast("int") % 100), F.lit(1))


def _customers(star) -> DataFrame:
    return star.table("dim_customer").select("customer_key", "customer_unique_id",
                                             F.col("state").alias("customer_state"))


def _with_state_category(df: DataFrame, star) -> DataFrame:
    prod = star.table("dim_product").select("product_key", F.col("category_name_en").alias("category"))
    return df.join(_customers(star), "customer_key", "left").join(prod, "product_key", "left")


def _people(df: DataFrame, star) -> DataFrame:
    """Sales of known customers with the person (customer_unique_id across versions)."""
    return df.filter(F.col("customer_key") != -1).join(
        _customers(star).select("customer_key", "customer_unique_id"), "customer_key")


def monthly_revenue(star) -> DataFrame:
    """Revenue per month with empty months filled, growth and a year-to-date total."""
    s = sales(star).select(month_of(F.col("order_date_key")).alias("month_start"), "order_id", "price")
    per_month = s.groupBy("month_start").agg(F.count_distinct("order_id").alias("order_count"),
                                             F.sum("price").cast(REVENUE).alias("revenue"))
    spine = per_month.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month_start"))
    m = spine.join(per_month, "month_start", "left").select(
        "month_start", F.year("month_start").cast("int").alias("year_num"),
        F.month("month_start").cast("int").alias("month_num"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"))
    # One row per month: these windows are small whatever the data size.
    by_month = Window.orderBy("month_start")
    ytd = Window.partitionBy("year_num").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    m = m.withColumn("prev_month_revenue", F.lag("revenue").over(by_month).cast(REVENUE))
    return m.select(
        "month_start", "year_num", "month_num", "order_count", "revenue",
        F.when(F.col("order_count") > 0, ratio_half_up(F.col("revenue"), F.col("order_count"), 2,
                                                       num_scale=2)).alias("avg_order_value"),
        "prev_month_revenue",
        ratio_half_up(F.col("revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue"), 1,
                      num_scale=2, den_scale=2, factor=100).alias("mom_growth_pct"),
        F.sum("revenue").over(ytd).cast(REVENUE).alias("ytd_revenue"))


def revenue_state_category(star) -> DataFrame:
    """Revenue and distinct orders by customer state and category, subtotals and total.

    Lines are first reduced to (state, category, order) so that the distinct count
    under the rollup works on order grain, not line grain.
    """
    s = _with_state_category(sales(star), star)
    pre = s.groupBy("customer_state", "category", "order_id").agg(F.sum("price").alias("rev"))
    r = pre.rollup("customer_state", "category").agg(
        F.count_distinct("order_id").alias("order_count"), F.sum("rev").cast(REVENUE).alias("revenue"),
        F.grouping("customer_state").alias("gs"), F.grouping("category").alias("gc"),
        F.grouping_id().alias("gid"))
    return r.select(
        F.when(F.col("gs") == 1, F.lit("ALL STATES")).otherwise(F.col("customer_state")).alias("customer_state"),
        F.when(F.col("gc") == 1, F.lit("ALL CATEGORIES")).otherwise(F.col("category")).alias("category"),
        F.col("gid").cast("int").alias("grouping_level"), F.col("order_count").cast("bigint"), "revenue")


PAYMENT_MIX_CODES = ["credit_card", "boleto", "voucher", "debit_card"]


def _share(c: str) -> Column:
    return ratio_half_up(F.col(c), F.col("total_revenue"), 1, num_scale=2, den_scale=2, factor=100)


def payment_mix_monthly(star) -> DataFrame:
    """Monthly revenue per primary payment code, with credit card and boleto shares."""
    ptype = star.table("dim_payment_type").select("payment_type_key", F.col("payment_type_code").alias("code"))
    s = sales(star).join(ptype, "payment_type_key", "left").select(
        month_of(F.col("order_date_key")).alias("month_start"), "code", "price")
    named = [F.coalesce(F.sum(F.when(F.col("code") == c, F.col("price"))), F.lit(0)).cast(REVENUE).alias(f"{c}_revenue")
             for c in PAYMENT_MIX_CODES]
    other = F.coalesce(F.sum(F.when(~F.col("code").isin(*PAYMENT_MIX_CODES) | F.col("code").isNull(),
                                    F.col("price"))), F.lit(0)).cast(REVENUE).alias("other_revenue")
    m = s.groupBy("month_start").agg(*named, other)
    total = sum([F.col(f"{c}_revenue") for c in PAYMENT_MIX_CODES], F.col("other_revenue")).cast(REVENUE)
    m = m.withColumn("total_revenue", total)
    return m.select("month_start", *[f"{c}_revenue" for c in PAYMENT_MIX_CODES], "other_revenue", "total_revenue",
                    _share("credit_card_revenue").alias("credit_card_share_pct"),
                    _share("boleto_revenue").alias("boleto_share_pct"))


def top_categories_by_state(star, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue categories per customer state, ties kept."""
    s = _with_state_category(sales(star), star)
    g = s.groupBy("customer_state", "category").agg(F.sum("price").cast(REVENUE).alias("revenue"),
                                                    F.count_distinct("order_id").alias("order_count"))
    w = Window.partitionBy("customer_state").orderBy(F.col("revenue").desc())
    return g.withColumn("category_rank", F.rank().over(w).cast("int")).filter(F.col("category_rank") <= k).select(
        "customer_state", "category_rank", "category", "revenue", F.col("order_count").cast("bigint"))


def seller_rank_in_state(star, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue sellers per seller state and their share of the state."""
    sell = star.table("dim_seller").select("seller_key", F.col("state").alias("seller_state"), "seller_id",
                                           F.col("city").alias("seller_city"))
    s = sales(star).join(sell, "seller_key", "left")
    g = s.groupBy("seller_state", "seller_id", "seller_city").agg(
        F.sum("price").cast(REVENUE).alias("revenue"), F.count_distinct("order_id").alias("order_count"))
    totals = g.groupBy(F.col("seller_state").alias("_state")).agg(F.sum("revenue").alias("_state_total"))
    ranked = Window.partitionBy("seller_state").orderBy(F.col("revenue").desc())
    g = g.withColumn("seller_rank", F.rank().over(ranked).cast("int")).filter(F.col("seller_rank") <= k)
    g = g.join(totals, F.col("seller_state").eqNullSafe(F.col("_state")))
    return g.select(
        "seller_state", "seller_rank", "seller_id", "seller_city", "revenue", F.col("order_count").cast("bigint"),
        ratio_half_up(F.col("revenue"), F.col("_state_total"), 2, num_scale=2, den_scale=2,
                      factor=100).alias("state_revenue_share_pct"))


def cohort_retention(star, max_offset: int = 35) -> DataFrame:
    """Share of each first-purchase month's people active N months later, zeros filled.

    Offsets run from 0 to ``max_offset`` and stop at the last month anyone bought.
    """
    pm = _people(sales(star), star).select(
        "customer_unique_id", month_of(F.col("order_date_key")).alias("month")).distinct()
    first = pm.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    active = (pm.join(first, "customer_unique_id")
              .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since_first"))
              .groupBy("cohort_month", "months_since_first").agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    # The last month anyone bought, as a scalar subquery over a pruned scan of the fact.
    last = sales(star).filter(F.col("customer_key") != -1).agg(
        month_of(F.max("order_date_key"))).scalar()
    reach = F.least(F.lit(max_offset), F.months_between(last, F.col("cohort_month")).cast("int"))
    grid = sizes.select("cohort_month", "cohort_size",
                        F.explode(F.sequence(F.lit(0), reach)).alias("months_since_first"))
    out = grid.join(active, ["cohort_month", "months_since_first"], "left")
    return out.select("cohort_month", F.col("months_since_first").cast("int"), F.col("cohort_size").cast("bigint"),
                      F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
                      ratio_half_up(F.coalesce("active_customers", F.lit(0)), F.col("cohort_size"), 2,
                                    factor=100).alias("retention_pct"))


def late_delivery_cube(star) -> DataFrame:
    """Late share of delivered orders by customer state and order year, every subtotal."""
    f = fact(star).filter((F.col("order_status") == "delivered") & F.col("delivered_date_key").isNotNull())
    late = F.coalesce(F.col("delivered_date_key") > F.col("estimated_delivery_date_key"), F.lit(False))
    orders = f.join(_customers(star), "customer_key", "left").select(
        "order_id", "customer_state", (F.col("order_date_key") / 10000).cast("int").cast("string").alias("order_year"),
        late.alias("late")).distinct()
    c = orders.cube("customer_state", "order_year").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"),
        F.grouping("customer_state").alias("gs"), F.grouping("order_year").alias("gy"),
        F.grouping_id().alias("gid"))
    return c.select(
        F.when(F.col("gs") == 1, F.lit("ALL STATES")).otherwise(F.col("customer_state")).alias("customer_state"),
        F.when(F.col("gy") == 1, F.lit("ALL YEARS")).otherwise(F.col("order_year")).alias("order_year"),
        F.col("gid").cast("int").alias("grouping_level"), F.col("delivered_orders").cast("bigint"),
        F.col("late_orders").cast("bigint"),
        ratio_half_up(F.col("late_orders"), F.col("delivered_orders"), 2, factor=100).alias("late_pct"))


def category_quarter_pivot(star, years: tuple[int, int] = (2017, 2018)) -> DataFrame:
    """Category revenue for each quarter of the given years; empty cells stay NULL."""
    prod = star.table("dim_product").select("product_key", F.col("category_name_en").alias("category"))
    s = sales(star, years).join(prod, "product_key", "left").select(
        "category", (F.col("order_date_key") / 10000).cast("int").alias("y"),
        ((((F.col("order_date_key") / 100).cast("int") % 100) + 2) / 3).cast("int").alias("q"), "price")
    cells = [F.sum(F.when((F.col("y") == y) & (F.col("q") == q), F.col("price"))).cast(REVENUE).alias(f"rev_{y}_q{q}")
             for y in years for q in (1, 2, 3, 4)]
    return s.groupBy("category").agg(*cells)


def repeat_purchase_gap(star) -> DataFrame:
    """Each order of a repeat customer with its neighbours and the gap in days.

    Orders are numbered within a person's day; a table of each person's days, never more
    than the calendar has, gives the number of earlier orders and the neighbouring days.  So
    no task holds all orders of a person.
    """
    person = "customer_unique_id"
    orders = _people(sales(star), star).select(
        person, "order_id", date_key_to_date(F.col("order_date_key")).alias("order_date")).distinct()
    in_order = Window.partitionBy(person).orderBy("order_date")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    days = orders.groupBy(person, "order_date").agg(F.count(F.lit(1)).alias("on_day")).select(
        person, "order_date", "on_day", F.coalesce(F.sum("on_day").over(earlier), F.lit(0)).alias("before"),
        F.sum("on_day").over(Window.partitionBy(person)).alias("total_orders"),
        F.lag("order_date").over(in_order).alias("day_before"),
        F.lead("order_date").over(in_order).alias("day_after")).filter(F.col("total_orders") >= 2)
    place = F.row_number().over(Window.partitionBy(person, "order_date").orderBy("order_id"))
    o = orders.withColumn("place", place).join(days, [person, "order_date"]).withColumns({
        "previous_order_date": F.when(F.col("place") > 1, F.col("order_date")).otherwise(F.col("day_before")),
        "next_order_date": F.when(F.col("place") < F.col("on_day"), F.col("order_date")).otherwise(F.col("day_after"))})
    return o.select(person, (F.col("before") + F.col("place")).cast("int").alias("order_number"),
                    F.col("total_orders").cast("int"), "order_id", "order_date", "previous_order_date",
                    F.datediff("order_date", "previous_order_date").cast("int").alias("days_since_previous"),
                    "next_order_date")


def revenue_grouping_sets(star) -> DataFrame:
    """Revenue and distinct orders by order year, by payment type label, and in total."""
    ptype = star.table("dim_payment_type").select("payment_type_key", F.col("payment_type_desc").alias("payment_type"))
    s = sales(star).join(ptype, "payment_type_key", "left").select(
        (F.col("order_date_key") / 10000).cast("int").alias("year_num"), "payment_type", "order_id", "price")
    pre = s.groupBy("year_num", "payment_type", "order_id").agg(F.sum("price").alias("rev"))
    g = pre.groupingSets([["year_num"], ["payment_type"], []], "year_num", "payment_type").agg(
        F.count_distinct("order_id").alias("order_count"), F.sum("rev").cast(REVENUE).alias("revenue"),
        F.grouping_id().alias("gid"))
    breakdown = (F.when(F.col("gid") == 1, F.lit("YEAR")).when(F.col("gid") == 2, F.lit("PAYMENT TYPE"))
                 .otherwise(F.lit("TOTAL")))
    return g.select(breakdown.alias("breakdown"), F.col("year_num").cast("int"), "payment_type",
                    F.col("order_count").cast("bigint"), "revenue")


def weekday_orders_pivot(star, years: tuple[int, int] = (2017, 2018)) -> DataFrame:
    """Distinct orders per ISO weekday, one column per year."""
    o = sales(star, years).select("order_id", date_key_to_date(F.col("order_date_key")).alias("d")).distinct()
    o = o.select((F.weekday("d") + 1).cast("int").alias("day_of_week_num"),
                 F.date_format("d", "EEEE").alias("day_name"), F.year("d").alias("y"))
    return o.groupBy("day_of_week_num", "day_name").agg(
        *[F.count_if(F.col("y") == y).cast("bigint").alias(f"orders_{y}") for y in years])


def customer_moves(star) -> DataFrame:
    """Each recorded address change, from the previous version to the new one."""
    c = star.table("dim_customer").filter(F.col("customer_key") != -1)
    w = Window.partitionBy("customer_unique_id").orderBy("version")
    c = c.select("customer_unique_id", "version", "city", "state", "zip_code_prefix", "effective_from", "is_current",
                 F.lag("city").over(w).alias("from_city"), F.lag("state").over(w).alias("from_state"),
                 F.lag("zip_code_prefix").over(w).alias("from_zip_prefix"))
    changed = F.when(F.col("from_state").isNotNull() & F.col("state").isNotNull() &
                     (F.col("from_state") != F.col("state")), F.lit("Y")).otherwise(F.lit("N"))
    return c.filter(F.col("version") > 1).select(
        "customer_unique_id", F.col("version").cast("int"), "from_city", "from_state", "from_zip_prefix",
        F.col("city").alias("to_city"), F.col("state").alias("to_state"), F.col("zip_code_prefix").alias("to_zip_prefix"),
        changed.alias("changed_state"), F.col("effective_from").alias("recorded_at"), "is_current")


# Every published report, with the question it answers.
REPORTS = {
    "monthly_revenue": (monthly_revenue, "How much revenue did each month bring, and how did it grow?"),
    "revenue_state_category": (revenue_state_category, "Which customer states and categories bring revenue?"),
    "payment_mix_monthly": (payment_mix_monthly, "How do customers pay each month?"),
    "top_categories_by_state": (top_categories_by_state, "What are the top three categories in each state?"),
    "seller_rank_in_state": (seller_rank_in_state, "Who are the top ten sellers in each state?"),
    "cohort_retention": (cohort_retention, "How many customers of each first-purchase month buy again later?"),
    "late_delivery_cube": (late_delivery_cube, "Where and when do deliveries arrive late?"),
    "category_quarter_pivot": (category_quarter_pivot, "How does category revenue move quarter by quarter?"),
    "repeat_purchase_gap": (repeat_purchase_gap, "How long do repeat customers wait between orders?"),
    "revenue_grouping_sets": (revenue_grouping_sets, "What is revenue by year, by payment type and in total?"),
    "weekday_orders_pivot": (weekday_orders_pivot, "On which weekdays are orders placed?"),
    "customer_moves": (customer_moves, "Which customers moved, from where to where?"),
}
