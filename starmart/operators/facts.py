"""Order-line fact: primary payment, key lookup, typing, quarantine, collapse, merge.

Rows never leave the executors: a rejected line is a row with a reason, not an
exception.  Whether a line already exists in the fact decides which rules apply, so
the stored fact is joined in before the rules run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas as S
from starmart.functions.ids import id_text, packed_time, unpacked_time
from starmart.functions.parsing import parse_date_key, parse_money, parse_number, parse_whole, too_long
from starmart.functions.rounding import differs

# Statuses whose lines are not sales (exact, case-sensitive match).
NON_SALES_STATUSES = ["canceled", "unavailable"]

# Reject codes, in the order the rules are tested.
CONVERSION, NOT_NULL, CHECK, FOREIGN_KEY = "CONVERSION", "NOT_NULL", "CHECK", "FOREIGN_KEY"
FACT_STEP = "load_fact_sales"

ORDER_TIMES = ["order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]

# Kept row of a repeated grain key: smallest by these columns, NULL first.
COLLAPSE_ORDER = ["product_id", "seller_id", "price", "freight_value", "delivered_date_key",
                  "estimated_delivery_date_key"]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def primary_payment(payments: DataFrame) -> DataFrame:
    """Each order's largest single payment; ties to the lowest sequence, then type.

    Values that are NULL or not numbers rank last.  ``min_by`` over an ordering struct
    aggregates partially before the shuffle on ``order_id``.
    """
    value = parse_number(F.col("payment_value"))
    seq = parse_number(F.col("payment_sequential"))
    rank_key = F.struct(value.isNull(), -value, seq.isNull(), seq,
                        F.col("payment_type").isNull(), F.col("payment_type"))
    return payments.groupBy("order_id").agg(F.min_by("payment_type", rank_key).alias("payment_type"))


def with_customer_key(orders: DataFrame, customers: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Orders with the key of the current version of their person, NULL on a miss."""
    current = dim_customer.filter((F.col("is_current") == "Y") & (F.col("customer_key") != -1)).select(
        F.col("customer_unique_id").alias("_person"), "customer_key")
    # People meet their key first: these rows are much narrower than orders.
    cust = customers.select(F.col("customer_id").alias("_cid"), F.col("customer_unique_id").alias("_person")).join(
        current, "_person", "left").select("_cid", "customer_key")
    return orders.join(cust, orders["customer_id"] == cust["_cid"], "left")


def order_parts(orders: DataFrame, customers: DataFrame, dim_customer: DataFrame,
                payments: DataFrame, dim_payment_type: DataFrame) -> list[DataFrame]:
    """What lines take from their order: its text fields with its customer's current key, and its payment type key.

    Two frames by order id, since payments are matched even when the order itself is missing.
    Keys are NULL on a miss.  The times of an order stay packed until :func:`lookup_keys` has matched it.
    """
    ptype = dim_payment_type.select(F.col("payment_type_code").alias("_code"), "payment_type_key")
    prim = primary_payment(payments).select("order_id", F.col("payment_type").alias("_code"))
    o = orders.select("order_id", "customer_id", "order_status", *[packed_time(F.col(c)).alias(c) for c in ORDER_TIMES])
    return [with_customer_key(o, customers, dim_customer).drop("customer_id", "_cid"),
            prim.join(ptype, "_code", "left").select("order_id", "payment_type_key",
                                                     F.col("_code").alias("primary_payment_type"))]


def order_context(orders: DataFrame, customers: DataFrame, dim_customer: DataFrame,
                  payments: DataFrame, dim_payment_type: DataFrame) -> DataFrame:
    """The :func:`order_parts` in one frame, to be stored: a row for every order id in either."""
    found, paid = order_parts(orders, customers, dim_customer, payments, dim_payment_type)
    paid = paid.withColumnRenamed("order_id", "_poid")
    return found.join(paid, found["order_id"] == paid["_poid"], "full").withColumn(
        "order_id", F.coalesce("order_id", "_poid")).drop("_poid").withColumns(
        {c: unpacked_time(F.col(c)) for c in ORDER_TIMES})


def lookup_keys(lines: DataFrame, context: DataFrame | list[DataFrame], dim_product: DataFrame,
                dim_seller: DataFrame) -> DataFrame:
    """Attach order fields and dimension keys to every line (NULL keys on a miss).

    ``context`` is an :func:`order_context` or its parts; with parts, orders and payments are
    shuffled once by order id instead of twice.  The order comes last: lines are shuffled
    while they are narrow, and stay together by order.
    """
    prod = dim_product.filter(F.col("product_key") != -1).select(
        F.col("product_id").alias("_pid"), "product_key")
    sell = dim_seller.filter(F.col("seller_key") != -1).select(F.col("seller_id").alias("_sid"), "seller_key")
    j = (lines.join(prod, lines["product_id"] == prod["_pid"], "left")
         .join(sell, lines["seller_id"] == sell["_sid"], "left"))
    for part in context if isinstance(context, list) else [context]:
        part = part.withColumnRenamed("order_id", "_oid")
        j = j.join(part, j["order_id"] == part["_oid"], "left").drop("_oid")
    if isinstance(context, list):
        j = j.withColumns({c: unpacked_time(F.col(c)) for c in ORDER_TIMES})
    return j.drop("_pid", "_sid")


def convert(df: DataFrame) -> DataFrame:
    """Type the text of each line; ``converted`` is false when a non-NULL value fails."""
    item, item_bad = parse_whole(F.col("order_item_id"), 3)
    price, price_bad = parse_money(F.col("price"))
    freight, freight_bad = parse_money(F.col("freight_value"))
    odk, odk_bad = parse_date_key(F.col("order_purchase_timestamp"))
    ddk, ddk_bad = parse_date_key(F.col("order_delivered_customer_date"))
    edk, edk_bad = parse_date_key(F.col("order_estimated_delivery_date"))
    failed = _any([item_bad, price_bad, freight_bad, odk_bad, ddk_bad, edk_bad,
                   too_long(id_text(df, "order_id"), 32), too_long(F.col("order_status"), 20)])
    ok = ~failed
    return df.select(
        "*", F.col("order_item_id").alias("order_item_id_text"), F.col("price").alias("price_text"),
        F.col("freight_value").alias("freight_text"), ok.alias("converted"),
        F.when(ok, item).alias("_item"), F.when(ok, price).alias("_price"),
        F.when(ok, freight).alias("_freight"), F.when(ok, odk).alias("_odk"),
        F.when(ok, ddk).alias("_ddk"), F.when(ok, edk).alias("_edk"),
    ).drop("order_item_id", "price", "freight_value").select(
        "*", F.col("_item").alias("order_item_id"), F.col("_price").alias("price"),
        F.col("_freight").alias("freight_value"), F.col("_odk").alias("order_date_key"),
        F.col("_ddk").alias("delivered_date_key"), F.col("_edk").alias("estimated_delivery_date_key"),
    ).drop("_item", "_price", "_freight", "_odk", "_ddk", "_edk")


def convert_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each line joined to its order (fields NULL when absent) and typed."""
    o = orders.select(F.col("order_id").alias("_oid"), "order_status", "order_purchase_timestamp",
                      "order_delivered_customer_date", "order_estimated_delivery_date")
    return convert(lines.join(o, lines["order_id"] == o["_oid"], "left").drop("_oid"))


def latest_order_rows(updates: DataFrame, keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """Each order's row from the latest extract (greatest ``extract_date``).

    Among rows of one order and date the smallest by all columns wins, so exact repeats
    and re-sent rows give one deterministic row.  Both aggregations combine map-side.
    ``keys`` tells orders apart; the winner of some winners is the winner of all their rows.
    """
    cols = [c for c in updates.columns if c not in keys]
    latest = updates.groupBy(*keys).agg(F.max("extract_date").alias("_latest"))
    on_latest = updates.join(latest, list(keys)).filter(F.col("extract_date").eqNullSafe(F.col("_latest")))
    picked = on_latest.groupBy(*keys).agg(F.min(F.struct(*cols)).alias("r"))
    return picked.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """The orders extract with each updated order replaced by its latest row, plus new orders."""
    latest = latest_order_rows(updates).select(*orders.columns)
    return orders.join(latest.select("order_id"), "order_id", "left_anti").unionByName(latest)


def _in_calendar(df: DataFrame, calendar_keys: DataFrame, col: str, flag: str) -> DataFrame:
    cal = F.broadcast(calendar_keys.select(F.col("date_key").alias(f"_k_{flag}"),
                                           F.lit(True).alias(flag)))
    return df.join(cal, df[col] == F.col(f"_k_{flag}"), "left").drop(f"_k_{flag}")


def _outside(key: str, flag: str) -> Column:
    return F.col(key).isNotNull() & F.col(flag).isNull()


def _shown(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))


def classify(lines: DataFrame, existing_fact: DataFrame, calendar_keys: DataFrame) -> DataFrame:
    """Decide each converted line's reject reason (NULL when it may be written).

    New lines must satisfy the fact's required, amount and calendar rules.  A line
    already in the fact only writes its status and delivered day, and only when one of
    them changed, so only those values are checked.  The calendar is bounded by its
    date range and is broadcast.
    """
    if "order_month" in existing_fact.columns:
        month = F.col("order_month")
    elif "order_date_key" in existing_fact.columns:
        month = (F.col("order_date_key") / 100).cast("int")
    else:
        month = F.lit(None).cast("int")
    ex = existing_fact.select(F.col("order_id").alias("_eoid"), F.col("order_item_id").alias("_eitem"),
                              F.col("order_status").alias("_ex_status"),
                              F.col("delivered_date_key").alias("_ex_ddk"), month.alias("_ex_month"),
                              F.lit(True).alias("_existing"))
    # Only the order is a join key, so that lines which already lie by order are not shuffled again.
    df = lines.join(ex, (lines["order_id"] == ex["_eoid"])
                    & lines["order_item_id"].between(ex["_eitem"], ex["_eitem"]), "left")
    df = _in_calendar(df, calendar_keys, "order_date_key", "_cal_o")
    df = _in_calendar(df, calendar_keys, "delivered_date_key", "_cal_d")
    df = _in_calendar(df, calendar_keys, "estimated_delivery_date_key", "_cal_e")
    existing = F.coalesce(F.col("_existing"), F.lit(False))
    required = _any([F.col(c).isNull() for c in
                     ["order_id", "order_item_id", "order_date_key", "order_status", "price", "freight_value"]])
    negative = (F.col("price") < 0) | (F.col("freight_value") < 0)
    bad_date = _any([_outside("order_date_key", "_cal_o"), _outside("delivered_date_key", "_cal_d"),
                     _outside("estimated_delivery_date_key", "_cal_e")])
    changes = existing & (differs(F.col("order_status"), F.col("_ex_status"))
                          | differs(F.col("delivered_date_key"), F.col("_ex_ddk")))
    reason = (F.when(~F.col("converted"), F.lit(CONVERSION))
              .when(~existing & required, F.lit(NOT_NULL))
              .when(~existing & negative, F.lit(CHECK))
              .when(~existing & bad_date, F.lit(FOREIGN_KEY))
              .when(changes & F.col("order_status").isNull(), F.lit(NOT_NULL))
              .when(changes & _outside("delivered_date_key", "_cal_d"), F.lit(FOREIGN_KEY)))
    # The stored status, delivered day and month ride along, so that planning the merge
    # later needs no second pass over the stored fact.
    return df.withColumn("reason", reason).withColumn("is_existing", existing).drop(
        "_eoid", "_eitem", "_existing", "_cal_o", "_cal_d", "_cal_e")


def prepare_lines(lines: DataFrame, context: DataFrame, dim_product: DataFrame, dim_seller: DataFrame,
                  existing_fact: DataFrame, calendar_keys: DataFrame) -> DataFrame:
    """Every staged line with its keys, typed values and reject reason."""
    return classify(convert(lookup_keys(lines, context, dim_product, dim_seller)), existing_fact, calendar_keys)


def fact_row_columns() -> list[Column]:
    """Fact columns of a classified line, with -1 for any missing key."""
    return [F.col("order_id"), F.col("order_item_id"), F.col("order_date_key"), F.col("delivered_date_key"),
            F.col("estimated_delivery_date_key"),
            *[F.coalesce(F.col(k), F.lit(-1).cast("long")).alias(k)
              for k in ["customer_key", "product_key", "seller_key", "payment_type_key"]],
            F.col("order_status"), F.col("price"), F.col("freight_value")]


STORED_COLUMNS = ["is_existing", "_ex_status", "_ex_ddk", "_ex_month"]
GRAIN_LINES = "grain_lines"


def with_grain_lines(lines: DataFrame) -> DataFrame:
    """Every line with the number of lines that share its (order_id, order_item_id).

    Lines that lie by order, as :func:`prepare_lines` leaves them, are not shuffled for it.
    """
    grain = Window.partitionBy("order_id", "order_item_id")
    return lines.withColumn(GRAIN_LINES, F.count(F.lit(1)).over(grain))


def collapse_grain(valid: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One kept line per (order_id, order_item_id) and the number of valid lines.

    The kept line is the smallest by :data:`COLLAPSE_ORDER` (NULL first), then by the
    remaining fact columns; ``min`` over a struct is combined map-side, so a repeated
    key never gathers its rows in one place.  Where :func:`with_grain_lines` has counted the
    lines of each key, only lines that share theirs are shuffled.
    """
    carry = carry or []
    rest = [c for c in S.FACT_COLUMNS if c not in ("order_id", "order_item_id", "load_batch_id")]
    extra = [c for c in carry if c not in COLLAPSE_ORDER]
    counted = [GRAIN_LINES] if GRAIN_LINES in valid.columns else []
    rows = valid.select(*fact_row_columns(), "product_id", "seller_id", *extra, *counted)
    columns = ["order_id", "order_item_id", "valid_lines", *rest, *carry]
    if counted:
        alone = rows.filter(F.col(GRAIN_LINES) == 1).withColumn("valid_lines", F.lit(1).cast("long")).select(*columns)
        rows = rows.filter(F.col(GRAIN_LINES) > 1)
    tail = [c for c in rest if c not in COLLAPSE_ORDER] + extra
    ordered = F.struct(*[F.col(c) for c in COLLAPSE_ORDER], *[F.col(c) for c in tail])
    grouped = rows.groupBy("order_id", "order_item_id").agg(
        F.count(F.lit(1)).alias("valid_lines"), F.min(ordered).alias("k"))
    collapsed = grouped.select("order_id", "order_item_id", "valid_lines",
                               *[F.col(f"k.{c}").alias(c) for c in rest + carry])
    return alone.unionByName(collapsed) if counted else collapsed


def plan_changes(kept: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Each kept line with its action (insert, update or same) and the month it lands in.

    ``kept`` comes from :func:`collapse_grain` carrying :data:`STORED_COLUMNS` (the stored
    row's status, delivered day and month, identical for all lines of a key).  A line of
    an existing key lands in the stored row's month; a new one in its own order month.
    Also returns aggregates for inserts, updates, collapsed lines and the set of months
    that change (at most one entry per month).
    """
    action = (F.when(~F.col("is_existing"), F.lit("insert"))
              .when(differs(F.col("order_status"), F.col("_ex_status"))
                    | differs(F.col("delivered_date_key"), F.col("_ex_ddk")), F.lit("update"))
              .otherwise(F.lit("same")))
    target = F.coalesce(F.col("_ex_month"), (F.col("order_date_key") / 100).cast("int"))
    out = kept.select(*[c for c in kept.columns if c not in STORED_COLUMNS],
                      action.alias("_action"), target.alias("_target_month"))
    counts = [F.count_if(F.col("_action") == "insert").alias("inserted"),
              F.count_if(F.col("_action") == "update").alias("updated"),
              F.coalesce(F.sum(F.col("valid_lines") - 1), F.lit(0)).alias("collapsed"),
              F.collect_set(F.when(F.col("_action") != "same", F.col("_target_month"))).alias("touched")]
    return out, counts


def apply_changes(existing: DataFrame, changes: DataFrame, batch_id: int) -> DataFrame:
    """The stored lines with the inserts and updates of :func:`plan_changes` applied.

    An updated line takes the new status, delivered day and batch; everything else stays.
    Stored lines only meet the updates, which are few after the first load.
    """
    batch = F.lit(batch_id).cast("long").alias("load_batch_id")
    new = changes.filter(F.col("_action") == "insert").select(*[batch if c == "load_batch_id" else c for c in S.FACT_COLUMNS])
    taken = {"order_status": F.col("_status"), "delivered_date_key": F.col("_ddk"), "load_batch_id": batch}
    updates = changes.filter(F.col("_action") == "update").select(
        F.col("order_id").alias("_oid"), F.col("order_item_id").alias("_item"), F.col("order_status").alias("_status"),
        F.col("delivered_date_key").alias("_ddk"), F.lit(True).alias("_updated"))
    met = existing.join(updates, (F.col("order_id") == F.col("_oid")) & (F.col("order_item_id") == F.col("_item")), "left")
    return met.select(*[F.when(F.col("_updated"), taken[c]).otherwise(F.col(c)).alias(c) if c in taken else F.col(c)
                        for c in S.FACT_COLUMNS]).unionByName(new)


def merge_fact(existing: DataFrame, kept: DataFrame, batch_id: int) -> DataFrame:
    """Next fact snapshot with an ``_action`` per row: insert, update, same or keep.

    New grain keys are inserted; an existing key takes the new status and delivered
    day, and the new batch id, only when either differs null-safely.  Nothing else is
    updated and nothing is deleted.
    """
    e = existing.select(*[F.col(c).alias(f"_e_{c}") for c in S.FACT_COLUMNS])
    k = kept.select(*[F.col(c).alias(f"_k_{c}") for c in kept.columns])
    j = e.join(k, (e["_e_order_id"] == k["_k_order_id"]) & (e["_e_order_item_id"] == k["_k_order_item_id"]),
               "full")
    in_e = F.col("_e_order_id").isNotNull()
    in_k = F.col("_k_order_id").isNotNull()
    changed = in_e & in_k & (differs(F.col("_e_order_status"), F.col("_k_order_status"))
                             | differs(F.col("_e_delivered_date_key"), F.col("_k_delivered_date_key")))
    action = (F.when(~in_e, F.lit("insert")).when(changed, F.lit("update"))
              .when(in_k, F.lit("same")).otherwise(F.lit("keep")))
    batch = F.lit(batch_id).cast("long")
    cols = []
    for c in S.FACT_COLUMNS:
        if c == "load_batch_id":
            cols.append(F.when(~in_e | changed, batch).otherwise(F.col("_e_load_batch_id")).alias(c))
        elif c in ("order_status", "delivered_date_key"):
            cols.append(F.when(~in_e | changed, F.col(f"_k_{c}")).otherwise(F.col(f"_e_{c}")).alias(c))
        else:
            cols.append(F.when(in_e, F.col(f"_e_{c}")).otherwise(F.col(f"_k_{c}")).alias(c))
    return j.select(*cols, action.alias("_action"), F.col("_k_valid_lines").alias("_valid_lines"))


def error_rows(rejects: DataFrame) -> DataFrame:
    """Error-log columns of rejected lines (without id, batch and time)."""
    key = F.substring(F.concat(F.coalesce(F.col("order_id"), F.lit("")), F.lit("|"),
                               F.coalesce(F.col("order_item_id_text"), F.lit(""))), 1, 200)
    conversion = F.concat(
        F.lit("value cannot be typed: order_item_id="), _shown("order_item_id_text"),
        F.lit(", price="), _shown("price_text"), F.lit(", freight_value="), _shown("freight_text"),
        F.lit(", order_purchase_timestamp="), _shown("order_purchase_timestamp"),
        F.lit(", order_delivered_customer_date="), _shown("order_delivered_customer_date"),
        F.lit(", order_estimated_delivery_date="), _shown("order_estimated_delivery_date"),
        F.lit(", order_status="), _shown("order_status"))
    written = F.concat(
        F.lit("write refused: order_status="), _shown("order_status"), F.lit(", price="), _shown("price"),
        F.lit(", freight_value="), _shown("freight_value"), F.lit(", order_date_key="), _shown("order_date_key"),
        F.lit(", delivered_date_key="), _shown("delivered_date_key"),
        F.lit(", estimated_delivery_date_key="), _shown("estimated_delivery_date_key"))
    message = F.when(F.col("reason") == CONVERSION, conversion).otherwise(
        F.concat(F.col("reason"), F.lit(": "), written))
    return rejects.select(F.lit(FACT_STEP).alias("step_name"), key.alias("source_key"),
                          F.col("reason").alias("error_code"),
                          F.substring(message, 1, 4000).alias("error_message"))
