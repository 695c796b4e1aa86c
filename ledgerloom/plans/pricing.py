"""Pricing: fees of payments under effective-dated rates, and rate history.

Rates come from two effective-dated tables. ``custom_pricing`` holds
negotiated contracts per merchant and method; ``default_pricing`` holds list
prices per method. An interval with a NULL ``ends_at`` is open and is closed
at the reporting date ``as_of`` (the run date unless given). Intervals are
inclusive at both ends, so a payment on a day shared by two intervals
matches both.

The payment feed may repeat a payment or re-send it later with a corrected
volume; only the latest received row of each ``payment_id`` is valid.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import as_of_date, month_start, ratio, share
from ledgerloom.operators import elementary_spans, interval_left_join, join_equal_neighbours, latest_per_key
from ledgerloom.sources.store import cut_lineage

AsOf = str | _dt.date | None

RATE = "decimal(5,3)"


def _zero_rate():
    return F.lit(0).cast(RATE)

# List periods of one method may share a start day (a data defect). When two
# periods tie on the rule being applied, the later-ending, then higher-rated
# period wins, so the choice never depends on row order.
def _period_tie_break() -> list:
    return [
        F.col("d_ends_at").desc_nulls_last(),
        F.col("default_fixed_rate").desc_nulls_last(),
        F.col("default_variable_rate").desc_nulls_last(),
    ]

TX_COLUMNS = ["payment_id", "customer_id", "payment_date", "payment_method_id", "total_volume", "received_at"]


def close_open_intervals(rates: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Replace a NULL ``ends_at`` by the reporting date."""
    return rates.withColumn("ends_at", F.coalesce(F.col("ends_at"), as_of_date(as_of)))


def valid_payments(transactions: DataFrame) -> DataFrame:
    """One row per ``payment_id``: the one received last (identical repeats count once)."""
    return latest_per_key(
        transactions.select(*TX_COLUMNS), ["payment_id"], [F.col("received_at").desc()]
    )


def _contracts(custom: DataFrame, as_of: AsOf) -> DataFrame:
    return close_open_intervals(custom.distinct(), as_of).select(
        F.col("customer_id").alias("c_customer_id"),
        F.col("payment_method_id").alias("c_method"),
        "custom_pricing_id",
        F.col("starts_at").alias("c_starts_at"),
        F.col("ends_at").alias("c_ends_at"),
        F.col("fixed_rate").alias("custom_fixed_rate"),
        F.col("variable_rate").alias("custom_variable_rate"),
    )


def _periods(default: DataFrame, as_of: AsOf) -> DataFrame:
    return close_open_intervals(default, as_of).select(
        F.col("payment_method_id").alias("d_method"),
        F.col("starts_at").alias("default_starts_at"),
        F.col("ends_at").alias("d_ends_at"),
        F.col("fixed_rate").alias("default_fixed_rate"),
        F.col("variable_rate").alias("default_variable_rate"),
    )


def match_rates(transactions: DataFrame, custom: DataFrame, default: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Valid payments left-joined to every matching contract and default period.

    One row per payment x matching contract x matching period; one row with
    NULL rates when nothing matches.
    """
    return _match(valid_payments(transactions), custom, default, as_of)


def _match(payments: DataFrame, custom: DataFrame, default: DataFrame, as_of: AsOf) -> DataFrame:
    """Rows left-joined to every matching contract and default period.

    Contracts join on merchant and method, list prices on method, each with the date
    range as a residual.
    """
    contracted = interval_left_join(
        payments,
        _contracts(custom, as_of),
        [("customer_id", "c_customer_id"), ("payment_method_id", "c_method")],
        "payment_date", "c_starts_at", "c_ends_at",
    )
    return interval_left_join(
        contracted, _periods(default, as_of), [("payment_method_id", "d_method")], "payment_date", "default_starts_at", "d_ends_at"
    )


def _with_fees(df: DataFrame) -> DataFrame:
    fixed = F.coalesce("custom_fixed_rate", "default_fixed_rate", _zero_rate())
    variable = F.coalesce("custom_variable_rate", "default_variable_rate", _zero_rate())
    return (
        df.withColumn("fixed_rate", fixed)
        .withColumn("variable_rate", variable)
        .withColumn("total_fixed_fee", F.col("fixed_rate"))
        .withColumn("total_variable_fee", F.col("total_volume") * F.col("variable_rate"))
        .withColumn("total_fee", F.col("total_fixed_fee") + F.col("total_variable_fee"))
    )


def effective_rates(transactions: DataFrame, custom: DataFrame, default: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Which contract and which list period price each payment, with their raw rates."""
    m = match_rates(transactions, custom, default, as_of)
    source = (
        F.when(F.col("custom_pricing_id").isNotNull(), "custom")
        .when(F.col("default_starts_at").isNotNull(), "default")
        .otherwise("none")
    )
    return m.select(
        "payment_id",
        "payment_date",
        "custom_pricing_id",
        "default_starts_at",
        "custom_fixed_rate",
        "custom_variable_rate",
        "default_fixed_rate",
        "default_variable_rate",
        source.alias("rate_source"),
    )


def payment_fees(transactions: DataFrame, custom: DataFrame, default: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Fee of every payment: each rate falls back from contract to list price to 0.

    Row multiplicity is that of ``match_rates``: a payment on a day shared by
    two intervals appears twice. Decimals are exact, with no rounding.
    """
    return _with_fees(match_rates(transactions, custom, default, as_of)).select(
        "payment_id", "total_volume", "fixed_rate", "variable_rate", "total_fixed_fee", "total_variable_fee", "total_fee"
    )


FEE_COLUMNS = [
    "payment_id",
    "customer_id",
    "payment_date",
    "payment_method_id",
    "total_volume",
    "custom_pricing_id",
    "default_starts_at",
    "fixed_rate",
    "variable_rate",
    "total_fixed_fee",
    "total_variable_fee",
    "total_fee",
]


def _winning_rates(transactions: DataFrame, custom: DataFrame, default: DataFrame, as_of: AsOf) -> DataFrame:
    """Each valid payment with the one contract and the one list period that count for it."""
    return latest_per_key(match_rates(transactions, custom, default, as_of), ["payment_id"], _winning_order())


def _winning_order() -> list:
    return [
        F.col("c_starts_at").desc_nulls_last(),
        F.col("custom_pricing_id").desc_nulls_last(),
        F.col("default_starts_at").desc_nulls_last(),
        *_period_tie_break(),
    ]


def version_fees(versions: DataFrame, custom: DataFrame, default: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Fee of every row of the feed, as if it were its payment's valid one.

    ``versions`` has at most one row per ``payment_id`` and ``received_at``; all its columns are kept.
    """
    matched = _match(versions, custom, default, as_of)
    return _with_fees(latest_per_key(matched, ["payment_id", "received_at"], _winning_order())).select(*versions.columns, "total_fee")


def merchant_price_calendar(custom: DataFrame, default: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Rates in force per merchant and method with a contract, as periods that never overlap.

    Any payment of such a merchant and method is priced by the one row whose ``valid_from``
    to ``valid_to`` holds its day, with the same rates as in ``payment_fees_latest``. Days
    that neither a contract nor a list period covers have no row.

    The intervals of a merchant and method are cut into spans that each of them covers in
    full or not at all. The winning contract and list period of a span are aggregates, so
    contracts may overlap in any way. Spans are then joined where nothing changes.
    """
    keys = ["customer_id", "payment_method_id"]
    contracts = _contracts(custom, as_of)
    periods = _periods(default, as_of)
    contract = F.struct("c_starts_at", "custom_pricing_id", "custom_fixed_rate", "custom_variable_rate")
    period = F.struct("default_starts_at", "d_ends_at", "default_fixed_rate", "default_variable_rate")
    own = contracts.select(
        F.col("c_customer_id").alias("customer_id"), F.col("c_method").alias("payment_method_id"),
        F.col("c_starts_at").alias("starts_at"), F.col("c_ends_at").alias("ends_at"), contract.alias("contract"),
    )
    listed = custom.select(*keys).distinct().join(periods, F.col("payment_method_id") == F.col("d_method")).select(
        *keys, F.col("default_starts_at").alias("starts_at"), F.col("d_ends_at").alias("ends_at"), period.alias("period")
    )
    intervals = own.unionByName(listed, allowMissingColumns=True).where("starts_at <= ends_at")
    covers = (F.col("starts_at") <= F.col("valid_from")) & (F.col("ends_at") >= F.col("valid_to"))
    priced = (
        elementary_spans(intervals, keys, "starts_at", "ends_at")
        .join(intervals, keys)
        .where(covers)
        .groupBy(*keys, "valid_from", "valid_to")
        .agg(F.max("contract").alias("contract"), F.max("period").alias("period"))
        .select(
            *keys,
            "valid_from",
            "valid_to",
            "contract.custom_pricing_id",
            F.coalesce("contract.custom_fixed_rate", "period.default_fixed_rate", _zero_rate()).alias("fixed_rate"),
            F.coalesce("contract.custom_variable_rate", "period.default_variable_rate", _zero_rate()).alias("variable_rate"),
        )
    )
    return join_equal_neighbours(priced, keys, ["custom_pricing_id", "fixed_rate", "variable_rate"])


def payment_fees_latest(
    transactions: DataFrame, custom: DataFrame, default: DataFrame, as_of: AsOf = None, keep_received_at: bool = False
) -> DataFrame:
    """Exactly one fee per valid payment.

    On overlaps the contract with the latest ``starts_at`` (then highest id)
    and the list period with the latest ``starts_at`` win. With
    ``keep_received_at`` the feed's ``received_at`` is kept, for merging into
    a keyed fee table.
    """
    cols = FEE_COLUMNS + (["received_at"] if keep_received_at else [])
    return _with_fees(_winning_rates(transactions, custom, default, as_of)).select(*cols)


def merchant_fee_variance(transactions: DataFrame, custom: DataFrame, default: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per merchant and month, the fees of payments under contracts beside their fees at list prices.

    ``variance`` is negative where contracts bring in less than list prices. A missing
    list rate or period counts as 0; ``unlisted_payments`` have no list period.
    """
    fees = _with_fees(_winning_rates(transactions, custom, default, as_of)).where(F.col("custom_pricing_id").isNotNull())
    list_fee = F.coalesce("default_fixed_rate", _zero_rate()) + F.col("total_volume") * F.coalesce("default_variable_rate", _zero_rate())
    return (
        fees.groupBy("customer_id", month_start("payment_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(F.col("default_starts_at").isNull()).alias("unlisted_payments"),
            F.sum("total_volume").alias("volume"),
            F.sum("total_fee").alias("contract_fees"),
            F.sum(list_fee).alias("list_fees"),
        )
        .withColumn("variance", F.col("contract_fees") - F.col("list_fees"))
    )


def previous_contract(custom: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Each contract with the previous contract of the same merchant and method.

    Contracts are ordered by their closed ``ends_at``, then id; the first has
    NULL previous fields. The window is per merchant and method, a handful of
    rows each.
    """
    c = close_open_intervals(custom.distinct(), as_of)
    w = Window.partitionBy("customer_id", "payment_method_id").orderBy("ends_at", "custom_pricing_id")
    return c.select(
        "custom_pricing_id",
        "customer_id",
        "payment_method_id",
        "starts_at",
        "ends_at",
        F.lag("custom_pricing_id").over(w).alias("prev_custom_pricing_id"),
        F.lag("fixed_rate").over(w).alias("prev_fixed_rate"),
        F.lag("variable_rate").over(w).alias("prev_variable_rate"),
        F.lag("ends_at").over(w).alias("prev_ends_at"),
        F.col("fixed_rate"),
        F.col("variable_rate"),
    )


def _latest_ending_periods(default: DataFrame, as_of: AsOf) -> DataFrame:
    """Per method, back-to-back spans of contract start days, each with the list period that
    ends last among those that began before the span (ties as in ``_period_tie_break``)."""
    rates = F.struct("d_ends_at", "default_starts_at", "default_fixed_rate", "default_variable_rate")
    starts = (
        _periods(default, as_of)
        .where(F.col("default_starts_at").isNotNull())
        .groupBy("d_method", F.col("default_starts_at").alias("after"))
        .agg(F.max(rates).alias("period"))
    )
    w = Window.partitionBy("d_method").orderBy("after")
    return starts.select(
        "d_method", "after", F.lead("after").over(w).alias("until"), F.max("period").over(w).alias("period")
    )


def _winning_default(custom: DataFrame, default: DataFrame, as_of: AsOf) -> DataFrame:
    """Contracts with their previous contract and the winning earlier list period.

    The period that ends last among the earlier ones is looked up once per contract: if
    it does not outlast the previous contract, no other does.
    """
    prev = previous_contract(custom, as_of)
    periods = _latest_ending_periods(default, as_of)
    found = prev.join(
        periods,
        (prev["payment_method_id"] == periods["d_method"])
        & (prev["starts_at"] > periods["after"])
        & (periods["until"].isNull() | (prev["starts_at"] <= periods["until"])),
        "left",
    )
    in_force = F.col("prev_custom_pricing_id").isNull() | (
        (F.col("prev_ends_at") < F.col("period.d_ends_at")) & (F.datediff("starts_at", "prev_ends_at") > 1)
    )
    return found.withColumn("period", F.when(in_force, F.col("period"))).select(*prev.columns, "period.*")


def previous_default_rate(custom: DataFrame, default: DataFrame, as_of: AsOf = None) -> DataFrame:
    """For each contract, the list period in force before it.

    Candidates share the method and start strictly before the contract; when
    the merchant had a previous contract, the period must also end after it
    and the new contract must start more than one day after it ended. The
    latest-ending (then latest-starting) candidate wins; NULLs when none.
    """
    return _winning_default(custom, default, as_of).select(
        "custom_pricing_id",
        "default_starts_at",
        F.col("d_ends_at").alias("default_ends_at"),
        "default_fixed_rate",
        "default_variable_rate",
    )


def pricing_changes(custom: DataFrame, default: DataFrame, as_of: AsOf = None) -> DataFrame:
    """History of rate changes: each contract's new rates and the rates it replaced.

    The replaced rates are the winning list period's when one qualifies or
    when the merchant had no earlier contract; otherwise the previous
    contract's.
    """
    w = _winning_default(custom, default, as_of)
    use_default = F.col("default_starts_at").isNotNull() | F.col("prev_custom_pricing_id").isNull()
    return w.select(
        "customer_id",
        "payment_method_id",
        F.col("starts_at").alias("pricing_updated_at"),
        F.col("fixed_rate").alias("new_fixed_rate"),
        F.col("variable_rate").alias("new_variable_rate"),
        F.when(use_default, F.col("default_fixed_rate")).otherwise(F.col("prev_fixed_rate")).alias("old_fixed_rate"),
        F.when(use_default, F.col("default_variable_rate"))
        .otherwise(F.col("prev_variable_rate"))
        .alias("old_variable_rate"),
    )


def overlapping_contracts(custom: DataFrame, default: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Pairs of rate intervals that share at least one day.

    Contracts pair within a merchant and method, list periods within a
    method. The self-joins are equi-joins on those keys with an overlap
    residual, so only overlapping pairs are produced.
    """
    c = close_open_intervals(custom.distinct(), as_of)
    a, b = c.alias("a"), c.alias("b")
    custom_pairs = a.join(
        b,
        (F.col("a.customer_id") == F.col("b.customer_id"))
        & (F.col("a.payment_method_id") == F.col("b.payment_method_id"))
        & (F.col("a.custom_pricing_id") < F.col("b.custom_pricing_id"))
        & (F.col("a.starts_at") <= F.col("b.ends_at"))
        & (F.col("b.starts_at") <= F.col("a.ends_at")),
    ).select(
        F.lit("custom").alias("source"),
        F.col("a.customer_id").alias("customer_id"),
        F.col("a.payment_method_id").alias("payment_method_id"),
        F.col("a.custom_pricing_id").alias("first_id"),
        F.col("b.custom_pricing_id").alias("second_id"),
        F.col("a.starts_at").alias("first_starts_at"),
        F.col("b.starts_at").alias("second_starts_at"),
        (F.datediff(F.least("a.ends_at", "b.ends_at"), F.greatest("a.starts_at", "b.starts_at")) + 1).alias(
            "overlap_days"
        ),
    )
    d = close_open_intervals(default.distinct(), as_of)
    x, y = d.alias("x"), d.alias("y")
    default_pairs = x.join(
        y,
        (F.col("x.payment_method_id") == F.col("y.payment_method_id"))
        & (F.col("x.starts_at") < F.col("y.starts_at"))
        & (F.col("x.starts_at") <= F.col("y.ends_at"))
        & (F.col("y.starts_at") <= F.col("x.ends_at")),
    ).select(
        F.lit("default").alias("source"),
        F.lit(None).cast("bigint").alias("customer_id"),
        F.col("x.payment_method_id").alias("payment_method_id"),
        F.lit(None).cast("bigint").alias("first_id"),
        F.lit(None).cast("bigint").alias("second_id"),
        F.col("x.starts_at").alias("first_starts_at"),
        F.col("y.starts_at").alias("second_starts_at"),
        (F.datediff(F.least("x.ends_at", "y.ends_at"), F.greatest("x.starts_at", "y.starts_at")) + 1).alias(
            "overlap_days"
        ),
    )
    return custom_pairs.unionByName(default_pairs)


def monthly_fee_revenue(fees: DataFrame) -> DataFrame:
    """Fee revenue per month and method from one-fee-per-payment rows."""
    return (
        fees.groupBy(month_start("payment_date").alias("month"), "payment_method_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("total_volume").alias("volume"),
            F.sum("total_fixed_fee").alias("fixed_fees"),
            F.sum("total_variable_fee").alias("variable_fees"),
            F.sum("total_fee").alias("total_fees"),
            F.count("custom_pricing_id").alias("_custom"),
        )
        .withColumn("custom_share", share("_custom", "payments"))
        .drop("_custom")
    )


def merchant_fee_statement(fees: DataFrame, merchants: DataFrame) -> DataFrame:
    """Monthly fee statement per merchant, with its stored name and country.

    Aggregates first, then joins the merchant list, so the join sees one row
    per merchant and month; payments of unknown merchants are kept.
    """
    per_month = (
        fees.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("payment_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("total_volume").alias("volume"),
            F.sum("total_fee").alias("total_fees"),
        )
    )
    names = merchants.select("customer_id", "organization_name", "country_code")
    return per_month.join(names, "customer_id", "left").select(
        "customer_id", "month", "organization_name", "country_code", "payments", "volume", "total_fees"
    )


def custom_rate_coverage(fees: DataFrame) -> DataFrame:
    """Share of payments priced by a contract, by list prices only, or by nothing, per month."""
    source = (
        F.when(F.col("custom_pricing_id").isNotNull(), "custom")
        .when(F.col("default_starts_at").isNotNull(), "default")
        .otherwise("none")
    )
    agg = fees.groupBy(month_start("payment_date").alias("month"), source.alias("source")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("total_volume").alias("volume")
    )
    # At most three rows per month reach this window.
    month_total = F.sum("payments").over(Window.partitionBy("month"))
    return agg.withColumn("payment_share", share("payments", month_total))


def merchant_activity_window(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """First and last valid payment day per merchant, and the lag from activation."""
    per_customer = (
        valid_payments(transactions)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("payment_date").alias("first_payment"),
            F.max("payment_date").alias("last_payment"),
            F.count(F.lit(1)).alias("payments"),
        )
    )
    return merchants.select("customer_id", "first_payment_date").join(per_customer, "customer_id", "left").select(
        "customer_id",
        "first_payment",
        "last_payment",
        "payments",
        F.datediff("first_payment", "first_payment_date").alias("activation_lag_days"),
    )


def price_change_effect(
    transactions: DataFrame, custom: DataFrame, default: DataFrame, as_of: AsOf = None, days: int = 90
) -> DataFrame:
    """Payments in the ``days`` before and after each contract start, against merchants without contracts.

    What a contract's merchant would have paid is its count before the start, times the
    growth among merchants without a contract on that method. Both count only merchants
    that used the method before the first period. Contracts are grouped by whether the
    merchant's earlier payments would cost more or less from the start on.

    Payments are first counted per merchant, method and day, so that later steps depend on
    the calendar, however many payments a merchant has.
    """
    pair = ["customer_id", "payment_method_id"]
    daily = cut_lineage(
        valid_payments(transactions)
        .groupBy(*pair, "payment_date")
        .agg(F.count("*").alias("payments"), F.sum("total_volume").alias("volume"))
    )
    first_day, last_day = (daily.select(bound("payment_date")).scalar() for bound in (F.min, F.max))
    start = F.col("starts_at")
    contracts = (
        custom.select("custom_pricing_id", *pair, "starts_at")
        .distinct()
        .where((F.date_sub(start, days) >= first_day) & (F.date_add(start, days - 1) <= last_day))
    )
    date, count = F.col("payment_date"), F.col("payments")
    earlier = date < start
    own = (
        contracts.join(daily, pair)
        .groupBy("custom_pricing_id", *pair, "starts_at")
        .agg(
            F.min("payment_date").alias("first_paid"),
            F.sum(F.when(earlier, count).otherwise(0)).alias("known_payments"),
            F.sum(F.when(earlier, F.col("volume")).otherwise(0)).alias("known_volume"),
            F.sum(F.when(earlier & (date >= F.date_sub(start, days)), count).otherwise(0)).alias("before"),
            F.sum(F.when(~earlier & (date < F.date_add(start, days)), count).otherwise(0)).alias("after"),
        )
        .where(F.col("first_paid") < F.date_sub(start, days))
    )
    others = daily.where("customer_id IS NOT NULL").join(custom.select(*pair).distinct(), pair, "left_anti")
    compared = own.join(_payments_around(others, contracts, days), ["payment_method_id", "starts_at"]).where("m1 > 0")

    rates = merchant_price_calendar(custom, default, as_of)

    def fee_on(df: DataFrame, day, name: str) -> DataFrame:
        """Add what the merchant's earlier payments cost at the rates of a day."""
        prices = rates.select(*(F.col(c).alias(f"r_{c}") for c in (*pair, "valid_from", "valid_to", "fixed_rate", "variable_rate")))
        priced = interval_left_join(
            df.withColumn("priced_on", day), prices, [(c, f"r_{c}") for c in pair], "priced_on", "r_valid_from", "r_valid_to"
        )
        fee = F.col("known_payments") * F.col("r_fixed_rate") + F.col("known_volume") * F.col("r_variable_rate")
        return priced.select(*df.columns, F.coalesce(fee, F.lit(0)).alias(name))

    priced = fee_on(fee_on(compared, start, "new_fee"), F.date_sub(start, 1), "old_fee")
    price = F.when(F.col("new_fee") > F.col("old_fee"), "higher").when(F.col("new_fee") < F.col("old_fee"), "lower").otherwise("same")
    return (
        priced.groupBy("payment_method_id", price.alias("price"))
        .agg(
            F.count("*").alias("contracts"),
            F.sum("before").alias("payments_before"),
            F.sum("after").alias("payments_after"),
            F.sum(F.col("before") * F.col("m2") / F.col("m1")).alias("expected"),
        )
        .withColumn("effect", F.round(100 * (ratio("payments_after", "expected") - 1), 6))
    )


def _payments_around(daily: DataFrame, contracts: DataFrame, days: int) -> DataFrame:
    """Payments by method in the ``days`` before (``m1``) and from (``m2``) each contract start.

    Only merchants count that used the method before both periods. Each day's payments are
    added at the first start that they count for and taken off after the last, so that a
    running sum over the calendar gives all starts at once.
    """
    method = "payment_method_id"
    first = F.min("payment_date").over(Window.partitionBy("customer_id", method))
    by_day = daily.withColumn("known_from", F.date_add(first, days + 1)).groupBy(method, "known_from", "payment_date").agg(
        F.sum("payments").alias("n")
    )
    day, n, none = F.col("payment_date"), F.col("n"), F.lit(0).cast("long")

    def step(at, m1, m2):
        return F.struct(at.alias("starts_at"), m1.alias("m1"), m2.alias("m2"))

    in_first = F.greatest("known_from", F.date_add(day, 1)), F.date_add(day, days)
    in_second = F.greatest("known_from", F.date_sub(day, days - 1)), day
    steps = F.concat(
        F.when(in_first[0] <= in_first[1], F.array(step(in_first[0], n, none), step(F.date_add(in_first[1], 1), -n, none))).otherwise(F.array()),
        F.when(in_second[0] <= in_second[1], F.array(step(in_second[0], none, n), step(F.date_add(in_second[1], 1), none, -n))).otherwise(F.array()),
    )
    starts = contracts.select(method, "starts_at").distinct()
    changes = by_day.select(method, F.inline(steps)).unionByName(starts.withColumns({"m1": none, "m2": none}))
    so_far = Window.partitionBy(method).orderBy("starts_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        changes.groupBy(method, "starts_at")
        .agg(F.sum("m1").alias("m1"), F.sum("m2").alias("m2"))
        .select(method, "starts_at", F.sum("m1").over(so_far).alias("m1"), F.sum("m2").over(so_far).alias("m2"))
    )
