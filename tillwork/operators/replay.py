"""Replay discount requests (calls) in strict order, applying each to the amounts produced by earlier ones.

Calls only affect each other within an *account*: a customer, or an order with no customer. Nearly all
accounts have few calls, so each is processed with a sequential fold, in parallel across accounts.

A hot account is too large for one task. Calls for different orders depend on each other only through
whether the lifetime value qualifies for the loyalty bonus, which rarely changes. All of its calls are therefore
priced speculatively in parallel, assuming a constant bonus, and running totals then give the actual lifetime
values. Every result before the first misprediction is exact. Mispredictions come in bursts while the
account is near the threshold, so as many subsequent calls as fit in one task are folded sequentially,
however often the bonus changes among them. The remaining calls are deferred to the next iteration.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.money import TOTAL, subtract_percent, coalesce_zero
from tillwork.operators.discounts import (
    STANDARD_POLICY,
    DiscountPolicy,
    adds_to_lifetime_value,
    build_loyalty_profiles,
    with_loyalty_profile,
)
from tillwork.operators.intake import deduplicate_messages
from tillwork.operators.joins import lookup_join, filter_referenced, union_by_name
from tillwork.operators.ordering import with_running_totals
from tillwork.session import materialize, staged
from tillwork.sources.tables import DISCOUNT_REQUESTS

CALL_ORDER = ("sent_at", "request_id")
# Maximum number of calls per account held in a single task.
FOLD_LIMIT = 2000
# After this many discounts of at least 1%, any amount converges to cents that no longer change after rounding.
_CONVERGENCE_STEPS = 4500
_OUTCOME_SCHEMA = (
    "sent_at timestamp, request_id bigint, order_id bigint, original_amount decimal(20,2), "
    "customer_lifetime_value decimal(20,2), discount_applied decimal(5,2), final_amount decimal(20,2)"
)


def replay_calls(
    requests: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    policy: DiscountPolicy = STANDARD_POLICY,
    fold_limit: int = FOLD_LIMIT,
) -> DataFrame:
    """Return the pricing inputs, discount and final amount for each request that references an existing order."""
    requested = staged(filter_referenced(orders, requests, "order_id"))
    order_state = with_loyalty_profile(
        requested, build_loyalty_profiles(orders, customers, buyers_of=requested)
    ).select(
        "order_id",
        F.struct(
            "customer_id",
            F.when(F.isnull("customer_id"), F.col("order_id")).alias("lone"),
        ).alias("account"),
        adds_to_lifetime_value().alias("counts"),
        F.col("loyalty_tier").alias("tier"),
        F.col("total_amount").cast(TOTAL).alias("amount"),
        F.col("customer_lifetime_value").alias("lifetime_value"),
    )
    pending = materialize(
        lookup_join(
            deduplicate_messages(requests, DISCOUNT_REQUESTS),
            order_state,
            "order_id",
            "inner",
        )
    )
    results = []
    while not (
        hot_accounts := staged(
            pending.groupBy("account").count().filter(F.col("count") > fold_limit)
        )
    ).isEmpty():
        results.append(
            _fold_calls(lookup_join(pending, hot_accounts, "account", "anti"), policy)
        )
        speculative = materialize(
            _guess(
                staged(lookup_join(pending, hot_accounts, "account", "semi")), policy
            )
        )
        folded = materialize(
            _fold_next_calls(
                materialize(_get_unconfirmed_calls(speculative)), fold_limit, policy
            )
        )
        results += [
            calls.filter("confirmed").select("outcome.*")
            for calls in (speculative, folded)
        ]
        pending = materialize(_get_unconfirmed_calls(folded).select(pending.columns))
    amount_type = orders.schema["total_amount"].dataType
    return union_by_name([*results, _fold_calls(pending, policy)]).withColumns(
        {
            name: F.col(name).cast(amount_type)
            for name in ("original_amount", "final_amount")
        }
    )


def get_latest_calls(served: DataFrame) -> DataFrame:
    """Return each order's latest call from `replay_calls`, which holds its final discount percentage and amount."""
    latest_call = F.max_by(
        F.struct(*served.drop("order_id", *CALL_ORDER).columns), F.struct(*CALL_ORDER)
    )
    return (
        served.groupBy("order_id")
        .agg(latest_call.alias("last"))
        .select("order_id", "last.*")
    )


def _compute_outcome(
    call: Column, amount: Column, account_delta: Column, policy: DiscountPolicy
) -> Column:
    """Compute a call's outcome from its order's current amount and the net change in the account's delivered total."""
    order_delta = _lifetime_value_delta(call, amount - call["amount"])
    lifetime_value = (call["lifetime_value"] + account_delta - order_delta).cast(TOTAL)
    percent = policy.percent(call["tier"], amount, lifetime_value)
    return F.struct(
        *(call[name].alias(name) for name in (*CALL_ORDER, "order_id")),
        amount.alias("original_amount"),
        lifetime_value.alias("customer_lifetime_value"),
        percent.alias("discount_applied"),
        subtract_percent(amount, percent).cast(TOTAL).alias("final_amount"),
    )


def _lifetime_value_delta(call: Column, delta: Column) -> Column:
    return coalesce_zero(F.when(call["counts"], delta))


def _amount_delta(outcome: Column) -> Column:
    return outcome["final_amount"] - outcome["original_amount"]


def _fold_calls(calls: DataFrame, policy: DiscountPolicy) -> DataFrame:
    def apply_call(state: Column, call: Column) -> Column:
        amount = F.coalesce(
            F.try_element_at(state["served"], call["previous_turn"])["final_amount"],
            call["amount"],
        )
        # Wrap the amount and the outcome in single-element arrays so each is evaluated once, not at every use.
        outcomes = F.transform(
            F.array(amount),
            lambda amount: _compute_outcome(call, amount, state["change"], policy),
        )
        return F.transform(
            outcomes, lambda outcome: update_state(state, call, outcome)
        )[0]

    def update_state(state: Column, call: Column, outcome: Column) -> Column:
        account_delta = (
            state["change"] + _lifetime_value_delta(call, _amount_delta(outcome))
        ).cast(TOTAL)
        return F.struct(
            F.array_append(state["served"], outcome).alias("served"),
            account_delta.alias("change"),
        )

    initial_state = F.struct(
        F.array().cast(f"array<struct<{_OUTCOME_SCHEMA}>>").alias("served"),
        F.lit(0).cast(TOTAL).alias("change"),
    )
    # Store the index of the order's previous call so the fold can look up the amount instead of scanning for it.
    numbered = calls.withColumn(
        "turn", F.row_number().over(Window.partitionBy("account").orderBy(*CALL_ORDER))
    )
    order_window = Window.partitionBy("account", "order_id").orderBy("turn")
    call_fields = (
        "order_id",
        "counts",
        "tier",
        "amount",
        "lifetime_value",
        "previous_turn",
    )
    sorted_calls = F.sort_array(F.collect_list(F.struct(*CALL_ORDER, *call_fields)))
    by_account = numbered.withColumn(
        "previous_turn", F.lag("turn").over(order_window)
    ).groupBy("account")
    outcomes = F.aggregate(
        "queue", initial_state, apply_call, lambda state: state["served"]
    )
    return by_account.agg(sorted_calls.alias("queue")).select(F.inline(outcomes))


def _fold_next_calls(calls: DataFrame, count: int, policy: DiscountPolicy) -> DataFrame:
    """Compute the exact ``outcome`` of each account's next ``count`` calls, and mark them as ``confirmed``."""
    in_batch = F.col("turns_ahead") <= count
    outcomes = _fold_calls(calls.filter(in_batch), policy).select(
        "request_id", F.struct("*").alias("outcome")
    )
    return (
        calls.drop("outcome")
        .join(outcomes, "request_id", "left")
        .withColumn("confirmed", in_batch)
    )


def _guess(calls: DataFrame, policy: DiscountPolicy) -> DataFrame:
    """Add a speculative ``outcome`` assuming no earlier loyalty bonus change, and mark exact ones as ``confirmed``."""
    numbered = with_running_totals(
        calls, CALL_ORDER, {"repeat": F.lit(1)}, within=["order_id"]
    )
    with_step = numbered.withColumn(
        "step", F.least(F.col("repeat") - 1, F.lit(_CONVERGENCE_STEPS)).cast("int")
    )
    priced = lookup_join(
        with_step,
        _build_discount_sequences(calls, policy),
        ["order_id", "step"],
        "inner",
    )

    call = F.struct(*calls.columns)
    delta = _lifetime_value_delta(call, F.col("after") - F.col("before"))
    with_totals = with_running_totals(
        priced, CALL_ORDER, {"turn": F.lit(1), "moved": delta}, within=["account"]
    )
    speculative = with_totals.withColumn(
        "outcome",
        _compute_outcome(call, F.col("before"), F.col("moved") - delta, policy),
    )

    actual_bonus = policy.loyalty_bonus(F.col("outcome.customer_lifetime_value"))
    mispredictions = speculative.filter(
        actual_bonus != policy.loyalty_bonus(F.col("lifetime_value"))
    )
    first_misprediction = mispredictions.groupBy("account").agg(
        F.min("turn").alias("surprise")
    )
    offset = F.zeroifnull(F.col("turn") - F.col("surprise"))
    return lookup_join(speculative, first_misprediction, "account").select(
        *calls.columns,
        "outcome",
        offset.alias("turns_ahead"),
        (offset <= 0).alias("confirmed"),
    )


def _build_discount_sequences(calls: DataFrame, policy: DiscountPolicy) -> DataFrame:
    """Return each order's amount ``before`` and ``after`` every ``step`` of repeated discounting."""

    def apply_discount(amount: Column) -> Column:
        return subtract_percent(
            amount, policy.percent(F.col("tier"), amount, F.col("lifetime_value"))
        ).cast(TOTAL)

    steps = F.array_repeat(
        F.lit(0), F.least(F.col("count") - 1, F.lit(_CONVERGENCE_STEPS)).cast("int")
    )
    amount_sequence = F.aggregate(
        steps,
        F.array("amount"),
        lambda amounts, _: F.array_append(
            amounts, apply_discount(F.element_at(amounts, -1))
        ),
    )
    return (
        calls.groupBy("order_id", "tier", "amount", "lifetime_value")
        .count()
        .select("*", F.posexplode(amount_sequence).alias("step", "before"))
        .select(
            "order_id", "step", "before", apply_discount(F.col("before")).alias("after")
        )
    )


def _get_unconfirmed_calls(calls: DataFrame) -> DataFrame:
    """Return the unconfirmed calls, with amounts and lifetime values updated to reflect the confirmed ones."""
    confirmed = calls.filter("confirmed")
    call = F.struct("counts")
    delta = _amount_delta(F.col("outcome"))
    by_order = confirmed.groupBy("order_id").agg(F.sum(delta).alias("order_change"))
    by_account = confirmed.groupBy("account").agg(
        F.sum(_lifetime_value_delta(call, delta)).alias("account_change")
    )
    other_orders_delta = coalesce_zero("account_change") - _lifetime_value_delta(
        call, F.col("order_change")
    )
    updated_columns = {
        "amount": (F.col("amount") + coalesce_zero("order_change")).cast(TOTAL),
        "lifetime_value": (F.col("lifetime_value") + other_orders_delta).cast(TOTAL),
    }
    pending = lookup_join(
        lookup_join(calls.filter(~F.col("confirmed")), by_order, "order_id"),
        by_account,
        "account",
    )
    return pending.withColumns(updated_columns).select(calls.columns)
