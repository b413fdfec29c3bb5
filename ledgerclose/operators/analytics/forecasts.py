"""Forecasts of account movements, cash receipts and late payments."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclose.functions.fiscal import LAST_PERIOD
from ledgerclose.functions.money import DEBIT, or_zero, total, totals
from ledgerclose.operators.generic.joins import join_aggregated
from ledgerclose.operators.ledger.balances import ACCOUNT_KEY, actuals, row_sum
from ledgerclose.operators.subledger.items import is_customer_item, open_on
from ledgerclose.sources.folders import materialize
from ledgerclose.sources.master_data import RESULT_GROUPS, MasterData
from ledgerclose.sources.schemas import PERIOD_COLUMNS

# Minimum number of paid invoices required to use a customer's own median payment delay.
MIN_PAID_INVOICES = 5

# Weight of the global late rate in each country's estimate, as a pseudo-count of customers.
COUNTRY_PRIOR_CUSTOMERS = 30
# Bounds on the weight of the country late rate in each customer's estimate, in invoices.
PRIOR_INVOICES_RANGE = (1.0, 100.0)


def forecast_movements(
    period_balances: DataFrame, master: MasterData, first_year: int, last_year: int
) -> DataFrame:
    """Forecast next year's monthly movements per revenue and expense account by least squares.

    The model has one intercept per period and a shared monthly ``slope``; months without activity
    count as zero. Complete years give a closed-form solution: the slope comes from the yearly
    totals, and each period's mean is extrapolated from the middle year. The fit therefore needs
    only a single aggregation.
    """
    n_years = last_year - first_year + 1
    if n_years < 2:
        raise ValueError("A trend needs at least two years")
    # A year's weight is twice its offset from the middle year; ``sum_squares`` sums the squared
    # weights. Both are integers, so the arithmetic is exact until the final division.
    year_weight = F.col("fiscal_year") * 2 - (first_year + last_year)
    sum_squares = (n_years**3 - n_years) // 3
    weighted_sum = F.col("tilt")
    period_sum = F.col("period_sum")
    forecast_numerator = period_sum * (LAST_PERIOD * sum_squares) + weighted_sum * (
        n_years * (n_years + 1)
    )
    history = actuals(period_balances).filter(
        F.col("fiscal_year").between(first_year, last_year)
    )
    return (
        master.in_groups(history, *RESULT_GROUPS)
        .groupBy(ACCOUNT_KEY)
        .agg(
            *totals(*PERIOD_COLUMNS),
            total(row_sum(PERIOD_COLUMNS) * year_weight).alias("tilt"),
        )
        .select("*", F.posexplode(F.array(PERIOD_COLUMNS)).alias("index", "period_sum"))
        .select(
            *ACCOUNT_KEY,
            (F.col("index") + 1).alias("period"),
            (
                forecast_numerator.cast("double")
                / (LAST_PERIOD * sum_squares * n_years)
            ).alias("forecast"),
            (weighted_sum.cast("double") * 2 / (LAST_PERIOD**2 * sum_squares)).alias(
                "slope"
            ),
        )
    )


def forecast_weekly_receipts(items: DataFrame, as_of: date) -> DataFrame:
    """Aggregate open customer invoices by company and expected payment week.

    The expected date is the due date plus the customer's median delay, falling back to the global
    median for customers with too little history. Invoices expected on or before ``as_of`` are
    grouped under a null ``week_start``.
    """
    invoices = _customer_invoices(items)
    paid_invoices = invoices.filter(F.col("cleared_on") <= as_of)
    # An exact median is cheap here: the aggregation buffer holds one count per distinct delay.
    median_delay = F.expr(
        "int(percentile_disc(0.5) within group (order by datediff(cleared_on, due_date)))"
    )
    customer_delays = (
        paid_invoices.groupBy("party")
        .agg(median_delay.alias("delay"), F.count("*").alias("paid_invoices"))
        .filter(F.col("paid_invoices") >= MIN_PAID_INVOICES)
    )
    delay = F.coalesce("delay", paid_invoices.agg(median_delay).scalar(), F.lit(0))
    expected_on = F.col("expected_on")
    week_start = F.date_sub(expected_on, F.weekday(expected_on))
    return (
        join_aggregated(
            invoices.filter(open_on(as_of)), customer_delays, ["party"], "left"
        )
        .withColumn("expected_on", F.date_add("due_date", delay))
        .withColumn("week_start", F.when(expected_on > as_of, week_start))
        .groupBy("company", "week_start")
        .agg(
            F.count("*").alias("invoice_count"),
            total("local_amount").alias("expected_amount"),
        )
    )


def predict_late_probabilities(
    items: DataFrame, parties: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the late-payment probability of each customer invoice posted on or after ``cutoff``.

    Uses a beta-binomial model. Each customer's late rate is shrunk toward its country's rate, and
    each country's toward the global rate, with stronger shrinkage when there is less history.
    Training uses only invoices posted and due before the cutoff, whose outcome was known by then.
    """
    invoices = _customer_invoices(items)
    party_countries = parties.select("party", "country")
    customer_stats = materialize(
        invoices.filter((F.col("posting_date") < cutoff) & (F.col("due_date") < cutoff))
        .groupBy("party")
        .agg(
            F.count("*").alias("invoices"),
            F.expr("count_if(cleared_on is null or cleared_on > due_date) as late"),
        )
        .join(party_countries, "party", "left")
    )
    global_rate, prior_strength = _fit_beta_prior(customer_stats)
    country_rate = (
        F.expr("sum(late / invoices)") + global_rate * COUNTRY_PRIOR_CUSTOMERS
    ) / (F.count("*") + COUNTRY_PRIOR_CUSTOMERS)
    country_rates = customer_stats.groupBy("country").agg(
        country_rate.alias("country_share")
    )

    prior_late_count = F.coalesce("country_share", F.lit(global_rate)) * prior_strength
    probability = (or_zero("late") + prior_late_count) / (
        or_zero("invoices") + prior_strength
    )
    customer_probabilities = (
        join_aggregated(party_countries, country_rates, ["country"], "left")
        .join(customer_stats.drop("country"), "party", "full")
        .select("party", probability.alias("late_probability"))
    )
    return (
        invoices.filter(F.col("posting_date") >= cutoff)
        .join(customer_probabilities, "party", "left")
        .fillna(global_rate, ["late_probability"])
        .select("item_id", "company", "party", "late_probability")
    )


def _fit_beta_prior(customer_stats: DataFrame) -> tuple[float, float]:
    """Return the mean customer late rate and the prior strength as a pseudo-count of invoices.

    Uses the method of moments: higher variance between customers gives a weaker prior.
    """
    moments = customer_stats.selectExpr(
        "(coalesce(sum(late / invoices), 0) + 0.5) / (count(*) + 1) as overall",
        "avg(late / invoices) filter (where invoices > 1) as mean",
        "avg(late / invoices * try_divide(late - 1, invoices - 1)) as mean_square",
    ).first()
    min_strength, max_strength = PRIOR_INVOICES_RANGE
    if moments.mean is None or moments.mean_square <= moments.mean**2:
        return moments.overall, max_strength
    variance = moments.mean_square - moments.mean**2
    return moments.overall, min(
        max(moments.mean * (1 - moments.mean) / variance - 1, min_strength),
        max_strength,
    )


def _customer_invoices(items: DataFrame) -> DataFrame:
    """Return customer debits that have a due date and do not reference another item.

    A debit that references another item is a returned payment, not an invoice.
    """
    debits = items.filter(is_customer_item() & (F.col("side") == DEBIT))
    return debits.filter("cites_item is null and due_date is not null")
