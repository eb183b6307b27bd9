"""Where contracts drop out between the raw quotes and the portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from straddlekit.functions.nulls import null_safe_join, ratio
from straddlekit.operators.straddles import MONEYNESS_BAND


def contract_losses(
    raw: DataFrame, priced: DataFrame, legs: DataFrame, pairs: DataFrame, members: DataFrame, band: tuple[float, float] = MONEYNESS_BAND
) -> DataFrame:
    """``year, outcome, contracts``: each contract counts once, at the first step that it does not pass.

    ``raw`` are all quotes and ``priced`` the contracts' first liquid ones with
    their prices at entry and expiry.  The other tables are the study's later
    stages.  ``year`` is that of a contract's earliest quote.  Missing tickers
    match each other.
    """
    month = ["ticker", "year", "month"]
    paired = pairs.select(*month, F.lit(True).alias("paired"))
    chosen = members.select(*month).distinct().withColumn("chosen", F.lit(True))
    ends = legs.select("optionid", "ticker", F.year("date").alias("year"), F.month("date").alias("month"))
    ends = null_safe_join(null_safe_join(ends, paired, month, "left"), chosen, month, "left")
    last = F.when(F.col("paired").isNull(), "no_partner").when(F.col("chosen").isNull(), "not_chosen").otherwise("chosen")

    strike = F.col("strike_price") / 1000.0
    moneyness = F.when(F.col("cp_flag") == "C", ratio("price", strike)).when(F.col("cp_flag") == "P", ratio(strike, "price"))
    outcome = (
        F.when(F.col("impl_volatility").isNull(), "no_implied_volatility")
        .when(F.col("price").isNull(), "no_entry_price")
        .when(F.col("ex_price").isNull(), "no_expiry_price")
        .when(~F.coalesce(moneyness.between(*band), F.lit(False)), "far_from_money")
        .otherwise(F.coalesce("end", F.lit("not_closest")))
    )
    fates = priced.join(ends.select("optionid", last.alias("end")), "optionid", "left").select("optionid", outcome.alias("outcome"))
    listed = raw.groupBy("optionid").agg(F.year(F.min("date")).alias("year"))
    return (
        listed.join(fates, "optionid", "left")
        .groupBy("year", F.coalesce("outcome", F.lit("no_liquid_quote")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("contracts"))
    )
