"""Kneser-Ney models that are too large for one machine: estimated in Spark, stored as tables and queried with joins.

They produce the same surprisals as :class:`hirelake.llm.kneser_ney.KneserNey` for the same counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.kneser_ney import DEFAULT_DISCOUNT, ORDER, SYMBOL_BITS
from hirelake.operators.sizing import limit_output_files
from hirelake.sources.scratch import materialize


class KneserNeyTables:
    """One model per language, from rows of ``lang``, ``ngram`` and ``count``. Assumes a bounded number of languages."""

    def __init__(self, counts: DataFrame):
        self.names = sorted(
            lang for (lang,) in counts.select("lang").distinct().collect()
        )
        self._orders: list[tuple[DataFrame, DataFrame]] = []
        for order in range(ORDER, 0, -1):
            self._orders.insert(0, _estimate_order(counts))
            counts = counts.groupBy("lang", _suffix(order - 1).alias("ngram")).count()

    def bits(self, ngrams: DataFrame) -> DataFrame:
        """Return each ``ngram`` with ``bits``, the surprisal of its last character per language in ``names`` order."""

        def interpolate(lang: Column, lower_order_prob: Column) -> Column:
            discounted_count = F.try_element_at("discounted", lang)
            context_totals = F.try_element_at("totals", lang)
            return F.coalesce(
                (
                    F.coalesce(discounted_count, F.lit(0))
                    + context_totals["freed"] * lower_order_prob
                )
                / context_totals["total"],
                lower_order_prob,
            )

        df = ngrams.select(
            "ngram",
            F.array_repeat(F.lit(2.0**-SYMBOL_BITS), len(self.names)).alias("chances"),
        )
        for order, (suffixes, contexts) in enumerate(self._orders, start=1):
            df = df.withColumns(
                {"suffix": _suffix(order), "context": _context(_suffix(order))}
            )
            df = df.join(suffixes, "suffix", "left").join(contexts, "context", "left")
            df = df.select(
                "ngram",
                F.zip_with(F.lit(self.names), "chances", interpolate).alias("chances"),
            )
        return df.select(
            "ngram", F.transform("chances", lambda prob: -F.log2(prob)).alias("bits")
        )


def _estimate_order(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate one order per language: each n-gram's discounted count, and each context's total and discount mass."""

    def build_language_map(
        df: DataFrame, key_col: str, value: Column, output_col: str
    ) -> DataFrame:
        entries = F.collect_list(F.struct("lang", value))
        return materialize(
            limit_output_files(
                df.groupBy(key_col).agg(F.map_from_entries(entries).alias(output_col))
            )
        )

    n1, n2 = (F.count_if(F.col("count") == frequency) for frequency in (1, 2))
    discount = F.when((n1 > 0) & (n2 > 0), n1 / (n1 + 2 * n2)).otherwise(
        DEFAULT_DISCOUNT
    )
    counts_with_discount = counts.join(
        F.broadcast(counts.groupBy("lang").agg(discount.alias("discount"))), "lang"
    )
    contexts = counts_with_discount.groupBy(
        "lang", _context(F.col("ngram")).alias("context")
    ).agg(F.sum("count").alias("total"), F.sum("discount").alias("freed"))
    suffixes = counts_with_discount.withColumnRenamed("ngram", "suffix")
    return (
        build_language_map(
            suffixes, "suffix", F.col("count") - F.col("discount"), "discounted"
        ),
        build_language_map(contexts, "context", F.struct("total", "freed"), "totals"),
    )


def _context(ngram: Column) -> Column:
    return F.shiftrightunsigned(ngram, SYMBOL_BITS)


def _suffix(order: int) -> Column:
    return (
        F.col("ngram").bitwiseAND((1 << order * SYMBOL_BITS) - 1)
        if order < ORDER
        else F.col("ngram")
    )
