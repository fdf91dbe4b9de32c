"""Ridge regression on hashed tokens, for models with too many coefficients for one machine.

Spark's solver keeps about thirty dense copies of its coefficients in one process. Hash buckets (slots) unused in
training have a zero coefficient, so only the most frequent used slots are passed to the solver. The remaining
coefficients are stored in a DataFrame. The two groups are fitted alternately, each on the other's residuals.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from hirelake.operators.frames import empty_frame
from hirelake.sources.scratch import materialize, materialize_with_count
from hirelake.sources.shipping import ship_library

_MOST_SOLVER_SLOTS = 1 << 20
# Regularisation dominates the few examples of a rare slot, so each iteration removes most of the remaining error.
_FIT_ITERATIONS = 2


def hash_features(df: DataFrame, n_features: int) -> DataFrame:
    """Replace ``tokens`` with ``slots``, a sparse vector of hashed term frequencies of length ``n_features``."""
    return (
        HashingTF(inputCol="tokens", outputCol="slots", numFeatures=n_features)
        .transform(df)
        .drop("tokens")
    )


class Ridge:
    """Ridge estimator for a fixed training set with a unique ``row_id`` and a ``slots`` column.

    ``penalty`` is the solver's ``regParam``. Each fit warm-starts the rare coefficients from the previous fit.
    """

    def __init__(self, examples: DataFrame, penalty: float):
        spark = examples.sparkSession
        ship_library(spark)
        slots = examples.select(
            F.explode(F.unwrap_udt("slots")["indices"]).alias("slot")
        )
        slot_counts, n_slots = materialize_with_count(slots.groupBy("slot").count())
        self.penalty = penalty
        self.has_rare = n_slots > _MOST_SOLVER_SLOTS
        if self.has_rare:
            slot_counts = materialize(
                slot_counts.orderBy(F.desc("count"), "slot").limit(_MOST_SOLVER_SLOTS)
            )
        self.common = spark.sparkContext.broadcast(
            np.sort(slot_counts.select("slot").toArrow()["slot"].to_numpy())
        )
        self.table = empty_frame(spark, "slot INT, coefficient DOUBLE")

    def encoded(self, df: DataFrame) -> DataFrame:
        """Split ``slots`` into a ``features`` vector for the solver and a list of ``rare`` slots."""
        common_slots = self.common
        schema = StructType([*df.drop("slots").schema]).add("features", VectorUDT())
        schema = schema.add("rare", ArrayType(IntegerType()))
        return df.mapInArrow(
            lambda batches: (_split(batch, common_slots.value) for batch in batches),
            schema,
        )

    def fit(self, examples: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Fit on encoded examples with ``label`` and ``weight`` columns.

        Return a function that adds ``prediction`` to encoded rows.
        """
        if self.has_rare:
            examples = materialize(examples)
            total_weight, stddev = _total_weight_and_stddev(examples)
            if stddev:
                return self._fit_in_turns(
                    examples, self.penalty * total_weight / stddev
                )
        return _fit_linear_regression(examples, self.penalty).transform

    def _fit_in_turns(
        self, examples: DataFrame, l2_penalty: float
    ) -> Callable[[DataFrame], DataFrame]:
        """Minimize the weighted sum of squared errors plus ``l2_penalty`` times the sum of squared coefficients."""
        rare_coefs = self.table
        for _ in range(_FIT_ITERATIONS):
            residuals = materialize(
                _with_offset(examples, rare_coefs).withColumn(
                    "label", F.col("label") - F.col("offset")
                )
            )
            total_weight, stddev = _total_weight_and_stddev(residuals)
            # The solver scales its penalty by the total weight divided by the standard deviation of the labels.
            model = _fit_linear_regression(
                residuals, l2_penalty * stddev / total_weight
            )
            rare_coefs = materialize(
                _update_rare_coefficients(
                    rare_coefs, model.transform(residuals), l2_penalty
                )
            )
        self.table = rare_coefs

        def predict(df: DataFrame) -> DataFrame:
            scored = _with_offset(model.transform(df), rare_coefs)
            return scored.withColumn(
                "prediction", F.col("prediction") + F.col("offset")
            ).drop("offset")

        return predict


def _fit_linear_regression(
    examples: DataFrame, penalty: float
) -> LinearRegressionModel:
    solver = LinearRegression(
        regParam=penalty,
        standardization=False,
        maxIter=20,
        solver="l-bfgs",
        weightCol="weight",
    )
    return solver.fit(examples)


def _split(batch: pa.RecordBatch, common_slots: np.ndarray) -> pa.RecordBatch:
    """Map common slots to their indices in the sorted ``common_slots``, and list rare slots once per occurrence."""
    indices = batch["slots"].field("indices")
    values = batch["slots"].field("values")
    slots = indices.flatten().to_numpy()
    counts = values.flatten().to_numpy()
    row_indices = indices.value_parent_indices().to_numpy()
    positions = np.searchsorted(common_slots, slots).astype(np.int32)
    is_common = common_slots.take(positions, mode="clip") == slots

    def to_list_array(entries: np.ndarray, repeats: np.ndarray) -> pa.ListArray:
        offsets = np.searchsorted(
            row_indices.repeat(repeats), np.arange(batch.num_rows + 1)
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), entries.repeat(repeats)
        )

    size = pa.array(np.full(batch.num_rows, len(common_slots), np.int32))
    fields = [
        batch["slots"].field("type"),
        size,
        to_list_array(positions, is_common),
        to_list_array(counts, is_common),
    ]
    features = pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)
    rare_slots = to_list_array(slots, counts.astype(np.intp) * ~is_common)
    return (
        batch.drop_columns("slots")
        .append_column("features", features)
        .append_column("rare", rare_slots)
    )


def _with_offset(df: DataFrame, rare_coefs: DataFrame) -> DataFrame:
    """Add ``offset``, the sum of the coefficients in ``rare_coefs`` for each row's rare slots."""
    matched = df.select("row_id", F.explode("rare").alias("slot")).join(
        rare_coefs, "slot"
    )
    offsets = matched.groupBy("row_id").agg(F.sum("coefficient").alias("offset"))
    return df.join(offsets, "row_id", "left").fillna(0.0, ["offset"])


def _update_rare_coefficients(
    rare_coefs: DataFrame, fitted: DataFrame, l2_penalty: float
) -> DataFrame:
    """Update all rare coefficients in parallel, splitting each row's residual among its slots to avoid overshooting."""
    terms = fitted.selectExpr(
        "weight * (label - prediction) AS pull",
        "weight * size(rare) AS inertia",
        "rare",
    )
    terms = terms.withColumn("slot", F.explode("rare"))
    sums = terms.groupBy("slot").agg(
        F.sum("pull").alias("pull"), F.sum("inertia").alias("inertia")
    )
    coefficient = F.expr("pull + inertia * coalesce(coefficient, 0)") / (
        F.col("inertia") + l2_penalty
    )
    return sums.join(rare_coefs, "slot", "left").select(
        "slot", coefficient.alias("coefficient")
    )


def _total_weight_and_stddev(examples: DataFrame) -> tuple[float, float]:
    """Return the total weight and the weighted standard deviation of the labels."""
    variance = "sum(weight * label * label) / sum(weight) - pow(sum(weight * label) / sum(weight), 2)"
    return examples.selectExpr("sum(weight)", f"sqrt(greatest({variance}, 0))").first()
