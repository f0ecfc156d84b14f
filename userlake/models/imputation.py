"""Impute missing salaries so that they need not default to the top band.

Log salary is modelled as a global mean plus additive effects for email domain, sign-up time and
city. Effects are fitted from coarse to fine, each on the residuals of the previous ones, and are
shrunk towards zero for small groups. An unseen spelling therefore falls back to its city's effect,
and an unseen city to its state's.

Fitting and evaluation run on pre-aggregated cells rather than individual records. A cell holds the
count, mean and variance of log salary for one combination of city, domain and month.
"""

import logging
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from userlake.functions.dates import parse_timestamp, utc_month
from userlake.functions.salary import is_finite
from userlake.functions.text import city_name_key, mail_address, mail_domain, state_code
from userlake.operators.skew import lookup
from userlake.session import fits_broadcast, materialize, materialize_table
from userlake.sources.lake import Lake

log = logging.getLogger(__name__)

SALARY_MODEL_ERRORS = "salary_model_errors"


def _feature_keys() -> dict[str, Column]:
    """Return each feature's join key in fitting order, derived from ``cidade``, ``domain`` and ``month``."""
    features = {
        "domain": F.col("domain"),
        "state": state_code(F.col("cidade")),
        "year": F.year("month"),
        "city": city_name_key(F.col("cidade")),
        "month": F.col("month"),
        "spelling": F.col("cidade"),
    }
    # Wrapping values in a struct makes the join null-safe, so null gets its own effect.
    return {
        f"{name}_key": F.struct(value.alias("value"))
        for name, value in features.items()
    }


def _mean_over_records(cell_value: Column) -> Column:
    return F.sum(F.col("n") * cell_value) / F.sum("n")


def _squared_error(prediction: Column) -> Column:
    """Return a cell's mean squared error when ``prediction`` is used for all of its log salaries."""
    return (F.col("log_salary") - prediction) ** 2 + F.col("variance")


@dataclass
class SalaryModel:
    """Additive model holding the mean log salary (None without training data) and an effects table per feature."""

    mean: float | None
    effects: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(cls, cells: DataFrame) -> "SalaryModel":
        """Fit the model to materialized cells that include the feature key columns."""
        model = cls(cells.agg(_mean_over_records(F.col("log_salary"))).first()[0])
        if model.mean is not None:
            cells = model.predict(cells)
            for key in _feature_keys():
                model._fit_effect(cells, key)
                if key in model.effects:
                    cells = model._add_effect(cells, key)
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``log_predicted`` to cells or records that include the feature key columns."""
        return reduce(
            self._add_effect,
            self.effects,
            df.withColumn("log_predicted", F.lit(self.mean).cast("double")),
        )

    def _add_effect(self, df: DataFrame, key: str) -> DataFrame:
        if fits_broadcast(effects := self.effects[key]):
            df = df.join(F.broadcast(effects), key, "left")
        else:
            df = lookup(materialize(df), effects, [key], "left")
        return df.withColumn(
            "log_predicted", F.col("log_predicted") + F.zeroifnull("effect")
        ).drop("effect")

    def _fit_effect(self, cells: DataFrame, key: str) -> None:
        predicted = F.col("log_predicted")
        groups = cells.groupBy(key).agg(
            F.sum("n").alias("size"),
            _mean_over_records(F.col("log_salary") - predicted).alias("residual"),
            _mean_over_records(_squared_error(predicted)).alias("error"),
        )

        # Empirical Bayes shrinkage: weigh the within-group variance against the variance of the true group effects.
        size, residual = F.col("size"), F.col("residual")
        explained_ss = F.sum(size * residual**2)
        noise = F.try_divide(
            F.greatest(F.sum(size * F.col("error")) - explained_ss, F.lit(0.0)),
            F.sum(size - 1),
        )
        signal = F.zeroifnull((explained_ss - F.count("*") * noise) / F.sum(size))
        variances = Observation()
        group_stats = materialize_table(
            groups.observe(variances, noise.alias("noise"), signal.alias("signal"))
        )
        if variances.get["signal"] > 0:
            prior_size = variances.get["noise"] / variances.get["signal"]
            self.effects[key] = group_stats.select(
                key, (residual * size / (size + prior_size)).alias("effect")
            )


def _test_errors(
    model: SalaryModel, train_cells: DataFrame, test_cells: DataFrame
) -> DataFrame:
    """Compute the test RMSE of log salary for the model and for a baseline using the mean per raw city value."""
    city_means = train_cells.groupBy("cidade").agg(
        _mean_over_records(F.col("log_salary")).alias("city_mean")
    )
    predictions = {
        "model_rmse": F.col("log_predicted"),
        "baseline_rmse": F.coalesce("city_mean", F.lit(model.mean)),
    }
    return model.predict(lookup(test_cells, city_means, ["cidade"], "left")).agg(
        F.zeroifnull(F.sum("n")).alias("n_test"),
        *(
            F.sqrt(_mean_over_records(_squared_error(pred))).alias(name)
            for name, pred in predictions.items()
        ),
    )


def impute_salaries(records: DataFrame, lake: Lake, cutoff: datetime) -> DataFrame:
    """Return every record with its ``role``, its salary if valid, and its predicted salary, ``salario_previsto``.

    Records with a finite, positive salary are ``train`` if fetched before ``cutoff`` and ``test`` otherwise;
    all others are ``missing``. Test set errors are logged and published to the lake.
    """
    salary = F.when(
        is_finite(F.col("salario")) & (F.col("salario") > 0), F.col("salario")
    )
    role = (
        F.when(salary.isNull(), "missing")
        .when(F.col("fetched_at") < F.lit(cutoff), "train")
        .otherwise("test")
    )
    examples = materialize(
        records.select(
            "record_id",
            role.alias("role"),
            salary.alias("salario"),
            "cidade",
            mail_domain(mail_address(F.col("email"))).alias("domain"),
            utc_month(parse_timestamp(F.col("data_cadastro"))).alias("month"),
        ).distinct()
    )
    log_salary = F.log("salario")
    cells = materialize(
        examples.filter(F.col("role") != "missing")
        .groupBy("role", "cidade", "domain", "month")
        .agg(
            F.count("*").alias("n"),
            F.avg(log_salary).alias("log_salary"),
            F.var_pop(log_salary).alias("variance"),
        )
        .withColumns(_feature_keys())
    )

    train_cells, test_cells = (
        cells.filter(F.col("role") == split) for split in ("train", "test")
    )
    model = SalaryModel.fit(train_cells)
    errors = lake.publish(
        SALARY_MODEL_ERRORS, _test_errors(model, train_cells, test_cells)
    )
    log.info("salary model on the test records: %s", errors.first().asDict())

    predictions = model.predict(examples.withColumns(_feature_keys()))
    return predictions.select(
        "record_id", "role", "salario", F.exp("log_predicted").alias("salario_previsto")
    )
