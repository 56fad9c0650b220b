"""A trained risk model as a table: saved, read back and applied to other cohorts without refitting.

The model is one row with the names of its features, their means and standard deviations in the training
cohort, the Cox coefficients and the score that splits High from Low risk. Training and scoring use
the same expression, so equal features give equal scores.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetable.operators.cox import fit_models
from lifetable.operators.quantiles import exact_quantiles
from lifetable.operators.scaling import training_stat_arrays
from lifetable.session import checkpoint_dir

SCHEMA = "features array<string>, mean array<double>, sd array<double>, coef array<double>, cutoff double, status string"


@dataclass
class RiskModel:
    features: list[str]
    mean: list[float]
    sd: list[float]
    coef: list[float] | None
    cutoff: float | None
    status: str

    def scaled(self) -> list[Column]:
        """Each feature less its mean over its deviation; 0, the mean, where it is missing."""
        values = [F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")) for f in self.features]
        return [F.coalesce((v - F.lit(m)) / F.lit(s), F.lit(0.0)) for v, m, s in zip(values, self.mean, self.sd)]

    def score(self) -> Column:
        """exp(x . coef), null if the model could not be fitted."""
        if self.coef is None:
            return F.lit(None).cast("double")
        terms = F.zip_with(F.array(*self.scaled()), F.array(*[F.lit(c) for c in self.coef]), lambda x, c: x * c)
        return F.exp(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x))

    def risk_group(self, score: str = "score") -> Column:
        return F.when(F.col(score).isNull(), None).when(F.col(score) >= F.lit(self.cutoff), "High").otherwise("Low")

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([tuple(asdict(self).values())], SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        return cls(**spark.read.schema(SCHEMA).parquet(path).first().asDict())


def train_risk_model(cohort: DataFrame, features: list[str]) -> RiskModel:
    """Fit a Cox model on ``cohort`` (time, event and the features); the cutoff is its median score."""
    checkpoint_dir(cohort.sparkSession)
    cohort = cohort.select("time", "event", *features, F.lit("train").alias("role"), F.lit(0).alias("_all")).checkpoint(eager=True)
    stats = training_stat_arrays(cohort, features, ["_all"], {"mean": F.avg, "sd": F.stddev_pop}).first()
    if stats is None:
        return RiskModel(features, [0.0] * len(features), [1.0] * len(features), None, None, "no_events")
    model = RiskModel(features, [m or 0.0 for m in stats["mean"]], [s or 1.0 for s in stats["sd"]], None, None, "")
    fit = fit_models(cohort.select("time", "event", F.array(*model.scaled()).alias("x")), [], "x").first()
    model.status, model.coef = fit["status"], fit["coef"]
    if model.coef is not None:
        model.cutoff = exact_quantiles(cohort.select(model.score().alias("score")), [], "score", {"cutoff": 0.5}).first()["cutoff"]
    return model
