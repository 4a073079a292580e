"""A linear model of the loss rate on temperature and m_vs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.operators.rates import rated
from cellfade.schema import M_VS, TEMPERATURE

# Regressors whose squared correlation is this close to 1 are collinear up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-13


def fit_linear_model(readings: DataFrame) -> DataFrame:
    """Fit an ordinary least-squares model with classical standard errors.

    One aggregation gives the means and covariances, and the two normal equations are solved in closed form.
    Returns no rows if the solution is not unique or there are fewer than 4 rates.
    """
    rates = rated(readings).select(
        F.col(TEMPERATURE).alias("t"),
        F.col(M_VS).alias("m"),
        F.col("velocity").alias("v"),
    )
    pairs = ("tt", "mm", "vv", "tm", "tv", "mv")
    moments = rates.agg(
        F.count("*").alias("n_rates"),
        *(F.avg(name).alias(name) for name in rates.columns),
        *(F.covar_pop(*pair).alias(pair) for pair in pairs),
    )
    n, t, m, v, tt, mm, vv, tm, tv, mv = map(F.col, moments.columns)

    determinant = tt * mm - tm * tm
    temperature_coef = (mm * tv - tm * mv) / determinant
    m_vs_coef = (tt * mv - tm * tv) / determinant
    scaled_residual_var = F.greatest(
        vv - temperature_coef * tv - m_vs_coef * mv, F.lit(0.0)
    ) / (n - 3)

    def build_term(name: str, coefficient: Column, variance_factor: Column) -> Column:
        std_error = F.sqrt(scaled_residual_var * variance_factor)
        return F.struct(
            F.lit(name).alias("term"),
            coefficient.alias("coefficient"),
            std_error.alias("std_error"),
        )

    intercept_variance_factor = (
        1 + (t * t * mm - 2 * t * m * tm + m * m * tt) / determinant
    )
    terms = F.array(
        build_term(
            "intercept",
            v - temperature_coef * t - m_vs_coef * m,
            intercept_variance_factor,
        ),
        build_term("temperature", temperature_coef, mm / determinant),
        build_term("m_vs", m_vs_coef, tt / determinant),
    )
    return moments.filter(
        (n > 3) & (determinant > _COLLINEARITY_TOLERANCE * tt * mm)
    ).select(F.inline(terms), "n_rates")
